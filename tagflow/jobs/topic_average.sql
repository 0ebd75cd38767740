-- Average of the leniently read integer per payload topic over the whole metric log.
WITH lines AS (
    SELECT try(decode(value)) AS message FROM metric_log
)
SELECT topic, avg(value) AS average_value
FROM (
    SELECT CASE WHEN message IS NULL THEN NULL ELSE split_part(message, ',', 1) END AS topic,
           CASE WHEN regexp_full_match(f, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*')
                THEN try_cast(regexp_extract(f, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0'
                              || regexp_extract(f, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER)
           END AS value
    FROM (SELECT message,
                 CASE WHEN position(',' IN message) > 0 THEN split_part(message, ',', 2) END AS f
          FROM lines)
)
GROUP BY topic
