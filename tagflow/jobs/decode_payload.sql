-- Reading-log values as UTF-8 text, with whether the bytes decode.
SELECT topic, "partition", "offset", try(decode(value)) AS payload,
       CASE WHEN value IS NULL THEN NULL ELSE try(decode(value)) IS NOT NULL END AS decodable
FROM reading_log
