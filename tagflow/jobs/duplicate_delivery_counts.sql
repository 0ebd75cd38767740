-- Per reading-log topic: records, distinct positions, exact copies, and producer retries
-- (a non-null value repeated at another offset of the same partition).
WITH pos AS (SELECT DISTINCT topic, "partition", "offset", value FROM reading_log),
recs AS (SELECT topic, count(*) AS records FROM reading_log GROUP BY topic),
per AS (SELECT topic, count(*) AS positions, count(value) AS valued FROM pos GROUP BY topic),
vals AS (SELECT topic, count(*) AS n FROM (SELECT DISTINCT topic, "partition", value FROM pos WHERE value IS NOT NULL)
         GROUP BY topic)
SELECT r.topic, r.records, p.positions, r.records - p.positions AS copies, p.valued - coalesce(v.n, 0) AS retries
FROM recs r JOIN per p ON r.topic = p.topic LEFT JOIN vals v ON r.topic = v.topic
