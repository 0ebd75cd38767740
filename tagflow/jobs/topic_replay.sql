-- The reading log from the replay job's start positions: north.readings/0 from its end,
-- north.readings/1 from offset 10000200, south.readings/3 from 10000100, the rest from the start.
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM reading_log
WHERE NOT (topic = 'north.readings' AND "partition" = 0
           AND "offset" < (SELECT max("offset") + 1 FROM reading_log WHERE topic = 'north.readings' AND "partition" = 0))
  AND NOT (topic = 'north.readings' AND "partition" = 1 AND "offset" < 10000200)
  AND NOT (topic = 'south.readings' AND "partition" = 3 AND "offset" < 10000100)
