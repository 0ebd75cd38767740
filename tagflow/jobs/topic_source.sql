-- Every record of the two regional reading topics, unchanged.
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM reading_log WHERE topic IN ('north.readings', 'south.readings')
