-- One row per log position; rows sharing a position are identical copies.
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM reading_log
