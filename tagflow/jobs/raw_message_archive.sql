-- One document per log position, its id the MD5 of '<topic>:<partition>:<offset>'.
SELECT DISTINCT md5(topic || ':' || "partition" || ':' || "offset") AS doc_id, topic, "partition", "offset",
       try(decode(value)) AS payload
FROM reading_log
