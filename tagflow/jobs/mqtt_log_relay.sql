-- Valid UTF-8 payloads of env/readings, relayed unkeyed to env.readings.
SELECT 'env.readings' AS topic, NULL::BLOB AS key, payload AS value
FROM mqtt_inbox WHERE topic = 'env/readings' AND try(decode(payload)) IS NOT NULL
