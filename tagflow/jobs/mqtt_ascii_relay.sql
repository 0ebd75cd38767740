-- Payloads of env/readings whose bytes are all below 0x80, relayed unkeyed to env.readings.ascii.
SELECT 'env.readings.ascii' AS topic, NULL::BLOB AS key, payload AS value
FROM mqtt_inbox WHERE topic = 'env/readings' AND regexp_full_match(hex(payload), '([0-7][0-9A-F])*')
