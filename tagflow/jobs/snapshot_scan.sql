-- The readings table whole.
SELECT system_id, model_number, battery_level, ambient_temperature, humidity, pressure, light, seq, stored_at
FROM reading_store
