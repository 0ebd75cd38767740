-- The stored readings in board column order.
SELECT system_id, ambient_temperature, battery_level, humidity, light, model_number, pressure FROM reading_store
