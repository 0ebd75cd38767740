-- Board rows whose device id contains 'FF:FE:00', ignoring case.
SELECT system_id, ambient_temperature, battery_level, humidity, light, model_number, pressure FROM reading_store
WHERE contains(upper(system_id), upper('FF:FE:00'))
