-- One row per poll with the raw buffer of each reading field.
WITH resolved AS (
    SELECT n.poll_id, n.address, n.raw, n.read_at, c.field
    FROM (SELECT poll_id, address, raw, read_at,
                 CASE WHEN regexp_full_match(s, '[0-9a-f]{4}') THEN '0000' || s || '-0000-1000-8000-00805f9b34fb'
                      WHEN regexp_full_match(s, '[0-9a-f]{8}') THEN s || '-0000-1000-8000-00805f9b34fb'
                      WHEN regexp_full_match(s, '[0-9a-f]{32}')
                           THEN substr(s, 1, 8) || '-' || substr(s, 9, 4) || '-' || substr(s, 13, 4) || '-'
                                || substr(s, 17, 4) || '-' || substr(s, 21, 12)
                 END AS uuid
          FROM (SELECT *, lower(replace(regexp_replace(uuid, '^\{(.*)\}$', '\1', 's'), '-', '')) AS s FROM ble_reads)) n
    JOIN gatt_catalog c ON n.uuid = c.uuid AND c.field IS NOT NULL
), assembled AS (
    SELECT poll_id, max(address) AS address,
           max(CASE WHEN field = 'system_id' THEN raw END) AS system_id,
           max(CASE WHEN field = 'model_number' THEN raw END) AS model_number,
           max(CASE WHEN field = 'battery_level' THEN raw END) AS battery_level,
           max(CASE WHEN field = 'ambient_temperature' THEN raw END) AS ambient_temperature,
           max(CASE WHEN field = 'humidity' THEN raw END) AS humidity,
           max(CASE WHEN field = 'pressure' THEN raw END) AS pressure,
           max(CASE WHEN field = 'light' THEN raw END) AS light,
           min(read_at) AS poll_time
    FROM resolved GROUP BY poll_id
)
SELECT poll_id, address, system_id, model_number, battery_level, ambient_temperature, humidity, pressure, light FROM assembled
