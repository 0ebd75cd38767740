-- Each selected tag's reading from its latest complete poll (earliest read time, then poll id).
WITH resolved AS (
    SELECT n.poll_id, n.address, n.raw, n.read_at, c.field
    FROM (SELECT poll_id, address, raw, read_at,
                 CASE WHEN regexp_full_match(s, '[0-9a-f]{4}') THEN '0000' || s || '-0000-1000-8000-00805f9b34fb'
                      WHEN regexp_full_match(s, '[0-9a-f]{8}') THEN s || '-0000-1000-8000-00805f9b34fb'
                      WHEN regexp_full_match(s, '[0-9a-f]{32}')
                           THEN substr(s, 1, 8) || '-' || substr(s, 9, 4) || '-' || substr(s, 13, 4) || '-'
                                || substr(s, 17, 4) || '-' || substr(s, 21, 12)
                 END AS uuid
          FROM (SELECT *, lower(replace(regexp_replace(uuid, '^\{(.*)\}$', '\1', 's'), '-', '')) AS s FROM ble_reads WHERE address IN (SELECT address FROM ble_scans WHERE name = 'Demo Tag'))) n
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
), decoded AS (
    SELECT poll_id, address, poll_time,
           array_to_string(list_reverse(regexp_extract_all(lower(hex(system_id)), '..')), ':') AS system_id,
           array_to_string(list_transform(regexp_extract_all(hex(model_number), '..'),
                                          lambda h: chr(('0x' || h)::INTEGER)), '') AS model_number,
           CASE WHEN octet_length(battery_level) > 0 THEN ('0x' || substr(hex(battery_level), 1, 2))::INTEGER END
               AS battery_level,
           CASE WHEN octet_length(ambient_temperature) = 0 THEN 0::BIGINT WHEN octet_length(ambient_temperature) <= 8
                THEN try_cast(('0x' || hex(ambient_temperature))::UBIGINT AS BIGINT) END AS ambient_temperature,
           CASE WHEN octet_length(humidity) = 0 THEN 0::BIGINT WHEN octet_length(humidity) <= 8
                THEN try_cast(('0x' || hex(humidity))::UBIGINT AS BIGINT) END AS humidity,
           CASE WHEN octet_length(pressure) = 0 THEN 0::BIGINT WHEN octet_length(pressure) <= 8
                THEN try_cast(('0x' || hex(pressure))::UBIGINT AS BIGINT) END AS pressure,
           CASE WHEN octet_length(light) = 0 THEN 0::BIGINT WHEN octet_length(light) <= 8
                THEN try_cast(('0x' || hex(light))::UBIGINT AS BIGINT) END AS light
    FROM assembled
), rendered AS (
    SELECT poll_id, address, poll_time, system_id, model_number, battery_level || ' %' AS battery_level,
           ambient_temperature || ' deg' AS ambient_temperature, humidity || ' %rH' AS humidity,
           pressure || ' mbar' AS pressure, light || ' Lux' AS light
    FROM decoded
    WHERE system_id IS NOT NULL AND model_number IS NOT NULL AND battery_level IS NOT NULL
      AND ambient_temperature IS NOT NULL AND humidity IS NOT NULL AND pressure IS NOT NULL AND light IS NOT NULL
)
SELECT system_id, ambient_temperature, battery_level, humidity, light, model_number, pressure FROM rendered
QUALIFY row_number() OVER (PARTITION BY system_id ORDER BY poll_time DESC, poll_id DESC) = 1
