-- Polls lacking a usable read of some field, with the missing fields in wire order.
WITH norm AS (
    SELECT poll_id, address, raw,
           CASE WHEN regexp_full_match(s, '[0-9a-f]{4}') THEN '0000' || s || '-0000-1000-8000-00805f9b34fb'
                WHEN regexp_full_match(s, '[0-9a-f]{8}') THEN s || '-0000-1000-8000-00805f9b34fb'
                WHEN regexp_full_match(s, '[0-9a-f]{32}')
                     THEN substr(s, 1, 8) || '-' || substr(s, 9, 4) || '-' || substr(s, 13, 4) || '-'
                          || substr(s, 17, 4) || '-' || substr(s, 21, 12)
           END AS uuid
    FROM (SELECT *, lower(replace(regexp_replace(uuid, '^\{(.*)\}$', '\1', 's'), '-', '')) AS s FROM ble_reads)
), tied AS (
    SELECT n.poll_id, n.address, n.raw, c.field
    FROM norm n LEFT JOIN gatt_catalog c ON n.uuid = c.uuid AND c.field IS NOT NULL
), polls AS (
    SELECT poll_id, max(address) AS address,
           bool_or(field = 'system_id' AND raw IS NOT NULL) AS f1,
           bool_or(field = 'model_number' AND raw IS NOT NULL) AS f2,
           bool_or(field = 'battery_level' AND raw IS NOT NULL) AS f3,
           bool_or(field = 'ambient_temperature' AND raw IS NOT NULL) AS f4,
           bool_or(field = 'humidity' AND raw IS NOT NULL) AS f5,
           bool_or(field = 'pressure' AND raw IS NOT NULL) AS f6,
           bool_or(field = 'light' AND raw IS NOT NULL) AS f7
    FROM tied GROUP BY poll_id
), listed AS (
    SELECT poll_id, address,
           list_filter([CASE WHEN NOT coalesce(f1, false) THEN 'system_id' END,
                        CASE WHEN NOT coalesce(f2, false) THEN 'model_number' END,
                        CASE WHEN NOT coalesce(f3, false) THEN 'battery_level' END,
                        CASE WHEN NOT coalesce(f4, false) THEN 'ambient_temperature' END,
                        CASE WHEN NOT coalesce(f5, false) THEN 'humidity' END,
                        CASE WHEN NOT coalesce(f6, false) THEN 'pressure' END,
                        CASE WHEN NOT coalesce(f7, false) THEN 'light' END], lambda x: x IS NOT NULL) AS missing
    FROM polls
)
SELECT poll_id, address, missing FROM listed WHERE len(missing) > 0
