-- Reads tied to the reading field their characteristic feeds.
WITH norm AS (
    SELECT poll_id, address, raw,
           CASE WHEN regexp_full_match(s, '[0-9a-f]{4}') THEN '0000' || s || '-0000-1000-8000-00805f9b34fb'
                WHEN regexp_full_match(s, '[0-9a-f]{8}') THEN s || '-0000-1000-8000-00805f9b34fb'
                WHEN regexp_full_match(s, '[0-9a-f]{32}')
                     THEN substr(s, 1, 8) || '-' || substr(s, 9, 4) || '-' || substr(s, 13, 4) || '-'
                          || substr(s, 17, 4) || '-' || substr(s, 21, 12)
           END AS uuid
    FROM (SELECT *, lower(replace(regexp_replace(uuid, '^\{(.*)\}$', '\1', 's'), '-', '')) AS s FROM ble_reads)
)
SELECT n.poll_id, n.address, n.uuid, c.field, n.raw
FROM norm n JOIN gatt_catalog c ON n.uuid = c.uuid AND c.field IS NOT NULL
