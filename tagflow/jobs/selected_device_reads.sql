-- Raw reads of the selected addresses, each read once.
SELECT poll_id, address, uuid, raw, read_at FROM ble_reads
WHERE address IN (SELECT address FROM ble_scans WHERE name = 'Demo Tag')
