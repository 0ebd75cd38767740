-- Addresses advertised at least once exactly as the product name.
SELECT DISTINCT address FROM ble_scans WHERE name = 'Demo Tag'
