"""Entry points that take ``(spark, data_dir)``: one per published job.

``data_dir`` is a folder holding one Parquet dump per table (``reading_log.parquet``,
``metric_log.parquet``, ``mqtt_inbox.parquet``, ``ble_scans.parquet``,
``ble_reads.parquet``, ``gatt_catalog.parquet``, ``reading_store.parquet``).
"""
