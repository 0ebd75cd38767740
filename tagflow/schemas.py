"""Schemas of the log records, readings and tables.

Every reader declares its schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seven reading fields, in the order a device writes them on the wire.
READING_FIELDS = [
    "system_id",
    "model_number",
    "battery_level",
    "ambient_temperature",
    "humidity",
    "pressure",
    "light",
]

# Board order: the device id first, then the other six fields alphabetically.
BOARD_FIELDS = ["system_id"] + sorted(f for f in READING_FIELDS if f != "system_id")

# The four measurements that are smoothed per device.
MEASUREMENTS = ["ambient_temperature", "humidity", "pressure", "light"]

# Unit suffix of each numeric reading field, as devices write it after one space.
UNITS = {
    "battery_level": "%",
    "ambient_temperature": "deg",
    "humidity": "%rH",
    "pressure": "mbar",
    "light": "Lux",
}

# One message-log record (the Kafka record layout).
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]

# A message as an MQTT bridge received it.
INBOX_SCHEMA = T.StructType(
    [
        T.StructField("received_at", T.TimestampType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("qos", T.IntegerType()),
        T.StructField("retain", T.BooleanType()),
        T.StructField("dup", T.BooleanType()),
        T.StructField("mid", T.IntegerType()),
    ]
)

# One device seen in one gateway scan round.
SCAN_SCHEMA = T.StructType(
    [
        T.StructField("scan_id", T.LongType()),
        T.StructField("gateway", T.StringType()),
        T.StructField("seen_at", T.TimestampType()),
        T.StructField("address", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("rssi", T.IntegerType()),
    ]
)

# One raw characteristic read within one poll (connection) of one device.
READ_SCHEMA = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("address", T.StringType()),
        T.StructField("uuid", T.StringType()),
        T.StructField("raw", T.BinaryType()),
        T.StructField("read_at", T.TimestampType()),
    ]
)

# Characteristic catalog: canonical UUID, name, and the reading field it feeds.
CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("uuid", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("field", T.StringType()),
    ]
)

# The readings table: one row per device, the seven fields as text.
STORE_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in READING_FIELDS]
    + [
        T.StructField("seq", T.LongType()),
        T.StructField("stored_at", T.TimestampType()),
    ]
)
# As versions keep it: with the log position behind each row, null for rows from elsewhere.
POSITIONED_STORE_SCHEMA = T.StructType([*STORE_SCHEMA, T.StructField("partition", T.IntegerType()), T.StructField("topic", T.StringType())])

TABLE_SCHEMAS = {
    "reading_log": RECORD_SCHEMA,
    "metric_log": RECORD_SCHEMA,
    "mqtt_inbox": INBOX_SCHEMA,
    "ble_scans": SCAN_SCHEMA,
    "ble_reads": READ_SCHEMA,
    "gatt_catalog": CATALOG_SCHEMA,
    "reading_store": STORE_SCHEMA,
}
