"""tagflow: sensor telemetry jobs on Spark DataFrames and Structured Streaming.

The package reads message-log dumps, MQTT bridge inboxes and Bluetooth gateway
logs, validates and parses JSON readings, keeps running averages per metric
topic, smooths per-device series and maintains a versioned table holding each
device's latest reading.

Layout:

* ``schemas``     – record, reading and table schemas.
* ``functions``   – column expressions (UTF-8, JSON checks, byte decoding, UUIDs).
* ``sources``     – log, inbox, gateway and store readers; sinks.
* ``operators``   – DataFrame → DataFrame transforms, batch and streaming alike.
* ``plans``       – multi-step batch jobs (store ingest, backfill, board export).
* ``streaming``   – Structured Streaming queries built from the same operators.
* ``jobs``        – entry points taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
