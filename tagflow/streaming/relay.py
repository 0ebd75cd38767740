"""MQTT bridge relays as streaming queries over the bridge inbox.

Each micro-batch writes its relayed records and its rejects into committed
per-batch folders, and the checkpoint records which inbox files were consumed,
so a restart relays nothing twice.

On the file transport the relayed records get a log position. Offsets go on above
the highest one in the topic and rise with the time the bridge received the message,
which is also the record's timestamp; the partition is the Spark partition that wrote it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagflow.functions.text import is_ascii_bytes, is_valid_utf8
from tagflow.functions.json_reading import with_reading_verdict
from tagflow.operators import relay
from tagflow.operators.readings import valid_messages
from tagflow.plans.store import batch_source, commit_merge, current_table, seed_table
from tagflow.schemas import INBOX_SCHEMA, READING_FIELDS, RECORD_COLUMNS, RECORD_SCHEMA
from tagflow.sources import sinks
from tagflow.sources.tables import stream_parquet
from tagflow.streaming.runner import with_trigger


def with_log_position(records: DataFrame, first_offset: int, received_at: str = "received_at",
                      keep: list[str] | None = None, then_by: list[str] | None = None) -> DataFrame:
    """Give relayed records a partition, an offset and a timestamp (file transport).

    Offsets rise with ``received_at``, and among equal times with the columns ``then_by``.
    """
    return records.orderBy(received_at, *(then_by or [])).select(
        "key", "value", "topic",
        F.spark_partition_id().alias("partition"),
        (F.lit(first_offset).cast("long") + F.monotonically_increasing_id()).alias("offset"),
        F.col(received_at).alias("timestamp"),
        F.lit(0).alias("timestampType"),
        *(keep or []),
    )


def _records_with_time(rows: DataFrame, target: str) -> DataFrame:
    return rows.select(F.lit(target).alias("topic"), F.lit(None).cast("binary").alias("key"),
                       F.col("payload").alias("value"), "received_at")


def _relay_query(spark: SparkSession, inbox_path: str, log_dir: str, rejects_dir: str, checkpoint: str,
                 source: str, target: str, accept, trigger: str | None,
                 max_files_per_trigger: int | None) -> StreamingQuery:
    inbox = stream_parquet(spark, inbox_path, INBOX_SCHEMA, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = relay.inbox_topic(batch, source).withColumn("_ok", F.coalesce(accept(F.col("payload")), F.lit(False)))
        rows = rows.persist()
        try:
            log = f"{log_dir.rstrip('/')}/topic={target}"
            records = with_log_position(_records_with_time(rows.filter("_ok"), target), sinks.next_offset(batch.sparkSession, log))
            sinks.write_batch(records, log, batch_id)
            sinks.write_batch(rows.filter(~F.col("_ok")).drop("_ok"), rejects_dir, batch_id)
        finally:
            rows.unpersist()

    writer = inbox.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def mqtt_log_relay(spark: SparkSession, inbox_path: str, log_dir: str, rejects_dir: str, checkpoint: str,
                   source: str = relay.SOURCE_TOPIC, target: str = relay.TARGET_TOPIC,
                   trigger: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Relay valid UTF-8 payloads of one MQTT topic, unchanged and unkeyed; reject the rest."""
    return _relay_query(spark, inbox_path, log_dir, rejects_dir, checkpoint, source, target, is_valid_utf8,
                        trigger, max_files_per_trigger)


def mqtt_ascii_relay(spark: SparkSession, inbox_path: str, log_dir: str, rejects_dir: str, checkpoint: str,
                     source: str = relay.SOURCE_TOPIC, target: str = relay.ASCII_TARGET_TOPIC,
                     trigger: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Relay payloads whose bytes are all ASCII; reject the rest instead of stopping."""
    return _relay_query(spark, inbox_path, log_dir, rejects_dir, checkpoint, source, target, is_ascii_bytes,
                        trigger, max_files_per_trigger)


def mqtt_validated_relay(spark: SparkSession, inbox_path: str, log_dir: str, quarantine_dir: str, checkpoint: str,
                         source: str = relay.SOURCE_TOPIC, target: str = relay.TARGET_TOPIC,
                         trigger: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Relay only valid seven-field readings; quarantine the rest with their reason."""
    inbox = stream_parquet(spark, inbox_path, INBOX_SCHEMA, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        judged = relay.validated_relay(batch, source, target).persist()
        try:
            valid = judged.filter("is_valid").select(
                "topic", F.lit(None).cast("binary").alias("key"), "value", "received_at")
            log = f"{log_dir.rstrip('/')}/topic={target}"
            sinks.write_batch(with_log_position(valid, sinks.next_offset(batch.sparkSession, log)), log, batch_id)
            sinks.write_batch(judged.filter(~F.col("is_valid")), quarantine_dir, batch_id)
        finally:
            judged.unpersist()

    writer = inbox.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def relayed_log(spark: SparkSession, log_dir: str, target: str) -> DataFrame:
    """The records written to ``target``, with the log record schema."""
    return sinks.read_batches(spark, f"{log_dir.rstrip('/')}/topic={target}", RECORD_SCHEMA).select(*RECORD_COLUMNS)


def relay_rejects(spark: SparkSession, rejects_dir: str) -> DataFrame:
    return sinks.read_batches(spark, rejects_dir, INBOX_SCHEMA)


def mqtt_to_store(spark: SparkSession, inbox_path: str, store: DataFrame, log_dir: str, quarantine_dir: str,
                  table_dir: str, checkpoint: str, source: str = relay.SOURCE_TOPIC, target: str = relay.TARGET_TOPIC,
                  trigger: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Carry readings end to end: inbox → validated relay into the log → readings table.

    Each micro-batch writes its valid messages to the log topic with their log
    positions, quarantines the rest, and upserts the valid readings into the table.
    ``seq`` is the assigned offset; it goes on above all that the table and the topic
    hold, so that a newer message replaces what is stored for its device.
    """
    seed_table(store, table_dir)
    inbox = stream_parquet(spark, inbox_path, INBOX_SCHEMA, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = with_reading_verdict(relay.inbox_topic(batch, source), "payload", text_as=None)
        rows = rows.select(F.lit(target).alias("topic"), F.lit(None).cast("binary").alias("key"),
                           F.col("payload").alias("value"), "received_at", "is_valid", "reason",
                           *READING_FIELDS).persist()
        log, session = f"{log_dir.rstrip('/')}/topic={target}", batch.sparkSession
        stored = current_table(session, table_dir).agg(F.max("seq")).first()[0]
        first = max(sinks.next_offset(session, log), 0 if stored is None else stored + 1)
        try:
            sinks.write_batch(with_log_position(rows.filter("is_valid"), first), log, batch_id)
            # Read back, so that a replay merges the offsets it gave the first time.
            valid = valid_messages(session.read.schema(RECORD_SCHEMA).parquet(sinks.committed_folder(session, log, batch_id)))
            sinks.write_batch(rows.filter(~F.col("is_valid")).drop(*READING_FIELDS), quarantine_dir, batch_id)
            commit_merge(session, table_dir, valid, batch_source(session, batch_id))
        finally:
            rows.unpersist()

    writer = inbox.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()
