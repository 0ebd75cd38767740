"""Carry polls of tags end to end: decode, publish, relay into the log, store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.functions.json_text import json_object
from tagflow.operators import devices
from tagflow.operators.readings import valid_messages
from tagflow.plans.store import batch_source, commit_merge, current_table, seed_table
from tagflow.schemas import READING_FIELDS, RECORD_SCHEMA
from tagflow.sources import sinks
from tagflow.streaming.relay import with_log_position


def ble_to_store(scans: DataFrame, reads: DataFrame, catalog: DataFrame, store: DataFrame, broker_dir: str, log_dir: str,
                 table_dir: str, topic: str, name: str = devices.PRODUCT_NAME, batch_id: int = 0) -> DataFrame:
    """Store the latest reading of each selected tag, by way of the broker and the log; returns the new version.

    Every complete poll is published unkeyed to ``topic`` under ``broker_dir``. The published payloads are
    relayed into the log topic, where offsets rise with the time of the poll (its earliest read; of equal
    times the higher poll id comes later) and go on above all that the topic and the table hold. So
    a tag's latest poll replaces its stored row. Each step reads what the one before it has committed:
    a run that is repeated with the same ``batch_id`` goes on where it failed, and changes nothing once it is through.
    """
    spark = store.sparkSession
    seed_table(store, table_dir)
    broker, log = (f"{folder.rstrip('/')}/topic={topic}" for folder in (broker_dir, log_dir))
    if not sinks.is_batch_committed(spark, broker, batch_id):
        polls = devices.ble_poll_readings(scans, reads, catalog, name, with_time=True)
        payload = json_object(READING_FIELDS).cast("binary").alias("value")
        sinks.write_batch(polls.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"), payload, "poll_time", "poll_id"), broker, batch_id)
    if not sinks.is_batch_committed(spark, log, batch_id):
        published = spark.read.parquet(sinks.committed_folder(spark, broker, batch_id))
        stored = current_table(spark, table_dir).agg(F.max("seq")).first()[0]
        first = max(sinks.next_offset(spark, log), 0 if stored is None else stored + 1)
        sinks.write_batch(with_log_position(published, first, "poll_time", then_by=["poll_id"]), log, batch_id)
    relayed = spark.read.schema(RECORD_SCHEMA).parquet(sinks.committed_folder(spark, log, batch_id))
    commit_merge(spark, table_dir, valid_messages(relayed), batch_source(spark, batch_id))
    return current_table(spark, table_dir)
