"""Streaming poll assembly: raw reads in, one reading per complete poll out.

Reads of selected tags are matched to catalog fields (both are static tables
joined to the stream). Each poll's buffers are kept in the state of a streaming
aggregation on ``poll_id``. A poll is emitted once, in the batch where all seven
fields have a buffer. Copies that arrive later emit nothing, and a poll whose
reads span micro-batches is emitted when its last field arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagflow.operators import devices
from tagflow.operators.layout import bounded_broadcast
from tagflow.plans.store import batch_source
from tagflow.schemas import READ_SCHEMA, READING_FIELDS
from tagflow.shipping import ship_by_value
from tagflow.sources import sinks
from tagflow.sources.store import merge_buckets, snapshot_scan
from tagflow.sources.tables import stream_parquet
from tagflow.streaming.runner import with_trigger

ship_by_value(__name__)

READINGS_TOPIC = "readings"
READING_OUTPUT = "poll_id long, address string, " + ", ".join(f"{f} string" for f in READING_FIELDS)


def complete_polls(reads: DataFrame, scans: DataFrame, catalog: DataFrame, name: str = devices.PRODUCT_NAME) -> DataFrame:
    """Streaming: each complete poll of a selected tag, once, with its raw buffers.

    Runs on the JVM alone. Reads that carry a buffer for a known field are first
    reduced to one per (poll, field) by streaming deduplication, so a copy that
    arrives in a later batch is dropped. A streaming aggregation in update mode
    then keeps each poll's buffers in state. Because only a new field can reach
    a poll, its row changes at most seven times, and it reaches seven fields once.
    The row is emitted in that one batch and never again.
    """
    selected = bounded_broadcast(devices.select_devices(scans, name), devices.SELECTED_MAX_ROWS)
    mine = reads.join(selected, "address", "left_semi")
    resolved = devices.resolve_characteristics(mine, catalog)
    firsts = (resolved.filter(F.col("raw").isNotNull() & F.col("field").isin(*READING_FIELDS))
              .dropDuplicates(["poll_id", "field"]))
    aggs = [F.max("address").alias("address"), F.min("read_at").alias("poll_time"),
            F.count(F.lit(1)).alias("_fields")]
    aggs += [F.max(F.when(F.col("field") == f, F.col("raw"))).alias(f) for f in READING_FIELDS]
    polls = firsts.groupBy("poll_id").agg(*aggs)
    return polls.filter(F.col("_fields") == len(READING_FIELDS)).drop("_fields")


def stream_ble_poll_readings(spark: SparkSession, reads_path: str, scans: DataFrame, catalog: DataFrame,
                             out_dir: str, checkpoint: str, publish_dir: str | None = None,
                             name: str = devices.PRODUCT_NAME, trigger: str | None = None,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Turn streaming reads into readings; each batch's readings are stored and published as JSON.

    The readings go to ``out_dir`` (one committed folder per batch) and, with
    ``publish_dir``, their JSON payloads to the readings topic, unkeyed.
    """
    reads = stream_parquet(spark, reads_path, READ_SCHEMA, max_files_per_trigger)
    readings = devices.render_readings(devices.decode_polls(complete_polls(reads, scans, catalog, name)))

    def write(batch: DataFrame, batch_id: int) -> None:
        # The batch is written once, then read back for publishing, so the
        # stateful plan runs once per batch and its state is committed once.
        sinks.write_batch(batch.select(*READING_OUTPUT_COLUMNS), out_dir, batch_id)
        if publish_dir:
            written = batch.sparkSession.read.schema(READING_OUTPUT).parquet(
                sinks.committed_folder(batch.sparkSession, out_dir, batch_id))
            payloads = devices.encode_readings(written)
            sinks.publish(sinks.as_records(payloads, READINGS_TOPIC, "payload"), READINGS_TOPIC,
                          publish_dir, batch_id)

    writer = readings.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


# Polls are kept in buckets of so many ids in a row. Ids rise with time, so a batch rewrites the newest buckets only.
POLLS_PER_BUCKET = 1 << 16
POLL_STATE = "poll_id long, address string, last_read_at timestamp, present int"


def poll_states(reads: DataFrame, catalog: DataFrame) -> DataFrame:
    """What is known of each poll: its latest read, and a bit for each reading field that it has a buffer of."""
    resolved = devices.resolve_characteristics(reads, catalog, how="left")
    bit = F.lit(0)
    for i, f in enumerate(READING_FIELDS):
        bit = F.when((F.col("field") == f) & F.col("raw").isNotNull(), F.lit(1 << i)).otherwise(bit)
    return _together(resolved.select("poll_id", "address", F.col("read_at").alias("last_read_at"), bit.alias("present")))


def _together(states: DataFrame) -> DataFrame:
    return states.groupBy("poll_id").agg(F.max("address").alias("address"), F.max("last_read_at").alias("last_read_at"),
                                         F.bit_or("present").cast("int").alias("present"))


def stream_incomplete_polls(spark: SparkSession, reads_path: str, catalog: DataFrame, table_dir: str, checkpoint: str,
                            trigger: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep track of every poll while its reads stream in; ``incomplete_poll_report`` tells which have timed out.

    A poll's reads add up in any order, and copies change nothing, so the table doesn't depend on
    batches or restarts. Complete polls are remembered too, or a late copy would look like a new poll.
    """
    reads = stream_parquet(spark, reads_path, READ_SCHEMA, max_files_per_trigger)
    bucket = F.floor(F.col("poll_id") / POLLS_PER_BUCKET)

    def add(batch: DataFrame, batch_id: int) -> None:
        merge_buckets(table_dir, poll_states(batch, catalog), bucket, POLL_STATE, lambda stored, new: _together(stored.unionByName(new)),
                      batch_source(batch.sparkSession, batch_id))

    writer = reads.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def incomplete_poll_report(spark: SparkSession, table_dir: str, timeout_seconds: float = 60) -> DataFrame:
    """Polls without a buffer for some field, once the stream has gone on for longer than the timeout since their last read.

    ``missing`` names the fields in wire order. Time is that of the reads, not of a clock. A read that
    comes after its poll was reported changes the next report: it names fewer fields, or waits
    for the timeout again, or leaves the poll out.
    """
    polls = snapshot_scan(spark, table_dir, POLL_STATE)
    newest = polls.agg(F.max("last_read_at")).first()[0]
    due = F.unix_micros(F.lit(newest).cast("timestamp")) - F.unix_micros("last_read_at") > int(timeout_seconds * 1_000_000)
    missing = F.filter(F.array(*[F.when(F.col("present").bitwiseAND(1 << i) == 0, F.lit(f)) for i, f in enumerate(READING_FIELDS)]), lambda x: x.isNotNull())
    return polls.where((F.col("present") != (1 << len(READING_FIELDS)) - 1) & due).select("poll_id", "address", missing.alias("missing"), "last_read_at")


READING_OUTPUT_COLUMNS = ["poll_id", "address", *READING_FIELDS]


def streamed_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_batches(spark, out_dir, READING_OUTPUT)
