"""Streaming jobs over reading messages: reject counts, validated ingest, smoothing, archive."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagflow.operators import readings, series
from tagflow.operators.layout import keep_where
from tagflow.operators.archive import ARCHIVE_SCHEMA, archive_documents
from tagflow.operators.series import ALPHA
from tagflow.plans.store import N_BUCKETS, batch_source, commit_merge, refresh_board_export, seed_table
from tagflow.schemas import MEASUREMENTS
from tagflow.sources import sinks
from tagflow.sources.log import BATCH_BYTES, topic_source
from tagflow.sources.positions import append_unseen, unseen
from tagflow.sources.store import merge_buckets, newest_version, snapshot_scan, version_of
from tagflow.streaming.runner import with_trigger

POSITION = ["topic", "partition", "offset"]
QUARANTINE_SCHEMA = "topic string, partition int, offset long, reason string, payload string"


def stream_reading_reject_counts(spark: SparkSession, log_path: str, sink_dir: str, checkpoint: str,
                                 topics: Iterable[str] | None = None, trigger: str | None = None,
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running rejected-message counts per log topic and reason.

    The positions of rejected messages are remembered in state so a copy in a
    later batch is not counted again; valid messages take no state. Each batch
    publishes the complete counts.
    """
    stream = topic_source(spark, log_path, topics, streaming=True, max_files_per_trigger=max_files_per_trigger)
    judged = readings.judge_readings(stream.select(*POSITION, "value")).select(
        *POSITION, "reason", F.col("reason").isNotNull().alias("_reject"))
    rejects = keep_where(judged, "_reject").select(*POSITION, "reason").dropDuplicates(POSITION)
    counts = rejects.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("rejected"))

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, sink_dir, batch_id, replaces=True)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def reject_counts_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    return sinks.read_last_batch(spark, sink_dir, "topic string, reason string, rejected long")


def stream_store_ingest(spark: SparkSession, log_path: str, store: DataFrame, table_dir: str, checkpoint: str, topics: Iterable[str] | None = None,
                        trigger: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Store every parsed reading of the log stream, without further validation; a newer message for a device replaces its row.

    The checkpoint keeps what has been consumed, so a restart goes on from there. A replayed batch
    finds its version of the table and changes nothing.
    """
    seed_table(store, table_dir)
    stream = topic_source(spark, log_path, topics, streaming=True, max_files_per_trigger=max_files_per_trigger)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        commit_merge(batch.sparkSession, table_dir, readings.storable_messages(batch), batch_source(batch.sparkSession, batch_id))

    writer = stream.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def validated_reading_ingest(spark: SparkSession, log_path: str, store: DataFrame, table_dir: str,
                             quarantine_dir: str, checkpoint: str, topics: Iterable[str] | None = None,
                             trigger: str | None = "5 seconds", board_export_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain the readings table from the log stream.

    Each micro-batch is validated once: rejects go to the quarantine with their
    reason and log position, and valid readings are upserted by device into a
    new committed table version. A replayed batch finds its version and quarantine
    already committed and writes nothing; other writers of the table lose nothing.
    With ``board_export_dir`` the board export is refreshed after each version.
    """
    seed_table(store, table_dir)
    stream = topic_source(spark, log_path, topics, streaming=True, max_files_per_trigger=max_files_per_trigger, max_bytes_per_trigger=BATCH_BYTES)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        # Only what is stored is kept for both writes: a batch's messages are many times as large as its files.
        kept = readings.newest_and_rejected(batch).persist()
        try:
            sinks.write_batch(kept.where("rejected is not null").select("rejected.*"), quarantine_dir, batch_id)
            source = batch_source(batch.sparkSession, batch_id)
            commit_merge(batch.sparkSession, table_dir, kept.where("message is not null").select("message.*"), source)
            if board_export_dir:
                refresh_board_export(batch.sparkSession, table_dir, board_export_dir, source)
        finally:
            kept.unpersist()

    writer = stream.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def quarantined(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Quarantined rejects, one row per log position."""
    return sinks.read_batches(spark, quarantine_dir, QUARANTINE_SCHEMA).distinct()


SMOOTH_OUTPUT = "topic string, partition int, seq long, system_id string, " + ", ".join(
    f"{m} double" for m in MEASUREMENTS
)


def stream_smooth_readings(spark: SparkSession, log_path: str, out_dir: str, checkpoint: str,
                           topics: Iterable[str] | None = None, trigger: str | None = None,
                           alpha: float = ALPHA, max_files_per_trigger: int | None = None,
                           state_dir: str | None = None) -> StreamingQuery:
    """Smooth each device's measurements as messages stream in, carrying state across batches.

    Each micro-batch runs the same scan as the batch
    job, seeded from the newest committed version of a per-device state table
    (last position, rows so far, last smoothed values). It appends its rows to
    ``out_dir`` and commits the next state version, both under the batch id, so
    a replayed batch writes nothing new. Rows at or before a device's last
    processed position (copies, replays) are skipped, so the result does not
    depend on how the stream is cut into batches.
    """
    state_dir = state_dir or f"{out_dir.rstrip('/')}_state"
    stream = topic_source(spark, log_path, topics, streaming=True, max_files_per_trigger=max_files_per_trigger)

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        source = batch_source(session, batch_id)
        if version_of(session, state_dir, source) is not None:
            return
        state = (snapshot_scan(session, state_dir, series.SERIES_STATE_SCHEMA) if newest_version(session, state_dir)
                 else session.createDataFrame([], series.SERIES_STATE_SCHEMA))
        typed = readings.typed_readings(batch).persist()
        try:
            rows, new_state = series.series_step(typed, state, alpha)
            sinks.write_batch(rows.select(*[c.split()[0] for c in SMOOTH_OUTPUT.split(", ")]), out_dir, batch_id)
            merge_buckets(state_dir, new_state, F.pmod(F.xxhash64("system_id"), F.lit(N_BUCKETS)), series.SERIES_STATE_SCHEMA,
                          lambda stored, new: stored.join(new.select("system_id"), "system_id", "left_anti").unionByName(new), source)
        finally:
            typed.unpersist()

    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def smoothed_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_batches(spark, out_dir, SMOOTH_OUTPUT)


def raw_message_archive(spark: SparkSession, log_path: str, archive_dir: str, checkpoint: str,
                        topics: Iterable[str] | None = None, trigger: str | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Archive every message of the chosen topics as one document with a replay-stable id.

    The archive is append-only. Each batch keeps only positions that the archive lacks; the
    offset ranges kept beside it tell which documents have to be looked up for that, which is
    none as long as the log brings new messages only.
    """
    stream = topic_source(spark, log_path, topics, streaming=True, max_files_per_trigger=max_files_per_trigger, max_bytes_per_trigger=BATCH_BYTES)

    def append(batch: DataFrame, batch_id: int) -> None:
        docs = archive_documents(batch).persist()
        try:
            append_unseen(*unseen(docs, archive_dir, batch_id), archive_dir, batch_id)
        finally:
            docs.unpersist()

    writer = stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def archive_table(spark: SparkSession, archive_dir: str) -> DataFrame:
    return sinks.read_batches(spark, archive_dir, ARCHIVE_SCHEMA)

