"""Continuous reads of the message log from chosen start positions.

Start positions hold for a query's first start only. They are resolved then and kept in the
checkpoint, so that 'latest' means the same after a restart. From there on the query goes
on with what its checkpoint says hasn't been read.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagflow.schemas import RECORD_SCHEMA
from tagflow.sources import fs, sinks
from tagflow.sources import log as logsrc
from tagflow.sources.store import merge_buckets, snapshot_scan
from tagflow.streaming.runner import with_trigger

COMMITTED = "topic string, partition int, next_offset long"


def starts_of(spark: SparkSession, log_path: str, starts: logsrc.StartPositions, checkpoint: str) -> logsrc.ResolvedStarts:
    """The start positions of a query: resolved at its first start, read from its checkpoint at later ones."""
    noted = f"{checkpoint.rstrip('/')}/starts"
    while not (text := fs.read_text(spark, noted)):
        resolved = logsrc.resolve_starts(logsrc.topic_source(spark, log_path), starts)
        fs.replace_text(spark, noted, json.dumps(resolved))
    return json.loads(text)


def stream_topic_replay(spark: SparkSession, log_path: str, out_dir: str, checkpoint: str, starts: logsrc.StartPositions,
                        topics: Iterable[str] | None = None, trigger: str | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Copy the chosen topics' records at or above their partitions' start positions to ``out_dir``, unchanged.

    Records that arrive later are read too, whatever their offsets' order, and none is read
    twice; copies in the log are records of their own. After each batch, the offset behind
    the highest one read is kept for each partition (see ``committed_positions``).
    """
    resolved = starts_of(spark, log_path, starts, checkpoint)
    stream = logsrc.topic_source(spark, log_path, topics, streaming=True, max_files_per_trigger=max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        sinks.write_batch(batch, out_dir, batch_id)
        written = session.read.schema(RECORD_SCHEMA).parquet(sinks.committed_folder(session, out_dir, batch_id))
        passed = written.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
        highest = lambda stored, new: stored.union(new).groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset"))
        merge_buckets(f"{checkpoint.rstrip('/')}/positions", passed, F.lit(0), COMMITTED, highest, f"{sinks.writer_id(session)}/{batch_id}")

    writer = stream.filter(logsrc.from_starts(resolved)).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def replayed(spark: SparkSession, out_dir: str) -> DataFrame:
    """All records that the query has copied."""
    return sinks.read_batches(spark, out_dir, RECORD_SCHEMA)


def committed_positions(spark: SparkSession, checkpoint: str) -> logsrc.StartPositions:
    """The offset behind the highest one read of each partition, or its start position; another query can start from there."""
    folder = checkpoint.rstrip("/")
    starts = json.loads(fs.read_text(spark, f"{folder}/starts"))
    found = {(topic, int(p)) if p else topic: offset for topic, of in starts.items() for p, offset in of.items()}
    return found | {(r["topic"], r["partition"]): r["next_offset"] for r in snapshot_scan(spark, f"{folder}/positions", COMMITTED).collect()}
