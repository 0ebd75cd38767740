"""Sinks: publishing records to a log topic, and idempotent per-batch folders.

The file transport writes each micro-batch into its own committed folder
``batch=<id>-<writer>-<attempt>`` under the sink. The writer is the streaming query, by
the id that its checkpoint keeps. A batch that the same query has committed before
writes nothing new; batches of other queries are never taken for it. A failed
attempt's folder is ignored by readers.

Small batches are copied together into larger folders ``merged=<first>-<end>-<writer>-<attempt>``:
ten batches into one, ten of these into the next, and so on. Readers take the widest
folders that are committed, so they open a few of them however many batches there are.
Nothing is deleted.

The Kafka transport needs the Kafka connector; it is at-least-once and untested here.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.sources import fs

_BATCH = re.compile(r"\Abatch=(\d+)-(\w+)-([0-9a-f]+)\Z")
_MERGED = re.compile(r"\Amerged=(\d+)-(\d+)-(\w+)-([0-9a-f]+)\Z")

# So many folders are merged into one, unless they hold more than this together.
MERGE_WIDTH = 10
MERGED_BYTES = 1 << 30


class Part(NamedTuple):
    """A folder with the batches of one writer from ``first`` up to, but not including, ``end``."""

    first: int
    end: int
    writer: str
    path: str


def writer_id(spark) -> str:
    """The running streaming query, the same after a restart; ``direct`` outside of one."""
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    return query.replace("-", "") if query else "direct"


def _listed(spark, sink_dir: str) -> list[Part]:
    """All folders of a sink, whether committed or not."""
    names = fs.list_dirs(spark, sink_dir)
    single = [Part(int(m[1]), int(m[1]) + 1, m[2], f"{sink_dir}/{m[0]}") for name in names if (m := _BATCH.match(name))]
    return single + [Part(int(m[1]), int(m[2]), m[3], f"{sink_dir}/{m[0]}") for name in names if (m := _MERGED.match(name))]


def committed_parts(spark, sink_dir: str) -> list[Part]:
    """The fewest folders that hold all committed batches once, by writer and in the order of batches."""
    found: list[Part] = []
    for part in sorted(_listed(spark, sink_dir.rstrip("/")), key=lambda p: (p.writer, p.first, -p.end)):
        covered = found and found[-1].writer == part.writer and part.first < found[-1].end
        if not covered and fs.exists(spark, f"{part.path}/_SUCCESS"):
            found.append(part)
    return found


def committed_batches(spark, sink_dir: str) -> list[Part]:
    """The folder of every committed batch, also of those that have been merged since."""
    found: dict[tuple[str, int], Part] = {}
    for part in _listed(spark, sink_dir.rstrip("/")):
        if part.end == part.first + 1 and (part.writer, part.first) not in found and fs.exists(spark, f"{part.path}/_SUCCESS"):
            found[part.writer, part.first] = part
    return list(found.values())


def _merge_small(spark, sink_dir: str, batch_id: int, schema) -> None:
    """Merge what this writer has committed before ``batch_id``, at each level that is complete with it."""
    width, writer = MERGE_WIDTH, writer_id(spark)
    while batch_id and batch_id % width == 0:
        first = batch_id - width
        parts = [p for p in committed_parts(spark, sink_dir) if p.writer == writer and first <= p.first and p.end <= batch_id]
        if len(parts) > 1 and sum(fs.size(spark, p.path) for p in parts) <= MERGED_BYTES:
            spark.read.schema(schema).parquet(*[p.path for p in parts]).write.parquet(
                f"{sink_dir}/merged={first:020d}-{batch_id:020d}-{writer}-{uuid.uuid4().hex[:8]}")
        width *= MERGE_WIDTH


def committed_folder(spark, sink_dir: str, batch_id: int) -> str | None:
    """The folder in which this writer has committed ``batch_id``; checks only that batch's attempts."""
    sink_dir = sink_dir.rstrip("/")
    prefix = f"batch={batch_id:020d}-{writer_id(spark)}-"
    return next((f"{sink_dir}/{name}" for name in fs.list_dirs(spark, sink_dir)
                 if name.startswith(prefix) and fs.exists(spark, f"{sink_dir}/{name}/_SUCCESS")), None)


def is_batch_committed(spark, sink_dir: str, batch_id: int) -> bool:
    return committed_folder(spark, sink_dir, batch_id) is not None


def write_batch(df: DataFrame, sink_dir: str, batch_id: int, replaces: bool = False) -> bool:
    """Write one micro-batch to its own folder; False when this writer had committed it already.

    Each attempt writes a fresh folder; one that failed before its commit mark
    is ignored by readers. Earlier batches are merged from time to time, unless each batch
    ``replaces`` the one before it.
    """
    spark = df.sparkSession
    sink_dir = sink_dir.rstrip("/")
    if is_batch_committed(spark, sink_dir, batch_id):
        return False
    if not replaces:
        _merge_small(spark, sink_dir, batch_id, df.schema)
    df.write.mode("errorifexists").parquet(f"{sink_dir}/batch={batch_id:020d}-{writer_id(spark)}-{uuid.uuid4().hex[:8]}")
    return True


def read_batches(spark, sink_dir: str, schema) -> DataFrame:
    """All committed batches of a sink as one frame (empty when there are none)."""
    paths = [part.path for part in committed_parts(spark, sink_dir)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_last_batch(spark, sink_dir: str, schema) -> DataFrame:
    """The batch of a sink that was committed last, by whichever writer (a complete-mode result)."""
    single = sorted((p for p in _listed(spark, sink_dir.rstrip("/")) if p.end == p.first + 1), key=lambda p: (p.writer, -p.first))
    last = [next((p for p in own if fs.exists(spark, f"{p.path}/_SUCCESS")), None) for _, own in groupby(single, key=lambda p: p.writer)]
    last = [p for p in last if p]
    if not last:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(max(last, key=lambda p: (fs.modified(spark, f"{p.path}/_SUCCESS"), p.first)).path)


def next_offset(spark, sink_dir: str) -> int:
    """An offset above all that a log topic's folder holds; of each writer's batches, the last one with rows has its highest."""
    def highest(parts: Iterator[Part]) -> int:
        found = (spark.read.schema("offset long").parquet(p.path).agg(F.max("offset")).first()[0] for p in parts)
        return next((offset for offset in found if offset is not None), -1)

    by_writer = groupby(committed_parts(spark, sink_dir), key=lambda p: p.writer)
    return 1 + max((highest(reversed(list(parts))) for _, parts in by_writer), default=-1)


def as_records(df: DataFrame, topic: str, value: str = "value", key: str | None = None) -> DataFrame:
    """Shape rows as unkeyed (or keyed) log records of ``topic``: topic, key, value."""
    k = F.col(key).cast("binary") if key else F.lit(None).cast("binary")
    return df.select(F.lit(topic).alias("topic"), k.alias("key"), F.col(value).cast("binary").alias("value"))


def publish(df: DataFrame, topic: str, sink_dir: str | None = None, batch_id: int = 0, transport: str = "file",
            kafka_servers: str | None = None, replaces: bool = False) -> None:
    """Publish ``topic, key, value`` rows to a log topic; ``replaces`` is as for ``write_batch``."""
    if transport == "kafka":
        (df.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
         .option("topic", topic).save())
        return
    write_batch(df, f"{sink_dir.rstrip('/')}/topic={topic}", batch_id, replaces)
