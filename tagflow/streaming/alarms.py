"""Alarms for measurements that leave their range, kept while readings stream in.

An alarm is an unbroken run of a device's numbers outside the range, in the order of the log.
Open alarms are carried from batch to batch as one row each, which stands for all of its readings
so far. The highest offset seen of each partition is carried too: messages up to it are
copies or replays, and are left out. So the result doesn't depend on how the stream is cut into batches.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from tagflow.operators.readings import typed_messages
from tagflow.plans.store import batch_source
from tagflow.sources import sinks
from tagflow.sources.log import topic_source
from tagflow.sources.store import last_number, newest_version, snapshot_scan, version_of, write_version
from tagflow.streaming.runner import with_trigger

#: Lowest and highest value of each measurement that raises no alarm indoors.
INDOOR_RANGES = {"ambient_temperature": (18, 24), "humidity": (30, 60), "pressure": (1010, 1020), "light": (100, 500)}
ALARMS_TOPIC = "readings.alarms"

DEVICE = ["topic", "partition", "system_id"]
SERIES = [*DEVICE, "measurement"]
ALARM_SCHEMA = ("topic string, partition int, system_id string, measurement string, opened_seq long, opened_at timestamp, "
                "closed_seq long, closed_at timestamp, readings long, lowest double, highest double")
ALARM_COLUMNS = [column.split()[0] for column in ALARM_SCHEMA.split(", ")]


def follow_alarms(messages: DataFrame, still_open: DataFrame, ranges: Mapping[str, tuple[float, float]] = INDOOR_RANGES) -> DataFrame:
    """Alarms of typed ``messages`` with ``timestamp``, and of those ``still_open`` before them; ``is_new`` tells which opened here.

    A null measurement is skipped. An alarm that stays open has no ``closed_seq`` and ``closed_at``.
    """
    in_order = Window.partitionBy(*DEVICE).orderBy("seq")
    before = in_order.rangeBetween(Window.unboundedPreceding, -1)
    # A run of numbers outside the range and the number behind it that ends it have equally many numbers within the range before them.
    # Messages are dealt out and sorted whole, not once for each measurement.
    numbers = []
    for m, limits in ranges.items():
        outside = ~F.col(m).between(*limits)
        numbers.append(F.struct(F.lit(m).alias("measurement"), F.col(m).alias("value"), outside.alias("outside"),
                                F.count(F.when(~outside, 1)).over(before).alias("run"), F.last(outside, ignorenulls=True).over(before).alias("was_outside")))
    is_copy = F.lag("seq").over(in_order).eqNullSafe(F.col("seq"))
    followed = messages.select(*DEVICE, "seq", "timestamp", is_copy.alias("is_copy"), F.array(*numbers).alias("numbers")).where("not is_copy")
    # Other numbers within the range end no alarm. The first of a series may end one from before.
    told = followed.select(*DEVICE, "seq", "timestamp", F.inline("numbers")).where("value is not null and (outside or coalesce(was_outside, true))")
    told = told.select(*SERIES, "run", "seq", "timestamp", "outside", F.lit(1).cast("long").alias("readings"),
                       F.col("value").alias("lowest"), F.col("value").alias("highest"), F.lit(True).alias("is_new"))
    carried = still_open.select(*SERIES, F.lit(0).cast("long").alias("run"), F.col("opened_seq").alias("seq"), F.col("opened_at").alias("timestamp"),
                                F.lit(True).alias("outside"), "readings", "lowest", "highest", F.lit(False).alias("is_new"))
    of_alarm = lambda c: F.when(F.col("outside"), F.col(c))
    end = F.when(~F.col("outside"), F.col("seq"))
    found = told.union(carried).groupBy(*SERIES, "run").agg(
        F.min(of_alarm("seq")).alias("opened_seq"), F.min_by("timestamp", of_alarm("seq")).alias("opened_at"),
        F.min(end).alias("closed_seq"), F.min_by("timestamp", end).alias("closed_at"), F.sum(of_alarm("readings")).alias("readings"),
        F.min(of_alarm("lowest")).alias("lowest"), F.max(of_alarm("highest")).alias("highest"), F.min(of_alarm("is_new")).alias("is_new"))
    return found.where("opened_seq is not null").select(*ALARM_COLUMNS, "is_new")


def _events(alarms: DataFrame) -> DataFrame:
    """A log record for each alarm that has opened and for each that has closed; what a reader needs is in its JSON value."""
    kinds = F.array_compact(F.array(F.when(F.col("is_new"), "opened"), F.when(F.col("closed_seq").isNotNull(), "closed")))
    events = alarms.select(F.explode(kinds).alias("event"), *ALARM_COLUMNS)
    return sinks.as_records(events.select(F.to_json(F.struct("*")).alias("value")), ALARMS_TOPIC)


def stream_range_alarms(spark: SparkSession, log_path: str, out_dir: str, checkpoint: str, topics: Iterable[str] | None = None,
                        ranges: Mapping[str, tuple[float, float]] = INDOOR_RANGES, trigger: str | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Open and close alarms as the log streams in; ``range_alarms`` reads them.

    Each batch appends the alarms that it closes, publishes an event for each alarm that opens or
    closes, and then commits what is open as a new version. A batch that failed on the way starts from the same
    version again, and what it had written stays as it is.
    """
    stream = topic_source(spark, log_path, topics, streaming=True, max_files_per_trigger=max_files_per_trigger)
    out_dir = out_dir.rstrip("/")

    def follow(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        source, state_dir = batch_source(session, batch_id), f"{out_dir}/open"
        if version_of(session, state_dir, source) is not None:
            return
        # A row without a measurement holds the highest offset of its partition.
        state = (snapshot_scan(session, state_dir, ALARM_SCHEMA) if newest_version(session, state_dir) else session.createDataFrame([], ALARM_SCHEMA))
        seen = state.where("measurement is null").select("topic", "partition", F.col("opened_seq").alias("seen"))
        tops = batch.groupBy("topic", "partition").agg(F.max("offset").alias("seen")).union(seen).groupBy("topic", "partition").agg(F.max("seen").alias("opened_seq"))
        messages = typed_messages(batch, "timestamp").join(F.broadcast(seen), ["topic", "partition"], "left").where("seen is null or seq > seen")
        alarms = follow_alarms(messages, state.where("measurement is not null"), ranges).persist()
        try:
            sinks.write_batch(alarms.where("closed_seq is not null").select(*ALARM_COLUMNS), f"{out_dir}/closed", batch_id)
            sinks.publish(_events(alarms), ALARMS_TOPIC, f"{out_dir}/events", batch_id)
            left = alarms.where("closed_seq is null").select(*ALARM_COLUMNS).unionByName(tops, allowMissingColumns=True)
            while write_version(left, state_dir, last_number(session, state_dir) + 1, source) is None:
                pass
        finally:
            alarms.unpersist()

    writer = stream.writeStream.foreachBatch(follow).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def range_alarms(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every alarm so far, closed or open."""
    still_open = snapshot_scan(spark, f"{out_dir.rstrip('/')}/open", ALARM_SCHEMA).where("measurement is not null")
    return sinks.read_batches(spark, f"{out_dir.rstrip('/')}/closed", ALARM_SCHEMA).unionByName(still_open)
