"""Delivery-quality and activity reports over the message logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.operators.layout import keep_where
from tagflow.operators.readings import POSITION, judge_readings, latest_per_key


def duplicate_delivery_counts(log: DataFrame) -> DataFrame:
    """Per log topic: ``records``, distinct ``positions``, exact ``copies`` and producer ``retries``.

    A copy repeats a log position; a retry repeats a non-null value at another
    offset of the same partition (each value counts once, so a value sent n
    times adds n - 1 retries). All three aggregates are two-phase, and the
    distinct steps key on (position, value), so a hot value is spread by offset.
    """
    records = log.groupBy("topic").agg(F.count(F.lit(1)).alias("records"))
    positions = log.select(*POSITION, "value").distinct()
    per_topic = positions.groupBy("topic").agg(
        F.count(F.lit(1)).alias("positions"), F.count("value").alias("_valued"))
    values = (positions.filter(F.col("value").isNotNull()).select("topic", "partition", "value").distinct()
              .groupBy("topic").agg(F.count(F.lit(1)).alias("_values")))
    joined = records.join(per_topic, "topic").join(values, "topic", "left")
    return joined.select(
        "topic", "records", "positions", (F.col("records") - F.col("positions")).alias("copies"),
        (F.col("_valued") - F.coalesce(F.col("_values"), F.lit(0))).alias("retries"))


def device_message_rates(log: DataFrame) -> DataFrame:
    """Valid reading messages per device per hour of log time, each position counted once.

    ``hour`` is the log timestamp truncated to the hour in UTC, whatever the
    session time zone. Shows hot and
    silent devices; the count is a two-phase aggregate, so a hot device adds one
    partial row per task and hour.
    """
    judged = judge_readings(log.select(*POSITION, "value", "timestamp"))
    valid = keep_where(judged, "is_valid").select(*POSITION, "timestamp", "system_id").distinct()
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("timestamp")) / 3600) * 3600)
    return valid.groupBy("system_id", hour.alias("hour")).agg(F.count(F.lit(1)).alias("messages"))


def stale_devices(log: DataFrame, max_age_seconds: int = 24 * 3600) -> DataFrame:
    """Devices whose latest valid reading is older than ``max_age_seconds``,
    measured against the newest log timestamp.

    Output: ``system_id, last_seen, newest, age_seconds``. Latest is the device's
    message with the highest offset (ties: higher partition, later topic), as
    for the readings table; its log timestamp is ``last_seen``. The newest
    timestamp is a single global maximum, read once as a value.
    """
    judged = judge_readings(log.select(*POSITION, "value", "timestamp"))
    valid = keep_where(judged, "is_valid").select(
        "system_id", F.col("offset").alias("seq"), "partition", "topic", "timestamp")
    last = latest_per_key(valid, "system_id", ["seq", "partition", "topic"], ["system_id", "timestamp"])
    # One aggregate value, computed once; the rows themselves stay on the executors.
    newest = log.agg(F.max("timestamp").alias("newest")).first()["newest"]
    if newest is None:
        return last.select("system_id", F.col("timestamp").alias("last_seen"),
                           F.lit(None).cast("timestamp").alias("newest"),
                           F.lit(None).cast("double").alias("age_seconds")).filter(F.lit(False))
    age = (F.unix_micros(F.lit(newest).cast("timestamp")) - F.unix_micros(F.col("timestamp"))) / 1_000_000
    return (last.select("system_id", F.col("timestamp").alias("last_seen"),
                        F.lit(newest).cast("timestamp").alias("newest"), age.alias("age_seconds"))
            .filter(F.col("age_seconds") > F.lit(max_age_seconds)))
