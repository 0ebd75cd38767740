"""When batteries will be empty, from the levels that devices report themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagflow.operators.layout import bounded_broadcast, written
from tagflow.operators.readings import RECENCY

#: A level this many points above the one before it means a new battery.
NEW_BATTERY_RISE = 20
#: Below so many points a day a level counts as steady.
LEAST_DRAIN = 0.001
#: A device's series is looked through in stretches of so many log offsets.
STRETCH = 100_000
#: Devices are broadcast up to this many.
MAX_DEVICES = 2_000_000


def charge_starts(levels: DataFrame) -> DataFrame:
    """``system_id``, ``start`` (position of the current charge's first reading) and ``battery_level`` (the last one).

    Each stretch of a series is looked through on its own and leaves one row; these rows
    then tell of rises from one stretch to the next. So no task has to take in a whole device.
    """
    at = F.struct(*RECENCY)
    inside = Window.partitionBy("system_id", "stretch").orderBy(*RECENCY)
    rows = levels.withColumn("stretch", F.floor(F.col("seq") / STRETCH)).withColumn("before", F.lag("battery_level").over(inside))
    rise = F.col("battery_level").cast("long") - F.col("before") >= NEW_BATTERY_RISE
    stretches = rows.groupBy("system_id", "stretch").agg(
        F.min(at).alias("first_at"), F.min_by("battery_level", at).alias("first_level"), F.max_by("battery_level", at).alias("last_level"),
        F.max(F.when(rise, at)).alias("risen_at"))
    before = F.lag("last_level").over(Window.partitionBy("system_id").orderBy("stretch"))
    entered = F.when(F.col("first_level").cast("long") - before >= NEW_BATTERY_RISE, F.col("first_at"))
    stretches = stretches.withColumn("start", F.coalesce("risen_at", entered))
    return stretches.groupBy("system_id").agg(F.coalesce(F.max("start"), F.min("first_at")).alias("start"),
                                              F.max_by("last_level", "stretch").alias("battery_level"))


def battery_forecast(typed: DataFrame) -> DataFrame:
    """Each device's last level, readings since its battery was new, points lost a day, and days left.

    ``typed`` has typed readings with their ``timestamp``; copies of a log position count once, and
    readings without a level don't count. The drain is the slope of the least-squares line through
    the current charge. It is null, and so are the days left, for steady or rising levels and
    where all readings have the same time.
    """
    levels = typed.where("battery_level is not null").select(*RECENCY, "system_id", "battery_level", "timestamp")
    levels = written(levels.distinct())
    starts = bounded_broadcast(written(charge_starts(levels)).withColumnRenamed("battery_level", "last_level"), MAX_DEVICES)
    charge = levels.join(starts, "system_id").where(F.struct(*RECENCY) >= F.col("start"))
    days = F.unix_micros("timestamp") / F.lit(86_400_000_000.0)
    slope = F.when(F.min("timestamp") < F.max("timestamp"), -F.regr_slope(F.col("battery_level").cast("double"), days))
    found = charge.groupBy("system_id").agg(F.first("last_level").alias("battery_level"), F.count("*").alias("readings"), slope.alias("_drain"))
    found = found.withColumn("drain_per_day", F.when(F.col("_drain") >= LEAST_DRAIN, F.col("_drain"))).drop("_drain")
    return found.withColumn("days_left", F.col("battery_level") / F.col("drain_per_day"))
