"""Jobs over per-device series of valid readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagflow.operators import battery, readings, series
from tagflow.sources.tables import read_table


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.typed_readings(read_table(spark, data_dir, "reading_log"), with_copies=True)


def smooth_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four measurements exponentially smoothed per device (alpha 0.2)."""
    return series.smooth_readings(_typed(spark, data_dir))


def battery_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected battery per valid reading: first level minus 0.017 per reading since."""
    return series.battery_projection(_typed(spark, data_dir))


def latest_smoothed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's current smoothed measurements and projected battery."""
    return series.latest_smoothed_readings(_typed(spark, data_dir))


def battery_replacement_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each device's battery will be empty, from the levels that it reported since it was new."""
    return battery.battery_forecast(readings.typed_messages(read_table(spark, data_dir, "reading_log"), "timestamp"))
