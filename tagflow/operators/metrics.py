"""Metric lines ``<topic>,<number>``: parsing, running averages and their text form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.functions.text import comma_field, leading_field, lenient_int, utf8_text


def decode_payload(log: DataFrame) -> DataFrame:
    """Add ``payload`` (value as UTF-8 text, else null) and ``decodable``.

    ``decodable`` is true for valid UTF-8 (the empty value too), false for
    invalid bytes and null for a null value.
    """
    return log.withColumn("payload", utf8_text(F.col("value"))).withColumn(
        "decodable", F.call_function("is_valid_utf8", F.col("value"))
    )


def split_decodable(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejects): rejects are records whose bytes are not valid UTF-8."""
    return decoded.filter(~F.coalesce(F.col("decodable") == F.lit(False), F.lit(False))), decoded.filter(
        F.col("decodable") == F.lit(False)
    )


def parse_metric_lines(log: DataFrame) -> DataFrame:
    """Split metric lines into ``message``, payload ``topic`` and integer ``value``.

    The payload topic is the text before the first comma (all of it without a
    comma), untrimmed and case-sensitive. The value is the second comma field
    read leniently as a 32-bit integer; later fields are ignored. The record's
    own topic is kept as ``log_topic``.
    """
    message = utf8_text(F.col("value"))
    return log.select(
        F.col("topic").alias("log_topic"),
        "partition",
        "offset",
        message.alias("message"),
    ).select(
        "log_topic",
        "partition",
        "offset",
        "message",
        leading_field(F.col("message")).alias("topic"),
        lenient_int(comma_field(F.col("message"), 1)).alias("value"),
    )


def topic_average(metrics: DataFrame) -> DataFrame:
    """Mean of the non-null values per payload topic (the null topic included).

    A group without values keeps a null average. The aggregate is computed in
    two phases (partial per task, final after the shuffle on ``topic``), so a hot
    topic sends one partial row per task.
    """
    return metrics.groupBy("topic").agg(F.avg("value").alias("average_value"))


def format_averages(averages: DataFrame) -> DataFrame:
    """``<topic>, <average>`` text per topic; null when either part is null.

    The average is written as Spark writes a double ('16.0', '1.0E7').
    """
    return averages.select(
        F.concat(F.col("topic"), F.lit(", "), F.col("average_value").cast("string")).alias("value")
    )
