"""JSON readings: validation, parsing, typed values and each device's latest reading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.functions.json_reading import json_string_field_test, with_reading_verdict
from tagflow.functions.units import battery_value, measurement_value
from tagflow.operators.layout import keep_where, spread_for_cpu
from tagflow.schemas import MEASUREMENTS, READING_FIELDS

POSITION = ["topic", "partition", "offset"]
# Order of "newer" between two messages of one device: offset, then partition, then topic name.
RECENCY = ["seq", "partition", "topic"]


def judge_readings(log: DataFrame) -> DataFrame:
    """Add ``payload``, ``parsed``, the seven fields, ``is_valid`` and ``reason``.

    Reasons, tested in order: 'malformed' (null, not UTF-8, not exactly one JSON
    object: single quotes, arrays, scalars, truncated or trailing text),
    'missing_field' (one of the seven absent or null; names are case-sensitive),
    'extra_field' (any other key). A repeated key counts once and keeps its
    last value; empty strings and numbers are valid.
    """
    return with_reading_verdict(spread_for_cpu(log), "value")


def validate_readings(log: DataFrame) -> DataFrame:
    """One verdict per log position: ``topic, partition, offset, is_valid, reason``.

    Copies of a position carry identical bytes and so get identical verdicts:
    judging first and removing copies afterwards shuffles only the verdicts,
    never the raw payloads.
    """
    judged = judge_readings(log.select(*POSITION, "value"))
    return judged.select(*POSITION, "is_valid", "reason").distinct()


def split_rejects(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejects) of judged messages."""
    flagged = judged.withColumn("_reject", ~F.col("is_valid"))
    return keep_where(judged, "is_valid"), keep_where(flagged, "_reject").drop("_reject")


def parse_readings(log: DataFrame) -> DataFrame:
    """The seven fields as text per log position; all null when not one JSON object."""
    judged = judge_readings(log.select(*POSITION, "value"))
    return judged.select(*POSITION, "parsed", *READING_FIELDS).distinct()


def reading_reject_counts(log: DataFrame) -> DataFrame:
    """Rejected messages per log topic and reason, each log position counted once.

    Only rejects are shuffled for the distinct count, and the count itself is a
    two-phase aggregate on the small (topic, reason) key.
    """
    judged = judge_readings(log.select(*POSITION, "value")).select(
        *POSITION, "reason", F.col("reason").isNotNull().alias("_reject"))
    rejects = keep_where(judged, "_reject").select(*POSITION, "reason")
    return rejects.distinct().groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("rejected"))


def valid_readings(log: DataFrame, with_copies: bool = False) -> DataFrame:
    """Valid messages, one per log position, as ``topic, partition, seq`` and the seven fields.

    Removing copies takes a shuffle. ``with_copies`` leaves them in, for callers that bring
    equal positions together anyway.
    """
    judged = judge_readings(log.select(*POSITION, "value"))
    valid = keep_where(judged, "is_valid").select("topic", "partition", F.col("offset").alias("seq"), *READING_FIELDS)
    return valid if with_copies else valid.distinct()


def _as_numbers(valid: DataFrame, *kept: str) -> DataFrame:
    return valid.select(
        "topic",
        "partition",
        "seq",
        "system_id",
        "model_number",
        battery_value(F.col("battery_level")).alias("battery_level"),
        *[measurement_value(F.col(m), m).alias(m) for m in MEASUREMENTS],
        *kept,
    )


def typed_messages(log: DataFrame, *kept: str) -> DataFrame:
    """As ``typed_readings``, but with copies of a log position, and with further columns of the log ``kept``."""
    judged = keep_where(judge_readings(log.select(*POSITION, "value", *kept)), "is_valid")
    return _as_numbers(judged.select("topic", "partition", F.col("offset").alias("seq"), *READING_FIELDS, *kept), *kept)


def typed_readings(log: DataFrame, with_copies: bool = False) -> DataFrame:
    """Valid messages with measurements read as numbers, unit suffixes stripped.

    ``battery_level`` is an int when whole and within 32 bits; the four
    measurements are doubles. A value with another unit, extra spaces or no
    number gives null. ``with_copies`` is as for ``valid_readings``.
    """
    return _as_numbers(valid_readings(log, with_copies))


def latest_per_key(rows: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """The row with the greatest ``order`` per ``key``, all ``columns`` from that one row.

    ``max_by`` over a struct aggregates in two phases, so a key holding a third
    of all rows still sends one partial row per task across the shuffle, and the
    result does not depend on row order.
    """
    ranked = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in columns])
    return rows.groupBy(key).agg(F.max_by(payload, ranked).alias("_row")).select(
        key, *[F.col("_row")[c].alias(c) for c in columns if c != key]
    )


def newest_and_rejected(log: DataFrame) -> DataFrame:
    """One row per device with its newest valid ``message``, and one per ``rejected`` message, from one reading of the log.

    Either is a struct, and null in the other's rows: ``message`` has the position and the seven fields,
    ``rejected`` the position, reason and payload. Valid messages are reduced before they are shuffled, so what
    comes out grows with devices and rejects, not with the log.
    """
    judged = judge_readings(log.select(*POSITION, "value"))
    valid = F.col("is_valid")
    message = F.struct("topic", "partition", F.col("offset").alias("seq"), *READING_FIELDS)
    sides = judged.select(F.when(valid, F.col("system_id")).alias("_device"), F.when(valid, message).alias("message"),
                          F.when(~valid, F.struct(*POSITION, "reason", "payload")).alias("rejected"))
    recency = F.struct(*[F.col("message")[c] for c in RECENCY])
    return sides.groupBy("_device", "rejected").agg(F.max_by("message", recency).alias("message")).select("message", "rejected")


def valid_messages(log: DataFrame) -> DataFrame:
    """Valid readings with their position, copies of a position included; payloads are never shuffled."""
    judged = keep_where(judge_readings(log.select(*POSITION, "value")), "is_valid")
    return judged.select("topic", "partition", F.col("offset").alias("seq"), *READING_FIELDS)


def latest_readings(log: DataFrame) -> DataFrame:
    """Each device's last valid reading, as overwriting inserts by device would leave it.

    Newest is the highest offset, ties going to the higher partition and then
    the later topic name. Copies need no dedup here: they tie exactly.
    """
    latest = latest_per_key(valid_messages(log), "system_id", RECENCY, READING_FIELDS + ["seq"])
    return latest.select(*READING_FIELDS, "seq")


def storable_messages(log: DataFrame) -> DataFrame:
    """Messages the store accepts without further validation.

    The value must be UTF-8 holding one JSON object whose ``system_id`` is a JSON
    string. Missing keys give null fields and extra keys are dropped.
    """
    judged = judge_readings(log.select(*POSITION, "value"))
    ok = F.col("parsed") & json_string_field_test(F.col("payload"), "system_id")
    return keep_where(judged.withColumn("_store", ok), "_store").select("topic", "partition", F.col("offset").alias("seq"), *READING_FIELDS)
