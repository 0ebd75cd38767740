"""The device board and the readings-table merge behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.operators.readings import RECENCY, latest_per_key, latest_readings
from tagflow.schemas import BOARD_FIELDS, READING_FIELDS


def device_board(readings: DataFrame) -> DataFrame:
    """The board columns: device id first, then the other six fields alphabetically.

    Values are copied unchanged; no order of rows is promised.
    """
    return readings.select(*BOARD_FIELDS)


def search_devices(board: DataFrame, text: str, column: str = "system_id") -> DataFrame:
    """Rows whose ``column``, upper-cased, contains the upper-cased ``text``.

    A plain substring test: '%' and '_' are ordinary characters, spaces are kept,
    and empty text keeps every row.
    """
    return board.filter(F.upper(F.col(column)).contains(F.upper(F.lit(text))))


def board_json(readings: DataFrame) -> DataFrame:
    """``system_id, json``: each row as a JSON object with sorted keys, nulls as JSON null."""
    fields = sorted(READING_FIELDS)
    obj = F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
    return readings.select("system_id", obj.alias("json"))


def merge_readings(store: DataFrame, messages: DataFrame) -> DataFrame:
    """Upsert messages into the store: one row per device, the newest by ``seq``.

    Ties on ``seq`` go to the higher partition, then the later topic name; stored
    rows carry the position they came from, so the result does not depend on how
    messages are batched. A stored row without a position ranks below any message
    with the same ``seq``, and a message that is stored already changes nothing.
    Whole rows are replaced, fields included; stored devices never messaged stay
    unchanged. ``stored_at`` is the time when a row was first written.
    """
    optional = lambda name, kind: F.col(name) if name in store.columns else F.lit(None).cast(kind)
    stored = store.select(*READING_FIELDS, "seq", F.coalesce(optional("partition", "int"), F.lit(-1)).alias("partition"),
                          F.coalesce(optional("topic", "string"), F.lit("")).alias("topic"),
                          optional("stored_at", "timestamp").alias("stored_at"), F.lit(1).alias("is_stored"))
    incoming = messages.select(*READING_FIELDS, "seq", "partition", "topic",
                               F.current_timestamp().alias("stored_at"), F.lit(0).alias("is_stored"))
    columns = [*READING_FIELDS, "seq", "stored_at", "partition", "topic"]
    return latest_per_key(stored.unionByName(incoming), "system_id", [*RECENCY, "is_stored"], columns).select(*columns)


def store_audit(store: DataFrame, log: DataFrame) -> DataFrame:
    """Compare the stored row of each device with its latest valid message in the log.

    ``status`` is 'missing' (only the log has the device), 'unlogged' (only the store does),
    'behind' or 'ahead' (the stored row is older or newer than the log's), 'different'
    (same position, other text in some field) or 'current'. Both sides are reduced to one
    row per device before the join, so no device is hot in it.
    """
    fields = [f for f in READING_FIELDS if f != "system_id"]
    side = lambda rows, seq: rows.select("system_id", F.col("seq").alias(seq), F.struct(*fields).alias(f"_{seq}"))
    stored = side(latest_per_key(store, "system_id", ["seq", *fields], [*READING_FIELDS, "seq"]), "stored_seq")
    both = stored.join(side(latest_readings(log), "log_seq"), "system_id", "full")
    status = (F.when(F.col("_stored_seq").isNull(), "missing").when(F.col("_log_seq").isNull(), "unlogged")
              .when(F.col("stored_seq") < F.col("log_seq"), "behind").when(F.col("stored_seq") > F.col("log_seq"), "ahead")
              .when(F.col("_stored_seq").eqNullSafe(F.col("_log_seq")), "current").otherwise("different"))
    return both.select("system_id", status.alias("status"), "stored_seq", "log_seq")
