"""Relaying MQTT bridge messages into message-log topics.

Each received inbox row (redeliveries and copies included) is judged once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.functions.json_reading import with_reading_verdict
from tagflow.functions.text import is_ascii_bytes, is_valid_utf8

SOURCE_TOPIC = "env/readings"
TARGET_TOPIC = "env.readings"
ASCII_TARGET_TOPIC = "env.readings.ascii"


def inbox_topic(inbox: DataFrame, source: str = SOURCE_TOPIC) -> DataFrame:
    """Inbox rows of one MQTT topic, matched exactly (no wildcards)."""
    return inbox.filter(F.col("topic") == F.lit(source))


CHARSET_TESTS = {"UTF-8": is_valid_utf8, "ASCII": is_ascii_bytes}


def relay_records(rows: DataFrame, target: str, charset: str = "UTF-8",
                  value: str = "value") -> tuple[DataFrame, DataFrame]:
    """(records, rejects): payloads that fit ``charset`` go to ``target`` unchanged and unkeyed.

    Works on any frame with a binary ``value`` column, batch or streaming:
    inbox rows, or records of another log topic. Rejects keep their columns.
    """
    ok = F.coalesce(CHARSET_TESTS[charset](F.col(value)), F.lit(False))
    flagged = rows.withColumn("_fits", ok)
    records = flagged.filter("_fits").select(
        F.lit(target).alias("topic"), F.lit(None).cast("binary").alias("key"), F.col(value).alias("value"))
    return records, flagged.filter(~F.col("_fits")).drop("_fits")


def utf8_relay(inbox: DataFrame, source: str = SOURCE_TOPIC, target: str = TARGET_TOPIC) -> tuple[DataFrame, DataFrame]:
    """(records, rejects): valid UTF-8 payloads relayed unchanged and unkeyed; the rest rejected.

    Rejects keep their inbox columns.
    """
    return relay_records(inbox_topic(inbox, source), target, "UTF-8", value="payload")


def ascii_relay(inbox: DataFrame, source: str = SOURCE_TOPIC,
                target: str = ASCII_TARGET_TOPIC) -> tuple[DataFrame, DataFrame]:
    """(records, rejects): payloads whose bytes are all below 0x80 are relayed unchanged.

    Others (non-ASCII UTF-8, invalid UTF-8) are rejected instead of stopping the job.
    """
    return relay_records(inbox_topic(inbox, source), target, "ASCII", value="payload")


def validated_relay(inbox: DataFrame, source: str = SOURCE_TOPIC, target: str = TARGET_TOPIC) -> DataFrame:
    """Every inbox row of the topic with its verdict: ``topic, value, is_valid, reason``.

    Only rows with ``is_valid`` go to the log; the rest are quarantined with the reason.
    """
    rows = inbox_topic(inbox, source)
    judged = with_reading_verdict(rows, "payload", text_as=None)
    return judged.select(
        F.lit(target).alias("topic"), F.col("payload").alias("value"), "is_valid", "reason",
        "received_at", "client_id", "mid",
    )
