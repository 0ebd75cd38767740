"""Jobs over reading messages: validation, parsing, typed values, latest readings, board."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagflow.functions.json_text import json_object
from tagflow.operators import board, readings, repair
from tagflow.operators.layout import written
from tagflow.schemas import READING_FIELDS
from tagflow.session import run_dir
from tagflow.sources import sinks
from tagflow.sources.tables import read_table

# Search text used by the board search jobs: the middle of a tag's EUI-64 id, upper case.
BOARD_SEARCH_TEXT = "FF:FE:00"
# Topic to which repaired readings are published.
REPAIRED_TOPIC = "readings.repaired"


def validate_readings(spark: SparkSession, data_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """A verdict per log position: valid, or the reason it is rejected.

    Rejects are also written to ``rejects_dir`` (by default a new one in the shared folder), with
    their position and reason. Messages are judged once for both.
    """
    verdicts = written(readings.validate_readings(read_table(spark, data_dir, "reading_log")))
    readings.split_rejects(verdicts)[1].drop("is_valid").write.parquet(rejects_dir or run_dir(spark, "validate_readings") + "/rejects")
    return verdicts


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven reading fields per log position."""
    return readings.parse_readings(read_table(spark, data_dir, "reading_log"))


def reading_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected reading messages per log topic and reason."""
    return readings.reading_reject_counts(read_table(spark, data_dir, "reading_log"))


def typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings with measurements as numbers, units stripped."""
    return readings.typed_readings(read_table(spark, data_dir, "reading_log"))


def rejected_reading_repair(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readings recovered from rejected messages, with their log position.

    In ``out_dir`` (by default a new one in the shared folder) they are also published as valid
    payloads, and ``quarantine`` keeps position and reason of the messages beyond repair.
    """
    out_dir = out_dir or run_dir(spark, "rejected_reading_repair")
    tried = written(repair.repair_rejects(read_table(spark, data_dir, "reading_log")))
    repaired = tried.where("repaired").select(*readings.POSITION, *READING_FIELDS)
    sinks.publish(sinks.as_records(repaired.select(json_object(READING_FIELDS).alias("value")), REPAIRED_TOPIC), REPAIRED_TOPIC, out_dir)
    tried.where("not repaired").select(*readings.POSITION, "reason").write.parquet(f"{out_dir}/quarantine")
    return repaired


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's last valid reading in the log."""
    return readings.latest_readings(read_table(spark, data_dir, "reading_log"))


def board_search_from_log(spark: SparkSession, data_dir: str, text: str = BOARD_SEARCH_TEXT) -> DataFrame:
    """The board built from the log's latest valid reading per device, filtered by ``text``."""
    latest = readings.latest_readings(read_table(spark, data_dir, "reading_log"))
    return board.search_devices(board.device_board(latest), text)


def device_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored readings in board column order."""
    return board.device_board(read_table(spark, data_dir, "reading_store"))


def search_devices(spark: SparkSession, data_dir: str, text: str = BOARD_SEARCH_TEXT) -> DataFrame:
    """Stored devices whose id contains ``text``, ignoring case."""
    return board.search_devices(board.device_board(read_table(spark, data_dir, "reading_store")), text)


def store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each device's stored row agrees with the log, so that lost messages are noticed."""
    return board.store_audit(read_table(spark, data_dir, "reading_store"), read_table(spark, data_dir, "reading_log"))
