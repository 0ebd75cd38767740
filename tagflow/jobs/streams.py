"""Jobs that run streaming queries or write store versions, returning what they wrote.

Each run takes a fresh folder under ``spark.checkpoint.dir`` for its checkpoint
and sinks, drains its input with an available-now trigger, and returns the
sink's contents as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.operators import board, relay
from tagflow.plans import store as storeplan
from tagflow.session import run_dir
from tagflow.sources import log as logsrc
from tagflow.sources import store as storesrc
from tagflow.sources.sinks import read_batches
from tagflow.sources.tables import read_table, table_path
from tagflow.streaming import alarms as salarms
from tagflow.streaming import devices as sdevices
from tagflow.streaming import history as shistory
from tagflow.streaming import metrics as smetrics
from tagflow.streaming import readings as sreadings
from tagflow.streaming import relay as srelay
from tagflow.streaming.runner import drain

# Start positions of the backfill job: two partitions replayed from an offset,
# one skipped ('latest'), the rest from the earliest record.
BACKFILL_STARTS = {
    ("north.readings", 7): 10_000_500,
    ("south.readings", 3): 10_000_800,
    ("lab.readings", 11): logsrc.LATEST,
}


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings table whole, from its newest committed version."""
    return storesrc.snapshot_scan(spark, table_path(data_dir, "reading_store"))


def reading_store_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the log and store every parsed reading; a checkpoint keeps what has been consumed."""
    run = run_dir(spark, "reading_store_ingest")
    drain(sreadings.stream_store_ingest(spark, table_path(data_dir, "reading_log"), read_table(spark, data_dir, "reading_store"),
                                        run + "/table", run + "/ck"))
    return storesrc.snapshot_scan(spark, run + "/table").select(*storeplan.STORE_OUTPUT)


def reading_log_backfill(spark: SparkSession, data_dir: str, starts=None) -> DataFrame:
    """Replay the log from start positions and merge its valid readings into a new table version."""
    table = run_dir(spark, "reading_log_backfill") + "/table"
    out = storeplan.reading_log_backfill(read_table(spark, data_dir, "reading_store"),
                                         read_table(spark, data_dir, "reading_log"),
                                         BACKFILL_STARTS if starts is None else starts, table)
    return out.select(*storeplan.STORE_OUTPUT)


def device_board_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """One refresh of the JSON board export from the newest table version."""
    export = run_dir(spark, "device_board_refresh") + "/export"
    return storeplan.refresh_board_export(spark, table_path(data_dir, "reading_store"), export)


def stream_topic_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running topic averages over the metric log as a stream; the last published batch."""
    run = run_dir(spark, "stream_topic_average")
    drain(smetrics.stream_topic_average(spark, table_path(data_dir, "metric_log"), run + "/out", run + "/ck"))
    return smetrics.published_averages(spark, run + "/out")


def stream_reading_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running reject counts per topic and reason from the streamed log."""
    run = run_dir(spark, "stream_reading_reject_counts")
    drain(sreadings.stream_reading_reject_counts(spark, table_path(data_dir, "reading_log"), run + "/out",
                                                 run + "/ck"))
    return sreadings.reject_counts_result(spark, run + "/out")


def stream_smooth_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed measurements kept up to date from the streamed log."""
    run = run_dir(spark, "stream_smooth_readings")
    drain(sreadings.stream_smooth_readings(spark, table_path(data_dir, "reading_log"), run + "/out", run + "/ck"))
    return sreadings.smoothed_table(spark, run + "/out")


def raw_message_archive(spark: SparkSession, data_dir: str, topics=None) -> DataFrame:
    """Every log message archived once under a replay-stable id."""
    run = run_dir(spark, "raw_message_archive")
    drain(sreadings.raw_message_archive(spark, table_path(data_dir, "reading_log"), run + "/archive", run + "/ck",
                                        topics))
    return sreadings.archive_table(spark, run + "/archive")


def validated_reading_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings table maintained from the log stream, after draining it."""
    run = run_dir(spark, "validated_reading_ingest")
    drain(sreadings.validated_reading_ingest(
        spark, table_path(data_dir, "reading_log"), read_table(spark, data_dir, "reading_store"),
        run + "/table", run + "/quarantine", run + "/ck", trigger="available-now"))
    return storesrc.snapshot_scan(spark, run + "/table").select(*storeplan.STORE_OUTPUT)


def stream_device_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The board as readers see it after the log has been ingested into the table.

    Ingest refreshes the JSON board export after every committed version; the
    returned rows are the board of the newest committed table version.
    """
    run = run_dir(spark, "stream_device_board")
    drain(sreadings.validated_reading_ingest(
        spark, table_path(data_dir, "reading_log"), read_table(spark, data_dir, "reading_store"),
        run + "/table", run + "/quarantine", run + "/ck", trigger="available-now",
        board_export_dir=run + "/board"))
    return board.device_board(storesrc.snapshot_scan(spark, run + "/table"))


def stream_ble_poll_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings from streamed raw reads, each complete poll emitted once."""
    run = run_dir(spark, "stream_ble_poll_readings")
    drain(sdevices.stream_ble_poll_readings(
        spark, table_path(data_dir, "ble_reads"), read_table(spark, data_dir, "ble_scans"),
        read_table(spark, data_dir, "gatt_catalog"), run + "/readings", run + "/ck", publish_dir=run + "/log"))
    return sdevices.streamed_readings(spark, run + "/readings")


def stream_incomplete_polls(spark: SparkSession, data_dir: str, timeout_seconds: float = 60) -> DataFrame:
    """Polls that stayed incomplete for longer than the timeout, from streamed raw reads."""
    run = run_dir(spark, "stream_incomplete_polls")
    drain(sdevices.stream_incomplete_polls(spark, table_path(data_dir, "ble_reads"), read_table(spark, data_dir, "gatt_catalog"),
                                           run + "/polls", run + "/ck"))
    return sdevices.incomplete_poll_report(spark, run + "/polls", timeout_seconds)


def stream_hourly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly figures of each device's measurements, kept up to date from the streamed log."""
    run = run_dir(spark, "stream_hourly_history")
    drain(shistory.stream_hourly_history(spark, table_path(data_dir, "reading_log"), run + "/history", run + "/ck"))
    return shistory.hourly_history(spark, run + "/history")


def stream_range_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms for measurements outside their indoor range, opened and closed while the log streams in."""
    run = run_dir(spark, "stream_range_alarms")
    drain(salarms.stream_range_alarms(spark, table_path(data_dir, "reading_log"), run + "/alarms", run + "/ck"))
    return salarms.range_alarms(spark, run + "/alarms")


def mqtt_log_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbox readings relayed to the log when they are valid UTF-8."""
    run = run_dir(spark, "mqtt_log_relay")
    drain(srelay.mqtt_log_relay(spark, table_path(data_dir, "mqtt_inbox"), run + "/log", run + "/rejects",
                                run + "/ck"))
    return srelay.relayed_log(spark, run + "/log", relay.TARGET_TOPIC).select("topic", "key", "value")


def mqtt_ascii_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbox readings relayed to the log when their bytes are all ASCII."""
    run = run_dir(spark, "mqtt_ascii_relay")
    drain(srelay.mqtt_ascii_relay(spark, table_path(data_dir, "mqtt_inbox"), run + "/log", run + "/rejects",
                                  run + "/ck"))
    return srelay.relayed_log(spark, run + "/log", relay.ASCII_TARGET_TOPIC).select("topic", "key", "value")


def mqtt_validated_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every inbox row of the readings topic with its verdict: relayed rows and quarantined ones."""
    run = run_dir(spark, "mqtt_validated_relay")
    drain(srelay.mqtt_validated_relay(spark, table_path(data_dir, "mqtt_inbox"), run + "/log",
                                      run + "/quarantine", run + "/ck"))
    passed = srelay.relayed_log(spark, run + "/log", relay.TARGET_TOPIC).select(
        "topic", "value", F.lit(True).alias("is_valid"), F.lit(None).cast("string").alias("reason"))
    held = read_batches(spark, run + "/quarantine",
                        "topic string, value binary, is_valid boolean, reason string, received_at timestamp, "
                        "client_id string, mid int").select("topic", "value", "is_valid", "reason")
    return passed.unionByName(held)


def mqtt_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbox → validated relay into the log → upsert into the readings table, batch by batch."""
    run = run_dir(spark, "mqtt_to_store")
    drain(srelay.mqtt_to_store(spark, table_path(data_dir, "mqtt_inbox"), read_table(spark, data_dir, "reading_store"),
                               run + "/log", run + "/quarantine", run + "/table", run + "/ck"))
    return storesrc.snapshot_scan(spark, run + "/table").select(*storeplan.STORE_OUTPUT)

