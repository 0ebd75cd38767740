"""Jobs over the message logs: reading topics, replaying, dedup, decoding, metric averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagflow.operators import metrics, monitoring
from tagflow.session import run_dir
from tagflow.sources import log as logsrc
from tagflow.sources.tables import read_table, table_path

# Topics a regional consumer subscribes to by default.
REGIONAL_TOPICS = ("north.readings", "south.readings")

# Start positions used by the replay job: one partition from its end, one from
# an explicit offset, the rest from the earliest record.
REPLAY_STARTS = {
    ("north.readings", 0): logsrc.LATEST,
    ("north.readings", 1): 10_000_200,
    ("south.readings", 3): 10_000_100,
    ("lab.readings", 5): logsrc.EARLIEST,
}


def topic_source(spark: SparkSession, data_dir: str, topics=REGIONAL_TOPICS) -> DataFrame:
    """Records of the chosen reading topics, all columns unchanged."""
    return logsrc.topic_source(spark, table_path(data_dir, "reading_log"), topics)


def topic_replay(spark: SparkSession, data_dir: str, starts=None, topics=None) -> DataFrame:
    """The reading log from per-partition start positions (earliest, latest or an offset)."""
    log = read_table(spark, data_dir, "reading_log")
    return logsrc.topic_replay(spark, log, REPLAY_STARTS if starts is None else starts, topics)


def log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per log position of the reading log."""
    return logsrc.log_dedup(read_table(spark, data_dir, "reading_log"))


def decode_payload(spark: SparkSession, data_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Reading-log values as UTF-8 text, with a ``decodable`` mark per record.

    Records that can't be decoded are also written, unchanged, to ``rejects_dir`` (by default a new
    one in the shared folder).
    """
    decoded = metrics.decode_payload(read_table(spark, data_dir, "reading_log"))
    metrics.split_decodable(decoded)[1].drop("payload", "decodable").write.parquet(rejects_dir or run_dir(spark, "decode_payload") + "/rejects")
    return decoded.select("topic", "partition", "offset", "payload", "decodable")


def parse_metric_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric-log lines split into payload topic and lenient integer value."""
    return metrics.parse_metric_lines(read_table(spark, data_dir, "metric_log"))


def topic_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average integer value per payload topic over the whole metric log.

    Only ``value`` is read from the scan; the position columns are pruned.
    """
    parsed = metrics.parse_metric_lines(read_table(spark, data_dir, "metric_log"))
    return metrics.topic_average(parsed.select("topic", "value"))


def duplicate_delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies and producer retries per reading-log topic."""
    return monitoring.duplicate_delivery_counts(read_table(spark, data_dir, "reading_log"))


def device_message_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid reading messages per device per hour."""
    return monitoring.device_message_rates(read_table(spark, data_dir, "reading_log"))


def stale_devices(spark: SparkSession, data_dir: str, max_age_seconds: int = 24 * 3600) -> DataFrame:
    """Devices silent for more than a day, measured against the newest log timestamp."""
    return monitoring.stale_devices(read_table(spark, data_dir, "reading_log"), max_age_seconds)
