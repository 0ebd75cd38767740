"""Running topic averages over a metric-line stream.

The query parses each metric line, keeps a sum and count per payload topic in
the state store (no expiry, so every topic seen stays), and after each
micro-batch publishes every topic's average as ``<topic>, <average>`` text. The
checkpoint holds offsets and state, so a restarted query continues its averages
without losing or double-counting messages. The number of shuffle partitions
of the aggregate is fixed by the first run of a checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagflow.operators.metrics import format_averages, parse_metric_lines, topic_average
from tagflow.sources.log import topic_source
from tagflow.sources.sinks import as_records, publish, read_last_batch
from tagflow.streaming.runner import with_trigger

AVERAGES_TOPIC = "metrics.averages"


def topic_average_stream(stream: DataFrame) -> DataFrame:
    """The streaming plan: decode, parse, average per topic, format as text."""
    return format_averages(topic_average(parse_metric_lines(stream)))


def stream_topic_average(spark: SparkSession, log_path: str, sink_dir: str, checkpoint: str,
                         topics: Iterable[str] | None = None, output_topic: str = AVERAGES_TOPIC,
                         trigger: str | None = None, mode: str = "complete", transport: str = "file",
                         kafka_servers: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the running-average query; each batch's result is published to ``output_topic``.

    ``mode='complete'`` republishes every topic per batch; ``'update'`` only the
    topics that changed.
    """
    stream = topic_source(spark, log_path, topics, streaming=True, transport=transport,
                          kafka_servers=kafka_servers, max_files_per_trigger=max_files_per_trigger)

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        publish(as_records(batch, output_topic), output_topic, sink_dir, batch_id, transport, kafka_servers, replaces=mode == "complete")

    writer = (topic_average_stream(stream).writeStream.outputMode(mode).foreachBatch(publish_batch)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


def published_averages(spark: SparkSession, sink_dir: str, output_topic: str = AVERAGES_TOPIC) -> DataFrame:
    """The last published batch as ``value`` text (the complete result at that batch)."""
    records = read_last_batch(spark, f"{sink_dir.rstrip('/')}/topic={output_topic}",
                              "topic string, key binary, value binary")
    return records.selectExpr("cast(value as string) as value")
