"""A live device board: the export is refreshed on a fixed clock.

The rate source only ticks the clock; each tick reads the newest committed
version of the readings table and commits a new JSON board export, which
replaces the previous one for readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagflow.plans.store import batch_source, refresh_board_export

REFRESH_EVERY = "5 seconds"


def stream_device_board(spark: SparkSession, table: str, export_dir: str, checkpoint: str,
                        every: str = REFRESH_EVERY) -> StreamingQuery:
    """Refresh the board export from ``table`` every ``every``."""
    clock = spark.readStream.format("rate").option("rowsPerSecond", "1").load()

    def refresh(_: DataFrame, batch_id: int) -> None:
        refresh_board_export(spark, table, export_dir, batch_source(spark, batch_id))

    return (clock.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
            .trigger(processingTime=every).start())
