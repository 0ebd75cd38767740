"""Starting, draining and stopping streaming queries."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``None`` or 'available-now' drains what is there and stops; otherwise a processing-time interval."""
    if trigger is None or trigger == "available-now":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def drain(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def stop(query: StreamingQuery, spark: SparkSession | None = None) -> None:
    """Stop the query, and the session too when one is given.

    Offsets and state are already in the checkpoint, so a restart continues
    where the query stopped.
    """
    query.stop()
    if spark is not None:
        spark.stop()
