"""Plan-shape helpers: bounded broadcasts, single-evaluation filters, CPU spreading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.session import shared_dir


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there on, so that it is computed once."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def bounded_broadcast(small: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``small`` for broadcast only when it is proven to hold at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame is
    returned unmarked, and the join falls back to a shuffle join, which AQE can
    still split when a key is skewed.
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def keep_where(df: DataFrame, flag: str) -> DataFrame:
    """Rows whose boolean column ``flag`` is true, computing ``flag``'s inputs once.

    A plain ``filter`` on a derived column is pushed below the projection that
    derives it, and the optimizer then inlines the (expensive) derivation into
    the filter as well. Selecting the kept rows through ``explode`` keeps the
    derivation in one projection, evaluated once per row.
    """
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    kept = df.select(F.explode(F.when(F.col(flag), F.array(row))).alias("_kept"))
    return kept.select(*[F.col("_kept")[c].alias(c) for c in cols])


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread a batch input over the cluster's cores before CPU-heavy row work.

    A source with fewer splits than cores (a few large files, few row groups)
    would otherwise parse on only that many tasks. Large inputs already have
    more splits than cores and pass through untouched, so this adds no shuffle
    at scale. Streaming frames are left as they are.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
