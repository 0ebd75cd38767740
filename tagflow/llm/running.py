"""Running totals over ordered groups of any size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def with_running(rows: DataFrame, key: str, block: Column, order: list, **totals: tuple[Callable[[Column], Column], Column]) -> DataFrame:
    """``rows`` with running totals over each ``key``, each row's own value included.

    A total is ``F.sum`` or ``F.bit_xor`` with the whole number that it takes from each row.
    ``block`` rises with ``order`` and cuts a group into stretches. Each stretch is run
    through on its own, and then gets the total of those before it, so that no task has to
    take in a whole group. Null is a block of its own, before the others.
    """
    blocks = rows.withColumn("_block", block)
    inside = Window.partitionBy(key, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("_of").orderBy(F.asc_nulls_first("_in")).rowsBetween(Window.unboundedPreceding, -1)
    ends = blocks.groupBy(F.col(key).alias("_of"), F.col("_block").alias("_in")).agg(*[f(x).alias(name) for name, (f, x) in totals.items()])
    ends = ends.select("_of", "_in", *[F.coalesce(f(F.col(name)).over(before), F.lit(0)).alias(f"_{name}") for name, (f, _) in totals.items()])
    joined = blocks.select("*", *[f(x).over(inside).alias(name) for name, (f, x) in totals.items()]).join(
        ends, (F.col(key) == F.col("_of")) & F.col("_block").eqNullSafe(F.col("_in")))
    add = lambda f, a, b: a.bitwiseXOR(b) if f is F.bit_xor else a + b
    return joined.select(*rows.columns, *[add(f, F.col(name), F.col(f"_{name}")).alias(name) for name, (f, _) in totals.items()])
