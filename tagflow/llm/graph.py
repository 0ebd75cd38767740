"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.session import shared_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there on."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node of ``links`` (``a``, ``b``) to the smallest node it is connected with.

    Every round hangs a node's larger neighbours, then its smaller ones, on the
    smallest of them, until each component is a star. A node's neighbours are
    only ever aggregated or joined, never gathered. Returns ``node`` and ``root``;
    nodes linked to none but themselves are left out.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = cut_lineage(links), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("at"), F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(least, F.col("a") == F.col("at")).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "at")
        smaller = larger.join(least, F.col("a") == F.col("at"))
        links = cut_lineage(smaller.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                            .union(least.select("at", "low")).distinct())
