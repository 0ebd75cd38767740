"""Pack documents into padded batches through optimal length buckets.

Texts in a batch are padded to a common length. Dynamic programming over the
histogram of all lengths picks the bucket boundaries with the least padding.
Inside each bucket, batches are filled up to a budget of padded tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagflow.llm.graph import cut_lineage
from tagflow.llm.token_counts import default_model_file, piece_scores, token_count

#: Lengths are rounded up to a multiple of this, as accelerators want them.
STEP = 8
ROWS_PER_SHARD = 500


def bucket_lengths(histogram: Sequence[tuple[int, int]], n_buckets: int) -> list[int]:
    """The padded lengths of at most ``n_buckets`` buckets that waste the fewest tokens.

    ``histogram`` has (length, count) in rising order. The cheapest way to put the first
    j lengths into k buckets ends with some bucket from i to j, at the cost of
    length[j] * (count up to j - count up to i). For a fixed k these costs are lines over
    length[j], one for each i, so the best i is found on their lower hull as j goes up.
    """
    lengths = [n for n, _ in histogram]
    upto = [0]
    for _, n in histogram:
        upto.append(upto[-1] + n)
    m = len(lengths)
    cost = [0] + [float("inf")] * m
    origin: list[list[int]] = []
    for _ in range(min(n_buckets, m)):
        new, chosen = [0] + [float("inf")] * m, [0] * (m + 1)
        hull: list[int] = []
        front = 0
        value = lambda i, x, cost=cost: cost[i] - upto[i] * x
        for j in range(1, m + 1):
            i = j - 1
            if cost[i] < float("inf"):
                while len(hull) - front > 1 and _is_above(hull[-2], hull[-1], i, cost, upto):
                    hull.pop()
                hull.append(i)
            x = lengths[j - 1]
            while len(hull) - front > 1 and value(hull[front + 1], x) <= value(hull[front], x):
                front += 1
            if hull:
                chosen[j] = hull[front]
                new[j] = value(hull[front], x) + x * upto[j]
        cost = new
        origin.append(chosen)
    ends, j = [], m
    for chosen in reversed(origin):
        if j:
            ends.append(lengths[j - 1])
            j = chosen[j]
    return ends[::-1]


def _is_above(a: int, b: int, c: int, cost: list, upto: list) -> bool:
    """Whether line b lies nowhere below both a and c; slopes fall from a to c."""
    return (cost[c] - cost[a]) * (upto[b] - upto[a]) <= (cost[b] - cost[a]) * (upto[c] - upto[a])


def word_count(text: Column) -> Column:
    """Words and single marks of a text, a stand-in for its tokens; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")), F.lit(0))


def pack(docs: DataFrame, length: Column | None = None, n_buckets: int = 16, budget: int = 65_536) -> DataFrame:
    """``docs`` with the batch of each row: ``n_tokens``, ``padded_length``, ``batch`` and ``slot``.

    ``length`` counts a row's tokens (by default ``word_count`` of ``text``). A batch has as
    many slots as fit ``budget`` at its padded length, and one at least, so every text
    stays whole. Each bucket has one batch that isn't full at most. Rows without
    tokens are packed at the smallest length. Columns of ``docs`` with these names are replaced.
    """
    added = ("n_tokens", "padded_length", "batch", "slot")
    length = word_count(F.col("text")) if length is None else length
    n_shards = max(64, docs.count() // ROWS_PER_SHARD)
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(n_shards))
    counted = F.explode(F.array(length)).alias("_n")  # keeps the optimizer from counting anew at each use
    rounded = lambda n: (F.ceil(F.greatest(n, F.lit(1)) / STEP) * STEP).cast("int")

    counts = cut_lineage(docs.select(shard.alias("_shard"), counted).groupBy(rounded(F.col("_n")).alias("rounded"), "_shard").count())
    histogram = counts.groupBy("rounded").agg(F.sum("count").alias("n")).orderBy("rounded").collect()
    ends = bucket_lengths([tuple(r) for r in histogram], n_buckets) or [STEP]
    padded = lambda n: F.get(F.filter(F.array(*map(F.lit, ends)), lambda e: e >= n), F.lit(0))

    by_shard = counts.groupBy(padded(F.col("rounded")).alias("_padded"), F.col("_shard").alias("_of")).agg(F.sum("count").alias("n"))
    earlier = Window.partitionBy("_padded").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    before = by_shard.select("_padded", "_of", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    if len(ends) * n_shards <= 1_000_000:
        before = F.broadcast(before)

    kept = [c for c in docs.columns if c not in added]
    rows = docs.select(*kept, shard.alias("_shard"), counted).select(*kept, "_n", "_shard", padded(rounded(F.col("_n"))).alias("_length"))
    place = F.row_number().over(Window.partitionBy("_length", "_shard").orderBy("doc_id")) - 1
    rows = rows.withColumn("_place", place).join(before, (F.col("_length") == F.col("_padded")) & (F.col("_shard") == F.col("_of")))
    slots = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.col("_length")))
    at = F.col("_before") + F.col("_place")
    return rows.select(*kept, F.col("_n").alias("n_tokens"), F.col("_length").alias("padded_length"),
                       F.concat_ws("-", "_length", F.floor(at / slots)).alias("batch"), (at % slots).cast("int").alias("slot"))


def pack_by_tokens(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """``pack`` by the subword tokens of ``text`` under a unigram model; they are counted once and written."""
    return pack(cut_lineage(docs.withColumn("n_tokens", token_count(F.col("text"), scores))), F.col("n_tokens"))


def packed_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document with its text and its place in a batch."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return pack_by_tokens(docs, piece_scores(model_file or default_model_file()))
