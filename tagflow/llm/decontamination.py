"""Find benchmark passages in documents by a prefix-filtered join of word shingles.

A benchmark item is cut into windows of consecutive words. A window that occurs
in a document brings all its shingles along, so it is enough to look it up by
one of them. Ordering shingles by rarity and joining the rarest one keeps the
candidates few. The shingle's place then says where the window must start, the
passage must be long enough to hold it, and the words are compared.

Documents are read once. A fixed-size bit table of the benchmark's shingles
picks the stretches of text that can hold a window; only these are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.llm.graph import cut_lineage
from tagflow.shipping import ship_by_value

ship_by_value(__name__)

WINDOW = 13
SHINGLE = 5
#: The bit table takes 16 MB for a benchmark of any size.
TABLE_BITS = 27
#: ASCII letters in lower case, ASCII digits as they are, other ASCII characters as blanks.
FOLD = bytes(c | 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
FACTOR = 0x9E3779B97F4A7C15


def words_of(text: str | None) -> list[bytes]:
    """Words of a text: runs of ASCII letters, ASCII digits and all non-ASCII characters, A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()


class ShingleHasher:
    """Places in the bit table of a text's word shingles, from running sums over its bytes."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        n = max(n, 1 << 16)
        self.powers = np.full(n, FACTOR, np.uint64)
        self.inverses = np.full(n, pow(FACTOR, -1, 1 << 64), np.uint64)
        self.powers[0] = self.inverses[0] = 1
        self.powers, self.inverses = np.cumprod(self.powers), np.cumprod(self.inverses)

    def places(self, words: list[bytes], lengths: tuple[int, ...]) -> Iterator[tuple[int, np.ndarray]]:
        """For each shingle length, the table places of the shingles from every word on."""
        joined = np.frombuffer(b" ".join(words), np.uint8)
        if len(joined) > len(self.powers):
            self._grow(2 * len(joined))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((joined + np.uint64(1)) * self.powers[:len(joined)])])
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        for n in lengths:
            if n <= len(words):
                first, last = starts[:len(words) - n + 1], ends[n - 1:]
                hashed = (sums[last] - sums[first]) * self.inverses[first] + np.uint64(n)
                hashed = (hashed ^ hashed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
                yield n, (hashed >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _windows(window: int):
    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Distinct windows of each item, with the table places of their shingles."""
        hasher = ShingleHasher()
        for batch in batches:
            for item, text in zip(batch["item_id"], batch["text"], strict=True):
                words = words_of(text)
                if not words:
                    continue
                n = min(window, len(words))
                k = min(SHINGLE, n)
                places = next(hasher.places(words, (k,)))[1]
                plain = [w.decode("utf-8", "surrogatepass") for w in words]
                found = [(item, plain[i:i + n], places[i:i + n - k + 1].tolist()) for i in range(len(words) - n + 1)]
                yield pd.DataFrame(found, columns=["item_id", "words", "places"])

    return windows


def _passages(table, lengths: dict[int, int]):
    """``lengths`` maps shingle lengths to the fewest words of a window looked up by them."""

    def passages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hasher, bits = ShingleHasher(), np.frombuffer(table.value, np.uint8)
        for texts in batches:
            n_words, found = [], []
            for text in texts:
                words = words_of(text)
                n_words.append(len(words))
                own = []
                for k, places in hasher.places(words, tuple(lengths)) if words else ():
                    held = bits[places >> 3] >> (places & 7) & 1
                    if held.any():
                        edges = np.flatnonzero(np.diff(np.concatenate([[0], held.astype(np.int8), [0]])))
                        own += [(int(a), [w.decode("utf-8", "surrogatepass") for w in words[a:b + k - 1]], k)
                                for a, b in edges.reshape(-1, 2) if b - a + k - 1 >= lengths[k]]
                found.append([{"start": a, "words": w, "k": k} for a, w, k in own])
            yield pd.DataFrame({"n_words": n_words, "passages": pd.Series(found, dtype=object)})

    return passages


def _shingles(words: str, k) -> F.Column:
    """Each shingle of ``k`` words with its place in the array column ``words``."""
    return F.transform(F.sequence(F.lit(0), F.size(words) - k),
                       lambda i: F.struct(i.alias("at"), F.concat_ws(" ", F.slice(words, i + 1, k)).alias("shingle")))


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Words of each document that occurrences of benchmark windows cover, and the items these belong to.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``. A
    window has ``window`` words; an item of fewer words is one window, an item
    without words has none. Returns one row per row of ``docs``: ``doc_id``,
    ``n_words``, ``n_hit`` (covered words), ``spans`` (covered stretches: first word and
    the word behind the last) and ``items`` (sorted as strings).
    """
    spark = docs.sparkSession
    k_of = F.least(F.size("words"), F.lit(SHINGLE))
    windows = cut_lineage(benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInPandas(
        _windows(window), "item_id string, words array<string>, places array<int>").withColumn("k", k_of))
    lengths = {r["k"]: r["n"] for r in windows.groupBy("k").agg(F.min(F.size("words")).alias("n")).collect()}

    place = windows.select(F.explode("places").alias("p")).distinct()
    set_bytes = place.groupBy(F.shiftright("p", 3).alias("byte")).agg(F.bit_or(F.expr("shiftleft(1, p & 7)")).alias("bits")).toPandas()
    table = np.zeros(1 << TABLE_BITS - 3, np.uint8)
    table[set_bytes["byte"].to_numpy(np.int64)] = set_bytes["bits"].to_numpy(np.int64)
    scan = F.pandas_udf(_passages(spark.sparkContext.broadcast(table.tobytes()), lengths),
                        "n_words long, passages array<struct<start:int,words:array<string>,k:int>>")
    read = docs.select("doc_id", scan(F.col("text")).alias("read")).select("doc_id", "read.*")
    read = cut_lineage(read.withColumn("row", F.monotonically_increasing_id()))

    passages = read.select("row", F.explode("passages").alias("p")).select("row", "p.*")
    shingles = passages.select("row", "start", "words", F.explode(_shingles("words", F.col("k"))).alias("s")).select(
        "row", F.col("start").alias("passage_start"), F.col("words").alias("passage"), "s.*")
    common = shingles.groupBy("shingle").agg(F.count("*").alias("n"))
    texts = windows.groupBy("words", "k").agg(F.xxhash64("words").alias("window")).withColumn("n_words", F.size("words"))
    rarest = (texts.select("words", "window", F.explode(_shingles("words", F.col("k"))).alias("s")).select("words", "window", "s.*")
              .join(common, "shingle")
              .groupBy("words", "window").agg(F.min(F.struct("n", "shingle", "at")).alias("s"))
              .select("words", "window", "s.shingle", F.col("s.at").alias("offset")))
    first = F.col("at") - F.col("offset")
    hits = shingles.join(rarest, (shingles["shingle"] == rarest["shingle"]) & (first >= 0)
                         & (first + F.size("words") <= F.size("passage"))
                         & (F.slice("passage", F.greatest(first, F.lit(0)) + 1, F.size("words")) == F.col("words")))
    hits = hits.select("row", (F.col("passage_start") + first).alias("a"), F.size("words").alias("n"), "window", "words").distinct()

    merged = F.aggregate(
        F.array_sort(F.collect_set(F.struct("a", (F.col("a") + F.col("n")).alias("b")))),
        F.expr("cast(array() as array<struct<a:int,b:int>>)"),
        lambda done, s: F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["b"] >= s["a"]), F.concat(
            F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
            F.array(F.struct(F.try_element_at(done, F.lit(-1))["a"].alias("a"),
                             F.greatest(F.try_element_at(done, F.lit(-1))["b"], s["b"]).alias("b")))))
        .otherwise(F.concat(done, F.array(s))))
    spans = hits.groupBy("row").agg(merged.alias("spans"))
    items = (hits.select("row", "words").distinct().join(windows.select("words", "item_id").distinct(), "words")
             .groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    none = lambda c, kind: F.coalesce(c, F.expr(f"cast(array() as {kind})")).alias(c)
    return (read.select("row", "doc_id", "n_words").join(spans, "row", "left").join(items, "row", "left")
            .select("doc_id", "n_words", none("spans", "array<struct<a:int,b:int>>"), none("items", "array<string>"))
            .withColumn("n_hit", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["b"] - s["a"])))


def is_contaminated(n_hit: str = "n_hit", n_words: str = "n_words") -> F.Column:
    """Whether benchmark passages make up at least a twentieth of a document."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated documents. Rows without an id stay; rows that repeat an id go together."""
    bad = find_passages(docs, benchmark).where(is_contaminated()).select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti").select(docs.columns)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark, and whether it counts as contaminated."""
    found = find_passages(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), is_contaminated().alias("contaminated"), "spans")
