"""Tell the language of texts by their nearest centroid.

A text becomes a vector of its character trigrams, weighted by how few texts
hold them and scaled to length one. Each language has several centroids, found
by clustering its labelled texts, so that its varieties (prose, tables, shouted
text) need not average out. The closest centroid by cosine gives the language; a
text farther from it than the labelled ones ever were is marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.shipping import ship_by_value

ship_by_value(__name__)

BUCKETS = 4096
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Weight of each trigram bucket; centroids (one a row) with their language and least accepted cosine."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray


#: Each 16-bit character's own code if it is a letter, else 0.
LETTER_CODES = np.array([i if chr(i).isalpha() else 0 for i in range(1 << 16)], np.uint16)


def trigram_counts(text: str) -> np.ndarray:
    """How often each bucket's trigrams occur; runs of other characters than letters count as one blank."""
    codes = LETTER_CODES[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4") & 0xFFFF].astype(np.int64)
    codes = np.concatenate([[0], codes, [0]])
    codes = codes[np.concatenate([[True], (codes[1:] > 0) | (codes[:-1] > 0)])]
    keys = (codes[:-2] * 31 + codes[1:-1]) * 37 + codes[2:]
    return np.bincount((keys * 0x9E3779B1 >> 8 & BUCKETS - 1)[codes[1:-1] > 0], minlength=BUCKETS)


def _vector(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    v = np.log1p(counts) * weights
    return v / (np.sqrt(v @ v) or 1.0)


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _holding_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts holding each bucket, summed over a task; bucket -1 counts the texts."""
    held, n = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        for text in batch["text"]:
            if _has_letter(text):
                held += trigram_counts(text) > 0
                n += 1
    yield pd.DataFrame({"bucket": np.arange(-1, BUCKETS), "n": np.concatenate([[n], held])})


def _count_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        kept = batch[[_has_letter(t) for t in batch["text"]]]
        for at in range(0, len(kept), 100):
            part = kept.iloc[at:at + 100]
            yield pd.DataFrame({"lang": part["lang"], "counts": [trigram_counts(t).astype(np.float32).tobytes() for t in part["text"]]})


def _clusters(vectors: np.ndarray, k: int, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of unit vectors by cosine, seeded far apart, and each vector's centroid."""
    seeds = [0]
    for _ in range(1, min(k, len(vectors))):
        seeds.append(int(np.argmin((vectors @ vectors[seeds].T).max(1))))
    centroids = vectors[seeds]
    for _ in range(steps):
        nearest = (vectors @ centroids.T).argmax(1)
        sums = np.stack([vectors[nearest == c].sum(0) for c in range(len(centroids))])
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(lengths > 0, sums / np.maximum(lengths, 1e-12), centroids)
    return centroids, (vectors @ centroids.T).argmax(1)


def train(docs: DataFrame, per_language: int = 400, most: int = 6000, k: int = 4) -> LanguageModel | None:
    """Fit a model to documents with ``doc_id``, ``text`` and ``lang``; None if there are none with a language.

    Trigram weights come from all of them. The centroids come from about
    ``per_language`` documents of each language and ``most`` in all, picked by a
    hash of their ids; each takes 16 KB on the driver, however long its text is.
    """
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    shares = labelled.groupBy("lang").count().select("lang", (F.lit(float(per_language)) / F.col("count")).alias("share"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    picked = labelled.select("doc_id", "lang").join(shares, "lang").where(place < F.col("share"))
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).select("doc_id").distinct()
    sample = labelled.join(F.broadcast(picked), "doc_id", "left_semi")
    rows = sample.select("lang", "text").mapInPandas(_count_vectors, "lang string, counts binary").toPandas()
    if rows.empty:
        return None
    held = labelled.select("text").mapInPandas(_holding_texts, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    by_bucket = held.toPandas().set_index("bucket")["n"].reindex(range(-1, BUCKETS)).to_numpy()
    weights = np.log((1 + by_bucket[0]) / (1 + by_bucket[1:])) + 0.05

    centroids, languages, least = [], [], []
    for lang, own in rows.sort_values(["lang", "counts"]).groupby("lang"):
        vectors = np.stack([_vector(np.frombuffer(c, np.float32), weights) for c in own["counts"]])
        found, nearest = _clusters(vectors, k)
        likeness = (vectors * found[nearest]).sum(1)
        for c in np.unique(nearest):
            centroids.append(found[c])
            languages.append(lang)
            least.append(likeness[nearest == c].min() * 0.8)
    return LanguageModel(weights, np.stack(centroids), languages, np.array(least))


def language(text: Column, model: LanguageModel | None) -> Column:
    """Language of each whole text: ``lang``, ``score`` (cosine, 0 to 1) and ``accepted``.

    A null text, or one without a letter, is ``und`` with score 0 and not
    accepted; so is every text if there is no model.
    """
    shared = SparkSession.active().sparkContext.broadcast(model and tuple(model))

    @F.pandas_udf("lang string, score double, accepted boolean")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value and LanguageModel(*shared.value)
        for texts in batches:
            found = []
            for text in texts:
                if model is None or not _has_letter(text):
                    found.append((UNKNOWN, 0.0, False))
                    continue
                likeness = model.centroids @ _vector(trigram_counts(text), model.weights)
                best = int(likeness.argmax())
                found.append((model.languages[best], float(np.clip(likeness[best], 0, 1)), bool(likeness[best] >= model.least[best])))
            yield pd.DataFrame(found, columns=["lang", "score", "accepted"])

    return nearest(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; one in three documents, by a checksum of its id, is held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")
