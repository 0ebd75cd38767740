"""Score texts for toxicity with a support vector machine on subsequence kernels.

Insults vary: endings change, characters are put between others. The kernel of
two words therefore counts the runs of four characters they share in order, gaps
allowed and discounted. A few landmark words span the space that the machine
works in (Nyström), so the learned weights fold into one table over such runs and
a word's score is a sum of look-ups.

Labels mark whole documents. A document is toxic if one of its words is, so
training starts from words that toxic documents alone share, sets them against
the words of clean ones, fits, and takes in what the machine finds beside them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.shipping import ship_by_value

ship_by_value(__name__)

SPAN, DECAY = 5, 0.6
#: Offsets of the second, third and fourth character of a subsequence, and its weight.
PATTERNS = [(a, b, c, DECAY ** (c - 3)) for c in range(3, SPAN + 1) for a in range(1, c) for b in range(a + 1, c)]
#: Size of the table that the subsequences are hashed into.
KEY_BITS = 20
LONGEST_WORD = 40
#: Longer lists are scored in parts, which bounds memory.
WORDS_AT_ONCE = 10_000
NOT_LETTERS = re.compile(r"[\W\d_]+")


class ToxicityModel(NamedTuple):
    """Weights by subsequence, the machine's offset, and the slope and offset from margin to probability."""

    weights: np.ndarray
    offset: float
    slope: float
    middle: float


def words_of(text: str | None) -> set[str]:
    """Distinct lower-case words, without marks and digits inside them; letters standing alone in a row form a word."""
    raw = (text or "").lower().split()
    words = set(raw)
    if sum(len(w) <= 2 for w in words) > 2:
        for alone, run in groupby(raw, lambda w: len(w) == 1):
            if alone and len(run := list(run)) > 3:
                words.add("".join(run))
    return words


def _letters(word: str) -> str:
    return word if word.isalpha() else NOT_LETTERS.sub("", word)


def _keys(words: Sequence[str]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, float]]]:
    """Lengths of the marked words, and for each gap pattern the words' numbers, keys and weight."""
    marked = ["`" + w + "{" for w in words]  # the characters before a and after z
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    codes = np.where((codes >= 96) & (codes < 124), codes - 96, 28 + codes % 36)
    lengths = np.array([len(m) for m in marked])
    owner = np.repeat(np.arange(len(words)), lengths)
    found = []
    for a, b, c, weight in PATTERNS:
        at = np.flatnonzero(owner[:-c] == owner[c:])
        key = ((codes[at] << 6 | codes[at + a]) << 6 | codes[at + b]) << 6 | codes[at + c]
        found.append((owner[at], key * 0x9E3779B1 >> 12 & (1 << KEY_BITS) - 1, weight))
    return lengths, found


def _norms(lengths: np.ndarray) -> np.ndarray:
    """Length of a word's vector if no subsequence repeats; it depends on the number of characters alone."""
    return np.sqrt(sum(np.maximum(lengths - c, 0) * weight ** 2 for _, _, c, weight in PATTERNS) + 1e-9)


def margins(words: Sequence[str], weights: np.ndarray, offset: float) -> np.ndarray:
    """Signed distance of each word from the machine's boundary."""
    if not len(words):
        return np.zeros(0)
    if len(words) > WORDS_AT_ONCE:
        return np.concatenate([margins(words[at:at + WORDS_AT_ONCE], weights, offset) for at in range(0, len(words), WORDS_AT_ONCE)])
    lengths, found = _keys(words)
    total = np.zeros(len(words))
    for owner, keys, weight in found:
        total += np.bincount(owner, weights[keys] * weight, len(words))
    return total / _norms(lengths) + offset


def _kernel(words: Sequence[str], landmarks: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kernel of words with landmarks, and the landmarks' own vectors over the keys they hold."""
    lengths, found = _keys(landmarks)
    held = np.unique(np.concatenate([keys for _, keys, _ in found]))
    column = np.full(1 << KEY_BITS, len(held))
    column[held] = np.arange(len(held))
    vectors = np.zeros((len(held) + 1, len(landmarks)))
    for owner, keys, weight in found:
        np.add.at(vectors, (column[keys], owner), weight)
    vectors /= _norms(lengths)
    out = np.zeros((len(words), len(landmarks)))
    for at in range(0, len(words), 200):
        part = words[at:at + 200]
        lengths, found = _keys(part)
        sums = np.zeros((len(part), len(held) + 1))
        for owner, keys, weight in found:
            np.add.at(sums, (owner, column[keys]), weight)
        out[at:at + 200] = sums @ vectors / _norms(lengths)[:, None]
    return out, vectors[:-1], held


def _fit_svm(x: np.ndarray, y: np.ndarray, times: np.ndarray, cost: float = 200.0, steps: int = 400) -> np.ndarray:
    """Linear machine with squared hinge loss, by accelerated gradient steps; the last weight is the offset.

    ``times`` says how often each row counts; both classes weigh the same in all.
    """
    x = np.hstack([x, np.ones((len(x), 1))])
    share = cost * times / np.where(y > 0, times[y > 0].sum(), times[y < 0].sum())
    rate = 1 / (1 + 2 * np.linalg.norm(x * np.sqrt(share)[:, None], 2) ** 2)
    w = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (ahead - 2 * x.T @ (share * slack * y))
        w, ahead = new, new + step / (step + 3) * (new - w)
    return w


def _fit_sigmoid(top: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the margin's logistic curve; the middle is the cut with the fewest errors."""
    order = np.argsort(top)
    values, labels = top[order], toxic[order]
    missed = np.concatenate([[0], np.cumsum(labels)])
    wrong = np.concatenate([np.cumsum((~labels)[::-1])[::-1], [0]])
    edges = np.concatenate([[values[0] - 1], values, [values[-1] + 1]])
    errors = missed + wrong
    best = np.flatnonzero(errors <= errors.min() + 1e-12)
    cut = best[np.argmax(edges[best + 1] - edges[best])]
    return 4.0, float((edges[cut] + edges[cut + 1]) / 2)


def _marked_words(bad: Counter, good: Counter, share: float) -> set[str]:
    """Words that only toxic documents hold, and more of them than chance explains.

    A word of k documents is found in toxic ones alone with probability share ** k.
    It is taken if less than one such word is to be expected among all words as common.
    """
    only = Counter(n for w, n in bad.items() if w not in good)
    common = Counter(bad[w] + good[w] for w in bad.keys() | good.keys())
    least = next(k for k in range(1, 10_000) if share ** k * sum(n for c, n in common.items() if c >= k) < 1)
    return {w for w, n in bad.items() if n >= least and w not in good} if any(n >= least for n in only) else set()


def train(texts: Sequence[str], toxic: Sequence[bool], n_landmarks: int = 160, rounds: int = 4, seed: int = 7) -> ToxicityModel | None:
    """Fit a model to labelled documents; None if either class is missing."""
    toxic = np.asarray(toxic, bool)
    bags = [sorted({v[:LONGEST_WORD] for w in words_of(t) if len(v := _letters(w)) > 2}) for t in texts]
    kept = [i for i, b in enumerate(bags) if b]
    bags, toxic = [bags[i] for i in kept], toxic[kept]
    if not toxic.any() or toxic.all():
        return None
    rng = np.random.default_rng(seed)
    bad = Counter(w for b, t in zip(bags, toxic, strict=True) if t for w in b)
    good = Counter(w for b, t in zip(bags, toxic, strict=True) if not t for w in b)
    clean = np.array(sorted(good))
    marked = _marked_words(bad, good, toxic.mean())
    if not marked:
        return None
    against = rng.choice(clean, min(4000, len(clean)), replace=False)
    for turn in range(rounds):
        wanted = sorted(marked, key=lambda w: (-bad[w], w))[:n_landmarks // 2]
        landmarks = wanted + list(rng.choice(against, min(n_landmarks - len(wanted), len(against)), replace=False))
        positive = sorted(marked)
        features, vectors, held = _kernel([*positive, *against], landmarks)
        values, axes = np.linalg.eigh(vectors.T @ vectors)
        root = axes / np.sqrt(np.maximum(values, 1e-3)) @ axes.T
        times = np.array([float(bad[w]) for w in positive] + [1.0] * len(against))
        w = _fit_svm(features @ root, np.repeat([1.0, -1.0], [len(positive), len(against)]), times)
        weights = np.zeros(1 << KEY_BITS)
        weights[held] = vectors @ (root @ w[:-1])
        if turn < rounds - 1:
            unseen = [w for w in bad if w not in good]
            marked |= {unseen[i] for i in np.flatnonzero(margins(unseen, weights, w[-1]) > 0.3)}
            hard = clean[np.argsort(-margins(list(clean), weights, w[-1]))[:1500]]
            against = np.unique(np.concatenate([against, hard]))
    top = np.array([margins(b, weights, w[-1]).max() for b in bags])
    return ToxicityModel(weights.astype(np.float32), float(w[-1]), *_fit_sigmoid(top, toxic))


def _scores_in_batches(batches: Iterator[pd.Series], model: ToxicityModel | None) -> Iterator[pd.Series]:
    for texts in batches:
        if model is None:
            yield pd.Series(np.zeros(len(texts)))
            continue
        top = np.full(len(texts), -2.0)
        known: dict[str, float] = {}
        bags: list[tuple[int, set[str]]] = []

        def settle() -> None:
            new = list(set().union(*(b for _, b in bags)).difference(known))
            if new:
                pieces = [(i, v[at:at + LONGEST_WORD]) for i, w in enumerate(new) if len(v := _letters(w)) > 2
                          for at in range(0, max(len(v) - 9, 1), LONGEST_WORD - 10)]
                best = np.full(len(new), -2.0)
                np.maximum.at(best, [i for i, _ in pieces], margins([p for _, p in pieces], model.weights, model.offset))
                known.update(zip(new, best.tolist(), strict=True))
            for row, bag in bags:
                top[row] = max(map(known.__getitem__, bag), default=-2.0)
            bags.clear()

        waiting = 0
        for row, text in enumerate(texts):
            bags.append((row, words_of(text)))
            waiting += len(bags[-1][1])
            if waiting > 50_000:
                settle()
                waiting = 0
                if len(known) > 300_000:
                    known.clear()
        settle()
        yield pd.Series(1 / (1 + np.exp(-model.slope * (top - model.middle))))


def toxicity_score(text: Column, model: ToxicityModel | None) -> Column:
    """Probability-like score from 0 to 1 for each whole text; at 0.5 and above it counts as toxic.

    The most suspicious word decides. A text without words, or null, gets a
    score near 0, and so does every text if there is no model.
    """
    shared = SparkSession.active().sparkContext.broadcast(model and tuple(model))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return _scores_in_batches(batches, shared.value and ToxicityModel(*shared.value))

    return score(text)


def train_on_labels(docs: DataFrame, labels: DataFrame, toxic_docs: int = 1500, clean_docs: int = 4500, longest: int = 20_000) -> ToxicityModel | None:
    """Fit a model to a bounded sample of labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; nulls are passed over). The
    sample holds at most ``toxic_docs`` and ``clean_docs`` documents, picked by a
    hash of their ids, without texts of more than ``longest`` characters, so that it
    fits the driver whatever the size of the tables.
    """
    marked = labels.where("doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("is_toxic"))
    pick = lambda kind, most: marked.where(F.col("is_toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = docs.select("doc_id", "text").where(F.length("text") <= longest).join(F.broadcast(pick(0, clean_docs).union(pick(1, toxic_docs))), "doc_id")
    rows = sample.orderBy("doc_id", "text", "is_toxic").toPandas()
    return train(rows["text"].tolist(), rows["is_toxic"].eq(1).tolist())


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; one in five documents, by a checksum of its id, is held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_on_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
