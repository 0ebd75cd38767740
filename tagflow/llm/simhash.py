"""Near-duplicate documents by SimHash fingerprints, looked up through a Golay code.

A fingerprint has 64 bits, cut into segments of 23, 23 and 18. If two
fingerprints differ in at most four bits, at least two segments differ in at
most two. The binary Golay code puts every 23-bit word within three bits of
exactly one codeword. The codewords nearest to a word and to its 23 neighbours
number one or six, and two words within two bits of each other share one of
them. So each pair of segments gives a fingerprint up to 36 keys, and documents
to be linked meet under one of these. There the bit distance is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.llm.graph import connected_components, cut_lineage
from tagflow.shipping import ship_by_value

ship_by_value(__name__)

#: The most differing bits that the keys are sure to find.
MAX_BITS = 4
#: First bit and length of each segment.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
GENERATOR = 0b110001110101


def fingerprint_of(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles of a text, as a signed 64-bit number; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[shingle - 1:] or [len(joined)]
    total = np.zeros(64, np.int64)
    for at in range(0, len(ends), 50_000):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[at:at + 50_000], ends[at:at + 50_000])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > len(ends), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle: int = 4) -> Column:
    """SimHash fingerprint of each whole text over shingles of ``shingle`` words.

    Only A-Z are lower-cased and only ASCII white space ends a word. A text of
    fewer words is one shingle; null and texts without words have fingerprint 0.
    """

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return fingerprints(text)


def _decoder() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of each 12-bit message under the generator, and the error that each remainder stands for."""
    remainders = np.zeros(1 << 12, np.int64)
    for bit in range(12):
        left = 1 << bit + 11
        for shift in range(11, -1, -1):
            if left >> shift + 11 & 1:
                left ^= GENERATOR << shift
        remainders[1 << bit:2 << bit] = remainders[:1 << bit] ^ left
    errors = np.zeros(1 << 11, np.int64)
    for n in range(1, 4):
        for places in combinations(range(23), n):
            error = sum(1 << p for p in places)
            errors[remainders[error >> 11] ^ error & 0x7FF] = error
    return remainders, errors


DECODER = _decoder()


def differing_bits(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    """In how many bits fingerprints differ; they are counted without a sign, or the top bit would turn all others round."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def codewords_near(words: np.ndarray, n_bits: int = 23) -> np.ndarray:
    """Numbers of the codewords nearest to the neighbours of each word, one row a word, filled up with -1."""
    remainders, errors = DECODER
    near = words[:, None] ^ (1 << np.arange(n_bits))
    found = np.sort((near ^ errors[remainders[near >> 11] ^ near & 0x7FF]) >> 11, axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    return -np.sort(-found, axis=1)[:, :6]


def keys_of(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which fingerprints are stored, each with the number of its fingerprint."""
    bits = fingerprints.view(np.uint64)
    near = [codewords_near((bits >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64), n) for at, n in SEGMENTS]
    keys, owners = [], []
    for kind, (i, j) in enumerate(combinations(range(3), 2)):
        a, b = near[i][:, :, None], near[j][:, None, :]
        held = (a >= 0) & (b >= 0)
        keys.append((kind << 24 | a << 12 | b)[held])
        owners.append(np.nonzero(held)[0])
    return np.concatenate(keys), np.concatenate(owners)


def _keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 2000):
            own = batch["fingerprint"].to_numpy()[at:at + 2000]
            keys, owners = keys_of(own)
            yield pd.DataFrame({"key": keys.astype(np.int32), "fingerprint": own[owners]})


def _spanning_links(near: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is within ``max_bits`` of each other in one large bucket, each fingerprint being reached once."""
    left = near
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            x = reached.pop()
            close = differing_bits(left, x) <= max_bits
            if close.any():
                new = left[close]
                yield np.full(len(new), x), new
                reached.extend(new)
                left = left[~close]


def _links_in_buckets(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within buckets; ``keys`` is sorted and no bucket is cut."""
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    sizes = np.diff(edges)
    for a, n in zip(edges[:-1][sizes > 32], sizes[sizes > 32], strict=True):
        yield from _spanning_links(prints[a:a + n], max_bits)
    few = np.repeat((sizes > 1) & (sizes <= 32), sizes)
    keys, prints = keys[few], prints[few]
    for lag in range(1, 32):
        same = np.flatnonzero(keys[lag:] == keys[:-lag])
        if not len(same):
            break
        close = same[differing_bits(prints[same], prints[same + lag]) <= max_bits]
        yield prints[close], prints[close + lag]


class _Joined:
    """Which fingerprints a task has connected so far, so that it reports no link twice."""

    def __init__(self) -> None:
        self.above: dict[int, int] = {}

    def top(self, x: int) -> int:
        while (up := self.above.get(x, x)) != x:
            self.above[x] = x = self.above.get(up, up)
        return x

    def new(self, a: int, b: int) -> bool:
        a, b = self.top(a), self.top(b)
        self.above[a] = b
        return a != b


def _verified(max_bits: int):
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        joined, kept = _Joined(), []

        def settled(keys: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
            if len(joined.above) > 1_000_000:
                joined.above.clear()
            found = [(a, b) for a, b in _links_in_buckets(keys, prints, max_bits)]
            pairs = np.unique(np.array([np.concatenate(x) for x in zip(*found)]), axis=1) if found else np.zeros((2, 0), np.int64)
            return pd.DataFrame([p for p in pairs.T.tolist() if joined.new(*p)], columns=["a", "b"], dtype="int64")

        for batch in batches:
            keys, prints = batch["key"].to_numpy(), batch["fingerprint"].to_numpy()
            if kept and kept[0][0][0] == keys[-1]:
                kept.append((keys, prints))
                continue
            last = int(np.searchsorted(keys, keys[-1]))
            kept.append((keys[:last], prints[:last]))
            yield settled(*map(np.concatenate, zip(*kept)))
            kept = [(keys[last:], prints[last:])]
        if kept:
            yield settled(*map(np.concatenate, zip(*kept)))

    return links


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    ``docs`` needs ``doc_id`` and ``text``. Returns ``doc_id``, ``fingerprint`` (a
    signed number) and ``component_id``, the smallest id reachable. Copies share a
    fingerprint and are looked up once. A null id keeps its row but names no component.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    prints = cut_lineage(docs.select("doc_id", simhash(F.col("text"), shingle).alias("fingerprint")))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    keyed = first.select("fingerprint").mapInPandas(_keyed, "key int, fingerprint long")
    links = keyed.repartition("key").sortWithinPartitions("key").mapInPandas(_verified(max_bits), "a long, b long")
    roots = connected_components(links)
    rooted = first.join(roots, first["fingerprint"] == roots["node"], "left").select(
        F.col("fingerprint").alias("own"), "first_id", F.coalesce("root", "fingerprint").alias("root"))
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = rooted.select("own", "root").join(ids, "root").select("own", "component_id")
    return prints.join(component, prints["fingerprint"] == component["own"]).select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    Rows without an id stay. Rows that repeat an id count as one document.
    """
    groups = near_duplicates(docs, shingle, max_bits)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (hexadecimal) and component of every document."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
