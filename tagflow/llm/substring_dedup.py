"""Take passages out of documents that an earlier document, or an earlier place of the same one, has word for word.

A passage is found by its windows of consecutive words. To bring equal windows together
without comparing every document with every other one, each window goes by its
anchor, the first run of words in it with the smallest hash. Neighbouring windows mostly have
their anchor in the same place and are sent as one stretch of text. A stretch whose anchor occurs nowhere
else can't hold a repeat, and stays where it is.

Each shard, that is all stretches of many anchors, gets a compressed full-text index: the
Burrows-Wheeler transform of the stretches, its words held in a wavelet matrix. The
stretches are then searched in it backwards, word by word, which gives for each of their
windows the places where the same words stand. Where one of these comes earlier, the
window is a repeat.

Within the index, a word is a 32-bit hash. Two windows with one word different are taken
for equal with a chance of 1 in 4 billion, others far less likely still.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.shipping import ship_by_value

ship_by_value(__name__)

WINDOW = 20
#: Words in an anchor.
RUN = 8
#: Places that anchors are counted in, split into slices; the table takes 128 MB at most, for a corpus of any size.
PLACE_BITS, SLICE_BITS = 30, 24
#: An anchor with more stretches than this is common. Its windows are sent one by one, each as its own anchor.
COMMON = 50_000
#: Words in a shard; one anchor's stretches are never parted.
SHARD_WORDS = 1_500_000
BYTES_AT_ONCE = 1 << 20
FACTOR, MIXER = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9
#: Stands for the id of a document without one.
LAST = 2 ** 63 - 1
BLANK = np.isin(np.arange(256), [32, *range(9, 14)])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(MIXER)
    return x ^ x >> np.uint64(29)


class WordHasher:
    """Hashes of a text's words, from running sums over its bytes."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        self.powers, self.inverses = (np.full(n, x, np.uint64) for x in (FACTOR, pow(FACTOR, -1, 1 << 64)))
        self.powers[0] = self.inverses[0] = 1
        self.powers, self.inverses = np.cumprod(self.powers), np.cumprod(self.inverses)

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        if len(data) > len(self.powers):
            self._grow(max(len(data), 1 << 16))
        edges = np.flatnonzero(np.diff(np.concatenate([[True], BLANK[data], [True]]))).reshape(-1, 2)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * self.powers[:len(data)])])
        return _mixed((sums[edges[:, 1]] - sums[edges[:, 0]]) * self.inverses[edges[:, 0]])

    def words(self, text: str | None) -> np.ndarray:
        """One 64-bit hash for each word; only ASCII white space ends a word."""
        data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
        found, at = [], 0
        while len(data) - at > BYTES_AT_ONCE:
            blanks = np.flatnonzero(BLANK[data[at + 1:at + BYTES_AT_ONCE]])
            if not len(blanks):  # a word that is longer than the piece
                blanks = np.flatnonzero(BLANK[data[at + 1:]])[:1]
                if not len(blanks):
                    break
            end = at + 1 + int(blanks[-1])
            found.append(self._hashes(data[at:end]))
            at = end
        return np.concatenate([*found, self._hashes(data[at:])])


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor of each stretch of a text; the windows of a stretch have their anchor in the same place."""
    n = len(words) - window + 1
    if n < 1:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    run = min(RUN, window)
    runs = np.zeros(len(words) - run + 1, np.uint64)
    for i in range(run):
        runs = runs * np.uint64(FACTOR) + words[i:i + len(runs)]
    least, width = _mixed(runs), 1
    place = np.arange(len(least), dtype=np.int32)
    while width < window - run + 1:
        step = min(width, window - run + 1 - width)
        later = least[step:] < least[:-step]
        least, place = (np.where(later, x[step:], x[:-step]) for x in (least, place))
        width += step
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    return first, np.diff(np.append(first, n)), least[first]


def _places(window: int):
    """Places of all anchors, by slices of the table."""

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()

        def dealt(found: list[np.ndarray]) -> pd.DataFrame:
            place = np.sort(np.concatenate(found) >> np.uint64(64 - PLACE_BITS)).astype(np.int64)
            ends = np.searchsorted(place, np.arange((1 << PLACE_BITS - SLICE_BITS) + 1) << SLICE_BITS)
            rows = [(i, place[a:b].astype("<i4").tobytes()) for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if b > a]
            return pd.DataFrame(rows, columns=["slice", "places"])

        for batch in batches:
            found, size = [np.zeros(0, np.uint64)], 0
            for text in batch["text"]:
                found.append(anchors(hasher.words(text), window)[2])
                size += len(found[-1])
                if size > 2_000_000:
                    yield dealt(found)
                    found, size = [np.zeros(0, np.uint64)], 0
            yield dealt(found)

    return places


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each slice of the table, which places have several anchors, and the list of common ones."""

    def settled(number: int, counts: np.ndarray) -> pd.DataFrame:
        common = np.flatnonzero(counts > COMMON) + (number << SLICE_BITS)
        return pd.DataFrame([(zlib.compress(np.packbits(counts > 1).tobytes(), 1), common.tolist(), number)], columns=["repeated", "common", "slice"])

    number, counts = None, None
    for batch in batches:
        for own, places in zip(batch["slice"].tolist(), batch["places"], strict=True):
            if own != number:
                if counts is not None:
                    yield settled(number, counts)
                number, counts = own, np.zeros(1 << SLICE_BITS, np.int32)
            found, times = np.unique(np.frombuffer(places, "<i4") & (1 << SLICE_BITS) - 1, return_counts=True)
            counts[found] += times.astype(np.int32)
    if counts is not None:
        yield settled(number, counts)


def _stretches(shared, window: int):
    """Stretches whose anchors occur elsewhere, each text of them once for each batch of documents.

    Of equal stretches in a batch all but the first are repeats for sure, and are passed on without words.
    """

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slices, common = shared.value
        table = np.zeros(1 << PLACE_BITS - 3, np.uint8)
        for i, packed in slices.items():
            table[i << SLICE_BITS - 3:i + 1 << SLICE_BITS - 3] = np.frombuffer(zlib.decompress(packed), np.uint8)
        hasher = WordHasher()
        for batch in batches:
            batch = batch.drop_duplicates(["doc_id", "check"]).sort_values(["doc_id", "check"])
            seen, rows = set(), []
            for doc, check, text in zip(batch["doc_id"].tolist(), batch["check"].tolist(), batch["text"], strict=True):
                words = hasher.words(text)
                first, sizes, anchor = anchors(words, window)
                place = (anchor >> np.uint64(64 - PLACE_BITS)).astype(np.int64)
                held = (table[place >> 3] >> (7 - (place & 7)) & 1).astype(bool)
                small = words.astype("<u4").tobytes()
                is_common = np.isin(place, common) if len(common) else np.zeros(len(place), bool)
                for at, n, key, alone in zip(first[held].tolist(), sizes[held].tolist(), anchor[held].view(np.int64).tolist(), is_common[held].tolist()):
                    for start, size in ((i, 1) for i in range(at, at + n)) if alone else ((at, n),):
                        own = small[4 * start:4 * (start + size + window - 1)]
                        if own in seen:
                            rows.append((doc ^ start, doc, check, start, size, None))
                        else:
                            seen.add(own)
                            rows.append((zlib.crc32(own) if alone else key, doc, check, start, size, own))
                if len(rows) > 100_000:
                    yield pd.DataFrame(rows, columns=STRETCH)
                    rows = []
            yield pd.DataFrame(rows, columns=STRETCH)

    return stretches


STRETCH = ["anchor", "doc_id", "check", "start", "size", "words"]


class WaveletMatrix:
    """A sequence of numbers that counts how often one occurs before any place, held in a bit for each of their digits."""

    def __init__(self, values: np.ndarray, n_bits: int) -> None:
        self.shifts, self.levels = range(n_bits - 1, -1, -1), []
        for shift in self.shifts:
            ones = (values >> shift & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 + -len(ones) % 64, bool)), bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed[:-1]), dtype=np.int64)])
            self.levels.append((packed, before, len(ones) - int(ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])

    def place(self, values: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where each value's occurrences before ``ends`` end, when equal values stand together."""
        for shift, (packed, before, zeros) in zip(self.shifts, self.levels, strict=True):
            block = ends >> 6
            ones = before[block] + np.bitwise_count(packed[block] & (np.uint64(1) << (ends & 63).astype(np.uint64)) - np.uint64(1))
            ends = np.where(values >> shift & 1, zeros + ones, ends - ones)
        return ends


class PassageIndex:
    """Full-text index of many short texts, given as one array of word hashes and their lengths."""

    def __init__(self, words: np.ndarray, sizes: np.ndarray, window: int) -> None:
        # Each text ends with a mark of its own, smaller than all words, so that no two suffixes are equal.
        known, numbers = np.unique(words, return_inverse=True)
        self.ends = np.cumsum(sizes + 1) - 1
        self.starts = self.ends - sizes
        self.numbers = np.full(len(words) + len(sizes), -1, np.int64)
        is_word = np.ones(len(self.numbers), bool)
        is_word[self.ends] = False
        self.numbers[is_word] = numbers
        rank = self.numbers + len(sizes)
        rank[self.ends] = np.arange(len(sizes))
        self.below = np.concatenate([[0], np.cumsum(np.bincount(numbers, minlength=len(known)))]) + len(sizes)

        # Suffixes are ordered by their first word, then two, four and so on.
        n, width, same = len(rank), 1, {1: rank}
        while True:
            further = np.append(rank[width:], np.zeros(width, np.int64))
            key = rank * (n + 1) + further + 1
            self.order = np.argsort(key)
            ordered = key[self.order]
            rank = np.empty(n, np.int64)
            rank[self.order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
            width *= 2
            same[width] = rank
            if width >= window and rank[self.order[-1]] == n - 1:
                break
        self.matrix = WaveletMatrix(np.maximum(self.numbers[self.order - 1], 0), max(1, len(known).bit_length()))
        # Marks count as word 0 in the matrix; they and words of other texts' ends are left out of the count below.
        self.marks = np.concatenate([[0], np.cumsum(self.numbers[self.order - 1] < 0)])
        self.offset = self.below[:-1] - self.matrix.place(np.arange(len(known)), np.zeros(len(known), np.int64))

        # Suffixes that begin with the same ``window`` words stand together; the two runs of words below overlap.
        half = max(w for w in same if w <= window)
        changed = np.zeros(n, bool)
        for at in (0, window - half):
            own = np.append(same[half], np.full(window, -1))[self.order + at]
            changed[1:] |= own[1:] != own[:-1]
        self.group = np.cumsum(changed)

    def before(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """First of the suffixes that begin with a word and then go on as the suffix at ``ends`` does."""
        return self.offset[words] + self.matrix.place(words, ends) - np.where(words == 0, self.marks[ends], 0)

    def windows(self, window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each window of the texts: the text, the window's place in it, and the group of suffixes that begin with its words.

        All texts are searched at once, from their last words to their first.
        """
        sizes = self.ends - self.starts
        texts = np.argsort(-sizes, kind="stable")
        at = self.below[self.numbers[self.ends[texts] - 1]]
        for length in range(1, int(sizes.max(initial=0)) + 1):
            going_on = int(np.searchsorted(-sizes[texts], -length, "right"))
            texts, at = texts[:going_on], at[:going_on]
            if length > 1:
                at = self.before(self.numbers[self.ends[texts] - length], at)
            if length >= window:
                yield texts, sizes[texts] - length, self.group[at]


def repeats_in_shard(shard: pd.DataFrame, window: int) -> pd.DataFrame:
    """Words of the shard's stretches that a window covers whose words come earlier too: ``start`` and the word behind the last."""
    doc_id, check = shard["doc_id"].to_numpy(), shard["check"].to_numpy()
    order = np.lexsort((check, doc_id))
    new = np.zeros(len(order), bool)
    for x in (doc_id, check):
        new[1:] |= x[order][1:] != x[order][:-1]
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) << 32
    place += shard["start"].to_numpy(np.int64)

    sizes = shard["size"].to_numpy(np.int64) + window - 1
    index = PassageIndex(np.frombuffer(b"".join(shard["words"]), "<u4"), sizes, window)
    text, at, group = (np.concatenate(x) for x in zip(*index.windows(window), strict=True))
    first = np.full(int(group.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, group, place[text] + at)
    again = first[group] < place[text] + at
    text, at = text[again], at[again]
    order = np.lexsort((at, text))
    text, at = text[order], at[order]
    begins = np.concatenate([[True], (text[1:] != text[:-1]) | (at[1:] != at[:-1] + 1)])[:len(at)]
    ends = np.append(begins[1:], True)[:len(at)]
    found = shard.iloc[text[begins]][["doc_id", "check", "start"]].reset_index(drop=True)
    found["end"] = found["start"].to_numpy(np.int64) + at[ends] + window
    found["start"] += at[begins]
    return found


def _repeats(window: int):
    def repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by anchor; a shard ends where a new anchor begins."""
        waiting, size = [], 0
        for batch in batches:
            known = batch[batch["words"].isna()]
            yield known[["doc_id", "check", "start"]].assign(end=known["start"] + known["size"] + window - 1)
            batch = batch[batch["words"].notna()]
            while len(batch):
                sizes = np.cumsum(batch["size"].to_numpy(np.int64) + window - 1)
                anchor = batch["anchor"].to_numpy()
                may_end = np.concatenate([[not waiting or waiting[-1]["anchor"].iat[-1] != anchor[0]], anchor[1:] != anchor[:-1]])
                full = np.flatnonzero(may_end & (np.concatenate([[0], sizes[:-1]]) + size >= SHARD_WORDS))
                cut = int(full[0]) if len(full) else len(batch)
                if cut:
                    waiting.append(batch.iloc[:cut])
                    size += int(sizes[cut - 1])
                if cut < len(batch):
                    yield repeats_in_shard(pd.concat(waiting), window)
                    waiting, size = [], 0
                batch = batch.iloc[cut:]
        if waiting:
            yield repeats_in_shard(pd.concat(waiting), window)

    return repeats


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Stretches of words that come earlier too, at least ``window`` words long: ``doc_id``, ``check``, ``start`` and ``end``.

    ``check`` is a hash of the text, which tells rows with the same ``doc_id`` apart. A place comes
    earlier if its document has a smaller id (or the same and a smaller ``check``), or if it stands earlier
    in the same one; documents without an id come last. Rows equal in both count as
    one document. Stretches may overlap.
    """
    spark = docs.sparkSession
    texts = docs.where("text is not null").select(F.coalesce("doc_id", F.lit(LAST)).alias("doc_id"), F.xxhash64("text").alias("check"), "text")
    dealt = texts.select("text").mapInPandas(_places(window), "slice int, places binary")
    counted = dealt.repartition("slice").sortWithinPartitions("slice").mapInPandas(_counted, "repeated binary, common array<long>, slice int").collect()
    table = {r["slice"]: bytes(r["repeated"]) for r in counted}
    shared = spark.sparkContext.broadcast((table, np.array([x for r in counted for x in r["common"]], np.int64)))
    rows = texts.mapInPandas(_stretches(shared, window), "anchor long, doc_id long, check long, start int, size int, words binary")
    return rows.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_repeats(window), "doc_id long, check long, start int, end int")


def _without(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, spans in batches:
        rows = []
        for text, gone in zip(texts, spans, strict=True):
            words = (text or "").encode("utf-8", "surrogatepass").split()
            kept, at = [], 0
            for start, end in sorted((s["start"], s["end"]) for s in gone) if gone is not None else ():
                kept += words[at:start]
                at = max(at, end)
            kept += words[at:]
            rows.append((b" ".join(kept).decode("utf-8", "surrogatepass"), len(words), len(words) - len(kept)))
        yield pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the words of ``repeated_passages``, and with ``n_words`` (before) and ``n_removed``.

    The words that stay are joined by one space. Null texts have none and become empty. What is
    a repeat is judged by the texts as they came, not by what is left of them.
    """
    found = repeated_passages(docs, window)
    spans = found.groupBy(F.col("doc_id").alias("_doc"), F.col("check").alias("_check")).agg(F.collect_set(F.struct("start", "end")).alias("_spans"))
    joined = docs.join(spans, (F.coalesce(docs["doc_id"], F.lit(LAST)) == F.col("_doc")) & (F.xxhash64(docs["text"]) == F.col("_check")), "left")
    cleaned = F.pandas_udf(_without, "text string, n_words long, n_removed long")
    kept = [c for c in docs.columns if c not in ("n_words", "n_removed", "text")]
    return joined.select(*kept, cleaned("text", "_spans").alias("_new")).select(*kept, "_new.*")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier passages, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
