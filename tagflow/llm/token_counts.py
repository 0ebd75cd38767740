"""Count subword tokens of texts under a unigram model.

The model splits a text into the pieces of a vocabulary so that the sum of
their log-probabilities is highest. Texts are cut into pre-tokens (words with
the space before them), and the distinct pre-tokens of many texts form a trie.
The best score of a prefix depends on nothing behind it, so each trie node is
scored once for all words that begin with it, and all nodes of the same depth are
scored together. A word's token count is then read from its last node.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.shipping import ship_by_value

ship_by_value(__name__)

SPACE = "▁"
#: Whether a character is white space; behind these there is none.
IS_WHITE = np.array([chr(c).isspace() for c in range(0x3002)])
#: Texts with so many characters are counted together, which bounds a task's memory.
PART_CHARS = 1 << 23
#: Of the distinct words in these, so many characters are scored together: scoring takes many times their room.
SCORED_CHARS = 1 << 18
#: Characters are hashed as the digits of a number to this base.
HASH_BASE = 0x9E3779B97F4A7C15


def piece_scores(model_file: str) -> dict[str, float]:
    """Log-probability of each ordinary piece of a SentencePiece vocabulary file.

    The file lists pieces from frequent to rare but has no probabilities, so
    the n-th piece gets the n-th share of a Zipf distribution.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = log(sum(1 / n for n in range(1, len(pieces) + 1)))
    return {piece: -log(n) - total for n, piece in enumerate(pieces, 1)}


class PrefixTrie:
    """Token counts of many pre-tokens at once, character by character.

    A character without a piece costs one token per UTF-8 byte, each rarer than
    any piece. Of equal scores the one with the shorter last piece wins.
    """

    def __init__(self, scores: dict[str, float]) -> None:
        #: Every ending of a piece, with the piece's score if it is one itself.
        endings = {p[i:]: float("-inf") for p in scores for i in range(1, len(p))} | scores
        self.longest = max(map(len, scores))
        self.byte_score = min(scores.values()) - 1
        self.powers = np.array([pow(HASH_BASE, i, 1 << 64) for i in range(self.longest)], "uint64")
        chars = np.array(list(endings), f"<U{self.longest}").view("<u4").reshape(len(endings), -1).astype("uint64")
        hashes = np.zeros(len(endings), "uint64")
        for column in chars.T:
            hashes = np.where(column > 0, hashes * np.uint64(HASH_BASE) + column, hashes)
        # An ending stands in the slot that its hash leads to, or in the next free one.
        self.shift = np.uint64(62 - len(endings).bit_length())
        n_slots = (1 << 64 - int(self.shift)) + len(endings)
        self.hashes, self.scores = np.zeros(n_slots, "uint64"), np.zeros(n_slots)
        for value, slot, score in zip(hashes, self._slot(hashes).tolist(), endings.values()):
            while self.hashes[slot]:
                slot += 1
            self.hashes[slot], self.scores[slot] = value, score

    def _slot(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes * np.uint64(HASH_BASE) >> self.shift).astype("int64")

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slots of the endings with these hashes, and whether there are such endings."""
        slots = self._slot(hashes)
        held = self.hashes[slots]
        while len(other := np.flatnonzero((held != hashes) & (held != 0))):
            slots[other] += 1
            held[other] = self.hashes[slots[other]]
        return slots, held == hashes

    def insert(self, word: str) -> int:
        """The token count of one pre-token."""
        return int(self.count(_codes(word), np.array([0]))[0])

    def count(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Token counts of the pre-tokens that begin at ``starts``. Those with a common beginning should follow each other."""
        n_bytes = 1 + (codes >= 0x80).astype("int64") + (codes >= 0x800) + (codes >= 0x10000)
        sizes = np.diff(starts, append=len(codes))
        # Of the prefix that ends with a character.
        best, tokens = np.empty(len(codes)), np.empty(len(codes), "int64")
        at, left, node, length = starts, sizes, np.zeros(len(starts), "int64"), 1
        while len(at):
            chars, new = codes[at], np.ones(len(at), bool)
            new[1:] = (node[1:] != node[:-1]) | (chars[1:] != chars[:-1])
            node = np.cumsum(new) - 1
            most, count = self._score(codes, n_bytes, at[new], length, best, tokens)
            best[at], tokens[at] = most[node], count[node]
            longer = left > length
            at, left, node, length = at[longer] + 1, left[longer], node[longer], length + 1
        return tokens[starts + sizes - 1]

    def _score(self, codes: np.ndarray, n_bytes: np.ndarray, ends: np.ndarray, length: int, best: np.ndarray,
               tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best scores and token counts of prefixes with ``length`` characters, from those of shorter ones."""
        most, count = n_bytes[ends] * self.byte_score, n_bytes[ends]
        if length > 1:
            most, count = best[ends - 1] + most, tokens[ends - 1] + count
        which, hashes = np.arange(len(ends)), np.zeros(len(ends), "uint64")
        for size in range(1, min(length, self.longest) + 1):
            hashes = hashes + codes[ends - (size - 1)] * self.powers[size - 1]
            slots, found = self._find(hashes)
            which, hashes, ends, slots = which[found], hashes[found], ends[found], slots[found]
            if not len(which):
                break
            score, n = self.scores[slots], np.ones(len(which), "int64")
            if size < length:
                score, n = score + best[ends - size], n + tokens[ends - size]
            better = score > most[which]
            most[which[better]], count[which[better]] = score[better], n[better]
        return most, count


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype("uint64")


def _count_words(words: list[str], trie: PrefixTrie) -> np.ndarray:
    """Token counts of ``words`` with a space before each; they hold no spaces, but may hold other white space."""
    codes = _codes(" " + " ".join(words))
    space, white = codes == ord(" "), IS_WHITE[np.minimum(codes, len(IS_WHITE) - 1)]
    # White space is a pre-token of its own, except for a space that has a word behind it.
    begins = white.copy()
    begins[1:] |= white[:-1] & ~space[:-1]
    starts = np.flatnonzero(begins)
    counts = trie.count(np.where(space, np.uint64(ord(SPACE)), codes), starts)
    return np.add.reduceat(counts, np.flatnonzero(space[starts]))


def _parts(lengths: np.ndarray, most: int) -> Iterator[slice]:
    """Neighbours that have about ``most`` characters together."""
    upto = np.cumsum(lengths, dtype="int64") // most
    starts = [0, *(np.flatnonzero(np.diff(upto)) + 1).tolist(), len(lengths)]
    return map(slice, starts[:-1], starts[1:])


def _count_texts(texts: pa.Array, trie: PrefixTrie) -> np.ndarray:
    """Token counts of texts, of which empty ones count as a space; each distinct word is scored once."""
    split = pc.split_pattern(texts, " ")
    words = split.flatten().dictionary_encode()
    order = pc.sort_indices(words.dictionary)
    counts = np.empty(len(order), "int64")
    for part in _parts(pc.utf8_length(words.dictionary).to_numpy()[order], SCORED_CHARS):
        counts[order[part].to_numpy()] = _count_words(words.dictionary.take(order[part]).to_pylist(), trie)
    upto = np.concatenate([[0], np.cumsum(counts[words.indices.to_numpy()])])
    ends = np.cumsum(pc.fill_null(pc.list_value_length(split), 0).to_numpy())
    return np.diff(upto[ends], prepend=0)


def _counts_in_batches(batches: Iterator[pd.Series], scores: dict[str, float]) -> Iterator[pd.Series]:
    trie = PrefixTrie(scores)
    for texts in batches:
        # Series.str would hold on to its texts until Python's garbage is collected.
        lengths = texts.map(len, na_action="ignore").to_numpy("int64", na_value=0)
        counts = [_count_texts(pa.array(texts.iloc[part], pa.large_string()), trie) for part in _parts(lengths, PART_CHARS)]
        yield pd.Series(np.where(lengths > 0, np.concatenate(counts), 0), dtype="int64")


def token_count(text: Column, scores: dict[str, float]) -> Column:
    """Number of tokens of each text, a space being put before it; null and empty texts have none."""
    spark = SparkSession.active()
    shared = spark.sparkContext.broadcast(scores)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return _counts_in_batches(batches, shared.value)

    return count(text)


def default_model_file() -> str:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_token_counts(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Token count of every document."""
    scores = piece_scores(model_file or default_model_file())
    return spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", token_count(F.col("text"), scores).alias("n_tokens"))
