"""Fingerprints of documents that add up over paragraphs.

A document is taken as a multiset of paragraphs. Each paragraph has a wide
vector: sums of hashes, modulo 2**32, of the whole paragraph and of the runs of
three words that start at each of its words. A document's fingerprint is the sum of these vectors, so the order of
paragraphs doesn't matter, equal multisets have equal fingerprints, and a paragraph
is put in or taken out by adding or subtracting its vector. The hash bits of the word
runs also make the angle between two fingerprints tell how much they share.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Sums of the paragraphs' own hashes, in 32-bit parts.
N_WHOLE = 4
#: Each hash of a word run counts bits in 64 places, two to a sum.
N_SUMS = 32
#: Matches before each word and captures it with the two behind it, as far as the paragraph has them.
WORD_RUN = r"(?<!\S)(?=(\S+(?:[^\S\n]+\S+){0,2}))"
#: So many runs are first counted in eight places to a sum, a byte each.
RUNS_PER_PART = 127
LOW = 0xFFFFFFFF


def _modulo(total: Column) -> Column:
    return total.bitwiseAND(F.lit(LOW))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text as an array of numbers below 2**32.

    The first number counts word runs, the next four sum the hashes of whole
    paragraphs, the others count hash bits of word runs. Null counts as empty.
    All of it is computed within the row, so nothing is shuffled.
    """
    zero = F.lit(0).cast("long")
    total = lambda numbers, part: F.aggregate(numbers, zero, lambda n, x: n + part(x))
    text = F.coalesce(text, F.lit(""))

    def whole_sums(hashes: Column) -> Column:
        return F.array(*[_modulo(total(hashes, part)) for part in (
            lambda h: h["a"].bitwiseAND(F.lit(LOW)), lambda h: F.shiftrightunsigned(h["a"], 32),
            lambda h: h["b"].bitwiseAND(F.lit(LOW)), lambda h: F.shiftrightunsigned(h["b"], 32))])

    def in_bytes(hashes: Column) -> Column:
        places = F.lit(0x0101010101010101)
        return F.array(*[total(hashes, lambda h, i=i: F.shiftrightunsigned(h, i).bitwiseAND(places)) for i in range(8)])

    def bit_sums(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(hashes), F.lit(1)), F.lit(RUNS_PER_PART))
        return _once(F.transform(starts, lambda at: in_bytes(F.slice(hashes, at, F.lit(RUNS_PER_PART)))), lambda parts: F.concat(
            F.array(F.size(hashes).cast("long")), *[_halves(total(parts, lambda p, i=i: F.shiftrightunsigned(
                F.get(p, F.lit(i % 8)), i // 8 * 8).bitwiseAND(F.lit(0xFF << 32 | 0xFF)))) for i in range(N_SUMS)]))

    paragraphs = F.transform(F.split(text, "\n"), lambda p: F.struct(F.xxhash64(p).alias("a"), F.xxhash64(p, F.lit(1)).alias("b")))
    runs = F.transform(F.regexp_extract_all(text, F.lit(WORD_RUN), F.lit(1)), lambda run: F.xxhash64(run))
    return _once(F.struct(_once(paragraphs, whole_sums).alias("whole"), _once(runs, bit_sums).alias("bits")),
                 lambda s: F.concat(F.slice(s["bits"], 1, 1), s["whole"], F.slice(s["bits"], 2, 2 * N_SUMS)))


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "vector") -> DataFrame:
    """``docs`` with a text column replaced by its fingerprint."""
    return docs.select(*[c for c in docs.columns if c != text], fingerprint(F.col(text)).alias(name))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used: as the one element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _halves(total: Column) -> Column:
    """The two 32-bit numbers of a 64-bit one, the lower first."""
    return _once(total, lambda n: F.array(_modulo(n), F.shiftrightunsigned(n, 32)))


def add(a: Column, b: Column) -> Column:
    """Fingerprint of two multisets of paragraphs together."""
    return F.zip_with(a, b, lambda x, y: _modulo(x + y))


def subtract(a: Column, b: Column) -> Column:
    """Fingerprint of what is left of ``a`` without the paragraphs of ``b``."""
    return F.zip_with(a, b, lambda x, y: _modulo(x - y))


def as_text(vector: Column) -> Column:
    """A fingerprint as hexadecimal digits, eight for each number."""
    return F.array_join(F.transform(vector, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """From 0 (nothing in common, as far as 64 bit places can tell) to 1 (equal fingerprints).

    A word run adds or subtracts one in each place, by its hash bits. Runs that only
    one document has cancel out in the product of the two vectors.
    """
    def signed(v: Column) -> Column:
        return F.transform(F.slice(v, N_WHOLE + 2, 2 * N_SUMS), lambda x: 2.0 * x - F.get(v, F.lit(0)))

    def product(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda n, p: n + p)

    cosine = F.try_divide(product(signed(a), signed(b)), F.sqrt(product(signed(a), signed(a)) * product(signed(b), signed(b))))
    return F.when(a == b, 1.0).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.coalesce(cosine, F.lit(0.0)))))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, as text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return docs.select("doc_id", as_text(fingerprint(F.col("text"))).alias("fingerprint"))
