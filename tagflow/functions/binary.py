"""Decoding of raw characteristic buffers, with no calibration applied."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def reversed_hex_id(raw: Column) -> Column:
    """Bytes in reverse order as two-digit lower-case hex joined by ':'.

    01 02 03 00 00 A1 B2 C3 -> 'c3:b2:a1:00:00:03:02:01'.
    """
    pairs = F.regexp_extract_all(F.lower(F.hex(raw)), F.lit("(..)"), 1)
    return F.when(raw.isNotNull(), F.array_join(F.reverse(pairs), ":"))


def latin1_text(raw: Column) -> Column:
    """One character per byte (ISO-8859-1); NUL and trailing bytes are kept."""
    return F.decode(raw, "ISO-8859-1")


def first_byte(raw: Column) -> Column:
    """The first byte as an unsigned integer 0-255; null when the buffer is empty."""
    return F.when(F.length(raw) > 0, F.conv(F.hex(F.substring(raw, 1, 1)), 16, 10).cast("int"))


def unsigned_big_endian(raw: Column) -> Column:
    """The whole buffer as an unsigned big-endian integer.

    0 for an empty buffer; null when it is longer than 8 bytes or the value is
    at least 2^63 (it would not fit a signed long).
    """
    n = F.length(raw)
    return (
        F.when(n == 0, F.lit(0).cast("long"))
        .when(n <= 8, F.conv(F.hex(raw), 16, 10).try_cast("long"))
    )
