"""Text columns: UTF-8 decoding, ASCII checks and the lenient integer read."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A lenient integer: optional control/space padding (U+0000..U+0020, U+007F),
# an optional sign, digits with an optional fraction, and at least one digit or dot.
# Group 1 is the sign, group 2 the integer digits; the fraction is truncated away.
LENIENT_INT_PATTERN = r"\A[\x00-\x20\x7f]*([+-]?)(?=[0-9.])([0-9]*)(?:\.[0-9]*)?[\x00-\x20\x7f]*\z"


def is_valid_utf8(value: Column) -> Column:
    """True when the bytes are valid UTF-8, null for null bytes."""
    return F.call_function("is_valid_utf8", value)


def utf8_text(value: Column) -> Column:
    """The bytes as text when they are valid UTF-8; null otherwise.

    No replacement characters are introduced and nothing is trimmed.
    """
    return F.when(is_valid_utf8(value), value.cast("string"))


def is_ascii_bytes(value: Column) -> Column:
    """True when every byte is below 0x80 (the empty value included)."""
    return F.hex(value).rlike(r"\A(?:[0-7][0-9A-F])*\z")


def lenient_int(text: Column) -> Column:
    """Read text as a 32-bit integer the way a non-ANSI cast does.

    '20.7' -> 20, '-3.9' -> -3, ' 22' -> 22, '.5' -> 0; exponents, hex, words,
    empty text and values outside the 32-bit range give null.
    """
    sign = F.regexp_extract(text, LENIENT_INT_PATTERN, 1)
    digits = F.regexp_extract(text, LENIENT_INT_PATTERN, 2)
    return F.when(text.rlike(LENIENT_INT_PATTERN), F.concat(sign, F.lit("0"), digits).try_cast("int"))


def comma_field(text: Column, index: int) -> Column:
    """Field ``index`` (0-based) of comma-separated text, null when absent."""
    return F.get(F.split(text, ",", -1), index)


def leading_field(text: Column) -> Column:
    """Text before the first comma, or all of it when there is none."""
    return F.substring_index(text, ",", 1)
