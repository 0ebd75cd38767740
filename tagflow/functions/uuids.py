"""Canonical Bluetooth characteristic UUIDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Bluetooth base UUID, after the first group: short ids are placed in front of it.
BLUETOOTH_BASE_SUFFIX = "-0000-1000-8000-00805f9b34fb"


def normalize_uuid(text: Column) -> Column:
    """Bring a UUID written in a short, upper-case, braced or unhyphenated form to canonical text.

    One pair of surrounding braces and all hyphens are removed and the rest is
    lower-cased. Four hex digits x give '0000' + x + base suffix, eight digits y
    give y + base suffix, 32 digits are regrouped 8-4-4-4-12; anything else is null.
    Normalizing a canonical value returns it unchanged.
    """
    bare = F.regexp_replace(text, r"(?s)\A\{(.*)\}\z", "$1")
    s = F.lower(F.regexp_replace(bare, "-", ""))
    return (
        F.when(s.rlike(r"\A[0-9a-f]{4}\z"), F.concat(F.lit("0000"), s, F.lit(BLUETOOTH_BASE_SUFFIX)))
        .when(s.rlike(r"\A[0-9a-f]{8}\z"), F.concat(s, F.lit(BLUETOOTH_BASE_SUFFIX)))
        .when(
            s.rlike(r"\A[0-9a-f]{32}\z"),
            F.regexp_replace(s, r"\A(.{8})(.{4})(.{4})(.{4})(.{12})\z", "$1-$2-$3-$4-$5"),
        )
    )


def uuid_from_short_int(n: Column) -> Column:
    """A 16-bit assigned number (an integer) as a canonical UUID: 65505 -> '0000ffe1-...'."""
    return normalize_uuid(F.format_string("%04x", n))
