"""JSON text written with ASCII-only escapes, as device publishers write it.

Quote and backslash are escaped with a backslash; backspace, form feed,
newline, carriage return and tab use their short escapes; every other character
below U+0020 or above U+007E becomes a \\u escape with four lower-case hex digits
(a surrogate pair above U+FFFF). Members are separated by ', ' and each key is
followed by ': '.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Short escapes for control characters, by code point.
_SHORT_ESCAPES = {8: "\\b", 12: "\\f", 10: "\\n", 13: "\\r", 9: "\\t"}


def _hex4(n: Column) -> Column:
    return F.concat(F.lit("\\u"), F.lpad(F.lower(F.hex(n)), 4, "0"))


def _escape_char(ch: Column) -> Column:
    cp = F.ascii(ch)
    out = F.when(ch == '"', F.lit('\\"')).when(ch == "\\", F.lit("\\\\"))
    for code, esc in _SHORT_ESCAPES.items():
        out = out.when(cp == code, F.lit(esc))
    v = cp - 0x10000
    pair = F.concat(_hex4(F.lit(0xD800) + F.shiftright(v, 10)), _hex4(F.lit(0xDC00) + v.bitwiseAND(0x3FF)))
    return (
        out.when(cp < 0x20, _hex4(cp))
        .when((cp > 0x7E) & (cp <= 0xFFFF), _hex4(cp))
        .when(cp > 0xFFFF, pair)
        .otherwise(ch)
    )


def json_string(text: Column) -> Column:
    """``text`` as a JSON string literal; JSON null for null text.

    Plain printable ASCII skips the per-character path.
    """
    needs_escape = text.rlike(r'[^\x20-\x7e]|["\\]')
    chars = F.regexp_extract_all(text, F.lit("(?s)(.)"), 1)
    escaped = F.array_join(F.transform(chars, _escape_char), "")
    body = F.when(needs_escape, escaped).otherwise(text)
    return F.coalesce(F.concat(F.lit('"'), body, F.lit('"')), F.lit("null"))


def json_object(fields: list[str]) -> Column:
    """A JSON object of string members in the given order: {"a": "x", "b": "y"}."""
    members = [F.concat(F.lit(f'"{f}": '), json_string(F.col(f))) for f in fields]
    return F.concat(F.lit("{"), F.concat_ws(", ", *members), F.lit("}"))
