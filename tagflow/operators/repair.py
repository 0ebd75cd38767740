"""Readings recovered from messages that validation rejects.

A producer's formatting fault often leaves the values readable. Rejected messages are read
once more, with these allowances, combined where needed: bytes that aren't UTF-8 are read as
Latin-1; text after the first complete value is ignored; the object may be the only element
of an array, the text of a JSON string, or printed in Python notation; a key may differ from
a field's name in the case of A to Z, unless the exact name is there too; other keys are dropped.

Only rejects reach the Python workers.
"""

from __future__ import annotations

import ast
import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.functions.binary import latin1_text
from tagflow.functions.text import utf8_text
from tagflow.operators.layout import keep_where
from tagflow.operators.readings import POSITION, judge_readings
from tagflow.schemas import READING_FIELDS
from tagflow.shipping import ship_by_value

ship_by_value(__name__)

# A Python string literal or one of the names that JSON spells otherwise.
_PYTHON_TOKEN = re.compile(r"""'(?:[^'\\\x00-\x1f]|\\.)*+'|"(?:[^"\\\x00-\x1f]|\\.)*+"|\b(?:True|False|None)\b""")
_JSON_NAMES = {"True": "true", "False": "false", "None": "null"}
_JSON_SPACE = " \t\n\r"


def _members(pairs: list) -> dict:
    """A JSON object's members in the order in which each key comes last."""
    found = {}
    for key, value in pairs:
        found.pop(key, None)
        found[key] = value
    return found


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _as_json(token: re.Match) -> str:
    text = token[0]
    if text in _JSON_NAMES:
        return _JSON_NAMES[text]
    if text[0] == '"' and "'" not in text:
        return "?"  # Python prints double quotes only around text with single ones
    try:
        return json.dumps(ast.literal_eval(text))
    except (SyntaxError, ValueError):
        return "?"


def _first_value(text: str):
    """The first complete value of ``text``, in JSON or else in Python notation."""
    text, reader = text.lstrip(_JSON_SPACE), json.JSONDecoder(object_pairs_hook=_members, parse_constant=_no_constant)
    try:
        return reader.raw_decode(text)[0]
    except ValueError:
        return reader.raw_decode(_PYTHON_TOKEN.sub(_as_json, text))[0]


def _field_text(value) -> str:
    text = value if isinstance(value, str) else json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    return text.encode("utf-8", "replace").decode()  # half of a surrogate pair is no character


def read_leniently(text: str | None) -> list[str] | None:
    """The seven fields' values, in wire order; None if any is missing or null."""
    try:
        value = text
        while not isinstance(value, dict):
            if isinstance(value, str):
                value = _first_value(value)
            elif isinstance(value, list) and len(value) == 1:
                value = value[0]
            else:
                return None
    except (ValueError, RecursionError):
        return None
    other_case = {key.lower(): v for key, v in value.items() if key.isascii()}
    found = [value[f] if f in value else other_case.get(f) for f in READING_FIELDS]
    return None if any(v is None for v in found) else [_field_text(v) for v in found]


def repair_rejects(log: DataFrame) -> DataFrame:
    """Every rejected message, one per log position, with ``reason``, ``repaired`` (bool) and the seven fields (null if beyond repair)."""
    @F.pandas_udf("array<string>")
    def read(texts: pd.Series) -> pd.Series:
        return texts.map(read_leniently)

    judged = judge_readings(log.select(*POSITION, "value")).select(*POSITION, "value", "reason", F.col("reason").isNotNull().alias("_reject"))
    rejects = keep_where(judged, "_reject")
    texts = rejects.select(*POSITION, "reason", read(F.coalesce(utf8_text(F.col("value")), latin1_text(F.col("value")))).alias("_found"))
    return texts.select(*POSITION, "reason", F.col("_found").isNotNull().alias("repaired"),
                        *[F.get("_found", F.lit(i)).alias(f) for i, f in enumerate(READING_FIELDS)]).distinct()
