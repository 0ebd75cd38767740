"""The versioned readings table: commits, snapshots, ingest, backfill and the board."""

from __future__ import annotations

import json

import pytest

import brute
from tagflow.jobs import readings as reading_jobs
from tagflow.operators import board
from tagflow.schemas import READING_FIELDS, RECORD_SCHEMA, STORE_SCHEMA
from tagflow.sources.tables import read_table


def _store_rows(spark, rows):
    return spark.createDataFrame([(sid, "m", "1 %", "1 deg", "1 %rH", "1 mbar", "1 Lux", seq, None) for sid, seq in rows],
                                 STORE_SCHEMA)


def test_board_columns_and_search(spark):
    rows = _store_rows(spark, [("42", 1), ("142", 4), ("c3:b2:a1", 5), ("ab_%", 6)])
    b = board.device_board(rows)
    assert b.columns == ["system_id", "ambient_temperature", "battery_level", "humidity", "light", "model_number",
                         "pressure"]

    def found(text):
        return sorted(r["system_id"] for r in board.search_devices(b, text).collect())

    assert found("42") == ["142", "42"]
    assert found("B2") == ["c3:b2:a1"]
    assert len(found("")) == 4
    assert found("%") == ["ab_%"] and found("_") == ["ab_%"] and found("Demo") == []


def test_merge_keeps_newest_per_device(spark):
    st = _store_rows(spark, [("42", 3), ("7", 10)])
    msgs = spark.createDataFrame(
        [("42", "x", "2 %", "d", "h", "p", "l", 2, 0, "t"), ("42", "y", "2 %", "d", "h", "p", "l", 5, 0, "t"),
         ("9", "z", "2 %", "d", "h", "p", "l", 1, 0, "t")],
        "system_id string, model_number string, battery_level string, ambient_temperature string, humidity string, "
        "pressure string, light string, seq long, partition int, topic string")
    got = {r["system_id"]: (r["seq"], r["model_number"]) for r in board.merge_readings(st, msgs).collect()}
    assert got == {"42": (5, "y"), "7": (10, "m"), "9": (1, "z")}


def _storable(value):
    ok, pairs = brute.parse_object(brute.utf8(value))
    if not ok:
        return None
    last = dict(pairs)
    if not isinstance(last.get("system_id"), str):
        return None
    return {f: brute.field_text(last.get(f)) for f in brute.FIELDS}


def test_search_devices_job(spark, odd):
    got = {r["system_id"] for r in reading_jobs.search_devices(spark, odd, "ff:fe").collect()}
    assert got == {r["system_id"] for r in brute.rows(odd, "reading_store") if "FF:FE" in r["system_id"].upper()}


@pytest.mark.parametrize("text", ["42", "FF", "ff:fe:00:2a"])
def test_search_is_case_blind_and_monotone(spark, odd, text):
    b = board.device_board(read_table(spark, odd, "reading_store"))
    upper = {r["system_id"] for r in board.search_devices(b, text.upper()).collect()}
    lower = {r["system_id"] for r in board.search_devices(b, text.lower()).collect()}
    shorter = {r["system_id"] for r in board.search_devices(b, text[:-1]).collect()}
    assert upper == lower and upper <= shorter


def test_store_audit_names_each_kind_of_difference(spark):
    def fields(device, light="5 Lux"):
        return [device, "m", "90 %", "1 deg", "2 %rH", "3 mbar", light]

    def message(offset, device, light="5 Lux"):
        value = json.dumps(dict(zip(READING_FIELDS, fields(device, light))))
        return (None, bytearray(value, "utf-8"), "t", 0, offset, None, 0)

    log = [message(1, "current"), message(9, "behind"), message(1, "ahead"), message(1, "different"), message(1, "null"),
           message(4, "missing"), message(2, "missing"), message(4, "missing")]
    store = [[*fields("current"), 1, None], [*fields("behind"), 8, None], [*fields("ahead"), 2, None],
             [*fields("different", "6 Lux"), 1, None], [*fields("null", None), 1, None], [*fields("unlogged"), 7, None]]
    found = board.store_audit(spark.createDataFrame(store + store[:1], STORE_SCHEMA), spark.createDataFrame(log, RECORD_SCHEMA))
    assert {tuple(r) for r in found.collect()} == {
        ("current", "current", 1, 1), ("behind", "behind", 8, 9), ("ahead", "ahead", 2, 1), ("different", "different", 1, 1),
        ("null", "different", 1, 1), ("missing", "missing", None, 4), ("unlogged", "unlogged", 7, None)}
    assert found.count() == 7
