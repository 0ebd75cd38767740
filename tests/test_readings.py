"""Reading validation, parsing, typing and latest-per-device against brute force."""

from __future__ import annotations

import datetime as dt
import json

import pytest

import brute
from tagflow.jobs import logs as log_jobs
from tagflow.jobs import readings as jobs
from tagflow.operators import readings
from tagflow.schemas import RECORD_SCHEMA

FIELDS = brute.FIELDS
GOOD = {"system_id": "42", "model_number": "Demo Tag", "battery_level": "87 %", "ambient_temperature": "21.5 deg",
        "humidity": "44.0 %rH", "pressure": "1013.25 mbar", "light": "310.0 Lux"}


def _log(spark, values):
    rows = [(None, v if v is None else bytearray(v), "t", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def _good(**changes):
    d = dict(GOOD)
    d.update(changes)
    return json.dumps(d).encode()


# Hand-made message payloads, one per rule.
CASES = [
    (_good(), None),
    (json.dumps(GOOD, separators=(",", ":")).encode(), None),
    (_good(light=""), None),
    (_good(model_number="Tag, v2"), None),
    (_good()[:-1] + b', "light": "1 Lux"}', None),
    (b'  ' + _good() + b' \n', None),
    (json.dumps({**GOOD, "humidity": 43.5}).encode(), None),
    (json.dumps({k: v for k, v in GOOD.items() if k != "light"}).encode(), "missing_field"),
    (_good(light=None), "missing_field"),
    (json.dumps({**{k: v for k, v in GOOD.items() if k != "light"}, "Light": "1 Lux"}).encode(), "missing_field"),
    (b"{}", "missing_field"),
    (json.dumps({**GOOD, "firmware": "1.2"}).encode(), "extra_field"),
    (b"[1]", "malformed"),
    (b"not json", "malformed"),
    (_good().replace(b'"', b"'"), "malformed"),
    (_good() + b" trailing", "malformed"),
    (_good() + b"{}", "malformed"),
    (_good() + b"]", "malformed"),
    (_good()[:40], "malformed"),
    (b"null", "malformed"),
    (b'"text"', "malformed"),
    (b"20.5", "malformed"),
    (b"", "malformed"),
    (None, "malformed"),
    (b'{"system_id": "\xff"}', "malformed"),
    (_good()[:-1] + b', "extra": NaN}', "malformed"),
    (_good(model_number='a "quoted" } { [ text'), None),
    (_good(model_number="x" * 5000), None),
    (_good(model_number="tab").replace(b"tab", b"t\tb"), "malformed"),
    (_good(model_number="esc").replace(b"esc", b"e\\qc"), "malformed"),
    (_good(model_number="nested").replace(b'"nested"', b'{"a": [1, {"b": "}"}]}'), None),
    (b'\n' + _good(), None),
]


def test_reasons_follow_rules(spark):
    got = readings.validate_readings(_log(spark, [c[0] for c in CASES])).orderBy("offset").collect()
    assert [r["reason"] for r in got] == [c[1] for c in CASES]
    assert [r["is_valid"] for r in got] == [c[1] is None for c in CASES]


def test_repeated_key_keeps_last_value(spark):
    got = readings.parse_readings(_log(spark, [_good()[:-1] + b', "light": "1 Lux"}'])).collect()[0]
    assert got["light"] == "1 Lux" and got["parsed"]


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_validate_matches_brute_force(spark, request, folder):
    d = request.getfixturevalue(folder)
    expect = {(r["topic"], r["partition"], r["offset"]): brute.judge(r["value"])[2]
              for r in brute.positions(brute.rows(d, "reading_log"))}
    got = {(r["topic"], r["partition"], r["offset"]): r["reason"] for r in jobs.validate_readings(spark, d).collect()}
    assert got == expect


def test_parse_matches_brute_force(spark, odd):
    expect = {}
    for r in brute.positions(brute.rows(odd, "reading_log")):
        parsed, fields, _ = brute.judge(r["value"])
        expect[(r["topic"], r["partition"], r["offset"])] = (parsed, fields or {f: None for f in FIELDS})
    got = jobs.parse_readings(spark, odd).collect()
    assert len(got) == len(expect)
    for r in got:
        parsed, fields = expect[(r["topic"], r["partition"], r["offset"])]
        assert r["parsed"] == parsed
        for f in FIELDS:
            assert brute.same_value(r[f], fields[f]), (f, r[f], fields[f])


def test_reject_counts_match_brute_force(spark, odd):
    expect = {}
    for r in brute.positions(brute.rows(odd, "reading_log")):
        reason = brute.judge(r["value"])[2]
        if reason:
            expect[(r["topic"], reason)] = expect.get((r["topic"], reason), 0) + 1
    got = {(r["topic"], r["reason"]): r["rejected"] for r in jobs.reading_reject_counts(spark, odd).collect()}
    assert got == expect


def test_typed_readings_match_brute_force(spark, odd):
    expect = {(r["topic"], r["partition"], r["seq"]): r for r in brute.typed(brute.rows(odd, "reading_log"))}
    got = jobs.typed_readings(spark, odd).collect()
    assert len(got) == len(expect)
    for r in got:
        e = expect[(r["topic"], r["partition"], r["seq"])]
        for c in ["system_id", "model_number", "battery_level", *brute.MEAS]:
            assert r[c] == e[c], (c, r[c], e[c])


def test_unit_rules(spark):
    vals = [_good(battery_level="95.0 %", humidity="44 %rH", light="12 lux", pressure="1013.25", ambient_temperature="-3.5 deg"),
            _good(battery_level="9999999999 %", humidity="44.  %rH", light=" 12 Lux", pressure="1e3 mbar", ambient_temperature="")]
    got = readings.typed_readings(_log(spark, vals)).orderBy("seq").collect()
    assert (got[0]["battery_level"], got[0]["humidity"], got[0]["light"], got[0]["pressure"], got[0]["ambient_temperature"]) == (95, 44.0, None, 1013.25, -3.5)
    assert (got[1]["battery_level"], got[1]["humidity"], got[1]["light"], got[1]["pressure"], got[1]["ambient_temperature"]) == (None, None, None, None, None)


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_latest_readings_match_brute_force(spark, request, folder):
    d = request.getfixturevalue(folder)
    expect = brute.latest_valid(brute.rows(d, "reading_log"))
    got = {r["system_id"]: r.asDict() for r in jobs.latest_readings(spark, d).collect()}
    assert set(got) == set(expect)
    for sid, e in expect.items():
        assert got[sid]["seq"] == e["seq"]
        for f in FIELDS:
            assert brute.same_value(got[sid][f], e[f])


def test_latest_does_not_depend_on_row_order(spark, odd):
    log = spark.read.schema(RECORD_SCHEMA).parquet(f"{odd}/reading_log.parquet")
    a = sorted(readings.latest_readings(log).collect())
    b = sorted(readings.latest_readings(log.repartition(7).sortWithinPartitions("value")).collect())
    assert a == b


def test_board_search_from_log(spark, odd):
    text = "ff:FE:00"
    latest = brute.latest_valid(brute.rows(odd, "reading_log"))
    expect = {s for s in latest if text.upper() in s.upper()}
    got = jobs.board_search_from_log(spark, odd, text)
    assert got.columns == ["system_id", "ambient_temperature", "battery_level", "humidity", "light", "model_number", "pressure"]
    assert {r["system_id"] for r in got.collect()} == expect


def test_device_message_rates_match_brute_force(spark, odd):
    expect = {}
    for r in brute.positions(brute.rows(odd, "reading_log")):
        _, fields, reason = brute.judge(r["value"])
        if reason is None:
            hour = r["timestamp"].replace(minute=0, second=0, microsecond=0).timestamp()
            key = (fields["system_id"], hour)
            expect[key] = expect.get(key, 0) + 1
    got = {}
    for r in log_jobs.device_message_rates(spark, odd).collect():
        hour = r["hour"]
        ts = (hour.replace(tzinfo=dt.timezone.utc) if hour.tzinfo is None else hour).timestamp()
        got[(r["system_id"], ts)] = r["messages"]
    assert got == expect


def test_stale_devices_match_brute_force(spark, odd):
    rows = brute.rows(odd, "reading_log")
    newest = max(r["timestamp"] for r in rows)
    last = {}
    for r in brute.positions(rows):
        _, fields, reason = brute.judge(r["value"])
        if reason is None:
            k = (r["offset"], r["partition"], r["topic"])
            sid = fields["system_id"]
            if sid not in last or k > last[sid][0]:
                last[sid] = (k, r["timestamp"])
    limit = 6 * 3600
    expect = {sid for sid, (_, ts) in last.items() if (newest - ts).total_seconds() > limit}
    got = {r["system_id"] for r in log_jobs.stale_devices(spark, odd, limit).collect()}
    assert got == expect
