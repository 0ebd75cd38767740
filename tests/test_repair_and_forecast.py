"""Repaired readings, battery forecasts, and polls carried into the store."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from fractions import Fraction

import brute
import pytest

from tagflow.jobs import devices, readings, series
from tagflow.operators import battery, repair
from tagflow.operators.readings import validate_readings
from tagflow.schemas import READING_FIELDS, RECORD_SCHEMA
from tagflow.sources import sinks

# Made up for these tests, as are the faulty messages below.
VALUES = ["7", "Tag é", "50 %", "20.5 deg", "40 %rH", "1013 mbar", "300 Lux"]
GOOD = dict(zip(READING_FIELDS, VALUES))
TEXT = json.dumps(GOOD, ensure_ascii=False)


def changed(**fields) -> dict:
    return {k: v for k, v in {**GOOD, **fields}.items() if v is not ...}


@pytest.mark.parametrize("value, light", [
    (TEXT.encode("latin-1"), "300 Lux"),
    ((TEXT + " trailing 'text\" }").encode(), "300 Lux"),
    (json.dumps([GOOD]).encode(), "300 Lux"),
    (json.dumps(TEXT).encode(), "300 Lux"),
    (json.dumps([json.dumps([GOOD]) + "x"]).encode(), "300 Lux"),
    (str(GOOD).encode(), "300 Lux"),
    (str([changed(light="it's\n")]).encode() + b" 'rest", "it's\n"),
    (json.dumps(changed(light=..., Light="1 Lux", LIGHT="2 Lux")).encode(), "2 Lux"),
    (json.dumps(changed(Light="1 Lux")).encode(), "300 Lux"),
    (json.dumps(changed(light=5, extra=1)).encode(), "5"),
    (json.dumps(changed(light={"a": [True, 1.5]}, extra=1)).encode(), '{"a":[true,1.5]}'),
    (str(changed(light=True)).encode(), "true"),
    (json.dumps(changed(light=None, Light="1 Lux")).encode(), None),
    (json.dumps(changed(light=...)).encode(), None),
    (json.dumps([GOOD, GOOD]).encode(), None),
    (TEXT[:-9].encode(), None),
    (TEXT.replace("300 Lux", "3\t0").encode(), None),
    (TEXT.replace('"300 Lux"', "NaN").encode() + b" ", None),
    (b"[" * 100_000, None), (b"20.5", None), (b"", None), (b"{}", None), (None, None),
])
def test_rejected_messages_are_read_again(spark, value, light):
    row = (None, bytearray(value) if value is not None else None, "t", 0, 1, datetime(2026, 3, 2), 0)
    found = repair.repair_rejects(spark.createDataFrame([row, row], RECORD_SCHEMA)).collect()
    assert len(found) == 1 and found[0].repaired == (light is not None)
    assert [found[0][f] for f in READING_FIELDS] == ([*VALUES[:-1], light] if light is not None else [None] * 7)


def test_repairs_are_published_and_the_rest_is_kept(spark, odd, tmp_path):
    repaired = readings.rejected_reading_repair(spark, odd, str(tmp_path))
    log = spark.read.parquet(f"{odd}/reading_log.parquet")
    rejected = {tuple(r) for r in validate_readings(log).where("not is_valid").select("topic", "partition", "offset").collect()}
    positions = [(r.topic, r.partition, r.offset) for r in repaired.collect()]
    kept = [(r.topic, r.partition, r.offset) for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()]
    assert positions and sorted(positions + kept) == sorted(rejected)
    payloads = sinks.read_batches(spark, f"{tmp_path}/topic={readings.REPAIRED_TOPIC}", "topic string, key binary, value binary").collect()
    assert len(payloads) == len(positions) and all(brute.judge(p.value)[2] is None for p in payloads)


def forecast(levels: list[tuple]) -> dict:
    """``levels``: (system_id, position, level, time) of one log position each."""
    by_device: dict = {}
    for device, _, level, time in sorted(levels, key=lambda x: x[:2]):
        own = by_device.setdefault(device, [])
        if own and level - own[-1][0] >= 20:
            own.clear()
        own.append((level, Fraction((time - datetime(2026, 3, 1)) // timedelta(microseconds=1), 86_400_000_000)))
    found = {}
    for device, own in by_device.items():
        n, mean, mid = len(own), Fraction(sum(y for y, _ in own), len(own)), sum(x for _, x in own) / len(own)
        spread = sum((x - mid) ** 2 for _, x in own)
        drain = -sum((x - mid) * (y - mean) for y, x in own) / spread if spread else 0
        drain = float(drain) if drain >= 0.001 else None
        found[device] = (own[-1][0], n, drain and pytest.approx(drain, rel=1e-6), drain and pytest.approx(own[-1][0] / drain, rel=1e-6))
    return found


@pytest.mark.parametrize("stretch", [2, 100_000])
def test_battery_forecast_over_stretches(spark, monkeypatch, stretch):
    monkeypatch.setattr(battery, "STRETCH", stretch)
    start, hour = datetime(2026, 3, 2), timedelta(hours=1)
    levels = {"new battery": [50, 30, 49, 69, 60, 58], "rise of 19": [10, 29, 28], "steady": [5, 5, 5], "one": [0], "flat": [3, 0]}
    rows = [(seq, 0, "t", device, level, start + hour * seq) for device, own in levels.items() for seq, level in enumerate(own)]
    rows += [(9, 0, "t", "same time", 9, start), (9, 1, "t", "same time", 8, start), (1, 0, "t", "no level", None, start)]
    typed = spark.createDataFrame(rows + rows[:4], "seq long, partition int, topic string, system_id string, battery_level int, timestamp timestamp")
    found = {r.system_id: tuple(r)[1:] for r in battery.battery_forecast(typed).collect()}
    assert found["new battery"][:2] == (58, 3) and found["same time"] == (8, 2, None, None) and found["one"] == (0, 1, None, None)
    assert found == forecast([(r[3], r[:3], r[4], r[5]) for r in rows if r[4] is not None])


def test_battery_forecast_of_the_log(spark, odd):
    log = brute.rows(odd, "reading_log")
    times = {(r["topic"], r["partition"], r["offset"]): r["timestamp"].replace(tzinfo=None) for r in log}
    levels = [(r["system_id"], (r["seq"], r["partition"], r["topic"]), r["battery_level"], times[r["topic"], r["partition"], r["seq"]])
              for r in brute.typed(log) if r["battery_level"] is not None]
    assert {r.system_id: tuple(r)[1:] for r in series.battery_replacement_forecast(spark, odd).collect()} == forecast(levels)


def test_polls_reach_the_store(spark, odd, tmp_path):
    stored = {r["system_id"]: [r[f] for f in READING_FIELDS] for r in brute.rows(odd, "reading_store")}
    polls = brute.poll_readings(*(brute.rows(odd, t) for t in ("ble_scans", "ble_reads", "gatt_catalog")))
    for poll in sorted(polls.values(), key=lambda p: (p["time"], p["poll_id"])):
        stored[poll["system_id"]] = [poll[f] for f in READING_FIELDS]
    for _ in range(2):  # a repeated run finds its work done
        found = devices.ble_to_store(spark, odd, str(tmp_path)).collect()
        assert len(found) == len(stored) and {r.system_id: list(r) for r in found} == stored
    relayed = sinks.read_batches(spark, f"{tmp_path}/log/topic={devices.READINGS_TOPIC}", RECORD_SCHEMA)
    assert relayed.count() == len(polls) and relayed.where("key is not null").count() == 0
