"""Device selection, UUIDs, poll assembly, decoding and encoding."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

import brute
from tagflow.functions.binary import first_byte, latin1_text, reversed_hex_id, unsigned_big_endian
from tagflow.functions.uuids import normalize_uuid, uuid_from_short_int
from tagflow.jobs import devices as jobs
from tagflow.operators import devices

UUIDS = [
    ("2A19", "00002a19-0000-1000-8000-00805f9b34fb"),
    ("00002A19", "00002a19-0000-1000-8000-00805f9b34fb"),
    ("12345678", "12345678-0000-1000-8000-00805f9b34fb"),
    ("{F000AA01-0451-4000-B000-000000000000}", "f000aa01-0451-4000-b000-000000000000"),
    ("f000aa0104514000b000000000000000", "f000aa01-0451-4000-b000-000000000000"),
    ("00002a19-0000-1000-8000-00805f9b34fb", "00002a19-0000-1000-8000-00805f9b34fb"),
    ("12345", None), ("ZZZZ", None), ("{{2A19}}", None), ("", None), (None, None),
]


def test_uuid_rules(spark):
    df = spark.createDataFrame([(u,) for u, _ in UUIDS], "u string")
    got = [r[0] for r in df.select(normalize_uuid(F.col("u"))).collect()]
    assert got == [e for _, e in UUIDS]
    again = df.select(normalize_uuid(normalize_uuid(F.col("u"))).alias("a"), normalize_uuid(F.col("u")).alias("b"))
    assert all(r["a"] == r["b"] for r in again.collect())
    assert spark.range(1).select(uuid_from_short_int(F.lit(65505))).first()[0] == "0000ffe1-0000-1000-8000-00805f9b34fb"


def test_normalize_matches_brute_force(spark, odd):
    got = jobs.normalize_uuids(spark, odd).collect()
    assert sorted((r["uuid"], r["uuid_norm"]) for r in got) == sorted(
        (r["uuid"], brute.norm_uuid(r["uuid"])) for r in brute.rows(odd, "ble_reads"))


def test_byte_decoding(spark):
    rows = [(bytearray(b"\x01\x02\x03\x00\x00\xa1\xb2\xc3"),), (bytearray(b"CC\xe9\x00"),), (bytearray(b"\x5f\x01"),),
            (bytearray(b""),), (bytearray(b"\x0a\x0b\x0c\x0d"),), (bytearray(b"\x01" * 9),),
            (bytearray(b"\x80" + b"\x00" * 7),), (None,)]
    df = spark.createDataFrame(rows, "b binary")
    got = df.select(reversed_hex_id(F.col("b")), latin1_text(F.col("b")), first_byte(F.col("b")),
                    unsigned_big_endian(F.col("b"))).collect()
    assert got[0][0] == "c3:b2:a1:00:00:03:02:01"
    assert got[1][1] == "CCé\x00"
    assert got[2][2] == 95
    assert (got[3][0], got[3][2], got[3][3]) == ("", None, 0)
    assert got[4][3] == 168496141
    assert got[5][3] is None and got[6][3] is None
    assert list(got[7]) == [None, None, None, None]


def test_select_devices_exact_name(spark, odd):
    got = {r["address"] for r in jobs.select_devices(spark, odd).collect()}
    assert got == brute.selected(brute.rows(odd, "ble_scans"))


def test_selected_reads_once_each(spark, odd):
    chosen = brute.selected(brute.rows(odd, "ble_scans"))
    expect = sorted((r["poll_id"], r["uuid"]) for r in brute.rows(odd, "ble_reads") if r["address"] in chosen)
    got = sorted((r["poll_id"], r["uuid"]) for r in jobs.selected_device_reads(spark, odd).collect())
    assert got == expect


def test_assemble_matches_brute_force(spark, odd):
    expect = {pid: p for pid, p in brute.polls(brute.rows(odd, "ble_reads"), brute.rows(odd, "gatt_catalog")).items()
              if p["known"]}
    got = {r["poll_id"]: r for r in jobs.assemble_readings(spark, odd).collect()}
    assert set(got) == set(expect)
    for pid, p in expect.items():
        for f in brute.FIELDS:
            raw = got[pid][f]
            assert (bytes(raw) if raw is not None else None) == p["fields"].get(f)


def test_incomplete_polls_match_brute_force(spark, odd):
    expect = {}
    for pid, p in brute.polls(brute.rows(odd, "ble_reads"), brute.rows(odd, "gatt_catalog")).items():
        missing = [f for f in brute.FIELDS if f not in p["fields"]]
        if missing:
            expect[pid] = missing
    got = {r["poll_id"]: list(r["missing"]) for r in jobs.incomplete_polls(spark, odd).collect()}
    assert got == expect


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_poll_readings_match_brute_force(spark, request, folder):
    d = request.getfixturevalue(folder)
    expect = brute.poll_readings(brute.rows(d, "ble_scans"), brute.rows(d, "ble_reads"), brute.rows(d, "gatt_catalog"))
    got = {r["poll_id"]: r.asDict() for r in jobs.ble_poll_readings(spark, d).collect()}
    assert set(got) == set(expect)
    for pid, e in expect.items():
        for c in ["address", *brute.FIELDS]:
            assert got[pid][c] == e[c], (pid, c)


def test_encoded_payload_round_trips(spark, odd):
    readings = {r["poll_id"]: r for r in jobs.ble_poll_readings(spark, odd).collect()}
    for r in jobs.encode_readings(spark, odd).collect():
        fields = {f: readings[r["poll_id"]][f] for f in brute.FIELDS}
        assert r["payload"] == json.dumps(fields)
        assert list(json.loads(r["payload"]).items()) == list(fields.items())


def test_escaping_matches_ascii_json(spark):
    # Made-up model strings covering quotes, controls, Latin-1, BMP and astral characters.
    texts = ['plain', 'q"b\\s', "tab\tnl\nff\fbs\bcr\r", "nul\x00del\x7f", "café – rev", "smile \U0001F600",
             "x" * 300]
    df = spark.createDataFrame([(i, t, "1", "2 %", "3 deg", "4 %rH", "5 mbar", "6 Lux") for i, t in enumerate(texts)],
                               "poll_id long, model_number string, system_id string, battery_level string, "
                               "ambient_temperature string, humidity string, pressure string, light string")
    for r in devices.encode_readings(df).orderBy("poll_id").collect():
        t = texts[r["poll_id"]]
        fields = {"system_id": "1", "model_number": t, "battery_level": "2 %", "ambient_temperature": "3 deg",
                  "humidity": "4 %rH", "pressure": "5 mbar", "light": "6 Lux"}
        assert r["payload"] == json.dumps(fields)


def test_ble_board_latest_poll(spark, odd):
    rs = brute.poll_readings(brute.rows(odd, "ble_scans"), brute.rows(odd, "ble_reads"), brute.rows(odd, "gatt_catalog"))
    best = {}
    for pid, r in rs.items():
        k = (r["time"], pid)
        if r["system_id"] not in best or k > best[r["system_id"]][0]:
            best[r["system_id"]] = (k, r)
    got = {r["system_id"]: r for r in jobs.ble_device_board(spark, odd).collect()}
    assert set(got) == set(best)
    for sid, (_, r) in best.items():
        assert got[sid]["light"] == r["light"] and got[sid]["model_number"] == r["model_number"]


def test_relay_records_by_charset(spark):
    from tagflow.operators.relay import relay_records

    # Made-up payloads: ASCII, non-ASCII UTF-8, invalid UTF-8, empty.
    rows = spark.createDataFrame([(bytearray(b"ok"),), (bytearray("é".encode()),), (bytearray(b"\xff"),), (bytearray(b""),)],
                                 "value binary")
    for charset, kept in [("UTF-8", 3), ("ASCII", 2)]:
        records, rejects = relay_records(rows, "t", charset)
        assert records.count() == kept and rejects.count() == 4 - kept
        assert {r["topic"] for r in records.collect()} == {"t"}


def test_jobs_write_what_they_publish_and_reject(spark, odd, tmp_path):
    from tagflow.jobs import logs, readings
    from tagflow.sources import sinks

    payloads = jobs.encode_readings(spark, odd, str(tmp_path / "p"))
    published = sinks.read_batches(spark, str(tmp_path / "p" / "topic=readings"), "topic string, key binary, value binary").collect()
    assert sorted(bytes(r["value"]).decode() for r in published) == sorted(r["payload"] for r in payloads.collect())
    assert all(r["key"] is None for r in published) and published
    assert jobs.ble_poll_readings(spark, odd, str(tmp_path / "b")).count() == len(published)
    assert spark.read.parquet(str(tmp_path / "b" / "dropped_polls")).count() == jobs.dropped_polls(spark, odd).count()

    logs.decode_payload(spark, odd, str(tmp_path / "d"))
    undecodable = [r["offset"] for r in brute.rows(odd, "reading_log") if r["value"] is not None and brute.utf8(r["value"]) is None]
    assert sorted(r["offset"] for r in spark.read.parquet(str(tmp_path / "d")).collect()) == sorted(undecodable)
    readings.validate_readings(spark, odd, str(tmp_path / "v"))
    reasons = sorted((r["offset"], brute.judge(r["value"])[2]) for r in brute.positions(brute.rows(odd, "reading_log")) if brute.judge(r["value"])[2])
    assert sorted((r["offset"], r["reason"]) for r in spark.read.parquet(str(tmp_path / "v")).collect()) == reasons


def test_tag_inventory_against_brute_force(spark, odd):
    names = {r["uuid"]: r["name"] for r in brute.rows(odd, "gatt_catalog")}
    latest, polls, last = {}, {}, {}
    for r in brute.rows(odd, "ble_reads"):
        own = r["address"]
        polls.setdefault(own, set()).add(r["poll_id"])
        last[own] = max(last.get(own, r["read_at"]), r["read_at"])
        key, at = (own, names.get(brute.norm_uuid(r["uuid"]))), (r["read_at"], r["poll_id"], r["raw"])
        if r["raw"] is not None and at > latest.get(key, at[:0]):
            latest[key] = at
    found = jobs.tag_inventory(spark, odd).collect()
    assert {r["address"] for r in found} == set(polls) and len(found) == len(polls)
    for r in found:
        assert r["polls"] == len(polls[r["address"]]) and r["last_read_at"] == last[r["address"]].replace(tzinfo=None)
        for column, name in devices.INVENTORY.items():
            raw = latest.get((r["address"], name), (None,) * 3)[2]
            text = None if raw is None else ":".join(f"{b:02x}" for b in raw[::-1]) if column == "system_id" else raw.decode("latin-1")
            assert r[column] == text


def test_gateway_assignment_against_brute_force(spark, odd):
    scans = {tuple(r.items()) for r in brute.rows(odd, "ble_scans")}
    heard = {}
    for r in map(dict, scans):
        heard.setdefault(r["address"], {}).setdefault(r["gateway"], []).append(r["rssi"])
    expected = set()
    for address in {r["address"] for r in map(dict, scans) if r["name"] == "Demo Tag"}:
        order = []
        for gateway, own in heard[address].items():
            known = [x for x in own if x is not None]
            mean = sum(known) / len(known) if known else None
            order.append((mean is None, -(mean or 0), -len(own), gateway, mean))
        _, _, sightings, gateway, mean = min(order)
        expected.add((address, gateway, mean, -sightings, len(order)))
    assert {tuple(r) for r in jobs.gateway_assignment(spark, odd).collect()} == expected
