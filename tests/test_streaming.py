"""Streaming queries: results equal the batch jobs however the input is cut into batches."""

from __future__ import annotations

import json
import os
import time
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import brute
from tagflow.jobs import devices as device_jobs
from tagflow.jobs import logs as log_jobs
from tagflow.jobs import readings as reading_jobs
from tagflow.operators import devices, readings
from tagflow.operators.readings import typed_readings
from tagflow.schemas import INBOX_SCHEMA, RECORD_SCHEMA
from tagflow.sources import sinks
from tagflow.sources.tables import read_table
from tagflow.streaming import devices as sdevices
from tagflow.streaming import metrics as smetrics
from tagflow.streaming import readings as sreadings
from tagflow.streaming import relay as srelay
from tagflow.streaming.runner import drain


def _drop_files(src: str, name: str, dest, cuts: list[int], key: str, late_copies: int = 0):
    """Write a table as several files in arrival order, cut at ``key`` values; optionally
    end with a file repeating the first rows (copies delivered again later)."""
    table = pq.read_table(f"{src}/{name}.parquet")
    dest.mkdir(parents=True, exist_ok=True)
    col = table.column(key).to_pylist()
    bounds = [float("-inf"), *cuts, float("inf")]
    for i in range(len(bounds) - 1):
        idx = [j for j, v in enumerate(col) if bounds[i] <= v < bounds[i + 1]]
        pq.write_table(table.take(pa.array(idx, type=pa.int64())), dest / f"part-{i:03d}.parquet")
    if late_copies:
        pq.write_table(table.slice(0, late_copies), dest / f"part-{len(bounds):03d}.parquet")
    # The file source takes files in modification-time order: make arrival order explicit.
    for i, f in enumerate(sorted(dest.iterdir())):
        os.utime(f, (1_700_000_000 + i, 1_700_000_000 + i))
    return str(dest)


def _offset_cuts(d):
    offs = sorted(r["offset"] for r in brute.rows(d, "reading_log"))
    return [offs[len(offs) // 3], offs[2 * len(offs) // 3]]


def test_topic_average_stream_equals_batch(spark, odd, tmp_path):
    offs = sorted(r["offset"] for r in brute.rows(odd, "metric_log"))
    log = _drop_files(odd, "metric_log", tmp_path / "log", [offs[len(offs) // 2]], "offset")
    drain(smetrics.stream_topic_average(spark, log, str(tmp_path / "out"), str(tmp_path / "ck"),
                                        max_files_per_trigger=1))
    expect = {r["topic"]: r["average_value"] for r in log_jobs.topic_average(spark, odd).collect()}
    got = [r["value"] for r in smetrics.published_averages(spark, str(tmp_path / "out")).collect()]
    nulls = sum(1 for t, v in expect.items() if t is None or v is None)
    assert sum(1 for v in got if v is None) == nulls
    parsed = {}
    for v in got:
        if v is not None:
            t, _, n = v.rpartition(", ")
            parsed[t] = float(n)
    for t, v in expect.items():
        if t is not None and v is not None:
            assert parsed[t] == pytest.approx(v, rel=1e-12)


def test_topic_average_restart_continues(spark, tmp_path):
    log, out, ck = tmp_path / "log", str(tmp_path / "out"), str(tmp_path / "ck")
    log.mkdir()

    def drop(name, lines, first):
        rows = [(None, bytearray(x), "metrics.raw", 0, first + i, None, 0) for i, x in enumerate(lines)]
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(str(log / name))

    drop("a", [b"a,10", b"b,1"], 0)
    q = drain(smetrics.stream_topic_average(spark, str(log / "*"), out, ck))
    q.stop()
    assert sorted(r["value"] for r in smetrics.published_averages(spark, out).collect()) == ["a, 10.0", "b, 1.0"]
    drop("b", [b"a,20"], 2)
    drain(smetrics.stream_topic_average(spark, str(log / "*"), out, ck))
    assert sorted(r["value"] for r in smetrics.published_averages(spark, out).collect()) == ["a, 15.0", "b, 1.0"]


def test_reject_counts_stream_skips_late_copies(spark, odd, tmp_path):
    log = _drop_files(odd, "reading_log", tmp_path / "log", _offset_cuts(odd), "offset", late_copies=400)
    drain(sreadings.stream_reading_reject_counts(spark, log, str(tmp_path / "out"), str(tmp_path / "ck"),
                                                 max_files_per_trigger=1))
    got = sorted(tuple(r) for r in sreadings.reject_counts_result(spark, str(tmp_path / "out")).collect())
    assert got == sorted(tuple(r) for r in reading_jobs.reading_reject_counts(spark, odd).collect())


@pytest.mark.parametrize("restart", [False, True])
def test_smoothing_stream_equals_batch(spark, odd, tmp_path, restart):
    log = _drop_files(odd, "reading_log", tmp_path / "staged", _offset_cuts(odd), "offset", late_copies=300)
    files = sorted((tmp_path / "staged").iterdir())
    live = tmp_path / "log"
    live.mkdir()
    first = files[:2] if restart else files

    def arrive(f, i):
        (live / f.name).write_bytes(f.read_bytes())
        os.utime(live / f.name, (1_700_000_000 + i, 1_700_000_000 + i))

    for i, f in enumerate(first):
        arrive(f, i)

    def run():
        return drain(sreadings.stream_smooth_readings(spark, str(live), str(tmp_path / "out"), str(tmp_path / "ck"),
                                                      max_files_per_trigger=1))

    run().stop()
    if restart:
        for i, f in enumerate(files[2:], start=2):
            arrive(f, i)
        run().stop()
    assert log
    got = {(r["topic"], r["partition"], r["seq"]): r for r in sreadings.smoothed_table(spark, str(tmp_path / "out")).collect()}
    expect = brute.series(brute.typed(brute.rows(odd, "reading_log")))
    assert set(got) == set(expect)
    for k, e in expect.items():
        for m in brute.MEAS:
            assert (got[k][m] is None) == (e[m] is None)
            if e[m] is not None:
                assert got[k][m] == pytest.approx(e[m], rel=1e-9, abs=1e-6)


def test_poll_stream_emits_each_complete_poll_once(spark, odd, tmp_path):
    reads = brute.rows(odd, "ble_reads")
    times = sorted(r["read_at"].timestamp() for r in reads)
    cut = [times[len(times) // 2]]
    table = pq.read_table(f"{odd}/ble_reads.parquet")
    table = table.append_column("t", pa.array([r["read_at"].timestamp() for r in reads]))
    pq.write_table(table, tmp_path / "reads_t.parquet")
    src = _drop_files(str(tmp_path), "reads_t", tmp_path / "reads", cut, "t", late_copies=300)
    drain(sdevices.stream_ble_poll_readings(
        spark, src, read_table(spark, odd, "ble_scans"), read_table(spark, odd, "gatt_catalog"),
        str(tmp_path / "out"), str(tmp_path / "ck"), publish_dir=str(tmp_path / "pub"), max_files_per_trigger=1))
    got = sdevices.streamed_readings(spark, str(tmp_path / "out")).collect()
    ids = [r["poll_id"] for r in got]
    assert len(ids) == len(set(ids))
    expect = sorted(tuple(r) for r in device_jobs.ble_poll_readings(spark, odd).collect())
    assert sorted(tuple(r) for r in got) == expect


def test_poll_stream_restart_publishes_each_poll_once(spark, odd, tmp_path):
    reads = brute.rows(odd, "ble_reads")
    times = sorted(r["read_at"].timestamp() for r in reads)
    cuts = [times[len(times) // 3], times[2 * len(times) // 3]]
    table = pq.read_table(f"{odd}/ble_reads.parquet")
    table = table.append_column("t", pa.array([r["read_at"].timestamp() for r in reads]))
    pq.write_table(table, tmp_path / "reads_t.parquet")
    _drop_files(str(tmp_path), "reads_t", tmp_path / "staged", cuts, "t", late_copies=300)
    files = sorted((tmp_path / "staged").iterdir())
    live = tmp_path / "reads"
    live.mkdir()
    scans, catalog = read_table(spark, odd, "ble_scans"), read_table(spark, odd, "gatt_catalog")
    out, pub, ck = str(tmp_path / "out"), str(tmp_path / "pub"), str(tmp_path / "ck")

    def arrive(batch):
        for i, f in batch:
            (live / f.name).write_bytes(f.read_bytes())
            os.utime(live / f.name, (1_700_000_000 + i, 1_700_000_000 + i))

    def run():
        return drain(sdevices.stream_ble_poll_readings(spark, str(live), scans, catalog, out, ck, publish_dir=pub,
                                                       trigger="available-now", max_files_per_trigger=1))

    arrive(list(enumerate(files))[:2])
    run().stop()
    arrive(list(enumerate(files))[2:])
    run().stop()
    got = sdevices.streamed_readings(spark, out).collect()
    ids = [r["poll_id"] for r in got]
    assert len(ids) == len(set(ids))
    batch = device_jobs.ble_poll_readings(spark, odd)
    assert sorted(tuple(r) for r in got) == sorted(tuple(r) for r in batch.collect())
    published = sorted(bytes(r["value"]) for r in sinks.read_batches(spark, f"{pub}/topic={sdevices.READINGS_TOPIC}",
                                                                       RECORD_SCHEMA).collect())
    expect = sorted(r["payload"].encode() for r in devices.encode_readings(batch).collect())
    assert published == expect


def test_archive_replay_adds_nothing(spark, odd, tmp_path):
    log = _drop_files(odd, "reading_log", tmp_path / "log", _offset_cuts(odd), "offset", late_copies=100)
    archive = str(tmp_path / "archive")
    drain(sreadings.raw_message_archive(spark, log, archive, str(tmp_path / "ck1"), max_files_per_trigger=1))
    first = sorted(tuple(r) for r in sreadings.archive_table(spark, archive).collect())
    drain(sreadings.raw_message_archive(spark, log, archive, str(tmp_path / "ck2")))
    again = sorted(tuple(r) for r in sreadings.archive_table(spark, archive).collect())
    assert first == again
    expect = sorted((brute.doc_id(r["topic"], r["partition"], r["offset"]), r["topic"], r["partition"], r["offset"],
                     brute.utf8(r["value"])) for r in brute.positions(brute.rows(odd, "reading_log")))
    assert first == expect


@pytest.mark.parametrize("kind", ["utf8", "ascii"])
def test_relays_pass_exactly_the_accepted_payloads(spark, odd, tmp_path, kind):
    inbox = brute.rows(odd, "mqtt_inbox")
    source = [bytes(r["payload"]) for r in inbox if r["topic"] == "env/readings"]
    if kind == "utf8":
        ok = [p for p in source if brute.utf8(p) is not None]
        run = srelay.mqtt_log_relay
        target = "env.readings"
    else:
        ok = [p for p in source if all(b < 0x80 for b in p)]
        run = srelay.mqtt_ascii_relay
        target = "env.readings.ascii"
    drain(run(spark, f"{odd}/mqtt_inbox.parquet", str(tmp_path / "log"), str(tmp_path / "rej"), str(tmp_path / "ck")))
    got = srelay.relayed_log(spark, str(tmp_path / "log"), target).collect()
    assert sorted(bytes(r["value"]) for r in got) == sorted(ok)
    assert {r["topic"] for r in got} <= {target} and all(r["key"] is None for r in got)
    assert srelay.relay_rejects(spark, str(tmp_path / "rej")).count() == len(source) - len(ok)
    positions = [(r["partition"], r["offset"]) for r in got]
    assert len(positions) == len(set(positions))


def test_validated_relay_reasons(spark, odd, tmp_path):
    drain(srelay.mqtt_validated_relay(spark, f"{odd}/mqtt_inbox.parquet", str(tmp_path / "log"),
                                      str(tmp_path / "q"), str(tmp_path / "ck")))
    inbox = [r for r in brute.rows(odd, "mqtt_inbox") if r["topic"] == "env/readings"]
    valid = sorted(bytes(r["payload"]) for r in inbox if brute.judge(r["payload"])[2] is None)
    got = srelay.relayed_log(spark, str(tmp_path / "log"), "env.readings").collect()
    assert sorted(bytes(r["value"]) for r in got) == valid


def test_latest_readings_streaming_plan_matches(spark, odd):
    log = read_table(spark, odd, "reading_log")
    assert readings.latest_readings(log).count() == len(brute.latest_valid(brute.rows(odd, "reading_log")))


def _message(system_id: str, partition: int, offset: int, light: str = "5 Lux") -> tuple:
    value = json.dumps({"system_id": system_id, "model_number": "m", "battery_level": "9 %", "ambient_temperature": "1 deg",
                        "humidity": "2 %rH", "pressure": "3 mbar", "light": light})
    return (None, bytearray(value.encode()), "lab.readings", partition, offset, datetime(2026, 3, 2), 0)


def _drop(spark, folder, name: str, rows: list[tuple], schema=RECORD_SCHEMA) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def test_archive_with_new_checkpoint_adds_what_is_new(spark, tmp_path):
    log, archive = tmp_path / "log", str(tmp_path / "a")
    _drop(spark, log, "1", [_message("a", 0, 1)])
    drain(sreadings.raw_message_archive(spark, f"{log}/*", archive, str(tmp_path / "ck1")))
    _drop(spark, log, "2", [_message("a", 0, 2), _message("a", 1, 0)])
    drain(sreadings.raw_message_archive(spark, f"{log}/*", archive, str(tmp_path / "ck2")))
    found = sorted((r["partition"], r["offset"]) for r in sreadings.archive_table(spark, archive).collect())
    assert found == [(0, 1), (0, 2), (1, 0)]


def _received(minute: int, light: str, topic: str = "env/readings") -> tuple:
    return (datetime(2026, 3, 2, 0, minute), "bridge", topic, _message("a", 0, 0, light)[1], 0, False, False, 0)


def test_relays_into_one_topic_keep_both_inputs(spark, tmp_path):
    inbox, log = tmp_path / "in", str(tmp_path / "log")
    _drop(spark, inbox, "1", [_received(1, "1 Lux"), _received(2, "2 Lux", "env/readings/test")], INBOX_SCHEMA)
    for n, source in enumerate(("env/readings", "env/readings/test")):
        drain(srelay.mqtt_log_relay(spark, f"{inbox}/*", log, str(tmp_path / f"r{n}"), str(tmp_path / f"ck{n}"), source, "out"))
    rows = srelay.relayed_log(spark, log, "out").collect()
    assert len(rows) == 2 and len({r["offset"] for r in rows}) == 2
