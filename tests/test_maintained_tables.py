"""Tables and sinks that streams keep up to date: what a batch rewrites and reads, late data, restarts and lost writers."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import brute
from tagflow.schemas import INBOX_SCHEMA, READ_SCHEMA
from tagflow.sources import sinks
from tagflow.sources.tables import read_table
from tagflow.streaming import devices as sdevices
from tagflow.streaming import relay, replay
from tagflow.streaming.runner import drain, stop
from test_streaming import _drop, _received


def _arrive(table: pa.Table, folder, parts: list[list[int]]) -> None:
    """Add a file for each part to a folder that a stream reads, in this order."""
    folder.mkdir(exist_ok=True)
    for rows in parts:
        n = len(list(folder.iterdir()))
        pq.write_table(table.take(pa.array(rows, pa.int64())), folder / f"part-{n:03d}.parquet")
        os.utime(folder / f"part-{n:03d}.parquet", (1_700_000_000 + n,) * 2)


def _thirds(n: int) -> list[list[int]]:
    """Row numbers dealt to three files out of order, the first of them delivered again at the end."""
    return [list(range(1, n, 3)), list(range(0, n, 3)), [*range(2, n, 3), *range(0, n, 5)]]


def test_small_batches_are_merged_and_read_once(spark, tmp_path):
    sink = str(tmp_path / "sink")
    for n in range(23):
        sinks.write_batch(spark.createDataFrame([(n,)], "n long").coalesce(1), sink, n)
        assert not sinks.write_batch(spark.createDataFrame([(n,)], "n long"), sink, n)
    assert sorted(r["n"] for r in sinks.read_batches(spark, sink, "n long").collect()) == list(range(23))
    assert [(p.first, p.end) for p in sinks.committed_parts(spark, sink)] == [(0, 10), (10, 20), (20, 21), (21, 22), (22, 23)]


def test_ten_thousand_batches_take_few_folders(spark, tmp_path):
    for width in (1, 10, 100, 1000):
        for first in range(0, 9_999 // width * width, width):
            name = f"batch={first:020d}-w-aa" if width == 1 else f"merged={first:020d}-{first + width:020d}-w-aa"
            (tmp_path / name).mkdir()
            (tmp_path / name / "_SUCCESS").touch()
    parts = sinks.committed_parts(spark, str(tmp_path))
    assert len(parts) < 50 and sum(p.end - p.first for p in parts) == 9_999


@pytest.mark.parametrize("run", [relay.mqtt_log_relay, relay.mqtt_validated_relay])
def test_relayed_positions_differ_after_a_batch_without_messages(spark, tmp_path, run):
    inbox = tmp_path / "in"
    for n, topic in enumerate(("env/readings", "env/other", "env/readings")):
        _drop(spark, inbox, str(n), [_received(n, f"{n} Lux", topic)], INBOX_SCHEMA)
        drain(run(spark, f"{inbox}/*", str(tmp_path / "log"), str(tmp_path / "r"), str(tmp_path / "ck")))
    rows = relay.relayed_log(spark, str(tmp_path / "log"), "env.readings").collect()
    assert len(rows) == 2 and len({(r["partition"], r["offset"]) for r in rows}) == 2


def test_replay_stream_goes_on_where_it_stopped(spark, odd, tmp_path):
    table = pq.read_table(f"{odd}/reading_log.parquet")
    rows = table.to_pylist()
    early = {i for i, r in enumerate(rows) if r["offset"] % 5 and r["partition"] != 4}
    starts = {"north.readings": "earliest", "south.readings": "latest", "lab.readings": 10_000_050}
    run = lambda: drain(replay.stream_topic_replay(spark, str(tmp_path / "log"), str(tmp_path / "out"), str(tmp_path / "ck"), starts,
                                                   ["north.readings", "south.readings", "lab.readings"], max_files_per_trigger=1)).stop()
    _arrive(table, tmp_path / "log", [sorted(early)])
    run()
    run()
    _arrive(table, tmp_path / "log", [[i for i in range(len(rows)) if i not in early][n::2] for n in range(2)])
    run()

    ends = defaultdict(int)
    for i in early:
        ends[rows[i]["topic"], rows[i]["partition"]] = max(ends[rows[i]["topic"], rows[i]["partition"]], rows[i]["offset"] + 1)
    start = lambda r: {"north.readings": 0, "south.readings": ends[r["topic"], r["partition"]], "lab.readings": 10_000_050}[r["topic"]]
    expected = [r for r in rows if r["offset"] >= start(r)]
    line = lambda r: (r["topic"], r["partition"], r["offset"], bytes(r["value"] or b"-"), bytes(r["key"] or b"-"))
    assert sorted(line(r) for r in replay.replayed(spark, str(tmp_path / "out")).collect()) == sorted(map(line, expected))
    committed = replay.committed_positions(spark, str(tmp_path / "ck"))
    top = max(r["offset"] for r in expected if r["topic"] == "north.readings" and r["partition"] == 1)
    assert committed["north.readings", 1] == top + 1 and committed["lab.readings"] == 10_000_050


def _incomplete(reads: list[dict], catalog: list[dict], timeout: float) -> list[tuple]:
    fields = brute.catalog_fields(catalog)
    polls = defaultdict(list)
    for r in reads:
        polls[r["poll_id"]].append(r)
    newest, out = max(r["read_at"] for r in reads), []
    for poll_id, own in polls.items():
        held = {fields.get(brute.norm_uuid(r["uuid"])) for r in own if r["raw"] is not None}
        last, missing = max(r["read_at"] for r in own), [f for f in brute.FIELDS if f not in held]
        if missing and newest - last > timedelta(seconds=timeout):
            out.append((poll_id, max(r["address"] for r in own), missing, last.replace(tzinfo=None)))
    return sorted(out)


def test_incomplete_polls_do_not_depend_on_batches(spark, odd, tmp_path):
    table = pq.read_table(f"{odd}/ble_reads.parquet")
    run = lambda: drain(sdevices.stream_incomplete_polls(spark, str(tmp_path / "reads"), read_table(spark, odd, "gatt_catalog"),
                                                         str(tmp_path / "t"), str(tmp_path / "ck"), max_files_per_trigger=1)).stop()
    for part in _thirds(table.num_rows):
        _arrive(table, tmp_path / "reads", [part])
        run()
    found = sorted((r["poll_id"], r["address"], r["missing"], r["last_read_at"]) for r in sdevices.incomplete_poll_report(spark, str(tmp_path / "t")).collect())
    assert found == _incomplete(table.to_pylist(), brute.rows(odd, "gatt_catalog"), 60) and found


def test_late_reads_correct_and_withdraw_a_report(spark, odd, tmp_path):
    catalog = read_table(spark, odd, "gatt_catalog")
    uuids = {r["field"]: r["uuid"] for r in catalog.collect()}
    at = lambda second: datetime(2026, 3, 2) + timedelta(seconds=second)
    read = lambda poll, field, second: (poll, "AA", uuids[field], bytearray(b"1"), at(second))

    def report(*reads: tuple) -> dict:
        _drop(spark, tmp_path / "reads", str(len(list((tmp_path / "reads").glob("*")))), list(reads), READ_SCHEMA)
        drain(sdevices.stream_incomplete_polls(spark, f"{tmp_path}/reads/*", catalog, str(tmp_path / "t"), str(tmp_path / "ck")))
        return {r["poll_id"]: r["missing"] for r in sdevices.incomplete_poll_report(spark, str(tmp_path / "t"), 60).collect()}

    (tmp_path / "reads").mkdir()
    first = [f for f in brute.FIELDS if f not in ("light", "humidity")]
    assert report(*[read(1, f, 0) for f in first], read(2, "light", 60)) == {}
    assert report(read(2, "light", 61)) == {1: ["humidity", "light"]}
    assert report(read(1, "light", 0)) == {1: ["humidity"]}
    assert report(read(1, "humidity", 0)) == {}
    assert report(read(1, "humidity", 0), read(3, "light", 500)) == {2: [f for f in brute.FIELDS if f != "light"]}
