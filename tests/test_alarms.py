"""Range alarms against a run through every series in plain Python."""

from __future__ import annotations

import json
from datetime import datetime

import brute
import pyarrow.parquet as pq
import pytest

from tagflow.sources import sinks
from tagflow.streaming import alarms
from tagflow.streaming.runner import drain


def expected(log: list[dict]) -> set[tuple]:
    times = {(r["topic"], r["partition"], r["offset"]): r["timestamp"].replace(tzinfo=None) for r in log}
    found, running = set(), {}
    for r in sorted(brute.typed(log), key=lambda r: r["seq"]):
        at = (r["seq"], times[r["topic"], r["partition"], r["seq"]])
        for m, (low, high) in alarms.INDOOR_RANGES.items():
            key = (r["topic"], r["partition"], r["system_id"], m)
            if r[m] is None:
                continue
            if not low <= r[m] <= high:
                running.setdefault(key, (at, []))[1].append(r[m])
            elif key in running:
                opened, own = running.pop(key)
                found.add((*key, *opened, *at, len(own), min(own), max(own)))
    return found | {(*key, *opened, None, None, len(own), min(own), max(own)) for key, (opened, own) in running.items()}


@pytest.mark.parametrize("n_files", [1, 4])
def test_alarms_do_not_depend_on_batches_copies_or_restarts(spark, odd, tmp_path, n_files):
    table = pq.read_table(f"{odd}/reading_log.parquet").sort_by("offset")
    size = -(-table.num_rows // n_files)
    (tmp_path / "log").mkdir()
    for i in range(n_files):
        # Each file starts with rows that the one before it has brought already.
        start = max(0, i * size - 50)
        pq.write_table(table.slice(start, (i + 1) * size - start), tmp_path / "log" / f"{i}.parquet")
        if i % 2 or i == n_files - 1:
            drain(alarms.stream_range_alarms(spark, str(tmp_path / "log"), str(tmp_path / "out"), str(tmp_path / "ck"), max_files_per_trigger=1))
    want = expected(table.to_pylist())
    got = [tuple(r) for r in alarms.range_alarms(spark, str(tmp_path / "out")).collect()]
    assert len(got) == len(want) and set(got) == want and any(a[6] is None for a in want)
    events = sinks.read_batches(spark, f"{tmp_path}/out/events/topic={alarms.ALARMS_TOPIC}", "topic string, key binary, value binary").collect()
    kinds = [json.loads(e["value"])["event"] for e in events]
    assert (kinds.count("opened"), kinds.count("closed")) == (len(want), sum(a[6] is not None for a in want))


TYPED = ("topic string, partition int, seq long, system_id string, ambient_temperature double, humidity double, pressure double, light double, "
         "timestamp timestamp")


def test_messages_are_sorted_whole_and_only_alarms_are_grouped(spark):
    """Made-up readings: 'a' ends an alarm from before, opens two more and repeats a message; 'b' has one from before and no new number."""
    at = [datetime(2024, 1, 1, 0, 0, 9 - i) for i in range(9)]  # times needn't follow the offsets
    heat = {1: 20.0, 2: 25.0, 3: None, 4: 26.0, 5: 21.0, 6: 22.0, 7: 10.0}
    rows = [("t", 0, seq, "a", x, None, 1015.0, 300.0, at[seq]) for seq, x in heat.items()]
    rows += [rows[3], rows[4], rows[6], ("t", 0, 8, "b", None, 40.0, 1015.0, 300.0, at[8])]
    still_open = [("t", 0, device, "ambient_temperature", 0, at[0], None, None, 5, 15.0, 17.0) for device in "ab"]
    found = alarms.follow_alarms(spark.createDataFrame(rows, TYPED), spark.createDataFrame(still_open, alarms.ALARM_SCHEMA))
    got = {tuple(r)[2:] for r in found.collect()}
    assert got == {("a", "ambient_temperature", 0, at[0], 1, at[1], 5, 15.0, 17.0, False),
                   ("a", "ambient_temperature", 2, at[2], 5, at[5], 2, 25.0, 26.0, True),
                   ("a", "ambient_temperature", 7, at[7], None, None, 1, 10.0, 10.0, True),
                   ("b", "ambient_temperature", 0, at[0], None, None, 5, 15.0, 17.0, False)}
    plan = found._jdf.queryExecution().sparkPlan().toString()
    # Read from the top: numbers are taken apart after the window over whole messages, and are grouped without sorting them.
    assert plan.index("Generate inline") < plan.index("Window") and "SortAggregate" not in plan
