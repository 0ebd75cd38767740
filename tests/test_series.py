"""Smoothing and battery projection against a row-by-row recurrence."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import brute
from tagflow.jobs import series as jobs
from tagflow.operators import series
from tagflow.operators.readings import typed_readings
from tagflow.sources.tables import read_table

TYPED = ("topic string, partition int, seq long, system_id string, model_number string, battery_level int, "
         "ambient_temperature double, humidity double, pressure double, light double")


def _typed(spark, rows):
    return spark.createDataFrame([("t", 0, seq, dev, "m", bat, x, x, x, x) for dev, seq, x, bat in rows], TYPED)


def test_worked_examples(spark):
    rows = [("a", 1, 20.0, 90), ("a", 2, 25.0, None), ("a", 3, 16.0, 80),
            ("b", 1, 20.0, None), ("b", 2, None, None), ("b", 3, 25.0, 0), ("b", 4, 30.0, 5),
            ("c", 5, None, None), ("c", 6, 20.0, None)]
    got = {(r["system_id"], r["seq"]): r for r in series.series_state(_typed(spark, rows)).collect()}
    assert [round(got[("a", s)]["humidity"], 6) for s in (1, 2, 3)] == [20.0, 21.0, 20.0]
    assert [round(got[("b", s)]["light"], 6) for s in (1, 2, 3)] == [20.0, 20.0, 21.0]
    assert got[("c", 5)]["pressure"] is None and got[("c", 6)]["pressure"] == 20.0
    assert [got[("a", s)]["expected_battery"] for s in (1, 2, 3)] == [Decimal("90.000"), Decimal("89.983"), Decimal("89.966")]
    assert [got[("b", s)]["expected_battery"] for s in (1, 2, 3, 4)] == [None, None, Decimal("0.000"), Decimal("-0.017")]


@pytest.mark.parametrize("tasks", [1, 7, 150])
def test_number_of_tasks_does_not_change_results(spark, odd, tasks):
    typed_rows = brute.typed(brute.rows(odd, "reading_log"))
    expect = brute.series(typed_rows)
    got = series.series_state(typed_readings(read_table(spark, odd, "reading_log")), tasks=tasks).collect()
    assert len(got) == len(expect)
    for r in got:
        e = expect[(r["topic"], r["partition"], r["seq"])]
        for m in brute.MEAS:
            assert (r[m] is None) == (e[m] is None)
            if e[m] is not None:
                assert r[m] == pytest.approx(e[m], rel=1e-9, abs=1e-6)
        assert r["expected_battery"] == e["expected_battery"]


def test_latest_smoothed_is_last_row(spark, odd):
    expect = brute.series(brute.typed(brute.rows(odd, "reading_log")))
    last = {}
    for (t, p, s), e in expect.items():
        k = (s, p, t)
        if e["system_id"] not in last or k > last[e["system_id"]][0]:
            last[e["system_id"]] = (k, e)
    got = {r["system_id"]: r for r in jobs.latest_smoothed_readings(spark, odd).collect()}
    assert set(got) == set(last)
    for sid, (k, e) in last.items():
        assert got[sid]["seq"] == k[0]
        assert got[sid]["expected_battery"] == e["expected_battery"]


def test_series_spanning_arrow_batches(spark, odd):
    """Tiny Arrow batches force series to continue across batch boundaries."""
    expect = brute.series(brute.typed(brute.rows(odd, "reading_log")))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    try:
        got = series.series_state(typed_readings(read_table(spark, odd, "reading_log"))).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(expect)
    for r in got:
        e = expect[(r["topic"], r["partition"], r["seq"])]
        for m in brute.MEAS:
            assert (r[m] is None) == (e[m] is None)
            if e[m] is not None:
                assert r[m] == pytest.approx(e[m], rel=1e-9, abs=1e-6)
        assert r["expected_battery"] == e["expected_battery"]


def test_seeded_smoothing(spark):
    rows = [("a", 1, 20.0, None), ("a", 2, 22.0, None), ("b", 1, None, None), ("b", 2, 30.0, None)]
    got = {(r["system_id"], r["seq"]): r["light"] for r in series.smooth_readings(_typed(spark, rows), seed=10.0).collect()}
    assert [round(got[("a", s)], 6) for s in (1, 2)] == [12.0, 14.0]
    assert [round(got[("b", s)], 6) for s in (1, 2)] == [10.0, 14.0]


def test_copies_are_dropped_where_rows_are_dealt_out(spark, tmp_path):
    """Made-up messages, each up to five times. The rows are dealt out by position anyway, so copies need no shuffle before."""
    value = '{{"system_id": "{}", "model_number": "m", "battery_level": "90", "ambient_temperature": "{}", "humidity": "40", "pressure": "1015", "light": "{}"}}'
    log = [(value.format("ab"[i % 2], 20 + i % 7, i).encode(), "t", i % 3, i) for i in range(60) for _ in range(1 + i % 5)]
    frame = spark.createDataFrame(log, "value binary, topic string, partition int, offset long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        got = series.series_state(typed_readings(frame, with_copies=True), tasks=3)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = series.series_state(typed_readings(frame), tasks=3)
    rounded = lambda rows: sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in rows.collect())
    assert got.count() == 60 and rounded(got) == rounded(want)
    frame.withColumns({"key": F.lit(None).cast("binary"), "timestamp": F.lit(0).cast("timestamp"), "timestampType": F.lit(0)}).write.parquet(f"{tmp_path}/reading_log.parquet")
    assert "Aggregate" not in jobs._typed(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()


def test_battery_projection_deals_out_no_measurements(spark, odd, monkeypatch):
    dealt = []
    monkeypatch.setattr(series, "written", lambda df, write=series.written: dealt.append(df._jdf.queryExecution().optimizedPlan().toString()) or write(df))
    typed_rows = brute.typed(brute.rows(odd, "reading_log"))
    got = {(r["topic"], r["partition"], r["seq"]): r["expected_battery"] for r in jobs.battery_projection(spark, odd).collect()}
    assert got == {position: e["expected_battery"] for position, e in brute.series(typed_rows).items()}
    below = dealt[0][dealt[0].index("RepartitionByExpression"):].split("InMemoryRelation")[0]
    assert "battery_level" in below and not any(m in below for m in brute.MEAS)


def test_seeded_battery_without_measurements(spark):
    rows = [("a", 1, 20.0, None), ("a", 2, 22.0, 90), ("a", 3, None, 80)]
    got = series.series_state(_typed(spark, rows), seed=10.0, measurements=()).orderBy("seq").collect()
    assert [r["expected_battery"] for r in got] == [None, Decimal("90.000"), Decimal("89.983")]
