"""Metric-line parsing and topic averages."""

from __future__ import annotations

import pytest

import brute
from tagflow.jobs import logs as jobs
from tagflow.operators import metrics
from tagflow.schemas import RECORD_SCHEMA

# Hand-made lines with the values a lenient integer read gives.
LINES = [
    ("temp,20", "temp", 20), ("temp, 22", "temp", 22), ("temp,20.7", "temp", 20), ("temp,-3.9", "temp", -3),
    ("temp,21,extra", "temp", 21), ("temp,abc", "temp", None), ("temp", "temp", None),
    ("hum,40", "hum", 40), ("hum,45", "hum", 45), ("Temp,1", "Temp", 1),
    ("bad,1e3", "bad", None), ("bad,2147483648", "bad", None), ("bad,", "bad", None), ("bad,0x1F", "bad", None),
    (",5", "", 5), ("big,10000000", "big", 10000000), ("20.53", "20.53", None),
    ("p,+5", "p", 5), ("p,.5", "p", 0), ("p,5.", "p", 5), ("p,-2147483648", "p", -2147483648), ("p,\t7\x7f", "p", 7),
    ("p,n/a", "p", None), ("p,1 2", "p", None),
]


def _log(spark, values):
    rows = [(None, None if v is None else bytearray(v), "metrics.raw", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_lenient_integer_rules(spark):
    got = metrics.parse_metric_lines(_log(spark, [line.encode() for line, _, _ in LINES])).orderBy("offset").collect()
    assert [(r["topic"], r["value"]) for r in got] == [(t, v) for _, t, v in LINES]


def test_null_and_undecodable_values(spark):
    got = metrics.parse_metric_lines(_log(spark, [None, b"temp,2\xff"])).orderBy("offset").collect()
    assert [(r["message"], r["topic"], r["value"]) for r in got] == [(None, None, None), (None, None, None)]


def test_formatted_averages(spark):
    lines = [b"temp,20", b"temp, 22", b"temp,20.7", b"temp,-3.9", b"temp,21,extra", b"temp,abc", b"temp",
             b"hum,40", b"hum,45", b"bad,1e3", b"big,10000000", None]
    got = {r["value"] for r in metrics.format_averages(metrics.topic_average(
        metrics.parse_metric_lines(_log(spark, lines)))).collect()}
    assert got == {"temp, 16.0", "hum, 42.5", None, "big, 1.0E7"}


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_topic_average_matches_brute_force(spark, request, folder):
    d = request.getfixturevalue(folder)
    expect = brute.topic_average(brute.rows(d, "metric_log"))
    got = {r["topic"]: r["average_value"] for r in jobs.topic_average(spark, d).collect()}
    assert set(got) == set(expect)
    for t, v in expect.items():
        assert (got[t] is None and v is None) or got[t] == pytest.approx(v, rel=1e-12)


def test_parse_metric_lines_matches_brute_force(spark, odd):
    log = brute.rows(odd, "metric_log")
    got = jobs.parse_metric_lines(spark, odd).collect()
    assert len(got) == len(log)
    expect = sorted((r["topic"], r["partition"], r["offset"]) + brute.metric_line(r["value"]) for r in log)
    rows = sorted((r["log_topic"], r["partition"], r["offset"], r["message"], r["topic"], r["value"]) for r in got)
    assert rows == expect


def test_flagship_reads_only_the_value_column(spark, tiny):
    plan = jobs.topic_average(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:binary>" in plan
