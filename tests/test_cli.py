"""The command line: listing jobs and running one into a Parquet folder."""

from __future__ import annotations

from tagflow.__main__ import JOBS, main


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in JOBS)


def test_unknown_job_is_a_usage_error(capsys):
    assert main(["no_such_job", "a", "b"]) == 2


def test_job_writes_parquet(spark, tiny, tmp_path):
    from tagflow.jobs import logs

    JOBS["topic_average"](spark, tiny).write.parquet(str(tmp_path / "avg"))
    got = sorted((tuple(r) for r in spark.read.parquet(str(tmp_path / "avg")).collect()), key=repr)
    assert got == sorted((tuple(r) for r in logs.topic_average(spark, tiny).collect()), key=repr)
