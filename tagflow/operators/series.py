"""Per-device series: exponential smoothing and a projected battery level.

Smoothing is a recurrence, ``s = (1 - alpha) * s + alpha * x`` in log order per
device, so no built-in window aggregate computes it. But each row is a linear step
``s -> a * s + b``, and steps in a row combine into one. So the rows are scanned once, wherever
they lie:

1. Rows are dealt out by ranges of (device, position), so that each task gets about as
   many, and a device that sends a third of all rows is spread over many tasks. Copies of a log
   position come to stand together, and only the first is kept.
2. Each task combines the steps of its rows in a tree, all devices of an Arrow batch at
   once. That settles every device that begins in the task. The rows of the first device, which may
   have begun in an earlier task, keep their combined steps.
3. The tasks' last states, one row each, are followed in order. What enters each
   task's first device is then put into its steps.

The battery projection needs each row's number within its device's series, which
comes from the same scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.operators.layout import written
from tagflow.operators.readings import RECENCY, latest_per_key
from tagflow.schemas import MEASUREMENTS
from tagflow.shipping import ship_by_value

ship_by_value(__name__)

ALPHA = 0.2
BATTERY_DROP = Decimal("0.017")
ORDER = ["system_id", "seq", "partition", "topic"]


def _scanned_schema(measurements: Sequence[str]) -> str:
    """A scanned row: its number ``k`` in the device's series, the number and level of the first reported
    battery level so far, and for each measurement the value, to which ``_a`` times the state that enters the task
    is added. The last row of a task has no position; it holds the state that leaves the task.
    """
    return ", ".join(["topic string, partition int, seq long, system_id string, battery_level int, k long, k0 long, b0 int",
                      *[f"{m} double, {m}_a double" for m in measurements],
                      "task int, is_first boolean, first_id string, firsts array<double>"])


def combined_steps(a: np.ndarray, b: np.ndarray, series: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The steps ``s -> a * s + b`` of each row and all before it in its series, as one step. Rows of a series stand together."""
    step, longest = 1, int(np.bincount(series).max(initial=0))
    while step < longest:
        same = series[step:] == series[:-step]
        before_a, before_b = np.where(same, a[:-step], 1.0), np.where(same, b[:-step], 0.0)
        b = np.concatenate([b[:step], a[step:] * before_b + b[step:]])
        a = np.concatenate([a[:step], a[step:] * before_a])
        step *= 2
    return a, b


def _first_held(held: np.ndarray, series: np.ndarray) -> np.ndarray:
    """For each row, the first row of its series so far that is ``held``; -1 before there is one."""
    places = np.flatnonzero(held)
    found = np.full(series[-1] + 1, len(held))
    found[series[places[::-1]]] = places[::-1]
    own = found[series]
    return np.where(own <= np.arange(len(held)), own, -1)


def _is_copy(rows: pd.DataFrame, before: tuple | None) -> np.ndarray:
    """Whether each row has the position of the one before it; ``before`` is that of the row before the first."""
    columns = [rows[c].to_numpy() for c in ORDER]
    same = np.logical_and.reduce([c[1:] == c[:-1] for c in columns])
    return np.concatenate([[tuple(c[0] for c in columns) == before], same]).astype(bool)


def _scan(alpha: float, measurements: Sequence[str]):
    """Scan rows sorted by device and position; a series may go on from one Arrow batch into the next."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId()
        # Of the series at hand: its device, whether it is the task's first, its rows and first battery level so
        # far, and for each measurement its combined step and first value (None before there is one).
        first_id, device, is_first, k, k0, b0 = None, None, True, 0, None, None
        steps = {m: (1.0, 0.0, None) for m in measurements}
        firsts: dict[str, float | None] = {}
        position = None
        for rows in batches:
            if rows.empty:
                continue
            is_copy, position = _is_copy(rows, position), tuple(rows[ORDER].iloc[-1])
            rows = rows[~is_copy]
            if rows.empty:
                continue
            ids = rows["system_id"].to_numpy()
            if device is None:
                first_id = device = ids[0]
            new = np.concatenate([[ids[0] != device], ids[1:] != ids[:-1]])
            series = np.cumsum(new)  # 0 is the series that was at hand
            at_hand = series == 0
            firsts_now = is_first & at_hand
            starts = np.maximum.accumulate(np.where(np.concatenate([[True], new[1:]]), np.arange(len(rows)), 0))
            total = np.cumsum(rows["n"].to_numpy(np.int64))
            number = total - np.concatenate([[0], total])[starts] + np.where(at_hand, k, 0)

            level = rows["battery_level"].to_numpy(np.float64, na_value=np.nan)
            told = _first_held(~np.isnan(level), series)
            known = np.where(np.isnan(own := rows["k0"].to_numpy(np.float64, na_value=np.nan)), number, own)
            first_k, first_b = np.where(told >= 0, known[told], np.nan), np.where(told >= 0, level[told], np.nan)
            if k0 is not None:
                first_k[at_hand], first_b[at_hand] = k0, b0
            out = {c: rows[c].to_numpy() for c in ("topic", "partition", "seq", "system_id")}
            out |= {"battery_level": level, "k": number, "k0": first_k, "b0": first_b}

            for m in measurements:
                x = rows[m].to_numpy(np.float64, na_value=np.nan)
                held = ~np.isnan(x)
                a, b = combined_steps(np.where(held, 1 - alpha, 1.0), np.where(held, alpha * x, 0.0), series)
                at = _first_held(held, series)
                start = np.where(at >= 0, x[at], np.nan)
                a0, b_0, first = steps[m]
                a, b = np.where(at_hand, a * a0, a), np.where(at_hand, a * b_0 + b, b)
                if first is not None:
                    start[at_hand] = first
                # A series begins with its first value, as if that had been its state before.
                out[m] = np.where(firsts_now, np.where(np.isnan(start), np.nan, b), a * start + b)
                out[f"{m}_a"] = np.where(firsts_now, a, np.nan)
                if firsts_now.any():
                    last = start[np.flatnonzero(firsts_now)[-1]]
                    firsts[m] = None if np.isnan(last) else float(last)
                steps[m] = (float(a[-1]), float(b[-1]), None if np.isnan(start[-1]) else float(start[-1]))
            out |= {"task": task, "is_first": firsts_now, "first_id": None, "firsts": None}
            yield pd.DataFrame(out)[lambda df: df["seq"] != STATE_SEQ]
            is_first, device, k = bool(firsts_now[-1]), ids[-1], int(number[-1])
            k0, b0 = (None, None) if np.isnan(first_k[-1]) else (int(first_k[-1]), int(first_b[-1]))
        if device is not None:
            end = {"topic": None, "partition": None, "seq": None, "system_id": device, "battery_level": None, "k": k, "k0": k0, "b0": b0}
            for m, (a, b, first) in steps.items():
                end |= {m: None if first is None else b if is_first else a * first + b, f"{m}_a": a if is_first else None}
            yield pd.DataFrame([end | {"task": task, "is_first": is_first, "first_id": first_id, "firsts": [firsts[m] for m in measurements]}])

    return scan


def _entering_schema(measurements: Sequence[str]) -> str:
    return ", ".join(["of_task int, in_k long, in_k0 long, in_b0 int", *[f"{m}_in double, {m}_first double" for m in measurements]])


def _entering(ends: list, measurements: Sequence[str]) -> list[tuple]:
    """What enters each task's first series, from the states that leave the tasks."""
    rows, last = [], None
    for end in sorted(ends, key=lambda r: r["task"]):
        before = last if last and last["system_id"] == end["first_id"] else {"k": 0, "k0": None, "b0": None, **dict.fromkeys(measurements)}
        first = dict(zip(measurements, end["firsts"], strict=True))
        rows.append((end["task"], before["k"], before["k0"], before["b0"], *[x for m in measurements for x in (before[m], first[m])]))
        last = end.asDict()
        if end["is_first"]:
            for m in measurements:
                start = first[m] if before[m] is None else before[m]
                last[m] = before[m] if end[m] is None else end[m] + end[f"{m}_a"] * start
            last["k"] += before["k"]
            if before["k0"] is not None:
                last |= {"k0": before["k0"], "b0": before["b0"]}
            elif last["k0"] is not None:
                last["k0"] += before["k"]
    return rows


# Per-device state carried between runs: the last position processed, the
# number of rows so far, the first reported battery level and its row number,
# and the four smoothed values.
SERIES_STATE_SCHEMA = ("system_id string, last_seq long, last_partition int, last_topic string, rows long, "
                       "k0 long, b0 int, " + ", ".join(f"s_{m} double" for m in MEASUREMENTS))
# Position of a carried state among its device's rows: before all of them.
STATE_SEQ = -2 ** 63


def _state_as_row(state: DataFrame) -> DataFrame:
    """A carried state as a row that stands for all before it."""
    return state.select(F.lit("").alias("topic"), F.lit(-1).alias("partition"), F.lit(STATE_SEQ).alias("seq"), "system_id",
                        F.col("b0").alias("battery_level"), *[F.col(f"s_{m}").alias(m) for m in MEASUREMENTS], F.col("rows").alias("n"), "k0")


def _series_frame(typed: DataFrame, alpha: float, rate: Decimal, initial: DataFrame | None = None, tasks: int | None = None,
                  measurements: Sequence[str] = MEASUREMENTS) -> DataFrame:
    rows = typed.select("topic", "partition", "seq", "system_id", "battery_level", *measurements,
                        F.lit(1).cast("long").alias("n"), F.lit(None).cast("long").alias("k0"))
    if initial is not None:
        known = initial.join(typed.select("system_id").distinct(), "system_id", "left_semi")
        rows = rows.unionByName(_state_as_row(known).select(rows.columns))
    spark = typed.sparkSession
    tasks = tasks or max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    scanned = written(rows.repartitionByRange(tasks, *ORDER).sortWithinPartitions(*ORDER).mapInPandas(_scan(alpha, measurements), _scanned_schema(measurements)))

    # One row for each task, whatever the number of rows or devices.
    ends = scanned.where("firsts is not null").collect()
    entering = spark.createDataFrame(_entering(ends, measurements), _entering_schema(measurements))
    joined = scanned.where("firsts is null").join(F.broadcast(entering), F.col("is_first") & (F.col("task") == F.col("of_task")), "left")
    smoothed = [F.when(F.col(m).isNull(), F.col(f"{m}_in")).otherwise(
        F.col(m) + F.coalesce(F.col(f"{m}_a") * F.coalesce(f"{m}_in", f"{m}_first"), F.lit(0.0))).alias(m) for m in measurements]
    before = F.coalesce("in_k", F.lit(0))
    numbered = joined.select("topic", "partition", "seq", "system_id", "battery_level", *smoothed, (F.col("k") + before).alias("_k"),
                             F.coalesce("in_k0", F.col("k0") + before).alias("k0"), F.coalesce("in_b0", "b0").alias("b0"))
    drop = F.lit(rate).cast("decimal(10,3)") * (F.col("_k") - F.col("k0")).cast("decimal(20,0)")
    return numbered.withColumn("expected_battery", (F.col("b0").cast("decimal(20,3)") - drop).cast("decimal(20,3)"))


def seeded_state(typed: DataFrame, seed: float) -> DataFrame:
    """A starting state giving every device of ``typed`` the smoothed value ``seed``."""
    return typed.select("system_id").distinct().select(
        "system_id", F.lit(None).cast("long").alias("last_seq"), F.lit(None).cast("int").alias("last_partition"),
        F.lit(None).cast("string").alias("last_topic"), F.lit(0).cast("long").alias("rows"),
        F.lit(None).cast("long").alias("k0"), F.lit(None).cast("int").alias("b0"),
        *[F.lit(float(seed)).alias(f"s_{m}") for m in MEASUREMENTS])


def series_state(typed: DataFrame, alpha: float = ALPHA, rate: Decimal = BATTERY_DROP,
                 seed: float | None = None, tasks: int | None = None, measurements: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """Per row: position, device, reported battery, the smoothed ``measurements`` and ``expected_battery``.

    By default a series starts at its first value; with ``seed`` every series
    starts from that value instead, and the first input is smoothed into it. ``tasks`` is the number
    of tasks that share the rows, by default the session's. ``typed`` may hold copies of a log position.
    """
    # Spark draws the ranges from the rows before it deals them out. Kept on disk, they aren't computed a second time.
    kept = typed.select(*ORDER, "battery_level", *measurements).persist(StorageLevel.DISK_ONLY)
    try:
        initial = None if seed is None else seeded_state(kept, seed)
        return _series_frame(kept, alpha, rate, initial, tasks, measurements).drop("_k", "k0", "b0")
    finally:
        kept.unpersist()


def series_step(typed: DataFrame, state: DataFrame, alpha: float = ALPHA, rate: Decimal = BATTERY_DROP) -> tuple[DataFrame, DataFrame]:
    """Continue each device's series with new rows: (rows, new state of their devices).

    Rows at or before a device's last processed position (copies, replays)
    are skipped.
    """
    seen = state.select("system_id", F.struct("last_seq", "last_partition", "last_topic").alias("_last"))
    fresh = typed.join(seen, "system_id", "left").filter(
        F.col("_last").isNull() | (F.struct("seq", "partition", "topic") > F.col("_last"))).drop("_last")
    frame = _series_frame(fresh, alpha, rate, state)
    rows = frame.drop("_k", "k0", "b0")
    ends = latest_per_key(frame, "system_id", RECENCY,
                          ["system_id", "seq", "partition", "topic", "_k", "k0", "b0", *MEASUREMENTS]).select(
        "system_id", F.col("seq").alias("last_seq"), F.col("partition").alias("last_partition"),
        F.col("topic").alias("last_topic"), F.col("_k").alias("rows"), "k0", "b0",
        *[F.col(m).alias(f"s_{m}") for m in MEASUREMENTS])
    return rows, ends


def smooth_readings(typed: DataFrame, alpha: float = ALPHA, seed: float | None = None) -> DataFrame:
    """The four measurements smoothed per device in log order.

    The first non-null value starts a series (or ``seed``, when given); a null
    input keeps the previous value; rows before the first value stay null.
    """
    return series_state(typed, alpha, seed=seed).select("topic", "partition", "seq", "system_id", *MEASUREMENTS)


def battery_projection(typed: DataFrame, rate: Decimal = BATTERY_DROP) -> DataFrame:
    """Expected battery: the first reported level minus ``rate`` per reading since, exactly in decimal.

    Null before the device's first reported level; no floor at zero.
    """
    return series_state(typed, rate=rate, measurements=()).select(
        "topic", "partition", "seq", "system_id", "battery_level", "expected_battery"
    )


def latest_smoothed_readings(typed: DataFrame, alpha: float = ALPHA, rate: Decimal = BATTERY_DROP) -> DataFrame:
    """Each device's current smoothed measurements and projected battery (its last row)."""
    state = series_state(typed, alpha, rate)
    cols = ["seq", *MEASUREMENTS, "expected_battery"]
    latest = latest_per_key(state, "system_id", RECENCY, ["system_id", *cols])
    return latest.select("system_id", *cols)
