"""Run one job over a folder of table dumps and write its result as Parquet.

    python -m tagflow JOB DATA_DIR OUT_PATH [--master URL] [--shuffle-partitions N]
    python -m tagflow --list
"""

from __future__ import annotations

import argparse
import sys

from tagflow.jobs import devices, logs, readings, series, streams

JOBS = {
    name: getattr(module, name)
    for module in (logs, readings, devices, series, streams)
    for name in dir(module)
    if not name.startswith("_")
    and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", None) == module.__name__
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tagflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet dumps")
    parser.add_argument("out", nargs="?", help="where to write the result (Parquet)")
    parser.add_argument("--master", default=None, help="Spark master URL; the deployment's default when omitted")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:32} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.data_dir and args.out) or args.job not in JOBS:
        parser.print_usage(sys.stderr)
        return 2
    from tagflow.session import build_session

    spark = build_session(args.master, app_name=f"tagflow-{args.job}", shuffle_partitions=args.shuffle_partitions)
    JOBS[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.out)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
