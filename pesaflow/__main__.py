"""Run one job from the command line.

    python -m pesaflow dashboard /data/wallet --arg start=2024-01-22 --arg end=2024-02-04 --show 20
    PYSPARK_SUBMIT_ARGS="--master yarn --conf spark.checkpoint.dir=hdfs:///shared/ckpt pyspark-shell" \
        python -m pesaflow reports /data/wallet --out /reports/week

``--show`` prints rows; ``--out`` writes the result as Parquet into a new folder.
"""

from __future__ import annotations

import argparse
import inspect
import logging

from . import jobs
from .session import build_session
from .storage import save


def _value(text: str) -> object:
    """An argument value: true/false as booleans, whole numbers as integers, else text."""
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    if text.lstrip("-").isdigit():
        return int(text)
    return text


def _job_names() -> list[str]:
    return sorted(
        n for n, f in vars(jobs).items()
        if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_") and n != "daily_rows"
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pesaflow", description="Run a pesaflow job over a folder of tables.")
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("tables_dir")
    parser.add_argument("--arg", action="append", default=[], metavar="NAME=VALUE", help="job argument; repeat as needed")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--out", help="write the result as Parquet into this new folder")
    parser.add_argument("--master", help="Spark master, for local runs")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")
    kwargs = {}
    for item in args.arg:
        name, _, value = item.partition("=")
        kwargs[name] = [_value(v) for v in value.split(",")] if "," in value else _value(value)
    spark = build_session(f"pesaflow-{args.job}", args.master)
    result = getattr(jobs, args.job)(spark, args.tables_dir, **kwargs)
    if args.out:
        save(result.write, args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
