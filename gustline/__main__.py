"""Run one job or report and write its result as Parquet.

    python -m gustline plans.observations.daily_city_averages /data/tables /data/out/daily --master "local[8]"
    python -m gustline plans.jobs.alerts_backfill /data/tables /data/out/alerts

The first argument names a function ``f(spark, tables_dir)`` under ``gustline``. Without
``--master`` the session comes from the environment (spark-defaults, or a session already
running in the process).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from .session import build_session


def resolve(name: str):
    """The ``gustline`` function a dotted ``module.function`` name refers to."""
    module_name, _, func = name.rpartition(".")
    if not module_name or not func:
        raise SystemExit(f"expected module.function under gustline, got {name!r}")
    module = importlib.import_module(f"gustline.{module_name}")
    try:
        return getattr(module, func)
    except AttributeError as exc:
        raise SystemExit(f"gustline.{module_name} has no {func!r}") from exc


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the named job and write its result."""
    parser = argparse.ArgumentParser(prog="gustline", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="module.function under gustline, e.g. plans.jobs.weather_avg_job")
    parser.add_argument("tables_dir", help="folder with one Parquet file per input table")
    parser.add_argument("output", help="folder to write the result to (must not exist)")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    job(spark, args.tables_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
