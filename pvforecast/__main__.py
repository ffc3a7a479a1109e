"""Run one job from the command line.

    python -m pvforecast JOB DATA_DIR [--as-of "YYYY-MM-DD HH:MM:SS"] [--out PATH] [--run-dir PATH]

JOB is the name of a job function in `pvforecast.plans` (for example
`daily_forecast_run`, `build_actuals`, `meter_gaps`). The result is written as
Parquet to PATH, or its first rows are shown. Daily runs that name the same
--run-dir build on each other: it keeps their archive rows and forecasts.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from pvforecast.plans import archive, datasets, fetch, forecasts, meters, model, reports, streams, weather

MODULES = (meters, weather, fetch, archive, datasets, reports, forecasts, streams, model)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", None) == module.__name__:
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                return fn
    return None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m pvforecast", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--out")
    parser.add_argument("--run-dir", dest="run_dir")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    if job is None:
        parser.error(f"unknown job {args.job!r}")
    spark = SparkSession.builder.appName(f"pvforecast-{args.job}").getOrCreate()
    kwargs = {name: getattr(args, name) for name in ("as_of", "run_dir")
              if getattr(args, name) and name in inspect.signature(job).parameters}
    df = job(spark, args.data_dir, **kwargs)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
