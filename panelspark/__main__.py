"""Command line: run one job on an input folder.

    python -m panelspark --list
    python -m panelspark market_share s3://bucket/exports --output s3://bucket/out/market_share

Submit it with ``spark-submit`` on a cluster; the session's configuration
(``spark.checkpoint.dir`` included) comes from the submit options.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panelspark.plans import (comparisons, elections, estimates, full_names, indicators, invoices, loyalty, population, revenue,
                              shares, study, suggestions)
from panelspark.streaming import invoice_stream, market_shares

_MODULES = (invoices, revenue, shares, population, loyalty, indicators, elections, study, full_names, estimates, suggestions,
            comparisons, invoice_stream, market_shares)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``<name>_job(spark, tables_dir)`` function of the library."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                jobs[name[: -len("_job")]] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m panelspark", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet, replacing an earlier copy")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        print("\n".join(jobs))
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"give a job name ({', '.join(jobs)}) and an input folder")
    spark = SparkSession.builder.appName(f"panelspark-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
        print(f"{args.job}: wrote {args.output}")
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
