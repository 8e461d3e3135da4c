"""Command line for the batch jobs: ``python -m relstrength <job> --tables DIR --store DIR``.

Jobs: ``daily`` (one date, by default the latest bar date), ``backfill`` (a
range, by default the two years up to the latest bar) and ``dimensions``
(refresh the pool and block sizes only). The Spark session comes from the
environment (``spark-submit`` or a local default); a checkpoint folder on
shared storage is expected in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from relstrength.config import DEFAULT_SCREENS, LooseScreen, ScreenConfig, StrictScreen
from relstrength.plans import jobs
from relstrength.sources.store import TableStore
from relstrength.sources.tables import MarketTables


def parse_args(argv: Sequence[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="python -m relstrength", description=__doc__.splitlines()[0])
    p.add_argument("job", choices=["daily", "backfill", "dimensions"])
    p.add_argument("--tables", required=True, help="folder holding <table>.parquet for every input table")
    p.add_argument("--store", required=True, help="folder of the stored derived tables")
    p.add_argument("--date", help="daily: the date to compute (default: latest bar date)")
    p.add_argument("--start", help="backfill: first date (default: two years before the end)")
    p.add_argument("--end", help="backfill: last date (default: latest bar date)")
    p.add_argument("--versions", default="strict", help="comma-separated watch-list versions, e.g. strict,loose")
    p.add_argument("--skip-watch-list", action="store_true", help="do not compute the watch list")
    p.add_argument("--max-members", type=int, default=jobs.DEFAULT_MAX_MEMBERS, help="leave out block-days with more quoted members")
    p.add_argument("--replace", action="store_true", help="backfill: delete stored rows in range that no longer qualify")
    p.add_argument("--recompute", action="store_true", help="compute all history anew instead of reading earlier days from the store")
    s, lo = DEFAULT_SCREENS.strict, DEFAULT_SCREENS.loose
    p.add_argument("--strict", nargs=4, type=float, metavar=("RPS50", "RPS120", "RPS250", "RATIO"),
                   default=[s.rps50_min, s.rps120_min, s.rps250_min, s.hhv_ratio_min])
    p.add_argument("--loose", nargs=2, type=float, metavar=("RPS_ANY", "RATIO"), default=[lo.rps_any_min, lo.hhv_ratio_min])
    return p.parse_args(list(argv))


def run(spark: SparkSession, argv: Sequence[str]):
    """Runs one job and returns its report: one row per written table with its row count."""
    a = parse_args(argv)
    tables, store = MarketTables(spark, a.tables), TableStore(spark, a.store)
    versions = [v for v in a.versions.split(",") if v]
    screens = ScreenConfig(strict=StrictScreen(*a.strict), loose=LooseScreen(*a.loose))
    if a.job == "dimensions":
        return jobs.refresh_dimensions(tables, store)
    history = "inputs" if a.recompute else "store"
    if a.job == "daily":
        return jobs.daily_update(tables, store, a.date, versions, screens, a.skip_watch_list, history, a.max_members)
    return jobs.backfill_range(tables, store, a.start, a.end, versions, screens, a.replace, history, a.skip_watch_list, a.max_members)


def main(argv: Sequence[str] | None = None) -> int:
    spark = SparkSession.builder.appName("relstrength").getOrCreate()
    for row in run(spark, sys.argv[1:] if argv is None else argv).collect():
        print(f"{row['table_name']}\t{row['rows']}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
