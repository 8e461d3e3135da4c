"""Stored tables and jobs: day-by-day equals backfill, re-runs change nothing, exports."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from oracle import rows_of
from relstrength.config import LooseScreen, ScreenConfig, StrictScreen
from relstrength.operators import reports, stocks, watchlist, blocks
from relstrength.plans import exports, jobs
from relstrength.sources.store import TableStore
from relstrength.sources.tables import MarketTables


@pytest.fixture(scope="module")
def small(spark, data_root):
    return MarketTables(spark, os.path.join(data_root, "sf0.001"))


def fresh_store(spark, scratch) -> TableStore:
    return TableStore(spark, os.path.join(scratch, f"store-{uuid.uuid4().hex}"))


def same(a, b):
    assert rows_of(a.toPandas(), 9) == rows_of(b.toPandas(), 9)


TABLES = (jobs.BLOCK_DAILY, jobs.STOCK_STRENGTH, jobs.BLOCK_STRENGTH, jobs.WATCH_LIST)


def test_day_by_day_equals_backfill_and_reruns_change_nothing(spark, small, scratch):
    days = [r[0] for r in small.daily_bars.select("date").distinct().orderBy(F.desc("date")).limit(3).collect()][::-1]
    daily, bulk = fresh_store(spark, scratch), fresh_store(spark, scratch)
    for d in days:
        jobs.daily_update(small, daily, d)
    report = {r["table_name"]: r["rows"] for r in jobs.backfill_range(small, bulk, days[0], days[-1]).collect()}
    for name in TABLES:
        same(daily.read_range(name, days[0], days[-1]), bulk.read_range(name, days[0], days[-1]))
        assert report[name] == bulk.read_range(name, days[0], days[-1]).count()
    before = {n: daily.read(n).toPandas() for n in TABLES}
    jobs.daily_update(small, daily, days[-1])
    for name in TABLES:
        assert rows_of(daily.read(name).toPandas(), 9) == rows_of(before[name], 9)


def test_daily_runs_from_stored_history_equal_backfill(spark, small, scratch):
    days = [r[0] for r in small.daily_bars.select("date").distinct().orderBy(F.desc("date")).limit(3).collect()][::-1]
    first = small.daily_bars.agg(F.min("date")).first()[0]
    before = days[0] - dt.timedelta(days=1)
    incremental, bulk = fresh_store(spark, scratch), fresh_store(spark, scratch)
    jobs.backfill_range(small, incremental, first, before, versions=["strict", "loose"])
    for d in days:
        jobs.daily_update(small, incremental, d, versions=["strict", "loose"], history="store")
    jobs.backfill_range(small, bulk, first, days[-1], versions=["strict", "loose"])
    for name in TABLES:
        same(incremental.read(name), bulk.read(name))
    assert incremental.get_note(jobs.COMPLETE_THROUGH) == days[-1].isoformat()


def test_stored_history_mode_falls_back_when_history_is_partial(spark, small, scratch):
    days = [r[0] for r in small.daily_bars.select("date").distinct().orderBy(F.desc("date")).limit(2).collect()]
    partial, fresh = fresh_store(spark, scratch), fresh_store(spark, scratch)
    jobs.backfill_range(small, partial, days[1], days[1])
    assert partial.get_note(jobs.COMPLETE_THROUGH) is None
    jobs.daily_update(small, partial, days[0], history="store")
    jobs.daily_update(small, fresh, days[0])
    for name in TABLES:
        same(partial.read_range(name, days[0], days[0]), fresh.read_range(name, days[0], days[0]))


def test_upsert_keeps_other_rows_and_replace_range_drops_stale(spark, small, scratch):
    store = fresh_store(spark, scratch)
    strength = stocks.stock_strength(small).cache()
    end = strength.agg(F.max("trade_date")).first()[0]
    start = strength.filter(F.col("trade_date") < end).agg(F.max("trade_date")).first()[0]
    loose = ScreenConfig(loose=LooseScreen(50.0, 0.0))
    tight = ScreenConfig(loose=LooseScreen(99.0, 0.9))
    store.upsert(jobs.WATCH_LIST, watchlist.watch_list(strength, ["loose"], loose), jobs.KEYS[jobs.WATCH_LIST])
    outside = store.read(jobs.WATCH_LIST).filter(F.col("trade_date") < start).toPandas()
    store.upsert(jobs.WATCH_LIST, watchlist.watch_list(strength, ["loose"], tight, start, end), jobs.KEYS[jobs.WATCH_LIST])
    kept_in_upsert = store.read_range(jobs.WATCH_LIST, start, end).count()
    fresh = watchlist.watch_list(strength, ["loose"], tight, start, end)
    store.replace_range(jobs.WATCH_LIST, fresh, jobs.KEYS[jobs.WATCH_LIST], start, end, versions=["loose"])
    same(store.read_range(jobs.WATCH_LIST, start, end), fresh)
    assert kept_in_upsert >= fresh.count()
    assert rows_of(store.read(jobs.WATCH_LIST).filter(F.col("trade_date") < start).toPandas(), 9) == rows_of(outside, 9)


def test_replace_range_can_empty_a_month(spark, small, scratch):
    store = fresh_store(spark, scratch)
    panel = blocks.block_daily(small).cache()
    store.upsert(jobs.BLOCK_DAILY, panel, jobs.KEYS[jobs.BLOCK_DAILY])
    end = panel.agg(F.max("trade_date")).first()[0]
    start = end.replace(day=1)
    store.replace_range(jobs.BLOCK_DAILY, panel.limit(0), jobs.KEYS[jobs.BLOCK_DAILY], start, end)
    assert store.read_range(jobs.BLOCK_DAILY, start, end).count() == 0
    assert store.read(jobs.BLOCK_DAILY).count() == panel.filter(F.col("trade_date") < start).count()


def test_replace_table_refills(spark, scratch):
    store = fresh_store(spark, scratch)
    store.replace("t", spark.createDataFrame([(1,), (2,)], "x int"))
    assert [r[0] for r in store.replace("t", spark.createDataFrame([(3,)], "x int")).collect()] == [3]


def test_export_csv_round_trip(spark, small, scratch):
    strength = stocks.stock_strength(small)
    listed = watchlist.watch_list(strength, ["loose"]).cache()
    day = listed.agg(F.max("trade_date")).first()[0]
    labels = blocks.industry_labels(small.block_info, small.block_members)
    board = reports.day_board(listed, labels, small.block_info, small.block_members, day, "loose").cache()
    folder = os.path.join(scratch, "exports")
    path = exports.export_board_csv(board, folder, day, "loose")
    assert os.path.basename(path) == f"board_{day}_loose.csv"
    raw = open(path, "rb").read()
    assert not raw.startswith(b"\xef\xbb\xbf")
    assert raw.decode("utf-8").splitlines()[0] == ",".join(board.columns)
    same(exports.read_board_csv(spark, path), board)
    with pytest.raises(FileExistsError):
        exports.export_board_csv(board, folder, day, "loose")


def test_command_line_daily_and_backfill(spark, small, scratch):
    from relstrength.__main__ import run

    folder = os.path.join(scratch, "cli-store")
    days = [r[0] for r in small.daily_bars.select("date").distinct().orderBy(F.desc("date")).limit(2).collect()]
    common = ["--tables", small.root, "--store", folder, "--versions", "strict,loose"]
    back = {r["table_name"]: r["rows"] for r in run(spark, ["backfill", *common, "--start", str(days[1]),
                                                            "--end", str(days[0])]).collect()}
    again = {r["table_name"]: r["rows"] for r in run(spark, ["daily", *common, "--date", str(days[0])]).collect()}
    assert set(back) == set(again) == {"stock_pool", "block_member_count", *TABLES}
    store = TableStore(spark, folder)
    assert back["stock_strength_daily"] == store.read_range(jobs.STOCK_STRENGTH, days[1], days[0]).count()
    assert again["stock_strength_daily"] == store.read_range(jobs.STOCK_STRENGTH, days[0], days[0]).count()
    versions = {r[0] for r in store.read(jobs.WATCH_LIST).select("formula_version").distinct().collect()}
    assert versions <= {"strict", "loose"}
