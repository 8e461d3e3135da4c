"""Physical plans: no Python UDF, no cartesian product, one exchange per shared window."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from builders import bar, basic, market
from relstrength.functions.sizing import spread
from relstrength.operators import blocks, limits, stocks, watchlist
from relstrength.operators.ranking import rank_percent
from relstrength.sources.bars import adjusted_quotes
from relstrength.sources.tables import MarketTables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    # Frames cached by other tests would replace the plans under test with cache scans.
    spark.catalog.clearCache()
    return MarketTables(spark, os.path.join(data_root, "sf0.001"))


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges_by(plan: str, key: str) -> int:
    return sum(1 for line in plan.splitlines() if "Exchange hashpartitioning(" + key in line)


def test_stock_strength_plan(spark, tables):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(stocks.stock_strength(tables))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    # All six ranks share one exchange by date; all lags and highs one by symbol.
    assert exchanges_by(plan, "trade_date") == 1
    assert "PushedFilters" in plan or "FileScan" in plan


def test_no_python_or_cartesian_anywhere(spark, tables):
    strength = stocks.stock_strength(tables)
    frames = [
        watchlist.watch_list(strength, ["strict", "loose"]),
        blocks.block_strength(tables),
        limits.limit_up_streak(limits.limit_up_status(tables.daily_basics, tables.symbol_classes, tables.symbol_names)),
    ]
    for df in frames:
        plan = plan_of(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan


def test_scan_reads_only_needed_columns(spark, tables):
    plan = plan_of(limits.limit_up_status(tables.daily_basics, tables.symbol_classes, tables.symbol_names))
    scan = [line for line in plan.splitlines() if "daily_basics" in line][0]
    assert "floatmv" not in scan and "change_pct" in scan


def test_strength_shuffles_the_day_values_once_by_symbol(spark, tables):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(stocks.stock_strength(tables))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Bars to find the valid ones, all sides by symbol, the panel by date.
    assert plan.count("Exchange hashpartitioning(") == 3


def test_tasks_of_a_large_market_hold_a_bounded_number_of_symbols(spark):
    day = dt.date(2024, 1, 2)
    listed = [(str(600000 + i), "stock") for i in range(4_100)]
    tables = market(
        spark, daily_bars=[bar("600000", day, 10)], daily_basics=[basic("600000", day, 10)],
        adjust_factors=[("600000", day, 1.0)], symbol_classes=listed,
    )
    exchanges = [line for line in plan_of(adjusted_quotes(tables)).splitlines() if "Exchange hashpartitioning(symbol" in line]
    assert any(", 21), REPARTITION_BY_NUM" in line for line in exchanges)


def test_tasks_of_a_large_market_find_the_valid_bars_of_a_bounded_number_of_symbols(spark):
    listed = [(str(600000 + i), "stock") for i in range(4_100)]
    tables = market(spark, daily_bars=[bar("600000", dt.date(2024, 1, 2), 10)], symbol_classes=listed)
    exchanges = [line for line in plan_of(adjusted_quotes(tables)).splitlines() if "Exchange hashpartitioning(" in line]
    assert len(exchanges) == 2 and all(", 21), REPARTITION_BY_NUM" in line for line in exchanges)


def test_tasks_rank_fewer_days_of_a_large_market(spark):
    rows = spark.createDataFrame([(dt.date(2024, 1, 2), "7", 1.0)], "trade_date date, symbol string, v double")
    plan = plan_of(rank_percent(rows, [("r", "v")], group_rows_bound=4_100))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert len(exchanges) == 1 and "(trade_date" in exchanges[0] and ", 21), REPARTITION_BY_NUM" in exchanges[0]


def test_only_large_inputs_get_a_fixed_number_of_tasks(spark):
    rows = spark.range(5)
    assert "REPARTITION_BY_COL" in plan_of(spread(rows, 1_000, 100, "id"))
    assert ", 11), REPARTITION_BY_NUM" in plan_of(spread(rows, 1_001, 100, "id"))


def test_blocks_of_a_large_market_are_summed_up_day_by_day(spark):
    day = dt.date(2024, 1, 2)
    listed = [(str(600000 + i), "stock") for i in range(4_100)]
    tables = market(spark, daily_basics=[basic("600000", day, 10)], symbol_classes=listed)
    exchanges = [line for line in plan_of(blocks.block_daily(tables)).splitlines() if "Exchange hashpartitioning(" in line]
    assert any("(date" in line and ", 21), REPARTITION_BY_NUM" in line for line in exchanges)
    assert not any("block_code" in line and "trade_date" in line for line in exchanges)


def test_leaders_of_large_blocks_are_found_day_by_day(spark):
    members = spark.range(11_001).selectExpr("cast(id as string) symbol", "'880001' block_code")
    ranks = spark.createDataFrame([(dt.date(2024, 1, 2), "7", "x", 50.0)], "trade_date date, symbol string, name string, rps20 double")
    days = blocks.block_strength(market(spark))
    exchanges = [line for line in plan_of(blocks.block_strength_board(days, ranks, members)).splitlines() if "Exchange" in line]
    assert any("(trade_date" in line and ", 12), REPARTITION_BY_NUM" in line for line in exchanges)
