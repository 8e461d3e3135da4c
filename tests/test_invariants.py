"""Results depend on the past only, and not on input order or partitioning."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from oracle import rows_of
from relstrength.operators import blocks, limits, stocks, watchlist
from relstrength.sources.tables import MarketTables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return MarketTables(spark, os.path.join(data_root, "sf0.001"))


def same(a, b):
    assert rows_of(a.toPandas(), 9) == rows_of(b.toPandas(), 9)


def test_future_bars_change_no_past_row(spark, tables):
    cut = dt.date(2023, 6, 30)
    later = F.col("date") > F.lit(cut)
    bars = tables.daily_bars
    # Later bars are invented: prices scaled, so every later return and rank differs.
    shifted = bars.select(
        "symbol", "date",
        *[F.when(later, F.col(c) * F.lit(1.37)).otherwise(F.col(c)).alias(c) for c in ("open", "high", "low", "close")],
        "amount", "volume", "loaded_at",
    )
    changed = tables.with_table("daily_bars", shifted)
    upto = F.col("trade_date") <= F.lit(cut)
    same(stocks.stock_strength(changed).filter(upto), stocks.stock_strength(tables).filter(upto))
    same(
        watchlist.watch_list(stocks.stock_strength(changed), ["loose"]).filter(upto),
        watchlist.watch_list(stocks.stock_strength(tables), ["loose"]).filter(upto),
    )


def test_input_order_and_partitioning_do_not_matter(spark, tables):
    shuffled = tables
    for name in ("daily_bars", "daily_basics", "adjust_factors", "block_members"):
        shuffled = shuffled.with_table(name, tables.table(name).orderBy(F.rand(11)).repartition(13))
    same(stocks.stock_strength(shuffled), stocks.stock_strength(tables))
    same(blocks.block_strength(shuffled), blocks.block_strength(tables))
    lu = limits.limit_up_status(shuffled.daily_basics, shuffled.symbol_classes, shuffled.symbol_names)
    lu_plain = limits.limit_up_status(tables.daily_basics, tables.symbol_classes, tables.symbol_names)
    same(limits.limit_up_streak(lu), limits.limit_up_streak(lu_plain))
    # The board's order is total (one row per stock-day), so the collected lists must match as they are.
    board = limits.limit_up_board(lu, blocks.industry_labels(shuffled.block_info, shuffled.block_members))
    plain = limits.limit_up_board(lu_plain, blocks.industry_labels(tables.block_info, tables.block_members))
    assert board.collect() == plain.collect()
