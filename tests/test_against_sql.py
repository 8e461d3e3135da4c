"""Each query over the given tables equals its reference SQL evaluated by DuckDB.

Runs on the smallest table set and on the copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from oracle import assert_same, duck
from relstrength.operators import (
    blocks_sql, foresight_sql, hindsight_sql, peers_sql, reports_sql, sentiment_sql, spells_sql, stocks_sql, trades_sql, watchlist_sql,
)
from relstrength.plans import entrypoints as ep
from relstrength.plans import jobs_sql
from relstrength.sources import audit_sql, bars_sql

CHECKS = {
    "clean_bars": (ep.clean_bars, bars_sql.CLEAN_BARS_SQL),
    "bar_quarantine": (ep.bar_quarantine, bars_sql.BAR_QUARANTINE_SQL),
    "adjusted_bars": (ep.adjusted_bars, bars_sql.ADJUSTED_BARS_SQL),
    "unadjusted_bars": (ep.unadjusted_bars, bars_sql.UNADJUSTED_BARS_SQL),
    "restated_bars": (ep.restated_bars, bars_sql.RESTATED_BARS_SQL),
    "default_date_range": (ep.default_date_range, bars_sql.DEFAULT_DATE_RANGE_SQL),
    "stock_pool": (ep.stock_pool, stocks_sql.STOCK_POOL_SQL),
    "stock_pool_clean": (ep.stock_pool_clean, stocks_sql.STOCK_POOL_CLEAN_SQL),
    "flagged_name_filter": (ep.flagged_name_filter, stocks_sql.FLAGGED_NAME_FILTER_SQL),
    "pool_bars": (ep.pool_bars, stocks_sql.POOL_BARS_SQL),
    "period_returns": (ep.period_returns, stocks_sql.PERIOD_RETURNS_SQL),
    "rolling_high": (ep.rolling_high, stocks_sql.ROLLING_HIGH_SQL),
    "near_high_ratio": (ep.near_high_ratio, stocks_sql.NEAR_HIGH_RATIO_SQL),
    "strength_rank": (ep.strength_rank, stocks_sql.STRENGTH_RANK_SQL),
    "stock_strength": (ep.stock_strength, stocks_sql.STOCK_STRENGTH_SQL),
    "stock_strength_clean": (ep.stock_strength_clean, stocks_sql.STOCK_STRENGTH_CLEAN_SQL),
    "stock_strength_range": (ep.stock_strength_range, stocks_sql.STOCK_STRENGTH_RANGE_SQL),
    "trading_calendar": (ep.trading_calendar, stocks_sql.TRADING_CALENDAR_SQL),
    "screen_strict": (ep.screen_strict, stocks_sql.SCREEN_STRICT_SQL),
    "screen_loose": (ep.screen_loose, stocks_sql.SCREEN_LOOSE_SQL),
    "watch_list": (ep.watch_list, watchlist_sql.WATCH_LIST_SQL),
    "watch_list_strict": (ep.watch_list_strict, watchlist_sql.WATCH_LIST_STRICT_SQL),
    "watch_list_loose": (ep.watch_list_loose, watchlist_sql.WATCH_LIST_LOOSE_SQL),
    "list_runs": (ep.list_runs, watchlist_sql.LIST_RUNS_SQL),
    "watch_list_rerun_replace": (ep.watch_list_rerun_replace, watchlist_sql.WATCH_LIST_RERUN_REPLACE_SQL),
    "block_member_quotes": (ep.block_member_quotes, blocks_sql.BLOCK_MEMBER_QUOTES_SQL),
    "block_daily": (ep.block_daily, blocks_sql.BLOCK_DAILY_SQL),
    "block_compound_returns": (ep.block_compound_returns, blocks_sql.BLOCK_COMPOUND_RETURNS_SQL),
    "block_strength": (ep.block_strength, blocks_sql.BLOCK_STRENGTH_SQL),
    "block_strength_true50": (ep.block_strength_true50, blocks_sql.BLOCK_STRENGTH_TRUE50_SQL),
    "block_strength_board": (ep.block_strength_board, blocks_sql.BLOCK_STRENGTH_BOARD_SQL),
    "industry_labels": (ep.industry_labels, blocks_sql.INDUSTRY_LABELS_SQL),
    "feed_audit": (ep.feed_audit, audit_sql.FEED_AUDIT_SQL),
    "market_sentiment": (ep.market_sentiment, sentiment_sql.MARKET_SENTIMENT_SQL),
    "strength_forward_test": (ep.strength_forward_test, foresight_sql.STRENGTH_FORWARD_TEST_SQL),
    "threshold_sweep": (ep.threshold_sweep, foresight_sql.THRESHOLD_SWEEP_SQL),
    "watch_list_backtest": (ep.watch_list_backtest, foresight_sql.WATCH_LIST_BACKTEST_SQL),
    "watch_list_sector_support": (ep.watch_list_sector_support, sentiment_sql.WATCH_LIST_SECTOR_SUPPORT_SQL),
    "watch_list_trades": (ep.watch_list_trades, trades_sql.WATCH_LIST_TRADES_SQL),
    "watch_list_as_known": (ep.watch_list_as_known, hindsight_sql.WATCH_LIST_AS_KNOWN_SQL),
    "stock_peers": (ep.stock_peers, peers_sql.STOCK_PEERS_SQL),
    "sector_spells": (ep.sector_spells, spells_sql.SECTOR_SPELLS_SQL),
    "day_board": (ep.day_board, reports_sql.DAY_BOARD_SQL),
    "board_sort_by": (ep.board_sort_by, reports_sql.BOARD_SORT_BY_SQL),
    "new_entries": (ep.new_entries, reports_sql.NEW_ENTRIES_SQL),
    "list_exits": (ep.list_exits, reports_sql.LIST_EXITS_SQL),
    "previous_list_date": (ep.previous_list_date, reports_sql.PREVIOUS_LIST_DATE_SQL),
    "blocks_on_board": (ep.blocks_on_board, reports_sql.BLOCKS_ON_BOARD_SQL),
    "board_summary": (ep.board_summary, reports_sql.BOARD_SUMMARY_SQL),
    "recent_list_dates": (ep.recent_list_dates, reports_sql.RECENT_LIST_DATES_SQL),
    "export_board_csv": (ep.export_board_csv, reports_sql.DAY_BOARD_SQL),
    "upsert_by_key": (ep.upsert_by_key, blocks_sql.BLOCK_DAILY_SQL),
    "replace_table": (ep.replace_table, stocks_sql.STOCK_POOL_SQL),
    "refresh_dimensions": (ep.refresh_dimensions, jobs_sql.REFRESH_DIMENSIONS_SQL),
    "daily_update": (ep.daily_update, jobs_sql.DAILY_UPDATE_SQL),
    "backfill_range": (ep.backfill_range, jobs_sql.BACKFILL_RANGE_SQL),
    "rows_in_range": (ep.rows_in_range, jobs_sql.ROWS_IN_RANGE_SQL),
    "streaming_bar_ingest": (ep.streaming_bar_ingest, bars_sql.CLEAN_BARS_SQL),
    "streaming_block_daily": (ep.streaming_block_daily, blocks_sql.BLOCK_DAILY_SQL),
    "streaming_stock_strength": (ep.streaming_stock_strength, stocks_sql.STOCK_STRENGTH_SQL),
    "streaming_watch_list": (ep.streaming_watch_list, watchlist_sql.WATCH_LIST_SQL),
}

ODD_CHECKS = [
    "clean_bars", "bar_quarantine", "adjusted_bars", "unadjusted_bars", "restated_bars", "stock_pool",
    "stock_pool_clean", "flagged_name_filter", "stock_strength", "stock_strength_clean",
    "stock_strength_range", "watch_list_loose", "list_runs", "block_member_quotes", "block_strength",
    "block_strength_board", "industry_labels", "day_board", "list_exits", "feed_audit", "market_sentiment",
    "strength_forward_test", "threshold_sweep", "watch_list_backtest", "watch_list_sector_support",
    "watch_list_trades", "watch_list_as_known", "stock_peers", "sector_spells",
]


@pytest.fixture(scope="module")
def smallest(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_smallest_tables(spark, smallest, name):
    fn, sql = CHECKS[name]
    assert_same(fn(spark, smallest), duck(smallest), sql) >= 0


@pytest.mark.parametrize("name", ODD_CHECKS)
def test_odd_tables(spark, odd_dir, name):
    fn, sql = CHECKS[name]
    assert_same(fn(spark, odd_dir), duck(odd_dir), sql)
