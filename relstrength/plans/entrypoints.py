"""Ready-made runs over a folder of market tables: one function per job or report.

Each function takes a Spark session and the folder holding the input tables
(``<name>.parquet``) and returns a DataFrame over the whole tables with the
default parameters. Runs that must write (upserts, replacements, CSV export)
write into a fresh store inside the session's checkpoint folder and return
what they stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relstrength.config import RETURN_HORIZONS, LooseScreen, ScreenConfig, StrictScreen
from relstrength.functions.lineage import materialize
from relstrength.operators import (
    backtest, blocks, forecast, foresight, hindsight, limits, peers, reports, sentiment, spells, stocks, support, trades, universe, watchlist, windows,
)
from relstrength.operators.ranking import approx_rank_percent
from relstrength.plans import exports, jobs
from relstrength.sources import audit, bars
from relstrength.sources.store import session_store
from relstrength.sources.tables import MarketTables
from relstrength.streaming import jobs as stream_jobs

# Cut-off of the restatement report: deliveries after it count as restatements.
RESTATEMENT_CUTOFF = "2023-01-01 00:00:00"


def _tables(spark: SparkSession, root: str) -> MarketTables:
    return MarketTables(spark, root)


def _strength_all(t: MarketTables, columns=watchlist.LIST_INPUTS) -> DataFrame:
    """``columns`` of the strength panel, by default those that the watch lists read."""
    return materialize(stocks.stock_strength(t, columns=columns))


def _watch(t: MarketTables, versions=("strict",)) -> DataFrame:
    return materialize(watchlist.watch_list(_strength_all(t), versions))


def _latest_list_date(watch: DataFrame, version: str = "strict"):
    row = watch.filter(F.col("formula_version") == F.lit(version)).agg(F.max("trade_date").alias("d")).first()
    return row["d"]


def _labels(t: MarketTables) -> DataFrame:
    return blocks.industry_labels(t.block_info, t.block_members)


# -- sources ---------------------------------------------------------------------------
def clean_bars(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    store = session_store(spark)
    tagged = materialize(bars.valid_bars(t.daily_bars).withColumn("reason", bars._quarantine_reason()))
    store.replace("bar_quarantine", tagged.filter(F.col("reason").isNotNull()))
    return store.replace("valid_bars", tagged.filter(F.col("reason").isNull()).drop("reason"))


def bar_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return bars.bar_quarantine(_tables(spark, root).daily_bars)


def adjusted_bars(spark: SparkSession, root: str) -> DataFrame:
    return bars.adjusted_bars(_tables(spark, root))


def unadjusted_bars(spark: SparkSession, root: str) -> DataFrame:
    return bars.unadjusted_bars(_tables(spark, root))


def restated_bars(spark: SparkSession, root: str) -> DataFrame:
    return bars.restated_bars(_tables(spark, root).daily_bars, RESTATEMENT_CUTOFF)


def feed_audit(spark: SparkSession, root: str) -> DataFrame:
    """Bars that ranking would drop or misprice, with the reason."""
    return audit.feed_audit(_tables(spark, root))


def default_date_range(spark: SparkSession, root: str) -> DataFrame:
    return jobs.default_date_range(_tables(spark, root).daily_bars)


# -- universes -------------------------------------------------------------------------
def stock_pool(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return session_store(spark).replace(jobs.STOCK_POOL, universe.stock_pool(t.symbol_classes, t.symbol_names))


def stock_pool_clean(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return universe.stock_pool_clean(t.symbol_classes, t.symbol_names)


def flagged_name_filter(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return universe.flagged_name_filter(universe.stock_pool(t.symbol_classes, t.symbol_names))


def pool_bars(spark: SparkSession, root: str) -> DataFrame:
    return stocks.pool_bars(_tables(spark, root))


# -- stock strength --------------------------------------------------------------------
def period_returns(spark: SparkSession, root: str) -> DataFrame:
    return windows.period_returns(bars.adjusted_bars(_tables(spark, root)))


def rolling_high(spark: SparkSession, root: str) -> DataFrame:
    return windows.rolling_high(bars.adjusted_bars(_tables(spark, root)))


def near_high_ratio(spark: SparkSession, root: str) -> DataFrame:
    return windows.near_high_ratio(bars.adjusted_bars(_tables(spark, root)))


def strength_rank(spark: SparkSession, root: str) -> DataFrame:
    return stocks.strength_rank(_tables(spark, root))


def stock_strength(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    store = session_store(spark)
    store.upsert(jobs.STOCK_STRENGTH, stocks.stock_strength(t), jobs.KEYS[jobs.STOCK_STRENGTH], whole_days=True)
    return store.read(jobs.STOCK_STRENGTH)


def stock_strength_panel(spark: SparkSession, root: str) -> DataFrame:
    return stocks.stock_strength(_tables(spark, root))


def stock_strength_range(spark: SparkSession, root: str) -> DataFrame:
    """Strength rows of the default backfill range; returns and highs read all earlier bars."""
    t = _tables(spark, root)
    start, end = jobs.resolve_range(t)
    return stocks.stock_strength(t, start, end)


def stock_strength_clean(spark: SparkSession, root: str) -> DataFrame:
    return stocks.stock_strength_clean(_tables(spark, root))


def approx_strength_rank(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    pool = universe.stock_pool(t.symbol_classes, t.symbol_names)
    quotes = stocks.pool_quotes(t, pool, pool.count())
    returns = quotes.select("symbol", "trade_date", *windows.period_return_columns("close_qfq"))
    # The ranks read their input twice (sketches, then lookups): compute the returns once.
    rows = materialize(returns.filter(F.col("pct_5d").isNotNull()))
    specs = [(f"rps{n}", f"pct_{n}d") for n in (5, 10, 20, 50, 120, 250)]
    ranked = approx_rank_percent(rows, specs)
    return ranked.select("trade_date", "symbol", *[name for name, _ in specs])


def trading_calendar(spark: SparkSession, root: str) -> DataFrame:
    return watchlist.trading_calendar(stocks.stock_strength(_tables(spark, root), columns=["trade_date"]))


# -- screens and the watch list ----------------------------------------------------------
def screen_strict(spark: SparkSession, root: str) -> DataFrame:
    return watchlist.screen_strict(stocks.stock_strength(_tables(spark, root), columns=watchlist.SCREEN_COLUMNS))


def screen_loose(spark: SparkSession, root: str) -> DataFrame:
    return watchlist.screen_loose(stocks.stock_strength(_tables(spark, root), columns=watchlist.SCREEN_COLUMNS))


def watch_list(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    store = session_store(spark)
    store.upsert(jobs.WATCH_LIST, watchlist.watch_list(_strength_all(t)), jobs.KEYS[jobs.WATCH_LIST])
    return store.read(jobs.WATCH_LIST)


def watch_list_strict(spark: SparkSession, root: str) -> DataFrame:
    return watchlist.watch_list(_strength_all(_tables(spark, root)), ["strict"])


def watch_list_loose(spark: SparkSession, root: str) -> DataFrame:
    return watchlist.watch_list(_strength_all(_tables(spark, root)), ["loose"])


def list_runs(spark: SparkSession, root: str) -> DataFrame:
    return watchlist.list_runs(_strength_all(_tables(spark, root)))


def watch_list_rerun_replace(spark: SparkSession, root: str) -> DataFrame:
    """Stores the default strict list, then re-screens the default range with tighter thresholds."""
    t = _tables(spark, root)
    store = session_store(spark)
    strength = _strength_all(t)
    store.upsert(jobs.WATCH_LIST, watchlist.watch_list(strength), jobs.KEYS[jobs.WATCH_LIST])
    start, end = jobs.resolve_range(t)
    tighter = ScreenConfig(strict=StrictScreen(92.0, 95.0, 97.0, 0.9), loose=LooseScreen())
    return jobs.watch_list_rerun_replace(t, store, start, end, ["strict"], tighter, strength)


# -- blocks ----------------------------------------------------------------------------
def block_member_count(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    store = session_store(spark)
    return store.upsert(jobs.BLOCK_MEMBER_COUNT, blocks.block_member_count(t.block_members), ["block_code"], None)


def block_member_quotes(spark: SparkSession, root: str) -> DataFrame:
    return blocks.block_member_quotes(_tables(spark, root))


def block_daily(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    store = session_store(spark)
    store.upsert(jobs.BLOCK_DAILY, blocks.block_daily(t), jobs.KEYS[jobs.BLOCK_DAILY])
    return store.read(jobs.BLOCK_DAILY)


def block_compound_returns(spark: SparkSession, root: str) -> DataFrame:
    return blocks.block_compound_returns(_tables(spark, root))


def block_strength(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    store = session_store(spark)
    store.upsert(jobs.BLOCK_STRENGTH, blocks.block_strength(t), jobs.KEYS[jobs.BLOCK_STRENGTH])
    return store.read(jobs.BLOCK_STRENGTH)


def block_strength_true50(spark: SparkSession, root: str) -> DataFrame:
    return blocks.block_strength(_tables(spark, root), true_50=True)


def block_strength_board(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    strength = _strength_all(t, ["trade_date", "symbol", "name", "rps20"])
    return blocks.block_strength_board(blocks.block_strength(t), strength, blocks.pool_block_members(t))


def industry_labels(spark: SparkSession, root: str) -> DataFrame:
    return _labels(_tables(spark, root))


# -- limit-ups -------------------------------------------------------------------------
def limit_up_status(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return limits.limit_up_status(t.daily_basics, t.symbol_classes, t.symbol_names)


def limit_up_streak(spark: SparkSession, root: str) -> DataFrame:
    return limits.limit_up_streak(limit_up_status(spark, root))


def limit_up_board(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    status = limits.limit_up_status(t.daily_basics, t.symbol_classes, t.symbol_names)
    return limits.limit_up_board(status, _labels(t))


def market_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Each day's breadth, limit-ups and their follow-up, new highs and list size."""
    strength = _strength_all(_tables(spark, root), [*watchlist.LIST_INPUTS, "pct_250d"])
    return sentiment.market_sentiment(limit_up_status(spark, root), strength)


# -- tests of the screens ----------------------------------------------------------------
def _forward_panel(t: MarketTables) -> DataFrame:
    ranks = [f"rps{n}" for n in RETURN_HORIZONS]
    columns = ["trade_date", "symbol", "name", *ranks, "h_div_hhv150"]
    return materialize(foresight.strength_with_forward_returns(t, columns=columns).drop("fwd_date"))


def strength_forward_test(spark: SparkSession, root: str) -> DataFrame:
    """How well each day's ranks foretold the next 20 bars' returns."""
    t = _tables(spark, root)
    universe_rows = universe.stock_pool(t.symbol_classes, t.symbol_names).count()
    return foresight.strength_forward_test(_forward_panel(t), universe_rows)


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """What the strict screen would list under 192 combinations of minimums."""
    return foresight.threshold_sweep(_forward_panel(_tables(spark, root)))


def watch_list_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Daily performance of holding the strict list, against the whole pool."""
    t = _tables(spark, root)
    pool = universe.stock_pool(t.symbol_classes, t.symbol_names)
    n = pool.count()
    quotes = materialize(stocks.pool_quotes(t, pool, n))
    strength = materialize(stocks.strength_from_quotes(quotes, n, columns=watchlist.LIST_INPUTS))
    return backtest.watch_list_backtest(strength, quotes)


def watch_list_sector_support(spark: SparkSession, root: str) -> DataFrame:
    """The strong sectors and themes behind each row of the strict list."""
    t = _tables(spark, root)
    return support.watch_list_sector_support(watch_list_strict(spark, root), blocks.block_strength(t), t.block_members)


def watch_list_trades(spark: SparkSession, root: str) -> DataFrame:
    """When each stay on the strict list could be bought and sold, given price limits, and its return."""
    t = _tables(spark, root)
    strength = _strength_all(t)
    return trades.watch_list_trades(strength, bars.adjusted_quotes(t))


def watch_list_as_known(spark: SparkSession, root: str) -> DataFrame:
    """The strict list of each evening by the bars delivered until then, beside today's."""
    t = _tables(spark, root)
    now = _strength_all(t)
    return hindsight.watch_list_as_known(materialize(hindsight.strength_as_known(t)), now)


def walk_forward_score(spark: SparkSession, root: str) -> DataFrame:
    """Expected 20-bar returns by weights learnt before each month; the weights are stored as a table."""
    columns = ["trade_date", "symbol", *forecast.RANKS]
    panel = materialize(foresight.strength_with_forward_returns(_tables(spark, root), columns=columns))
    panel = panel.dropna(subset=forecast.RANKS)
    weights = session_store(spark).replace("rank_weights", forecast.monthly_weights(panel))
    return forecast.walk_forward_score(panel, weights)


def stock_peers(spark: SparkSession, root: str) -> DataFrame:
    """The ten stocks that each pool stock moved most like over the last 250 market days."""
    t = _tables(spark, root)
    pool = universe.stock_pool(t.symbol_classes, t.symbol_names)
    n = pool.count()
    quotes = materialize(stocks.pool_quotes(t, pool, n).select("symbol", "trade_date", "name", "close_qfq"))
    return peers.stock_peers(quotes, n, t.block_info, t.block_members)


def sector_spells(spark: SparkSession, root: str) -> DataFrame:
    """Each spell in which a sector or theme was strong, with its gain, its leader and what followed."""
    t = _tables(spark, root)
    strength = materialize(blocks.block_strength(t))
    return spells.sector_spells(strength, blocks.block_member_quotes(t), watch_list_strict(spark, root), blocks.pool_block_members(t))


# -- reports ---------------------------------------------------------------------------
def _report_inputs(spark: SparkSession, root: str, version: str = "strict"):
    t = _tables(spark, root)
    watch = _watch(t, (version,))
    return t, watch, _latest_list_date(watch, version)


def day_board(spark: SparkSession, root: str) -> DataFrame:
    t, watch, day = _report_inputs(spark, root)
    return reports.day_board(watch, _labels(t), t.block_info, t.block_members, day)


def board_sort_by(spark: SparkSession, root: str) -> DataFrame:
    t, watch, day = _report_inputs(spark, root)
    return reports.board_sort_by(watch, _labels(t), t.block_info, t.block_members, day, sort_column="rps50")


def new_entries(spark: SparkSession, root: str) -> DataFrame:
    t, watch, day = _report_inputs(spark, root)
    return reports.new_entries(watch, _labels(t), day)


def list_exits(spark: SparkSession, root: str) -> DataFrame:
    t, watch, day = _report_inputs(spark, root)
    return reports.list_exits(watch, _labels(t), day)


def previous_list_date(spark: SparkSession, root: str) -> DataFrame:
    _, watch, day = _report_inputs(spark, root)
    return reports.previous_list_date(watch, day if day is not None else dt.date.max)


def blocks_on_board(spark: SparkSession, root: str) -> DataFrame:
    t, watch, day = _report_inputs(spark, root)
    return reports.blocks_on_board(watch, t.block_info, t.block_members, day)


def board_summary(spark: SparkSession, root: str) -> DataFrame:
    t, watch, day = _report_inputs(spark, root)
    return reports.board_summary(watch, _labels(t), t.block_info, t.block_members, day)


def recent_list_dates(spark: SparkSession, root: str) -> DataFrame:
    _, watch, _ = _report_inputs(spark, root)
    return reports.recent_list_dates(watch)


def day_report(spark: SparkSession, root: str) -> DataFrame:
    """The latest list day's board, entries, exits and summary; ``section`` tells them apart."""
    t, watch, day = _report_inputs(spark, root)
    report = reports.day_report(watch, _labels(t), t.block_info, t.block_members, day)
    return reports.in_sections(report)


def export_board_csv(spark: SparkSession, root: str) -> DataFrame:
    t, watch, day = _report_inputs(spark, root)
    board = reports.day_board(watch, _labels(t), t.block_info, t.block_members, day)
    store = session_store(spark)
    path = exports.export_board_csv(board, f"{store.root}/exports", day, "strict")
    return exports.read_board_csv(spark, path)


# -- storage and jobs --------------------------------------------------------------------
def upsert_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Stores the first half of the block panel, then upserts the whole panel over it."""
    t = _tables(spark, root)
    store = session_store(spark)
    panel = materialize(blocks.block_daily(t))
    start, end = jobs.resolve_range(t)
    store.upsert(jobs.BLOCK_DAILY, panel.filter(F.col("trade_date") < F.lit(start)), jobs.KEYS[jobs.BLOCK_DAILY])
    return store.upsert(jobs.BLOCK_DAILY, panel, jobs.KEYS[jobs.BLOCK_DAILY])


def replace_table(spark: SparkSession, root: str) -> DataFrame:
    """Stores the narrow universe, then replaces it with the ranking universe."""
    t = _tables(spark, root)
    store = session_store(spark)
    store.replace(jobs.STOCK_POOL, universe.stock_pool_clean(t.symbol_classes, t.symbol_names))
    return store.replace(jobs.STOCK_POOL, universe.stock_pool(t.symbol_classes, t.symbol_names))


def refresh_dimensions(spark: SparkSession, root: str) -> DataFrame:
    return jobs.refresh_dimensions(_tables(spark, root), session_store(spark))


def daily_update(spark: SparkSession, root: str) -> DataFrame:
    return jobs.daily_update(_tables(spark, root), session_store(spark))


def backfill_range(spark: SparkSession, root: str) -> DataFrame:
    return jobs.backfill_range(_tables(spark, root), session_store(spark))


def rows_in_range(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    store = session_store(spark)
    start, end = jobs.resolve_range(t)
    jobs.backfill_range(t, store, start, end)
    return jobs.rows_in_range(store, start, end)


# -- streams -----------------------------------------------------------------------------
def _stream_inputs(t: MarketTables) -> stream_jobs.StreamInputs:
    return stream_jobs.StreamInputs(t.path("daily_bars"), t.path("daily_basics"), t.path("adjust_factors"))


def streaming_bar_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Streams the bar deliveries into a fresh store; returns the stored clean bars."""
    t = _tables(spark, root)
    store = session_store(spark)
    stream_jobs.ingest_bars(spark, _stream_inputs(t), store, f"{store.root}/_streams/bars")
    return stream_jobs.stored_clean_bars(store)


def streaming_block_daily(spark: SparkSession, root: str) -> DataFrame:
    """Streams daily basics into block days in a fresh store; returns ``block_daily_pct``."""
    t = _tables(spark, root)
    store = session_store(spark)
    stream_jobs.stream_block_days(spark, t, _stream_inputs(t), store, f"{store.root}/_streams/basics")
    return store.read(jobs.BLOCK_DAILY)


def streaming_stock_strength(spark: SparkSession, root: str) -> DataFrame:
    """Streams bars, basics and factors into stock strength in a fresh store; returns the stored table."""
    t = _tables(spark, root)
    store = session_store(spark)
    stream_jobs.stream_strength(spark, t, _stream_inputs(t), store, f"{store.root}/_streams/market")
    return store.read(jobs.STOCK_STRENGTH)


def streaming_watch_list(spark: SparkSession, root: str) -> DataFrame:
    """Streams bars, basics and factors into the strict watch list in a fresh store; returns it."""
    t = _tables(spark, root)
    store = session_store(spark)
    stream_jobs.stream_watch_list(spark, t, _stream_inputs(t), store, f"{store.root}/_streams/market")
    return store.read(jobs.WATCH_LIST)
