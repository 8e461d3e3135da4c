"""Batch jobs: dimension refresh, the end-of-day update and range backfills.

A job computes each derived panel once over all history up to its end date,
writes the rows dated in its range into the store, and hands the full panel on
to the next step through a reliable checkpoint, so no step recomputes another.
Windows therefore always see all earlier history, which makes a day-by-day
run equal to one backfill over the same days, and a re-run change nothing.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relstrength.config import DEFAULT_BACKFILL_MONTHS, DEFAULT_MAX_MEMBERS, DEFAULT_SCREENS, DEFAULT_VERSIONS, ScreenConfig
from relstrength.functions.lineage import materialize
from relstrength.operators.blocks import block_daily, block_member_count, block_strength_from_daily
from relstrength.operators.stocks import stock_strength
from relstrength.operators.universe import stock_pool
from relstrength.operators.watchlist import watch_list
from relstrength.sources.store import TableStore
from relstrength.sources.tables import MarketTables

STOCK_POOL = "stock_pool"
BLOCK_MEMBER_COUNT = "block_member_count"
BLOCK_DAILY = "block_daily_pct"
STOCK_STRENGTH = "stock_strength_daily"
BLOCK_STRENGTH = "block_strength_daily"
WATCH_LIST = "watch_list_daily"

# Store note: the date up to which every derived table holds complete history.
COMPLETE_THROUGH = "complete_through"

KEYS = {
    BLOCK_DAILY: ["trade_date", "block_code"],
    STOCK_STRENGTH: ["trade_date", "symbol"],
    BLOCK_STRENGTH: ["trade_date", "block_code"],
    WATCH_LIST: ["trade_date", "symbol", "formula_version"],
}


def default_date_range(daily_bars: DataFrame) -> DataFrame:
    """One row: the latest bar date and the date 24 calendar months earlier (month-end clamped).

    With no bars there is no date to run, and evaluating the row fails.
    """
    latest = F.max("date")
    end = daily_bars.agg(
        F.when(latest.isNull(), F.raise_error(F.lit("daily_bars holds no bars"))).otherwise(latest).alias("end_date")
    )
    return end.select(F.add_months("end_date", -DEFAULT_BACKFILL_MONTHS).alias("start_date"), "end_date")


def resolve_range(tables: MarketTables, start=None, end=None) -> tuple[dt.date, dt.date]:
    """Fills a missing bound: the end is the latest bar date, the start 24 months before the end."""
    if end is None:
        end = default_date_range(tables.daily_bars).first()["end_date"]
    end = _date(end)
    if start is None:
        month = end.year * 12 + end.month - 1 - DEFAULT_BACKFILL_MONTHS
        last = calendar.monthrange(month // 12, month % 12 + 1)[1]
        start = dt.date(month // 12, month % 12 + 1, min(end.day, last))
    start = _date(start)
    if start > end:
        raise ValueError(f"the range starts on {start}, after its end {end}")
    return start, end


def _date(v) -> dt.date:
    return v if isinstance(v, dt.date) else dt.date.fromisoformat(str(v))


def _count_row(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("table_name"), "rows")


def _report(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def refresh_dimensions(tables: MarketTables, store: TableStore) -> DataFrame:
    """Replaces the stored pool and upserts block sizes; reports each table's size."""
    pool = store.replace(STOCK_POOL, stock_pool(tables.symbol_classes, tables.symbol_names))
    sizes = store.upsert(BLOCK_MEMBER_COUNT, block_member_count(tables.block_members), ["block_code"], date_col=None)
    return _report([_count_row(STOCK_POOL, pool), _count_row(BLOCK_MEMBER_COUNT, sizes)])


def _write(store: TableStore, name: str, rows: DataFrame, start, end, replace: bool, versions=None):
    if replace:
        return store.replace_range(name, rows, KEYS[name], start, end, versions=versions)
    return store.upsert(name, rows, KEYS[name])


def _in_range(df: DataFrame, start, end) -> DataFrame:
    return df.filter(F.col("trade_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def run_range(
    tables: MarketTables,
    store: TableStore,
    start,
    end,
    versions: Sequence[str] = DEFAULT_VERSIONS,
    screens: ScreenConfig = DEFAULT_SCREENS,
    skip_watch_list: bool = False,
    replace: bool = False,
    max_members: int = DEFAULT_MAX_MEMBERS,
    history: str = "inputs",
) -> DataFrame:
    """Refreshes dimensions, then block days, stock strength, block strength and the watch list.

    Rows dated in [start, end] are upserted (or, with ``replace``, made equal
    to the fresh rows). Returns ``(table_name, rows)``: rows in range per
    derived table, all rows for the two dimensions.

    ``history`` says where rows dated before ``start`` come from. With
    ``"inputs"`` every panel is recomputed from the input tables over all
    dates up to ``end``, so the result never depends on what is stored. With
    ``"store"`` only the range is computed (returns and highs still read the
    input bars before it), and block compounding and watch-list streaks read
    the earlier rows from the store: a daily run then ranks one day instead
    of the whole history. The store records how far its history is complete
    (a run that starts at the first bar, or continues a complete history,
    extends it); when it does not reach the bar before ``start``, the run
    falls back to ``"inputs"``. Both give the same rows unless an earlier bar
    was corrected since it was stored: then start the range at that bar.
    """
    if history not in ("inputs", "store"):
        raise ValueError(f"unknown history source {history!r}")
    start, end = _date(start), _date(end)
    complete_through = _complete_through(store)
    before = tables.daily_bars.filter(F.col("date") < F.lit(start)).agg(F.max("date")).first()[0]
    # Earlier rows come from the store only when its history is complete up to the bar before start.
    continues = before is None or (complete_through is not None and complete_through >= before)
    from_store = history == "store" and continues and store.exists(BLOCK_DAILY) and store.exists(STOCK_STRENGTH)
    dims = refresh_dimensions(tables, store)
    if from_store:
        _write(store, BLOCK_DAILY, block_daily(tables, start, end), start, end, replace)
        blocks = store.read(BLOCK_DAILY).filter(F.col("trade_date") <= F.lit(end).cast("date"))
        _write(store, STOCK_STRENGTH, stock_strength(tables, start, end), start, end, replace)
        strength = store.read(STOCK_STRENGTH).filter(F.col("trade_date") <= F.lit(end).cast("date"))
    else:
        blocks = materialize(block_daily(tables, None, end))
        _write(store, BLOCK_DAILY, _in_range(blocks, start, end), start, end, replace)
        strength = materialize(stock_strength(tables, None, end))
        _write(store, STOCK_STRENGTH, _in_range(strength, start, end), start, end, replace)
    ranked = block_strength_from_daily(blocks, tables.block_info.count(), start, end, max_members)
    _write(store, BLOCK_STRENGTH, ranked, start, end, replace)
    parts = [dims] + [_count_row(n, store.read_range(n, start, end)) for n in (BLOCK_DAILY, STOCK_STRENGTH, BLOCK_STRENGTH)]
    if not skip_watch_list:
        listed = watch_list(strength, versions, screens, start, end)
        _write(store, WATCH_LIST, listed, start, end, replace, versions)
        stored = store.read_range(WATCH_LIST, start, end).filter(F.col("formula_version").isin(list(versions)))
        parts.append(_count_row(WATCH_LIST, stored))
    if continues and not skip_watch_list:
        # The derived tables now hold every row up to end, or up to the later end already recorded.
        reach = end if complete_through is None else max(end, complete_through)
        store.put_note(COMPLETE_THROUGH, reach.isoformat())
    return _report(parts)


def _complete_through(store: TableStore) -> dt.date | None:
    """The date up to which the store holds every derived row computed from the first bar on."""
    note = store.get_note(COMPLETE_THROUGH)
    return None if note is None else dt.date.fromisoformat(note)


def daily_update(
    tables: MarketTables,
    store: TableStore,
    trade_date=None,
    versions: Sequence[str] = DEFAULT_VERSIONS,
    screens: ScreenConfig = DEFAULT_SCREENS,
    skip_watch_list: bool = False,
    history: str = "store",
    max_members: int = DEFAULT_MAX_MEMBERS,
) -> DataFrame:
    """The end-of-day job for one date, by default the latest bar date; see :func:`run_range` for ``history``."""
    _, end = resolve_range(tables, None, trade_date)
    return run_range(
        tables, store, end, end, versions, screens, skip_watch_list, max_members=max_members, history=history
    )


def backfill_range(
    tables: MarketTables,
    store: TableStore,
    start_date=None,
    end_date=None,
    versions: Sequence[str] = DEFAULT_VERSIONS,
    screens: ScreenConfig = DEFAULT_SCREENS,
    replace: bool = False,
    history: str = "inputs",
    skip_watch_list: bool = False,
    max_members: int = DEFAULT_MAX_MEMBERS,
) -> DataFrame:
    """Rebuilds every derived table over a range, by default the two years up to its end."""
    start, end = resolve_range(tables, start_date, end_date)
    return run_range(tables, store, start, end, versions, screens, skip_watch_list, replace, max_members, history)


def rows_in_range(store: TableStore, start, end, versions: Sequence[str] = DEFAULT_VERSIONS) -> DataFrame:
    """Rows stored per derived table (and per version for the watch list) dated in the range."""
    parts = [
        _count_row(n, store.read_range(n, start, end)).select(
            "table_name", F.lit(None).cast("string").alias("formula_version"), "rows"
        )
        for n in (BLOCK_DAILY, STOCK_STRENGTH, BLOCK_STRENGTH)
    ]
    listed = store.read_range(WATCH_LIST, start, end)
    for v in versions:
        mine = listed.filter(F.col("formula_version") == F.lit(v))
        parts.append(_count_row(WATCH_LIST, mine).select("table_name", F.lit(v).alias("formula_version"), "rows"))
    return _report(parts)


def watch_list_rerun_replace(
    tables: MarketTables,
    store: TableStore,
    start_date,
    end_date,
    versions: Sequence[str] = DEFAULT_VERSIONS,
    screens: ScreenConfig = DEFAULT_SCREENS,
    strength: DataFrame | None = None,
) -> DataFrame:
    """Re-screens a range with new thresholds; stale stored rows of the run versions go.

    Returns the stored watch-list rows in the range after the run.
    """
    start, end = _date(start_date), _date(end_date)
    panel = materialize(stock_strength(tables, None, end)) if strength is None else strength
    fresh = watch_list(panel, versions, screens, start, end)
    store.replace_range(WATCH_LIST, fresh, KEYS[WATCH_LIST], start, end, versions=versions)
    return store.read_range(WATCH_LIST, start, end)
