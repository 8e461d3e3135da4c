"""The momentum watch list: screens, trading calendar, runs and streak statistics.

Streaks count market days, not the stock's own bars: every stock-strength row
is numbered by a trading calendar (the distinct dates of the strength table),
so a suspended day breaks a run while a day missing for the whole market does
not. Runs are gaps and islands over that number. All statistics of one
(version, symbol) come from one window specification, so they share a single
exchange and sort; a partition holds one symbol's listed days, which the fixed
trading span bounds.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relstrength.config import DEFAULT_SCREENS, DEFAULT_VERSIONS, PRESENCE_WINDOW_DAYS, ScreenConfig
from relstrength.functions.expressions import name_is_listable
from relstrength.functions.sizing import broadcast_if_small

WATCH_LIST_COLUMNS = [
    "trade_date", "symbol", "name", "rps50", "rps120", "rps250", "h_div_hhv150", "formula_version",
    "join_date", "consecutive_days", "total_days_60d", "enter_pool_count_60d", "last_exit_date",
    "close_bfq", "floatmv", "change_pct", "turnover",
]
# What the screens read, and the quote fields that list rows carry.
SCREENED = ["rps50", "rps120", "rps250", "h_div_hhv150", "h_div_hhv250", "close_bfq", "floatmv", "change_pct", "turnover"]
# Columns of the strength panel that a watch list is made from.
LIST_INPUTS = ["trade_date", "symbol", "name", *SCREENED]
SCREEN_COLUMNS = ["trade_date", "symbol", "name", "rps50", "rps120", "rps250", "h_div_hhv150", "h_div_hhv250"]


def trading_calendar(strength: DataFrame) -> DataFrame:
    """Numbers the distinct dates of the strength table from 1 in date order.

    The distinct is taken first (map-side), so the single-partition numbering
    sees one row per trading day only.
    """
    days = strength.select("trade_date").distinct()
    return days.select("trade_date", F.row_number().over(Window.orderBy("trade_date")).alias("td_idx"))


def strict_passes(screen=DEFAULT_SCREENS.strict) -> Column:
    """All of rps50, rps120, rps250 at their minimums and ``h_div_hhv150`` strictly above its own."""
    test = (
        (F.col("rps50") >= F.lit(screen.rps50_min))
        & (F.col("rps120") >= F.lit(screen.rps120_min))
        & (F.col("rps250") >= F.lit(screen.rps250_min))
        & (F.col("h_div_hhv150") > F.lit(screen.hhv_ratio_min))
    )
    return F.coalesce(test, F.lit(False))


def loose_passes(screen=DEFAULT_SCREENS.loose) -> Column:
    """Any one non-NULL rank at the minimum and ``h_div_hhv250`` at its minimum."""
    best = F.greatest(F.col("rps50"), F.col("rps120"), F.col("rps250"))
    test = (best >= F.lit(screen.rps_any_min)) & (F.col("h_div_hhv250") >= F.lit(screen.hhv_ratio_min))
    return F.coalesce(test, F.lit(False))


def screen_strict(strength: DataFrame, screen=DEFAULT_SCREENS.strict) -> DataFrame:
    """Stock-days passing the strict screen, before name exclusions and streaks."""
    return strength.filter(strict_passes(screen)).select(*SCREEN_COLUMNS)


def screen_loose(strength: DataFrame, screen=DEFAULT_SCREENS.loose) -> DataFrame:
    """Stock-days passing the loose screen, before name exclusions and streaks."""
    return strength.filter(loose_passes(screen)).select(*SCREEN_COLUMNS)


def _version_entry(version: str, screens: ScreenConfig) -> Column:
    if version == "strict":
        passes, ratio = strict_passes(screens.strict), F.col("h_div_hhv150")
    else:
        passes, ratio = loose_passes(screens.loose), F.col("h_div_hhv250")
    return F.struct(F.lit(version).alias("formula_version"), passes.alias("passes"), ratio.alias("ratio"))


def qualified_rows(strength: DataFrame, versions: Sequence[str], screens: ScreenConfig) -> DataFrame:
    """Rows passing each version's screen with a listable name, all versions in one scan.

    Each row carries one entry per version it passes; ``h_div_hhv150`` holds
    the ratio that version tests (the 250-bar one for loose screens).
    """
    entries = F.filter(F.array(*[_version_entry(v, screens) for v in versions]), lambda e: e["passes"])
    return (
        strength.filter(name_is_listable("name"))
        .select("*", F.explode(entries).alias("v"))
        .select(
            "trade_date", "symbol", "name", "rps50", "rps120", "rps250",
            F.col("v.ratio").alias("h_div_hhv150"), F.col("v.formula_version").alias("formula_version"),
            "close_bfq", "floatmv", "change_pct", "turnover",
        )
    )


def with_runs(qualified: DataFrame, calendar: DataFrame) -> DataFrame:
    """Numbers qualified rows by market day and adds run and streak statistics."""
    # One row per trading day; broadcast after its size is measured.
    rows = qualified.join(broadcast_if_small(calendar), "trade_date", "inner")
    by_idx = Window.partitionBy("formula_version", "symbol").orderBy("td_idx")
    running = by_idx.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    recent = by_idx.rangeBetween(-(PRESENCE_WINDOW_DAYS - 1), 0)
    prev_idx = F.lag("td_idx").over(by_idx)
    starts = rows.select(
        "*",
        (~prev_idx.eqNullSafe(F.col("td_idx") - F.lit(1))).alias("is_start"),
        F.lag("trade_date").over(by_idx).alias("prev_date"),
        (F.col("td_idx") - F.row_number().over(by_idx)).alias("run_id"),
    )
    start_idx = F.last(F.when(F.col("is_start"), F.col("td_idx")), ignorenulls=True).over(running)
    return starts.select(
        "*",
        F.last(F.when(F.col("is_start"), F.col("trade_date")), ignorenulls=True).over(running).alias("join_date"),
        (F.col("td_idx") - start_idx + F.lit(1)).cast("int").alias("consecutive_days"),
        F.count(F.lit(1)).over(recent).cast("int").alias("total_days_60d"),
        F.sum(F.col("is_start").cast("int")).over(recent).cast("int").alias("enter_pool_count_60d"),
        F.last(F.when(F.col("is_start"), F.col("prev_date")), ignorenulls=True).over(running).alias("last_exit_date"),
    )


def watch_list(
    strength: DataFrame,
    versions: Sequence[str] = DEFAULT_VERSIONS,
    screens: ScreenConfig = DEFAULT_SCREENS,
    start_date=None,
    end_date=None,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Watch-list rows per version dated in the range, with streak statistics over all history.

    ``strength`` should be a stored or checkpointed stock-strength table: it
    feeds both the calendar and the screen.
    """
    cal = trading_calendar(strength) if calendar is None else calendar
    out = with_runs(qualified_rows(strength, versions, screens), cal)
    if start_date is not None:
        out = out.filter(F.col("trade_date") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        out = out.filter(F.col("trade_date") <= F.lit(end_date).cast("date"))
    return out.select(*WATCH_LIST_COLUMNS)


def renumbered(before: Collection, after: Collection) -> bool:
    """Whether market days changed anywhere but after the last one known, which shifts the numbers of later days."""
    changed = set(before) ^ set(after)
    return bool(changed) and bool(before) and min(changed) < max(before)


def continued_list(
    listed: DataFrame,
    fresh: DataFrame,
    spans: Sequence[tuple],
    calendar: DataFrame,
    versions: Sequence[str] = DEFAULT_VERSIONS,
    screens: ScreenConfig = DEFAULT_SCREENS,
    all_symbols: bool = False,
) -> DataFrame:
    """List rows from the first of ``spans`` on, after the strength of those date ranges was computed anew.

    A stock's streaks follow from the days it was listed, so the stored list
    ``listed`` is all the state that they need: its rows outside the spans join
    the rows of ``fresh`` that pass the screen. Only stocks whose listed days or
    values changed are counted again, from their own rows; the others keep their
    stored rows. ``all_symbols`` counts every stock again, for when market days
    were renumbered. ``listed`` and ``fresh`` should be stored tables.
    """
    day = F.col("trade_date")
    inside = reduce(Column.__or__, [day.between(F.lit(start).cast("date"), F.lit(end).cast("date")) for start, end in spans])
    first = F.lit(min(start for start, _ in spans)).cast("date")
    mine = listed.filter(F.col("formula_version").isin(list(versions)))
    passing = qualified_rows(fresh, versions, screens)
    stored = mine.select(*passing.columns)
    days = stored.filter(~inside).unionByName(passing)
    who = ["formula_version", "symbol"]
    if all_symbols:
        changed = days.select(*who).unionByName(stored.select(*who)).distinct()
    else:
        was = stored.filter(inside)
        changed = was.exceptAll(passing).unionByName(passing.exceptAll(was)).select(*who).distinct()
    changed = broadcast_if_small(changed)
    counted = with_runs(days.join(changed, who, "left_semi"), calendar).select(*WATCH_LIST_COLUMNS)
    kept = mine.join(changed, who, "left_anti").select(*WATCH_LIST_COLUMNS)
    return kept.unionByName(counted).filter(day >= first)


def list_runs(strength: DataFrame, versions: Sequence[str] = DEFAULT_VERSIONS, screens: ScreenConfig = DEFAULT_SCREENS):
    """One row per unbroken stay on the list: first and last date, length, and whether it is ongoing."""
    cal = trading_calendar(strength)
    runs = with_runs(qualified_rows(strength, versions, screens), cal)
    # The calendar has one row per trading day; each run looks up its last day in it.
    last = cal.select(
        F.col("trade_date").alias("end_date"),
        (F.col("td_idx") == F.max("td_idx").over(Window.partitionBy())).alias("ongoing"),
    )
    per_run = runs.groupBy("formula_version", "symbol", "run_id").agg(
        F.min("trade_date").alias("join_date"),
        F.max("trade_date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
    )
    return per_run.join(broadcast_if_small(last), "end_date", "inner").select(
        "formula_version", "symbol", "join_date", "end_date", "days", "ongoing"
    )
