"""Bar cleaning and the adjusted and unadjusted bar panels.

``daily_bars`` may hold several deliveries of one (symbol, date). The valid bar
is the delivery with the latest ``loaded_at``; rows with equal ``loaded_at``
are identical copies. Deduplication is a ``groupBy(symbol, date)`` with
``max_by`` aggregates. The shuffle key includes the date, so a symbol whose
history was re-sent many times is spread over many tasks instead of landing in
one.

After deduplication every (symbol, date) holds one row, so each symbol's
history is bounded by the fixed trading span and per-symbol windows are safe.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relstrength.functions.sizing import spread
from relstrength.sources.tables import MarketTables

BAR_VALUES = ("open", "high", "low", "close", "amount", "volume")
BASIC_VALUES = ("close", "preclose", "change_pct", "amplitude", "turnover", "floatmv", "totalmv")
KEY = ["symbol", "date"]
# Instruments whose whole history one task groups and sorts.
TASK_SYMBOLS = 200


def valid_bars(daily_bars: DataFrame) -> DataFrame:
    """One row per (symbol, date): the delivery with the latest ``loaded_at``."""
    latest = F.max("loaded_at").alias("loaded_at")
    picks = [F.max_by(c, "loaded_at").alias(c) for c in BAR_VALUES]
    return (
        daily_bars.groupBy(*KEY)
        .agg(*picks, latest)
        .select("symbol", "date", "open", "high", "low", "close", "amount", "volume", "loaded_at")
    )


def _quarantine_reason() -> Column:
    prices = [F.col(c) for c in ("open", "high", "low", "close")]
    nonpositive = F.lit(False)
    for p in prices:
        nonpositive = nonpositive | ~(p > F.lit(0.0))
    return F.when(nonpositive, F.lit("nonpositive_price")).when(F.col("low") > F.col("high"), F.lit("low_above_high"))


def _with_reason(daily_bars: DataFrame) -> DataFrame:
    return valid_bars(daily_bars).withColumn("reason", _quarantine_reason())


def clean_bars(daily_bars: DataFrame) -> DataFrame:
    """Valid bars whose prices are all positive and whose low is not above the high."""
    return _with_reason(daily_bars).filter(F.col("reason").isNull()).drop("reason")


def bar_quarantine(daily_bars: DataFrame) -> DataFrame:
    """Valid bars that ``clean_bars`` rejects, with the reason for loaders to repair them."""
    return _with_reason(daily_bars).filter(F.col("reason").isNotNull())


def split_valid_bars(daily_bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)`` from one deduplicated panel; cache it to scan once."""
    tagged = _with_reason(daily_bars)
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def distinct_basics(daily_basics: DataFrame, columns=BASIC_VALUES) -> DataFrame:
    """One basics row per (symbol, date) with ``columns``; repeated rows are exact copies."""
    return daily_basics.groupBy(*KEY).agg(*[F.any_value(c).alias(c) for c in columns])


def distinct_factors(adjust_factors: DataFrame) -> DataFrame:
    """One factor per (symbol, date); repeated rows are exact copies."""
    return adjust_factors.groupBy(*KEY).agg(F.any_value("hfq_factor").alias("hfq_factor"))


def _upto(df: DataFrame, end_date) -> DataFrame:
    return df if end_date is None else df.filter(F.col("date") <= F.lit(end_date).cast("date"))


def adjusted_quotes(tables: MarketTables, end_date=None) -> DataFrame:
    """Adjusted bars carrying the raw open, close and amount as well.

    One row per (symbol, date) that has a valid bar, basics and a factor. Bars
    are reduced to the valid ones first, so a symbol that was re-sent many times
    stays spread over tasks. Then the three sides meet in one exchange by symbol,
    which the per-symbol windows downstream reuse. Tasks of both exchanges hold the
    days of a bounded number of symbols, however many the market lists. Few bars are
    re-sent, so they travel as delivered instead of being grouped before as well.
    Rows after ``end_date`` are dropped at the scan; earlier history is kept because
    those windows reach back a fixed number of bars, not days.
    """
    bars = _upto(tables.daily_bars, end_date)
    n = tables.symbol_classes.count()
    if not tables.one_bar_a_day:
        bars = valid_bars(spread(bars, n, TASK_SYMBOLS, *KEY))
    sides = [
        bars.select(*KEY, "open", "high", "low", "close", "amount"),
        _upto(tables.daily_basics, end_date).drop("close"),
        _upto(tables.adjust_factors, end_date),
    ]
    # Each side sets its own bit, so a complete day has all of them.
    tagged = [side.withColumn("sides", F.lit(1 << i)) for i, side in enumerate(sides)]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged).dropna(subset=KEY)
    values = [F.any_value(c, F.lit(True)).alias(c) for c in rows.columns if c not in (*KEY, "sides")]
    by_symbol = spread(rows, n, TASK_SYMBOLS, "symbol")
    days = by_symbol.groupBy(*KEY).agg(F.bit_or("sides").alias("sides"), *values)
    f = F.col("hfq_factor")
    return days.filter(F.col("sides") == (1 << len(sides)) - 1).select(
        "symbol",
        "date",
        (F.col("open") * f).alias("open"),
        (F.col("high") * f).alias("high"),
        (F.col("low") * f).alias("low"),
        (F.col("close") * f).alias("close"),
        "turnover",
        "floatmv",
        "totalmv",
        "change_pct",
        "amplitude",
        "preclose",
        "hfq_factor",
        F.col("open").alias("open_bfq"),
        F.col("close").alias("close_bfq"),
        "amount",
    )


ADJUSTED_COLUMNS = [
    "symbol", "date", "open", "high", "low", "close", "turnover", "floatmv", "totalmv",
    "change_pct", "amplitude", "preclose", "hfq_factor",
]


def adjusted_bars(tables: MarketTables, end_date=None) -> DataFrame:
    """Backward-adjusted bars with the day's basics: valid price times ``hfq_factor``.

    A bar lacking a basics or a factor row is dropped. Zero prices are kept.
    """
    return adjusted_quotes(tables, end_date).select(*ADJUSTED_COLUMNS)


def unadjusted_bars(tables: MarketTables, end_date=None) -> DataFrame:
    """Raw valid bars with the day's basics, for displayed prices and amount."""
    bars = valid_bars(_upto(tables.daily_bars, end_date))
    basics = distinct_basics(_upto(tables.daily_basics, end_date)).drop("close")
    return bars.join(basics, KEY, "inner").select(
        "symbol", "date", "open", "high", "low", "close", "amount", "preclose", "turnover",
        "floatmv", "totalmv", "change_pct", "amplitude",
    )


def restated_bars(daily_bars: DataFrame, cutoff) -> DataFrame:
    """(symbol, date) pairs whose valid bar was restated after ``cutoff``.

    A pair qualifies when a delivery at or before ``cutoff`` exists and a later
    delivery differs from the latest such delivery in any value column (NULL
    equals NULL). ``first_date`` is the symbol's earliest restated date: the
    point from which its windows and streaks must be recomputed.
    """
    ts = F.lit(cutoff).cast("timestamp")
    before = valid_bars(daily_bars.filter(F.col("loaded_at") <= ts)).drop("loaded_at")
    after = daily_bars.filter(F.col("loaded_at") > ts).select(*KEY, *[F.col(c).alias(f"new_{c}") for c in BAR_VALUES])
    after = after.distinct()
    differs = F.lit(False)
    for c in BAR_VALUES:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"new_{c}"))
    changed = before.join(after, KEY, "inner").filter(differs).select(*KEY).distinct()
    # A symbol holds at most one row per trading day here, so the window is bounded.
    first = F.min("date").over(Window.partitionBy("symbol"))
    return changed.select("symbol", "date", first.alias("first_date"))
