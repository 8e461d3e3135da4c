"""Stock relative strength: the ``stock_strength`` panel and its parts.

Plan shape, per run: bars are deduplicated on (symbol, date), then meet the
day's basics and factors in one exchange by symbol, which also feeds all six
lags and three rolling highs; the pool is joined by a size-checked broadcast,
before any window so the universe shrinks early; one exchange by date feeds
the six cross-sectional ranks. The raw quote fields (close, amount, float and
total value, turnover, change) ride along instead of being joined back at the
end.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relstrength.config import HIGH_WINDOWS, RETURN_HORIZONS
from relstrength.functions.sizing import DEFAULT_BROADCAST_ROWS, broadcast_counted
from relstrength.operators.ranking import rank_percent
from relstrength.operators.universe import stock_pool, stock_pool_clean
from relstrength.operators.windows import near_high_columns, period_return_columns, rolling_high_columns
from relstrength.sources.bars import adjusted_quotes
from relstrength.sources.tables import MarketTables

STRENGTH_COLUMNS = [
    "trade_date", "symbol", "name",
    "rps5", "rps10", "rps20", "rps50", "rps120", "rps250",
    "pct_5d", "pct_10d", "pct_20d", "pct_50d", "pct_120d", "pct_250d",
    "close_qfq", "hhv60_qfq", "hhv150_qfq", "hhv250_qfq", "h_div_hhv150", "h_div_hhv250",
    "close_bfq", "floatmv", "totalmv", "turnover", "amount", "change_pct",
]


def restrict_to_pool(quotes: DataFrame, pool: DataFrame, pool_rows: int) -> DataFrame:
    """Keeps bars of pool symbols and attaches the pool name (broadcast when small)."""
    return quotes.join(broadcast_counted(pool.select("symbol", "name"), pool_rows, DEFAULT_BROADCAST_ROWS), "symbol")


def pool_quotes(tables: MarketTables, pool: DataFrame, pool_rows: int, end_date=None) -> DataFrame:
    """Adjusted pool bars in panel column names, up to ``end_date``.

    The pool joins after deduplication, when a symbol has one row a day: raw
    deliveries are only ever grouped by (symbol, date), so a symbol that was
    re-sent many times never meets in one task.
    """
    quotes = restrict_to_pool(adjusted_quotes(tables, end_date), pool, pool_rows)
    return quotes.select(
        "symbol",
        F.col("date").alias("trade_date"),
        "name",
        F.col("close").alias("close_qfq"),
        F.col("high").alias("high_qfq"),
        "close_bfq",
        "floatmv",
        "totalmv",
        "turnover",
        "amount",
        "change_pct",
    )


def pool_bars(tables: MarketTables) -> DataFrame:
    """Adjusted bars of pool symbols with the pool name, every date."""
    pool = stock_pool(tables.symbol_classes, tables.symbol_names)
    q = pool_quotes(tables, pool, pool.count())
    return q.select("symbol", F.col("trade_date").alias("date"), "name", "close_qfq", "high_qfq")


def _slice(df: DataFrame, start_date, end_date) -> DataFrame:
    out = df
    if start_date is not None:
        out = out.filter(F.col("trade_date") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        out = out.filter(F.col("trade_date") <= F.lit(end_date).cast("date"))
    return out


def strength_from_quotes(
    quotes: DataFrame,
    universe_rows: int,
    start_date=None,
    end_date=None,
    nulls_first: bool = False,
    horizons: Sequence[int] = RETURN_HORIZONS,
    widths: Sequence[int] = HIGH_WINDOWS,
    rank_strategy: str = "auto",
    also: Mapping[str, Column] | None = None,
    columns: Sequence[str] = STRENGTH_COLUMNS,
) -> DataFrame:
    """Returns, highs and ranks over pool quotes; rows dated in the range with a 5-bar return.

    ``universe_rows`` bounds the rows per date and picks the rank strategy.
    ``also`` names further columns over a symbol's bars, which share the
    exchange of the returns and follow the panel's columns. ``columns`` names the
    panel's columns to return: only what these need is ranked and shuffled.
    """
    more = also or {}
    windowed = quotes.select(
        "*", *period_return_columns("close_qfq", horizons), *rolling_high_columns("high_qfq", widths),
        *[column.alias(name) for name, column in more.items()],
    )
    # Rows without a 5-bar return are dropped before any horizon is ranked.
    dated = _slice(windowed.filter(F.col("pct_5d").isNotNull()), start_date, end_date)
    specs = [(f"rps{n}", f"pct_{n}d") for n in horizons if f"rps{n}" in columns]
    needed = {"trade_date", "symbol", *columns, *[value for _, value in specs], *more}
    rows = dated.select("*", *near_high_columns("high_qfq"))
    rows = rows.select(*[c for c in rows.columns if c in needed])
    ranked = rank_percent(rows, specs, nulls_first=nulls_first, strategy=rank_strategy, group_rows_bound=universe_rows)
    return ranked.select(*columns, *more)


def stock_strength(
    tables: MarketTables, start_date=None, end_date=None, rank_strategy: str = "auto", columns: Sequence[str] = STRENGTH_COLUMNS
) -> DataFrame:
    """Per pool stock and trading day in the range: six returns, their ranks, highs and quotes.

    Windows use all history up to ``end_date``; the range only limits the rows
    returned and ranked. ``columns`` picks columns of the panel.
    """
    pool = stock_pool(tables.symbol_classes, tables.symbol_names)
    n = pool.count()
    quotes = pool_quotes(tables, pool, n, end_date)
    return strength_from_quotes(quotes, n, start_date, end_date, rank_strategy=rank_strategy, columns=columns)


def stock_strength_clean(tables: MarketTables, start_date=None, end_date=None, rank_strategy: str = "auto") -> DataFrame:
    """``stock_strength`` over the narrow universe, missing returns ranked first (they score 0)."""
    pool = stock_pool_clean(tables.symbol_classes, tables.symbol_names)
    n = pool.count()
    quotes = pool_quotes(tables, pool, n, end_date)
    return strength_from_quotes(quotes, n, start_date, end_date, nulls_first=True, rank_strategy=rank_strategy)


def strength_rank(tables: MarketTables, horizon: int = 50, rank_strategy: str = "auto") -> DataFrame:
    """Percentile rank of the ``horizon``-bar return among pool stocks, every date."""
    pool = stock_pool(tables.symbol_classes, tables.symbol_names)
    n = pool.count()
    quotes = pool_quotes(tables, pool, n)
    horizons = sorted({5, horizon})
    windowed = quotes.select("symbol", "trade_date", *period_return_columns("close_qfq", horizons))
    rows = windowed.filter(F.col("pct_5d").isNotNull()).select(
        "trade_date", "symbol", F.col(f"pct_{horizon}d").alias("pct_nd")
    )
    return rank_percent(rows, [("rps", "pct_nd")], strategy=rank_strategy, group_rows_bound=n)
