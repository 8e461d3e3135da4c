"""Per-instrument time windows: period returns and rolling highs.

Each window is partitioned by instrument and ordered by date over the
instrument's own rows, so a suspended day is skipped and the lookback reaches
further back. After bar deduplication an instrument holds at most one row per
trading day and the trading span is fixed, so every window partition is
bounded no matter how many instruments the market lists. All lags and rolling
maxima of one instrument share a single exchange and sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relstrength.config import HIGH_WINDOWS, RETURN_HORIZONS
from relstrength.functions.expressions import pct_change, safe_ratio


def by_entity(key: str = "symbol", order: str = "trade_date"):
    return Window.partitionBy(key).orderBy(order)


def period_return_columns(
    price: str = "close_qfq", horizons: Sequence[int] = RETURN_HORIZONS, key: str = "symbol", order: str = "trade_date"
):
    """``pct_{N}d = (price / price N rows earlier - 1) * 100``; NULL without N earlier rows or on a zero base."""
    w = by_entity(key, order)
    return [pct_change(F.col(price), F.lag(price, n).over(w)).alias(f"pct_{n}d") for n in horizons]


def rolling_high_columns(
    high: str = "high_qfq", widths: Sequence[int] = HIGH_WINDOWS, key: str = "symbol", order: str = "trade_date"
):
    """``hhv{N}_qfq``: highest ``high`` over the last N rows, today included; shorter at the start."""
    w = by_entity(key, order)
    return [F.max(high).over(w.rowsBetween(1 - n, 0)).alias(f"hhv{n}_qfq") for n in widths]


def near_high_columns(high: str = "high_qfq", widths: Sequence[int] = (150, 250)):
    """``h_div_hhv{N}``: today's high over the N-bar highest high; NULL on a zero divisor."""
    return [safe_ratio(high, f"hhv{n}_qfq").alias(f"h_div_hhv{n}") for n in widths]


def as_panel(adjusted: DataFrame) -> DataFrame:
    """Adjusted bars renamed to the panel's column names."""
    return adjusted.select(
        "symbol",
        F.col("date").alias("trade_date"),
        F.col("close").alias("close_qfq"),
        F.col("high").alias("high_qfq"),
    )


def period_returns(adjusted: DataFrame, horizons: Sequence[int] = RETURN_HORIZONS) -> DataFrame:
    """Percent change of each symbol's adjusted close over each horizon, every bar."""
    panel = as_panel(adjusted)
    return panel.select("symbol", "trade_date", "close_qfq", *period_return_columns("close_qfq", horizons))


def rolling_high(adjusted: DataFrame, widths: Sequence[int] = HIGH_WINDOWS) -> DataFrame:
    """Highest adjusted high over each width and today's high relative to the 150 and 250 highs."""
    panel = as_panel(adjusted).select("symbol", "trade_date", "high_qfq", *rolling_high_columns("high_qfq", widths))
    return panel.select("*", *near_high_columns("high_qfq"))


def near_high_ratio(adjusted: DataFrame) -> DataFrame:
    """Today's adjusted high over the 150- and 250-bar highest high per stock-day."""
    return rolling_high(adjusted).select("symbol", "trade_date", "h_div_hhv150", "h_div_hhv250")
