"""Limit-up labels and limit-up streaks.

Labels cover every stock-day with a basics row, not only the ranking pool.
Streaks are counted over the stock's own rows in date order; a stock's window
partition is bounded by the fixed trading span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relstrength.functions.expressions import limit_up_label
from relstrength.functions.sizing import broadcast_if_small
from relstrength.sources.bars import distinct_basics


def limit_up_status(daily_basics: DataFrame, symbol_classes: DataFrame, symbol_names: DataFrame) -> DataFrame:
    """Board-specific limit-up label for each stock-day; NULL when not at the limit."""
    stocks = symbol_classes.filter(F.col("class") == F.lit("stock")).select("symbol")
    names = symbol_names.select("symbol", "name")
    basics = distinct_basics(daily_basics, ("change_pct", "close", "turnover"))
    return (
        basics.join(broadcast_if_small(stocks), "symbol", "left_semi")
        .join(broadcast_if_small(names), "symbol", "left")
        .select(
            "symbol",
            F.col("date").alias("trade_date"),
            "name",
            "change_pct",
            "close",
            "turnover",
            limit_up_label("symbol", "change_pct").alias("limit_status"),
        )
    )


def with_streaks(status: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add ``is_lu``, ``lianban_count`` and ``streak_days`` to each stock-day, carrying ``keep``.

    Each non-limit day opens a group; ``lianban_count`` numbers a limit day's
    position in its group counting that opening row, so it runs one high after
    a break (flags 1,1,0,1,1 give 1,2,0,2,3). ``streak_days`` is the true run
    of consecutive limit days (1,2,0,1,2).
    """
    by_sym = Window.partitionBy("symbol").orderBy("trade_date")
    flagged = status.select(
        "symbol",
        "trade_date",
        *keep,
        F.when(F.col("limit_status").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("is_lu"),
    )
    grouped = flagged.withColumn(
        "grp", F.sum(F.lit(1) - F.col("is_lu")).over(by_sym.rowsBetween(Window.unboundedPreceding, 0))
    )
    position = F.row_number().over(Window.partitionBy("symbol", "grp").orderBy("trade_date"))
    opened = F.when(F.col("grp") > F.lit(0), F.lit(1)).otherwise(F.lit(0))
    limit_day = F.col("is_lu") == F.lit(1)
    return grouped.select(
        "symbol",
        "trade_date",
        *keep,
        F.col("is_lu").cast("int").alias("is_lu"),
        F.when(limit_day, position).otherwise(F.lit(0)).cast("bigint").alias("lianban_count"),
        F.when(limit_day, position - opened).otherwise(F.lit(0)).cast("int").alias("streak_days"),
    )


def limit_up_streak(status: DataFrame) -> DataFrame:
    """Limit-up flag, the classic ``lianban_count`` and the true ``streak_days`` per stock-day."""
    return with_streaks(status)


# Columns of a limit-up day carried onto the board.
BOARD_COLUMNS = ("name", "limit_status", "change_pct", "close", "turnover")


def limit_up_board(status: DataFrame, industry: DataFrame) -> DataFrame:
    """Per day, every stock at its limit with its streaks and industry label, longest streak first.

    Streaks are counted over all of a stock's days before the limit days are
    kept, so a run that started before a filtered range still counts in full.
    ``industry`` holds one label per symbol and is broadcast only under the
    row bound; stocks without a label keep a NULL ``industry``. Rows are
    ordered by date, then ``streak_days`` descending, then symbol.
    """
    limit_days = with_streaks(status, BOARD_COLUMNS).filter(F.col("is_lu") == F.lit(1)).drop("is_lu")
    labels = industry.select("symbol", "industry")
    return limit_days.join(broadcast_if_small(labels), "symbol", "left").orderBy(
        "trade_date", F.col("streak_days").desc(), "symbol"
    )
