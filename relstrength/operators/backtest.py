"""Holding the watch list day by day, against holding every ranked stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relstrength.config import DEFAULT_SCREENS, ScreenConfig
from relstrength.functions.sizing import broadcast_if_small
from relstrength.operators.watchlist import qualified_rows, trading_calendar


def next_day_returns(closes: DataFrame, calendar: DataFrame) -> DataFrame:
    """(symbol, td_idx, growth): the price of the next market day over today's, less 1.

    It is 0 where the symbol has no bar on the next market day or a price is 0.
    ``closes`` has symbol, trade_date and close_qfq for every bar.
    """
    rows = closes.select("symbol", "trade_date", "close_qfq").join(broadcast_if_small(calendar), "trade_date")
    order = Window.partitionBy("symbol").orderBy("td_idx")
    later = F.when(F.lead("td_idx").over(order) == F.col("td_idx") + 1, F.nullif(F.lead("close_qfq").over(order), F.lit(0.0)))
    growth = F.try_divide(later, F.nullif("close_qfq", F.lit(0.0))) - F.lit(1.0)
    return rows.select("symbol", "td_idx", F.coalesce(growth, F.lit(0.0)).alias("growth"))


def watch_list_backtest(strength: DataFrame, closes: DataFrame, version: str = "strict", screens: ScreenConfig = DEFAULT_SCREENS) -> DataFrame:
    """One row for each market day but the first: what holding the list of the day before brought.

    Every listed stock is held in equal parts from one close to the next, without
    costs; ``pool_return_pct`` holds all ranked stocks instead. Equity is the
    running product of daily returns from 1, drawdown its distance from the peak.
    No row depends on later bars. ``strength`` and ``closes`` should be stored
    tables. Positions are reduced to a row a day before any running figure, so
    only the trading calendar's length is ever ordered in one task.
    """
    calendar = trading_calendar(strength)
    days = broadcast_if_small(calendar)
    listed = qualified_rows(strength, [version], screens).select("symbol", "trade_date").join(days, "trade_date").select("symbol", "td_idx")
    ranked = strength.select("symbol", "trade_date").join(days, "trade_date").select("symbol", "td_idx")
    returns = next_day_returns(closes, calendar)
    order = Window.partitionBy("symbol").orderBy("td_idx")
    stayed = F.coalesce(F.lag("td_idx").over(order) == F.col("td_idx") - 1, F.lit(False)).alias("stayed")
    # Both sides of each join have one row for a symbol and day at most.
    positions = ranked.join(returns, ["symbol", "td_idx"]).join(listed.select("*", stayed), ["symbol", "td_idx"], "left")
    held = F.col("stayed").isNotNull()
    daily = positions.groupBy("td_idx").agg(
        F.count_if(held).alias("holdings"), F.count_if(F.col("stayed")).alias("stayed"),
        F.avg(F.when(held, F.col("growth"))).alias("list_growth"), F.avg("growth").alias("pool_growth"),
    )
    rows = calendar.filter("td_idx > 1").withColumn("td_idx", F.col("td_idx") - 1).join(daily, "td_idx")
    earlier = F.coalesce(F.lag("holdings").over(Window.orderBy("trade_date")), F.lit(0))
    rows = rows.select(
        "trade_date",
        F.col("holdings").cast("int").alias("holdings"),
        (F.col("holdings") - F.col("stayed")).cast("int").alias("entered"),
        (earlier - F.col("stayed")).cast("int").alias("dropped"),
        F.coalesce("list_growth", F.lit(0.0)).alias("list_growth"),
        "pool_growth",
    )
    so_far = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    equity = lambda name: F.aggregate(F.collect_list(name).over(so_far), F.lit(1.0), lambda value, growth: value * (F.lit(1.0) + growth))
    rows = rows.select("*", equity("list_growth").alias("list_equity"), equity("pool_growth").alias("pool_equity"))
    peak = F.greatest(F.lit(1.0), F.max("list_equity").over(so_far))
    return rows.select(
        "trade_date", "holdings", "entered", "dropped",
        (F.col("list_growth") * 100).alias("list_return_pct"), (F.col("pool_growth") * 100).alias("pool_return_pct"),
        "list_equity", "pool_equity", ((F.col("list_equity") / peak - 1) * 100).alias("drawdown_pct"),
    )
