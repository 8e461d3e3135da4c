"""Trades that following the watch list would have allowed, given daily price limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relstrength.config import DEFAULT_SCREENS, ScreenConfig
from relstrength.functions.expressions import pct_change
from relstrength.functions.sizing import broadcast_if_small
from relstrength.operators.watchlist import list_runs, trading_calendar

# Opening gaps in percent at which a stock stands at its limit: STAR market and ChiNext, then the main boards.
WIDE_GAP, MAIN_GAP = 19.5, 9.7


def opening_states(bars: DataFrame, next_days: DataFrame) -> DataFrame:
    """For each bar, what a trader who waits after it meets at later openings.

    ``buy`` and ``sell`` are the next bars that open off the upper and the lower
    limit, with the refusals up to them; ``refused`` counts those up to this
    bar, ``refused_in_all`` those of the whole history. ``off`` holds the same
    as of the next market day. All share one exchange and sort by symbol.
    """
    order = Window.partitionBy("symbol").orderBy("date")
    so_far, later = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(1, Window.unboundedFollowing)
    usable = (F.col("open") > 0) & (F.col("preclose") > 0)
    gap = F.when(usable, pct_change("open_bfq", "preclose"))
    symbol = F.col("symbol")
    limit = F.when(symbol.startswith("688") | symbol.startswith("3"), WIDE_GAP).when(symbol.startswith("8"), float("inf")).otherwise(MAIN_GAP)
    rows = bars.select("symbol", "date", "open", gap.alias("gap"), limit.alias("limit"))
    high, low = F.col("gap") >= F.col("limit"), F.col("gap") <= -F.col("limit")
    rows = rows.select("*", F.struct(F.count_if(high).over(so_far).alias("buys"), F.count_if(low).over(so_far).alias("sells")).alias("refused"))
    bar = F.struct("date", "open", "refused")
    rows = rows.select(
        "symbol", "date", "refused",
        F.first(F.when(~high, bar), ignorenulls=True).over(later).alias("buy"),
        F.first(F.when(~low, bar), ignorenulls=True).over(later).alias("sell"),
        F.last("refused").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("refused_in_all"),
    )
    state = F.struct("refused", "sell")
    rows = rows.join(broadcast_if_small(next_days), "date", "left")
    return rows.select("*", F.when(F.lead("date").over(order) == F.col("next_day"), F.lead(state).over(order)).otherwise(state).alias("off"))


def watch_list_trades(strength: DataFrame, bars: DataFrame, version: str = "strict", screens: ScreenConfig = DEFAULT_SCREENS) -> DataFrame:
    """One row for each stay on the list: when it could be bought and sold, and what that brought.

    The purchase is at the first opening after the stock joined that isn't at
    the upper limit, up to the market day after it left. The sale is at the
    first opening after that day that isn't at the lower limit; a stock still
    listed is kept. Openings refused while trying are counted. ``bars`` are
    adjusted quotes with the raw open; ``strength`` should be a stored table.
    Each stay looks up its first and last day among its symbol's bars, so no
    stay meets all bars.
    """
    runs = list_runs(strength, [version], screens)
    ahead = F.lead("trade_date").over(Window.orderBy("td_idx"))
    next_days = trading_calendar(strength).select(F.col("trade_date").alias("date"), ahead.alias("next_day"))
    listed = bars.join(broadcast_if_small(runs.select("symbol").distinct()), "symbol", "left_semi")
    states = opening_states(listed, next_days)
    joined = states.select("symbol", F.col("date").alias("join_date"), "buy", F.col("refused.buys").alias("before"), "refused_in_all")
    left = states.select("symbol", F.col("date").alias("end_date"), "next_day", "off")
    rows = runs.join(joined, ["symbol", "join_date"]).join(left, ["symbol", "end_date"])
    in_time = F.col("ongoing") | (F.col("buy.date") <= F.col("next_day"))
    rows = rows.withColumn("buy", F.when(in_time, F.col("buy")))
    leaving = F.col("buy").isNotNull() & ~F.col("ongoing")
    rows = rows.withColumn("sale", F.when(leaving, F.col("off.sell")))
    tried_upto = F.coalesce("buy.refused.buys", F.when(F.col("ongoing"), F.col("refused_in_all.buys")).otherwise(F.col("off.refused.buys")))
    sold_upto = F.coalesce("sale.refused.sells", "refused_in_all.sells") - F.col("off.refused.sells")
    return rows.select(
        "formula_version", "symbol", "join_date", "end_date",
        F.col("buy.date").alias("buy_date"), F.col("sale.date").alias("sell_date"),
        (tried_upto - F.col("before")).cast("int").alias("missed_buys"),
        F.when(leaving, sold_upto).otherwise(0).cast("int").alias("missed_sells"),
        pct_change("sale.open", "buy.open").alias("return_pct"),
    )
