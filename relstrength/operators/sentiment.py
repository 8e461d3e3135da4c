"""The market's mood from day to day: breadth, limit-ups and whether they carried on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relstrength.operators.limits import with_streaks
from relstrength.operators.watchlist import qualified_rows
from relstrength.config import DEFAULT_SCREENS, ScreenConfig


def market_sentiment(status: DataFrame, strength: DataFrame, screens: ScreenConfig = DEFAULT_SCREENS) -> DataFrame:
    """One row for each date of ``status``, the limit-up labels of all stock-days.

    Followers are the stocks whose own row before was a limit-up; ``continued``
    counts those at the limit again. ``new_highs`` are ranked stocks with a full
    250-bar history at their 250-bar high, ``listed`` those on the strict list.
    Streaks and followers share one window over a stock's days; all else is
    summed by date before anything is joined.
    """
    rows = with_streaks(status, ("change_pct",))
    followed = F.lag("is_lu").over(Window.partitionBy("symbol").orderBy("trade_date")) == 1
    rows = rows.withColumn("followed", F.coalesce(followed, F.lit(False)))
    limit_up, change = F.col("is_lu") == 1, F.col("change_pct")
    count = lambda test: F.count_if(test).cast("int")
    moods = rows.groupBy("trade_date").agg(
        F.count("*").cast("int").alias("stocks"),
        count(change > 0).alias("rising"),
        count(change < 0).alias("falling"),
        count(limit_up).alias("limit_ups"),
        F.max("streak_days").cast("int").alias("longest_streak"),
        count(F.col("followed")).alias("followers"),
        count(F.col("followed") & limit_up).alias("continued"),
        F.avg(F.when(F.col("followed"), change)).alias("follower_change_pct"),
    )
    at_high = F.col("pct_250d").isNotNull() & (F.col("h_div_hhv250") == 1)
    highs = strength.filter(at_high).groupBy("trade_date").agg(F.count("*").alias("new_highs"))
    listed = qualified_rows(strength, ["strict"], screens).groupBy("trade_date").agg(F.count("*").alias("listed"))
    none = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("int").alias(name)
    return moods.join(highs, "trade_date", "left").join(listed, "trade_date", "left").select(
        "trade_date", "stocks", "rising", "falling", "limit_ups", "longest_streak", "followers", "continued",
        F.try_divide(F.lit(100.0) * F.col("continued"), "followers").alias("continued_pct"), "follower_change_pct", none("new_highs"), none("listed"),
    )
