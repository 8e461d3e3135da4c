"""Bars that the strength ranking would drop or misprice, because the delivered tables disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relstrength.functions.sizing import broadcast_if_small
from relstrength.sources.bars import KEY, distinct_basics, distinct_factors, valid_bars
from relstrength.sources.tables import MarketTables

# Differences in price, in yuan, that rounding explains: of the day's close, and of the close before.
CLOSE_TOLERANCE, PRECLOSE_TOLERANCE = 0.005, 0.015


def feed_audit(tables: MarketTables) -> DataFrame:
    """One row for each valid bar and issue: a missing basics, factor, class or name row, or a price that differs.

    ``close_differs`` compares the bar's close with that of the basics;
    ``preclose_differs`` the close of the symbol's bar before, carried to today's
    factor, with the basics' previous close. Only these two give both values. A
    comparison without all its inputs, or with a factor of 0 today, is skipped.
    Bars, basics and factors are each grouped by (symbol, date), so their joins
    need no further exchange.
    """
    bars = valid_bars(tables.daily_bars).select(*KEY, "close")
    basics = distinct_basics(tables.daily_basics, ("close", "preclose")).select(*KEY, F.col("close").alias("basic_close"), "preclose", F.lit(True).alias("has_basics"))
    factors = distinct_factors(tables.adjust_factors).withColumn("has_factor", F.lit(True))
    rows = bars.join(basics, KEY, "left").join(factors, KEY, "left")
    rows = rows.join(broadcast_if_small(tables.symbol_classes.select("symbol", "class", F.lit(True).alias("has_class"))), "symbol", "left")
    names = tables.symbol_names.select("symbol", F.lit(True).alias("has_name"))
    rows = rows.join(broadcast_if_small(names), "symbol", "left")
    before = Window.partitionBy("symbol").orderBy("date")
    carried = F.try_divide(F.lag("close").over(before) * F.lag("hfq_factor").over(before), F.nullif("hfq_factor", F.lit(0.0)))
    rows = rows.withColumn("carried", carried)

    none = F.lit(None).cast("double")
    issue = lambda name, test, bar=none, basic=none: F.when(
        test, F.struct(F.lit(name).alias("issue"), bar.alias("bar_value"), basic.alias("basics_value"))
    )
    differs = lambda a, b, tolerance: F.abs(F.col(a) - F.col(b)) > tolerance
    issues = F.array(
        issue("no_basics", F.col("has_basics").isNull()),
        issue("no_factor", F.col("has_factor").isNull()),
        issue("no_class", F.col("has_class").isNull()),
        issue("no_name", (F.col("class") == "stock") & F.col("has_name").isNull()),
        issue("close_differs", differs("close", "basic_close", CLOSE_TOLERANCE), F.col("close"), F.col("basic_close")),
        issue("preclose_differs", differs("carried", "preclose", PRECLOSE_TOLERANCE), F.col("carried"), F.col("preclose")),
    )
    return rows.select(*KEY, F.inline(F.array_compact(issues)))
