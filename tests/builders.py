"""Small market tables built from rows in the tests.

All names, codes and prices here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from relstrength.sources.tables import SCHEMAS, MarketTables

LOADED = dt.datetime(2020, 1, 1, 18, 0, 0)


def frame(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[table])


def market(spark: SparkSession, **tables: list[tuple]) -> MarketTables:
    """Market tables from row lists; tables not given are empty."""
    out = MarketTables(spark, "")
    for name in SCHEMAS:
        out = out.with_table(name, frame(spark, name, tables.get(name, [])))
    return out


def bar(symbol: str, day: dt.date, close: float, high: float | None = None, loaded: dt.datetime = LOADED):
    """A daily_bars row with open and low derived from the close."""
    c = float(close)
    h = c if high is None else float(high)
    return (symbol, day, c, h, min(c, h), c, 1e6, 100, loaded)


def basic(symbol: str, day: dt.date, close: float, change: float | None = 0.0):
    """A daily_basics row."""
    c = float(close)
    return (symbol, day, c, c, None if change is None else float(change), 2.0, 5.0, 1e8, 2e8)


RELAY_DAYS = 280
# Daily growth of each made-up stock, before and from the day on which the lead changes hands.
RELAY_TURN = 140
RELAY_GROWTH = {"601101": (1.003, 0.996), "002202": (1.0, 1.005), "300303": (0.998, 0.999), "688404": (1.001, 1.002)}


def relay_day(i: int) -> dt.date:
    """Weekdays from Monday, 7 March 2022."""
    return dt.date(2022, 3, 7) + dt.timedelta(days=i // 5 * 7 + i % 5)


def relay_price(symbol: str, i: int) -> float:
    before, after = RELAY_GROWTH[symbol]
    return 20.0 * before ** min(i, RELAY_TURN) * after ** max(0, i - RELAY_TURN)


def relay_market(spark: SparkSession) -> MarketTables:
    """Four made-up stocks, each with a steady drift that changes halfway, in an industry and a theme."""
    bars, basics, factors = [], [], []
    for s, growth in RELAY_GROWTH.items():
        for i in range(RELAY_DAYS):
            change = None if i == 0 else (growth[i > RELAY_TURN] - 1) * 100
            bars.append(bar(s, relay_day(i), relay_price(s, i) / 2))
            basics.append(basic(s, relay_day(i), relay_price(s, i) / 2, change))
            factors.append((s, relay_day(i), 2.0))
    return market(
        spark,
        daily_bars=bars,
        daily_basics=basics,
        adjust_factors=factors,
        symbol_classes=[(s, "stock") for s in RELAY_GROWTH],
        symbol_names=[(s, f"接力{s[-1]}", "stock") for s in RELAY_GROWTH],
        block_info=[("881701", "tdx_research", "接力行业", "BK701", None, 2), ("885702", "概念", "接力主题", "BK702", None, 1)],
        block_members=[("601101", "881701"), ("002202", "881701"), ("300303", "885702"), ("688404", "885702"), ("688404", "885702")],
    )
