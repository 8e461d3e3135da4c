"""Stocks whose prices moved most alike over the past year."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relstrength.operators.watchlist import trading_calendar
from relstrength.operators.windows import by_entity, period_return_columns

# Stocks in a block; a task holds the returns of two blocks.
BLOCK_STOCKS = 500
# Returns that vary by less than this share of their squares count as all equal.
FLAT = 1e-12
# Decimals that decide the order of peers: equal correlations can differ in their last bits.
PLACES = 12


def recent_returns(quotes: DataFrame, days: int) -> DataFrame:
    """(symbol, returns): each stock's daily returns on the last ``days`` market days, NaN where it has none."""
    before = F.nullif(F.lag("close_qfq").over(by_entity()), F.lit(0.0))
    growth = F.try_divide(F.nullif("close_qfq", F.lit(0.0)), before) - 1
    rows = quotes.select("symbol", "trade_date", growth.alias("growth"), *period_return_columns("close_qfq", [5]))
    calendar = trading_calendar(rows.filter(F.col("pct_5d").isNotNull()))
    # One row per market day.
    last = calendar.select("trade_date", (F.max("td_idx").over(Window.partitionBy()) - F.col("td_idx")).alias("ago")).filter(F.col("ago") < days)
    known = rows.filter(F.col("growth").isNotNull()).join(F.broadcast(last), "trade_date")
    held = known.groupBy("symbol").agg(F.map_from_entries(F.collect_list(F.struct("ago", "growth"))).alias("held"))
    each_day = F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda ago: F.coalesce(F.try_element_at("held", ago), F.lit(float("nan"))))
    return held.select("symbol", each_day.alias("returns"))


def correlations(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Correlation and number of shared days of every row of ``a`` with every row of ``b``; NaN marks missing days."""
    in_a, in_b = (~np.isnan(a)).astype(float), (~np.isnan(b)).astype(float)
    a, b = np.nan_to_num(a), np.nan_to_num(b)
    n = in_a @ in_b.T
    sum_a, sum_b, squares_a, squares_b = a @ in_b.T, in_a @ b.T, (a * a) @ in_b.T, in_a @ (b * b).T
    spread_a, spread_b = n * squares_a - sum_a**2, n * squares_b - sum_b**2
    varied = (spread_a > FLAT * n * squares_a) & (spread_b > FLAT * n * squares_b)
    with np.errstate(all="ignore"):
        found = (n * (a @ b.T) - sum_a * sum_b) / np.sqrt(spread_a * spread_b)
    return np.where(varied, found, np.nan), n.astype(int)


def _closest(min_common: int, peers: int):
    """The best ``peers`` of each stock within a pair of blocks."""

    def best(symbols, others, found, common) -> Iterator[tuple]:
        found = np.where(common >= min_common, found, np.nan)
        for i, symbol in enumerate(symbols):
            usable = np.flatnonzero(~np.isnan(found[i]) & (others != symbol))
            order = usable[np.lexsort((others[usable], -np.round(found[i][usable], PLACES)))][:peers]
            yield from ((symbol, others[j], found[i][j], int(common[i][j])) for j in order)

    def made(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        i, j = key
        rows = rows.sort_values("symbol")
        sides = [rows[rows["block"] == k] for k in (i, j)]
        names = [side["symbol"].to_numpy(dtype=str) for side in sides]
        out = []
        if all(map(len, names)):
            found, common = correlations(*[np.stack(side["returns"].to_numpy()) for side in sides])
            out = list(best(*names, found, common))
            if i != j:
                out += best(*names[::-1], found.T, common.T)
        return pd.DataFrame(out, columns=["symbol", "peer", "correlation", "common_days"])

    return made


def stock_peers(
    quotes: DataFrame, stocks: int, block_info: DataFrame, block_members: DataFrame,
    days: int = 250, min_common: int = 200, peers: int = 10, block_stocks: int = BLOCK_STOCKS,
) -> DataFrame:
    """The ``peers`` stocks that each of ``stocks`` stocks moved most like, with the blocks that both are in.

    Correlations run over the market days on which both stocks have a return.
    Stocks are dealt into blocks, and each pair of blocks is one matrix product
    that hands on only the best peers of each stock; memory follows a block, not
    the market. Stocks with too few days are left out first.
    """
    blocks = -(-max(stocks, 1) // block_stocks)
    returns = recent_returns(quotes, days)
    returns = returns.filter(F.size(F.filter("returns", lambda r: ~F.isnan(r))) >= min_common)
    placed = returns.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int"))
    each = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    met = placed.select("*", each.alias("other")).select("symbol", "returns", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    found = met.groupBy("i", "j").applyInPandas(_closest(min_common, peers), "symbol string, peer string, correlation double, common_days int")
    place = F.row_number().over(Window.partitionBy("symbol").orderBy(F.round("correlation", PLACES).desc(), "peer")).cast("int")
    closest = found.withColumn("position", place).filter(F.col("position") <= peers)

    names = quotes.groupBy("symbol").agg(F.any_value("name").alias("name"))
    known = block_members.join(F.broadcast(block_info.select("block_code")), "block_code", "left_semi")
    held = known.groupBy(F.col("stock_symbol").alias("symbol")).agg(F.collect_set("block_code").alias("blocks"))
    about = names.join(held, "symbol", "left").select("symbol", "name", F.coalesce("blocks", F.array().cast("array<string>")).alias("blocks"))
    theirs = about.select(F.col("symbol").alias("peer"), F.col("name").alias("peer_name"), F.col("blocks").alias("peer_blocks"))
    return closest.join(about, "symbol").join(theirs, "peer").select(
        "symbol", "position", "name", "peer", "peer_name", "correlation", "common_days",
        F.size(F.array_intersect("blocks", "peer_blocks")).alias("shared_blocks"),
    )
