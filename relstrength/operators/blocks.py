"""Sector (block) strength: membership, daily breadth, compounded returns, ranks.

A block is a sector, theme, region or style; a stock belongs to many. The daily
block panel is an aggregation of member quotes, computed in tasks that each hold
a few whole days, so a theme holding a large share of the market never lands
whole in one task. The block dimension is a fixed set of a few hundred rows;
the membership bridge grows with the market and is broadcast only after a
size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relstrength.config import (
    BLOCK_FACTOR_FLOOR,
    BLOCK_HORIZONS,
    DEFAULT_MAX_MEMBERS,
    INDUSTRY_BLOCK_LEVEL,
    INDUSTRY_BLOCK_TYPE,
)
from relstrength.functions.expressions import breadth_limit_up
from relstrength.functions.sizing import broadcast_counted, broadcast_if_small, spread
from relstrength.operators.ranking import rank_percent
from relstrength.operators.universe import stock_pool
from relstrength.sources.bars import TASK_SYMBOLS, distinct_basics
from relstrength.sources.tables import MarketTables

BLOCK_DAILY_COLUMNS = [
    "trade_date", "block_code", "block_name", "block_type", "block_pct_1d",
    "member_count", "rising_count", "limit_up_count",
]
# Memberships whose days one task sorts to find the blocks' leaders.
TASK_MEMBERS = 1_000
BLOCK_STRENGTH_COLUMNS = [
    "trade_date", "block_code", "block_name", "block_type",
    "bkrps5", "bkrps10", "bkrps15", "bkrps20", "bkrps50",
    "block_pct_1d", "block_pct_5d", "block_pct_10d", "block_pct_20d",
    "member_count", "rising_count", "limit_up_count",
]


def block_member_count(block_members: DataFrame) -> DataFrame:
    """Membership rows per block code, pool or not and repeated ones included, stamped with the run time."""
    return (
        block_members.groupBy("block_code")
        .agg(F.count(F.lit(1)).cast("int").alias("member_count"))
        .select("block_code", "member_count", F.current_timestamp().alias("updated_at"))
    )


def pool_members(block_members: DataFrame, block_info: DataFrame, pool: DataFrame) -> DataFrame:
    """Distinct (symbol, block) pairs of known blocks and pool symbols."""
    return (
        block_members.select(F.col("stock_symbol").alias("symbol"), "block_code")
        .distinct()
        .join(broadcast_if_small(block_info.select("block_code")), "block_code", "left_semi")
        .join(broadcast_if_small(pool.select("symbol")), "symbol", "left_semi")
    )


def pool_block_members(tables: MarketTables) -> DataFrame:
    """Distinct (symbol, block) pairs of the ranking pool's stocks in known blocks."""
    pool = stock_pool(tables.symbol_classes, tables.symbol_names)
    return pool_members(tables.block_members, tables.block_info, pool)


def _basics_between(tables: MarketTables, start_date=None, end_date=None) -> DataFrame:
    basics = tables.daily_basics.select("symbol", "date", "change_pct")
    if start_date is not None:
        basics = basics.filter(F.col("date") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        basics = basics.filter(F.col("date") <= F.lit(end_date).cast("date"))
    # Whole days in a task, so that it sums up its own days' blocks only and these need no second exchange.
    return distinct_basics(spread(basics, tables.symbol_classes.count(), TASK_SYMBOLS, "date"), ("change_pct",))


def member_quotes_from(basics: DataFrame, members: DataFrame) -> DataFrame:
    """Fans distinct basics rows (symbol, date, change_pct) out to each member block."""
    return basics.join(broadcast_if_small(members), "symbol", "inner").select(
        F.col("date").alias("trade_date"), "block_code", "symbol", "change_pct"
    )


def block_member_quotes(tables: MarketTables, start_date=None, end_date=None) -> DataFrame:
    """One row per pool member pair and date with a basics row; change as stored."""
    return member_quotes_from(_basics_between(tables, start_date, end_date), pool_block_members(tables))


def block_daily_from_quotes(quotes: DataFrame, block_info: DataFrame) -> DataFrame:
    """Equal-weight mean change, member count, rising count and limit-up count per block-day."""
    change = F.col("change_pct")
    daily = quotes.groupBy("trade_date", "block_code").agg(
        F.avg(change).alias("block_pct_1d"),
        F.count(F.lit(1)).cast("int").alias("member_count"),
        F.count_if(change > F.lit(0.0)).cast("int").alias("rising_count"),
        F.count_if(breadth_limit_up("symbol", change)).cast("int").alias("limit_up_count"),
    )
    info = broadcast_if_small(block_info.select("block_code", "block_name", "block_type"))
    return daily.join(info, "block_code", "inner").select(*BLOCK_DAILY_COLUMNS)


def block_daily(tables: MarketTables, start_date=None, end_date=None) -> DataFrame:
    """Daily block panel for the date range."""
    return block_daily_from_quotes(block_member_quotes(tables, start_date, end_date), tables.block_info)


def _product_column(n: int) -> F.Column:
    w = Window.partitionBy("block_code").orderBy("trade_date").rowsBetween(1 - n, 0)
    factors = F.collect_list("growth").over(w)
    return F.aggregate(factors, F.lit(1.0), lambda acc, x: acc * x)


def compound_returns(daily: DataFrame, max_members: int = DEFAULT_MAX_MEMBERS, horizons: Sequence[int] = BLOCK_HORIZONS):
    """Compounds kept block-days over the last N kept rows: ``(prod max(1 + r/100, 0.01) - 1) * 100``.

    Block-days with more than ``max_members`` quoted members are dropped
    before the window, so they leave the block's row sequence. A NULL return
    contributes the floor factor. The product runs in date order over at most
    N factors, so the result does not depend on how the engine splits a sum.
    A block's partition holds one row per trading day.
    """
    kept = daily.filter(F.col("member_count") <= F.lit(max_members))
    growth = F.greatest(F.lit(1.0) + F.col("block_pct_1d") / F.lit(100.0), F.lit(BLOCK_FACTOR_FLOOR))
    staged = kept.withColumn("growth", growth)
    out = staged.select(
        "*", *[((_product_column(n) - F.lit(1.0)) * F.lit(100.0)).alias(f"block_pct_{n}d") for n in horizons]
    )
    return out.drop("growth")


def block_compound_returns(tables: MarketTables, end_date=None, max_members: int = DEFAULT_MAX_MEMBERS) -> DataFrame:
    """Compounded 5, 10, 15 and 20-row block returns of every kept block-day."""
    out = compound_returns(block_daily(tables, None, end_date), max_members)
    return out.select("trade_date", "block_code", "block_pct_5d", "block_pct_10d", "block_pct_15d", "block_pct_20d")


def block_strength_from_daily(
    daily: DataFrame,
    block_rows: int,
    start_date=None,
    end_date=None,
    max_members: int = DEFAULT_MAX_MEMBERS,
    true_50: bool = False,
) -> DataFrame:
    """Ranks compounded block returns per date across all kept blocks of every type.

    ``bkrps50`` repeats the 20-row rank unless ``true_50`` asks for a genuine
    50-row horizon, added as ``block_pct_50d``. ``block_rows`` (the size of
    the block dimension) bounds the blocks per date.
    """
    horizons = (*BLOCK_HORIZONS, 50) if true_50 else BLOCK_HORIZONS
    out = compound_returns(daily, max_members, horizons)
    if start_date is not None:
        out = out.filter(F.col("trade_date") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        out = out.filter(F.col("trade_date") <= F.lit(end_date).cast("date"))
    specs = [(f"bkrps{n}", f"block_pct_{n}d") for n in horizons]
    ranked = rank_percent(out, specs, key=("block_code",), nulls_first=True, group_rows_bound=block_rows)
    if true_50:
        return ranked.select(*BLOCK_STRENGTH_COLUMNS, "block_pct_50d")
    return ranked.withColumn("bkrps50", F.col("bkrps20")).select(*BLOCK_STRENGTH_COLUMNS)


def block_strength(
    tables: MarketTables, start_date=None, end_date=None, max_members: int = DEFAULT_MAX_MEMBERS, true_50: bool = False
) -> DataFrame:
    """Per block and day in the range: compounded returns, their ranks and breadth counts.

    Compounding reads every block-day up to ``end_date``.
    """
    daily = block_daily(tables, None, end_date)
    return block_strength_from_daily(daily, tables.block_info.count(), start_date, end_date, max_members, true_50)


def industry_labels(block_info: DataFrame, block_members: DataFrame) -> DataFrame:
    """Per stock, the names of its level-2 research industries, sorted and joined by ``' / '``.

    A repeated membership row repeats its name. A stock's group holds its
    handful of industry memberships.
    """
    industries = block_info.filter(
        (F.col("block_type") == F.lit(INDUSTRY_BLOCK_TYPE)) & (F.col("block_level") == F.lit(INDUSTRY_BLOCK_LEVEL))
    ).select("block_code", "block_name")
    rows = block_members.join(broadcast_if_small(industries), "block_code", "inner")
    return rows.groupBy(F.col("stock_symbol").alias("symbol")).agg(
        F.array_join(F.array_sort(F.collect_list("block_name")), " / ").alias("industry")
    )


BLOCK_BOARD_COLUMNS = [
    "trade_date", "block_code", "block_name", "block_type", "bkrps20", "block_pct_20d",
    "member_count", "rising_count", "limit_up_count", "leader_symbol", "leader_name", "leader_rps20",
]


def block_strength_board(strength: DataFrame, stock_strength: DataFrame, members: DataFrame) -> DataFrame:
    """Per day, every ranked block with its leading member stock, strongest 20-row rank first.

    The leader is the member with the highest 20-bar stock rank that day, the
    smallest symbol among ties. Members without a rank are no candidates, so a
    block without a ranked member keeps NULL leader columns. The stocks are
    exchanged by date before they meet their blocks, so the many member-day rows
    never travel, and a task sorts those of a few days, however large the market.
    Rows are ordered by date, then ``bkrps20`` descending with NULLs last, then
    block code.
    """
    ranked = stock_strength.filter(F.col("rps20").isNotNull()).select("trade_date", "symbol", "name", "rps20")
    pairs = members.select("symbol", "block_code")
    n = pairs.count()
    by_day = spread(ranked, n, TASK_MEMBERS, "trade_date")
    member_days = by_day.join(broadcast_counted(pairs, n), "symbol", "inner")
    best = F.min(F.struct((-F.col("rps20")).alias("neg_rps20"), F.col("symbol"), F.col("name"))).alias("lead")
    leaders = member_days.groupBy("trade_date", "block_code").agg(best).select(
        "trade_date",
        "block_code",
        F.col("lead.symbol").alias("leader_symbol"),
        F.col("lead.name").alias("leader_name"),
        (-F.col("lead.neg_rps20")).alias("leader_rps20"),
    )
    return (
        strength.join(leaders, ["trade_date", "block_code"], "left")
        .select(*BLOCK_BOARD_COLUMNS)
        .orderBy("trade_date", F.col("bkrps20").desc_nulls_last(), "block_code")
    )
