"""Strong sectors and themes behind the stocks on the watch list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relstrength.functions.sizing import broadcast_if_small

# Rank from which a block counts as strong over one horizon, and horizons it takes.
STRONG_RANK, STRONG_HORIZONS = 90.0, 3
# Block type named first as a stock's lead: themes.
PREFERRED_TYPE = "概念"


def strong_blocks(strength: DataFrame, threshold: float = STRONG_RANK, required_count: int = STRONG_HORIZONS) -> DataFrame:
    """Block-days with at least ``required_count`` of the four ranks at ``threshold`` or above."""
    ranks = [F.coalesce((F.col(f"bkrps{n}") >= threshold).cast("int"), F.lit(0)) for n in (5, 10, 15, 20)]
    return strength.filter(sum(ranks) >= required_count)


def watch_list_sector_support(
    watch: DataFrame, strength: DataFrame, block_members: DataFrame,
    threshold: float = STRONG_RANK, required_count: int = STRONG_HORIZONS, preferred_type: str = PREFERRED_TYPE,
) -> DataFrame:
    """Each watch-list row with the number of its strong blocks that day and the lead one.

    The lead is of the preferred type if any is, then has the highest 20-row
    rank, then the smallest code. Rows without a strong block stay. Blocks are a
    small, fixed set, so their strong days are broadcast after a size check;
    listed rows meet only the memberships of their own symbol.
    """
    strong = strong_blocks(strength, threshold, required_count).select("trade_date", "block_code", "block_name", "block_type", "bkrps20")
    members = block_members.select(F.col("stock_symbol").alias("symbol"), "block_code").distinct()
    backed = watch.select("trade_date", "symbol").distinct().join(members, "symbol").join(broadcast_if_small(strong), ["trade_date", "block_code"])
    first = F.min(F.struct(
        (~F.col("block_type").eqNullSafe(preferred_type)).alias("other_type"), (-F.col("bkrps20")).alias("below"), "block_code", "block_name", "block_type",
    ))
    leads = backed.groupBy("trade_date", "symbol").agg(F.count("*").cast("int").alias("strong_blocks"), first.alias("lead"))
    return watch.join(leads, ["trade_date", "symbol"], "left").select(
        "trade_date", "symbol", "formula_version", "name", "consecutive_days",
        F.coalesce("strong_blocks", F.lit(0)).alias("strong_blocks"),
        F.col("lead.block_code").alias("lead_block_code"), F.col("lead.block_name").alias("lead_block_name"),
        F.col("lead.block_type").alias("lead_block_type"), (-F.col("lead.below")).alias("lead_bkrps20"),
    )
