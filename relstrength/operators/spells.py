"""Spells in which a sector or theme was strong, with what they brought and who led them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relstrength.functions.lineage import materialize
from relstrength.functions.sizing import broadcast_if_small
from relstrength.operators.support import STRONG_HORIZONS, STRONG_RANK, strong_blocks
from relstrength.operators.watchlist import trading_calendar

# Members whose gains differ by less count as tied for the lead.
LEAD_TOLERANCE = 1e-9


def _growth(change: str) -> Column:
    return F.lit(1.0) + F.coalesce(F.col(change), F.lit(0.0)) / 100


def _percent(product: Column) -> Column:
    return (product - 1) * 100


def strong_days(strength: DataFrame, ahead: int = 20, threshold: float = STRONG_RANK, required_count: int = STRONG_HORIZONS) -> DataFrame:
    """Each strong day of a block with ``start_date``, the first day of its spell.

    Days are numbered over all dates of ``strength``. ``after_pct`` is what the
    block gained over its next ``ahead`` rows, null if fewer follow.
    """
    order = Window.partitionBy("block_code").orderBy("trade_date")
    coming = F.collect_list(_growth("block_pct_1d")).over(order.rowsBetween(1, ahead))
    gained = F.aggregate(coming, F.lit(1.0), lambda product, growth: product * growth)
    rows = strength.withColumn("after_pct", F.when(F.size(coming) == ahead, _percent(gained)))
    rows = strong_blocks(rows, threshold, required_count).join(broadcast_if_small(trading_calendar(strength)), "trade_date")
    spell = F.col("td_idx") - F.row_number().over(order)
    rows = rows.withColumn("spell", spell)
    first = F.min("trade_date").over(Window.partitionBy("block_code", "spell"))
    return rows.select("block_code", "block_name", "block_type", "trade_date", "block_pct_1d", "after_pct", first.alias("start_date"))


def sector_spells(strength: DataFrame, quotes: DataFrame, watch: DataFrame, members: DataFrame, **options: object) -> DataFrame:
    """One row for each spell of a block: length, gain, leading member, and the gain that came after.

    ``strength`` has the blocks' ranks and daily changes, ``quotes`` each
    member's daily change (block_code, symbol, trade_date, change_pct) and
    ``watch`` the list whose stocks are counted. The leader gained most over
    the spell's days, the smallest symbol among ties. Spell days are few, as
    blocks and days are, and are broadcast after a size check; member quotes are
    combined before they are shuffled. ``strength`` should be a stored table.
    """
    days = materialize(strong_days(strength, **options))
    latest = strength.agg(F.max("trade_date").alias("latest"))
    spells = days.groupBy("block_code", "start_date").agg(
        F.max("trade_date").alias("end_date"),
        F.any_value("block_name").alias("block_name"),
        F.any_value("block_type").alias("block_type"),
        F.count("*").cast("int").alias("days"),
        _percent(F.product(_growth("block_pct_1d"))).alias("gain_pct"),
        F.max_by("after_pct", "trade_date").alias("after_pct"),
    )
    on_days = broadcast_if_small(days.select("block_code", "trade_date", "start_date"))
    gains = quotes.join(on_days, ["block_code", "trade_date"]).groupBy("block_code", "start_date", "symbol")
    gains = materialize(gains.agg(_percent(F.product(_growth("change_pct"))).alias("pct")))
    best = gains.groupBy("block_code", "start_date").agg(F.max("pct").alias("best"))
    tied = gains.join(broadcast_if_small(best), ["block_code", "start_date"]).filter(F.col("pct") >= F.col("best") - LEAD_TOLERANCE)
    leaders = tied.groupBy("block_code", "start_date").agg(F.min("symbol").alias("leader"), F.min_by("pct", "symbol").alias("leader_pct"))
    listed = watch.select("trade_date", "symbol").join(broadcast_if_small(members.select("symbol", "block_code")), "symbol")
    listed = listed.join(on_days, ["block_code", "trade_date"]).groupBy("block_code", "start_date").agg(F.count_distinct("symbol").alias("listed"))
    rows = spells.join(leaders, ["block_code", "start_date"], "left").join(listed, ["block_code", "start_date"], "left")
    # One row with the latest date.
    return rows.join(F.broadcast(latest)).select(
        "block_code", "start_date", "end_date", "block_name", "block_type", "days", (F.col("end_date") == F.col("latest")).alias("ongoing"),
        "gain_pct", "after_pct", "leader", "leader_pct", F.coalesce("listed", F.lit(0)).cast("int").alias("listed_members"),
    )
