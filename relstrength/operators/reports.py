"""Day reports on the watch list: board, entries, exits, block names and summary.

Every report reads watch-list rows (one version, all dates) and works on one
day's rows, a screened slice of the market. Industry labels and block
membership are joined with size-checked broadcasts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relstrength.config import ALL_BLOCKS, RECENT_LIST_DATES
from relstrength.functions.expressions import round_half_away
from relstrength.functions.ordering import with_position
from relstrength.functions.sizing import broadcast_if_small

BOARD_COLUMNS = [
    "symbol", "name", "industry", "rps50", "rps120", "rps250", "high_ratio", "consecutive_days",
    "total_days_60d", "enter_pool_count_60d", "join_date", "last_exit_date", "price", "change_pct",
    "turnover", "floatmv_100m",
]
ENTRY_COLUMNS = [
    "symbol", "name", "industry", "rps50", "rps120", "rps250", "high_ratio", "last_exit_date", "price",
    "change_pct", "floatmv_100m",
]
EXIT_COLUMNS = [
    "symbol", "name", "industry", "rps50", "rps120", "rps250", "high_ratio", "days_before_exit", "price",
    "change_pct", "floatmv_100m",
]
# Metrics the board can be re-sorted by.
SORTABLE = (
    "consecutive_days", "total_days_60d", "enter_pool_count_60d", "rps50", "rps120", "rps250",
    "high_ratio", "floatmv_100m", "change_pct", "turnover",
)


def _day_rows(watch: DataFrame, trade_date, version: str) -> DataFrame:
    return watch.filter(
        (F.col("trade_date") == F.lit(trade_date).cast("date")) & (F.col("formula_version") == F.lit(version))
    )


def _display(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Rounded display columns (half away from zero) with the industry label."""
    labelled = rows.join(broadcast_if_small(labels.select("symbol", "industry")), "symbol", "left")
    return labelled.select(
        "*",
        round_half_away("h_div_hhv150", 3).alias("high_ratio"),
        round_half_away("close_bfq", 2).alias("price"),
        round_half_away("change_pct", 2).alias("change_pct_2"),
        round_half_away("turnover", 2).alias("turnover_2"),
        round_half_away(F.col("floatmv") / F.lit(1e8), 1).alias("floatmv_100m"),
    ).drop("change_pct", "turnover").withColumnRenamed("change_pct_2", "change_pct").withColumnRenamed(
        "turnover_2", "turnover"
    )


def board_in_block(rows: DataFrame, block_info: DataFrame, block_members: DataFrame, block_name) -> DataFrame:
    """Rows whose symbol belongs to any block with exactly this name, once each."""
    if block_name is None or block_name == "" or block_name == ALL_BLOCKS:
        return rows
    codes = block_info.filter(F.col("block_name") == F.lit(block_name)).select("block_code")
    symbols = block_members.join(broadcast_if_small(codes), "block_code", "left_semi").select(
        F.col("stock_symbol").alias("symbol")
    )
    return rows.join(symbols, "symbol", "left_semi")


def _board(watch, labels, block_info, block_members, trade_date, version, block_name) -> DataFrame:
    rows = board_in_block(_day_rows(watch, trade_date, version), block_info, block_members, block_name)
    return _display(rows, labels).select(*BOARD_COLUMNS)


def day_board(watch, labels, block_info, block_members, trade_date, version="strict", block_name=None) -> DataFrame:
    """The day's list, longest streak first, then ``rps50``, then symbol; NULLs last."""
    board = _board(watch, labels, block_info, block_members, trade_date, version, block_name)
    order = [F.col("consecutive_days").desc_nulls_last(), F.col("rps50").desc_nulls_last(), F.col("symbol").asc()]
    return with_position(board, order)


def board_sort_by(
    watch, labels, block_info, block_members, trade_date, version="strict", block_name=None,
    sort_column: str = "consecutive_days", ascending: bool = False,
) -> DataFrame:
    """The day board ordered by one metric either way, NULLs last, ties by symbol."""
    if sort_column not in SORTABLE:
        raise ValueError(f"cannot sort the board by {sort_column!r}")
    board = _board(watch, labels, block_info, block_members, trade_date, version, block_name)
    c = F.col(sort_column)
    order = [c.asc_nulls_last() if ascending else c.desc_nulls_last(), F.col("symbol").asc()]
    return with_position(board, order)


def new_entries(watch, labels, trade_date, version="strict") -> DataFrame:
    """Stocks entering or re-entering the list that day, strongest ``rps50`` first."""
    rows = _day_rows(watch, trade_date, version).filter(F.col("consecutive_days") == F.lit(1))
    out = _display(rows, labels).select(*ENTRY_COLUMNS)
    return with_position(out, [F.col("rps50").desc_nulls_last(), F.col("symbol").asc()])


def previous_list_date(watch: DataFrame, trade_date, version="strict") -> DataFrame:
    """One row: the latest earlier date with any row of this version, NULL if none."""
    earlier = watch.filter(
        (F.col("formula_version") == F.lit(version)) & (F.col("trade_date") < F.lit(trade_date).cast("date"))
    )
    return earlier.agg(F.max("trade_date").alias("prev_date"))


def list_exits(watch, labels, trade_date, version="strict") -> DataFrame:
    """Stocks listed on the previous list date but not today, with that day's values.

    Shown even when today's list is empty; no previous date gives no rows.
    """
    prev = previous_list_date(watch, trade_date, version).first()["prev_date"]
    if prev is None:
        prev_rows = watch.limit(0)
    else:
        today = _day_rows(watch, trade_date, version).select("symbol")
        prev_rows = _day_rows(watch, prev, version).join(today, "symbol", "left_anti")
    out = _display(prev_rows.withColumnRenamed("consecutive_days", "days_before_exit"), labels).select(*EXIT_COLUMNS)
    return with_position(out, [F.col("days_before_exit").desc_nulls_last(), F.col("symbol").asc()])


def blocks_on_board(watch, block_info, block_members, trade_date, version="strict") -> DataFrame:
    """Sorted distinct names of blocks, of any type, holding a stock on the day's list."""
    symbols = _day_rows(watch, trade_date, version).select(F.col("symbol").alias("stock_symbol"))
    codes = block_members.join(symbols, "stock_symbol", "left_semi").select("block_code")
    names = block_info.join(codes, "block_code", "left_semi").select("block_name").distinct()
    return with_position(names, [F.col("block_name").asc()])


def _one_row(df: DataFrame) -> DataFrame:
    return df.withColumn("_one", F.lit(1))


def board_summary_from(board: DataFrame, entries: DataFrame, exits: DataFrame) -> DataFrame:
    """Board size, mean streak, ``rps50`` and float value (each to 1 place), entry and exit counts."""
    heads = board.agg(
        F.count(F.lit(1)).alias("board_size"),
        round_half_away(F.avg("consecutive_days"), 1).alias("avg_consecutive_days"),
        round_half_away(F.avg("rps50"), 1).alias("avg_rps50"),
        round_half_away(F.avg("floatmv_100m"), 1).alias("avg_floatmv_100m"),
    )
    n_in = entries.agg(F.count(F.lit(1)).alias("entries"))
    n_out = exits.agg(F.count(F.lit(1)).alias("exits"))
    # Each side is a one-row aggregate; the join on a constant pairs them.
    return (
        _one_row(heads).join(_one_row(n_in), "_one").join(_one_row(n_out), "_one")
        .select("board_size", "avg_consecutive_days", "avg_rps50", "avg_floatmv_100m", "entries", "exits")
    )


def board_summary(watch, labels, block_info, block_members, trade_date, version="strict", block_name=None):
    board = _board(watch, labels, block_info, block_members, trade_date, version, block_name)
    return board_summary_from(board, new_entries(watch, labels, trade_date, version),
                              list_exits(watch, labels, trade_date, version))


def recent_list_dates(watch: DataFrame, count: int = RECENT_LIST_DATES) -> DataFrame:
    """The latest ``count`` distinct list dates across all versions; position 1 is the latest."""
    dates = watch.select("trade_date").distinct().orderBy(F.col("trade_date").desc()).limit(count)
    return with_position(dates, [F.col("trade_date").desc()])


@dataclass
class DayReport:
    board: DataFrame
    entries: DataFrame
    exits: DataFrame
    summary: DataFrame


def day_report(
    watch, labels, block_info, block_members, trade_date, version="strict", block_name=None,
    sort_column: str | None = None, ascending: bool = False,
) -> DayReport:
    """Board (optionally in one block and re-sorted), entries, exits and summary for a day.

    Entries and exits ignore the block filter.
    """
    if sort_column is None:
        board = day_board(watch, labels, block_info, block_members, trade_date, version, block_name)
    else:
        board = board_sort_by(
            watch, labels, block_info, block_members, trade_date, version, block_name, sort_column, ascending
        )
    entries = new_entries(watch, labels, trade_date, version)
    exits = list_exits(watch, labels, trade_date, version)
    return DayReport(board, entries, exits, board_summary_from(board, entries, exits))


def in_sections(report: DayReport) -> DataFrame:
    """All four parts as one frame: a ``section`` column first, columns that a part lacks null."""
    parts = {"board": report.board, "entries": report.entries, "exits": report.exits, "summary": report.summary}
    named = [df.select(F.lit(name).alias("section"), "*") for name, df in parts.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)
