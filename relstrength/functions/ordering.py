"""Positions (1, 2, 3, ...) over a total order, for sorted reports.

A report numbers its rows over one global order. When the frame is small,
which a day's board always is in practice, a single-partition window does it.
Past ``max_single_task_rows`` the rows are range-partitioned and sorted by
Spark, each partition's size is counted, and a position is the row's index in
its partition plus the sizes of all earlier partitions. The sorted frame is
checkpointed first so both passes see the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relstrength.functions.lineage import materialize

DEFAULT_SINGLE_TASK_ROWS = 1_000_000


def with_position(
    df: DataFrame, order: Sequence[Column], name: str = "position", max_single_task_rows: int = DEFAULT_SINGLE_TASK_ROWS
) -> DataFrame:
    """Adds an ``int`` position column from 1 in ``order``; ``order`` must be total."""
    n = df.limit(max_single_task_rows + 1).count()
    if n <= max_single_task_rows:
        return df.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(name), "*")
    ordered = materialize(
        df.orderBy(*order).select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    )
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    pos = (F.col("_offset") + F.col("_mid") - F.col("_first") + F.lit(1)).cast("int")
    # One row per partition of the sorted frame.
    return ordered.join(F.broadcast(offsets), "_pid").select(pos.alias(name), *[F.col(c) for c in df.columns])
