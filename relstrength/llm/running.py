"""Running totals inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that a task sorts at once, about.
SLICE_ROWS = 20_000


def running_total(df: DataFrame, groups: list[str], order: str, value: str, out: str, rows: int) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the rows of the group up to this one, in ``order``.

    ``order`` is a column of evenly spread longs, such as a hash. Its range is
    cut into slices of some 20,000 of the ``rows`` in all; a task sums one slice
    and the totals of earlier slices are added, so a group that holds most rows
    is still shared by many tasks. Rows equal in ``order`` follow each other in
    any order of their other columns.
    """
    bits = max(0, (max(1, rows) // SLICE_ROWS).bit_length())
    ties = [F.col(c) for c, kind in df.dtypes if c != order and kind in ("bigint", "int", "string")]
    sliced = df.withColumn("_slice", F.shiftright(order, 64 - bits) if bits else F.lit(0).cast("long"))
    within = Window.partitionBy(*groups, "_slice").orderBy(F.col(order), *ties).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = sliced.groupBy(*groups, "_slice").agg(F.sum(value).alias("_sum"))
    bases = totals.select(
        *[F.col(g).alias(f"_of_{g}") for g in groups],
        F.col("_slice").alias("_of_slice"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"),
    )
    same = [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in groups] + [F.col("_slice") == F.col("_of_slice")]
    summed = sliced.withColumn("_part", F.sum(value).over(within)).join(bases, same)
    return summed.select(*df.columns, (F.col("_base") + F.col("_part")).alias(out))
