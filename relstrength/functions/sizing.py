"""Size-checked broadcasting and exchanges.

A dimension is broadcast only after its row count is measured and found under
a limit; above it the join stays a shuffle join that Spark (and AQE) plan as
usual. The count is one small job over a dimension-sized input.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold. Dimension rows here are a few short strings,
# so two million rows stay well under a hundred megabytes per executor.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Tasks up to which an exchange is left to Spark, which merges small partitions.
FEW_TASKS = 10


def broadcast_counted(df: DataFrame, rows: int, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when its measured row count ``rows`` is at most ``max_rows``."""
    return F.broadcast(df) if 0 < max_rows and rows <= max_rows else df


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    if max_rows <= 0:
        return df
    n = df.limit(max_rows + 1).count()
    return broadcast_counted(df, n, max_rows)


def spread(df: DataFrame, size: int, task_size: int, *keys: str) -> DataFrame:
    """Rows exchanged by ``keys``, with about ``task_size`` of ``size`` in a task.

    Adaptive execution merges partitions up to a number of compressed bytes, which
    takes many times as much memory once the rows are grouped and sorted. A large
    input therefore gets a fixed number of partitions that grows with its size.
    """
    tasks = math.ceil(size / task_size)
    return df.repartition(tasks, *keys) if tasks > FEW_TASKS else df.repartition(*keys)
