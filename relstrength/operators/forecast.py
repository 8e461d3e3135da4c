"""Expected returns from strength ranks, with weights learnt month by month from earlier bars only."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relstrength.config import RETURN_HORIZONS

RANKS = [f"rps{n}" for n in RETURN_HORIZONS]
WEIGHTS = [f"b{n}" for n in RETURN_HORIZONS]
# Ranks are taken from their middle, which keeps the sums small; the intercept makes up for it.
MIDDLE = 50.0


def _solver(penalty: float):
    """Ridge weights of each month from its sums of products."""
    names = ["one", *RANKS]
    pairs = list(combinations_with_replacement(range(len(names)), 2))

    def solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for month, products, targets in zip(batch["month"], batch["products"], batch["targets"]):
                gram = np.diag([0.0] + [penalty] * len(RANKS))
                for (i, j), value in zip(pairs, products):
                    gram[i, j] += value
                    gram[j, i] = gram[i, j]
                a, *weights = np.linalg.solve(gram, np.array(targets))
                rows.append((month, round(products[0]), a - MIDDLE * sum(weights), *weights))
            yield pd.DataFrame(rows, columns=["month", "train_rows", "a", *WEIGHTS])

    return solved


def monthly_weights(panel: DataFrame, penalty: float = 1.0) -> DataFrame:
    """For each month of ``panel``, the weights of a ridge regression of ``fwd`` on the six ranks.

    A month learns from the rows whose forward return was known before it began:
    those with ``fwd_date``, the date of the later bar, in earlier months. Sums
    of products are made per month of that date, over the cluster, and added up
    over months, so every row is read once however many months learn from it.
    Only sums, a row a month, meet in one task.
    """
    centred = [F.lit(1.0), *[F.col(r) - MIDDLE for r in RANKS]]
    products = [F.sum(x * y) for x, y in combinations_with_replacement(centred, 2)]
    known = panel.filter(F.col("fwd").isNotNull()).groupBy(F.trunc("fwd_date", "month").alias("month"))
    sums = known.agg(F.array(*products).alias("products"), F.array(*[F.sum(x * F.col("fwd")) for x in centred]).alias("targets"))
    months = panel.select(F.trunc("trade_date", "month").alias("month")).distinct().join(sums, "month", "full")
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda name, size: F.array(*[F.sum(F.col(name)[i]).over(earlier) for i in range(size)]).alias(name)
    so_far = months.select("month", total("products", len(products)), total("targets", len(centred))).filter(F.col("products")[0] > 0)
    columns = ", ".join(f"{name} double" for name in ("a", *WEIGHTS))
    return so_far.mapInPandas(_solver(penalty), f"month date, train_rows bigint, {columns}")


def walk_forward_score(panel: DataFrame, weights: DataFrame) -> DataFrame:
    """``expected_pct`` of every row of ``panel`` whose month has ``weights``, a row a month."""
    expected = sum((F.col(w) * F.col(r) for w, r in zip(WEIGHTS, RANKS)), F.col("a"))
    rows = panel.withColumn("month", F.trunc("trade_date", "month")).join(F.broadcast(weights), "month")
    return rows.select("trade_date", "symbol", expected.alias("expected_pct"), "train_rows")
