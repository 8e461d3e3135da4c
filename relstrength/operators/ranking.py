"""Cross-sectional percentile ranks: ``100 * (r - 1) / (n - 1)`` per group.

``r`` is 1 plus the number of rows of the group with a strictly smaller value
(ties share the lowest rank) and ``n`` the number of ranked rows; a group of
one row scores 0. With ``nulls_first`` NULL values rank below every value,
equal to each other, and count in ``n``; otherwise NULL stays NULL and is not
counted.

A group here is one trading day of the whole market, so its size grows with
the number of instruments. Four strategies:

* ``window``: one exchange on the group key, then a sorted window per value
  column. Every window keeps its own sorted copy of a task's rows in memory, so
  this serves small groups only.
* ``arrays``: the same exchange and a single sort by group, then each group's
  columns are ranked as numpy arrays. A task holds one sorted copy of its rows,
  however many columns are ranked, and fewer groups the larger they are. Used
  when a proven bound on the group size (the universe size, counted on a
  dimension table) fits one task comfortably.
* ``bucketed``: exact ranks without one task per group. Approximate quantiles
  per group (a mergeable sketch, aggregated map-side) cut each group into value
  buckets; ranks are computed inside buckets and shifted by the exact row
  counts of all lower buckets. A value repeated by a large share of a group
  gets its own bucket, salted over many tasks, since all its rows share one
  rank.
* :func:`approx_rank_percent`: no sort and no exchange of the rows at all; a
  row's rank is looked up in a per-group quantile sketch, exact for groups
  smaller than the sketch and within a fraction of a point otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from relstrength.functions.expressions import percent_of_rank
from relstrength.functions.lineage import materialize
from relstrength.functions.sizing import spread

# Largest group ranked by the ``window`` strategy.
DEFAULT_WINDOW_ROWS = 1_000
# Largest group the ``arrays`` strategy puts in one task.
DEFAULT_MAX_GROUP_ROWS = 5_000_000
# Rows of each group per task of the ``arrays`` exchange: groups of 24,000 rows are dealt out to 120 tasks.
TASK_GROUP_ROWS = 200
# Rows per value bucket aimed at by the ``bucketed`` strategy.
DEFAULT_BUCKET_ROWS = 200_000
# Tasks a heavily repeated value is spread over.
DEFAULT_SALT = 64
# Quantile levels per group of the approximate ranks (a power of two).
APPROX_LEVELS = 256
# Entries per stride of the two-step sketch lookup.
_STRIDE = 16
# Accuracy of the quantile sketch: its rank error is at most 1 / accuracy of a group.
APPROX_ACCURACY = 2_000
# Largest size of all groups' sketches that is broadcast to the rows.
APPROX_BROADCAST_BYTES = 64 * 1024 * 1024
# Largest estimated size of per-group rank statistics that is broadcast.
STATS_BROADCAST_BYTES = 64 * 1024 * 1024


def _join_stats(
    rows: DataFrame, stats: DataFrame, keys: Sequence[str], row_bytes: int,
    max_bytes: int = STATS_BROADCAST_BYTES, salt: int = DEFAULT_SALT,
) -> DataFrame:
    """Attaches per-group statistics to the rows of each group.

    ``stats`` should be materialized: its rows are counted, and when their
    estimated size (``row_bytes`` each) is at most ``max_bytes`` they are
    broadcast. Otherwise each statistics row is copied ``salt`` times and
    every row joins one copy picked by its hash, so a group's rows spread
    over ``salt`` tasks instead of meeting in one.
    """
    keys = list(keys)
    if stats.count() * row_bytes <= max_bytes:
        return rows.join(F.broadcast(stats), keys, "inner")
    copies = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))).alias("_salt"))
    tagged = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(salt)).cast("int"))
    return tagged.join(copies, [*keys, "_salt"], "inner").drop("_salt")


def _rank_window_columns(specs: Sequence[tuple[str, str]], group: Sequence[str], nulls_first: bool) -> list[Column]:
    w = Window.partitionBy(*group)
    out = []
    for name, value in specs:
        v = F.col(value)
        rank = F.rank().over(w.orderBy(v.asc_nulls_first()))
        if nulls_first:
            out.append(percent_of_rank(rank, F.count(F.lit(1)).over(w)).alias(name))
        else:
            # Nulls sort first; subtracting their count ranks the values among themselves.
            nulls = F.count(F.lit(1)).over(w) - F.count(v).over(w)
            score = percent_of_rank(rank - nulls, F.count(v).over(w))
            out.append(F.when(v.isNotNull(), score).alias(name))
    return out


def _percents(values: pa.ChunkedArray, nulls_first: bool) -> pa.Array:
    """Percentile ranks of one group's values."""
    missing, v = values.is_null().to_numpy(), values.to_numpy()
    known = np.sort(v[~missing])
    lower = np.searchsorted(known, v)
    n = len(known)
    if nulls_first:
        lower = np.where(missing, 0, lower + len(v) - n)
        n = len(v)
    scores = 100.0 * lower / (n - 1.0) if n > 1 else np.zeros(len(v))
    return pa.array(scores, pa.float64(), mask=None if nulls_first else missing)


def _rank_arrays(
    df: DataFrame, specs: Sequence[tuple[str, str]], group: Sequence[str], nulls_first: bool, group_rows_bound: int | None
) -> DataFrame:
    def ranked(rows: pa.Table) -> pa.Table:
        for name, scores in [(name, _percents(rows[value], nulls_first)) for name, value in specs]:
            rows = rows.append_column(name, scores)
        return rows

    schema = StructType([*df.schema.fields, *[StructField(name, DoubleType()) for name, _ in specs]])
    # The larger the groups, the fewer of them meet in a task.
    dealt = df if group_rows_bound is None else spread(df, group_rows_bound, TASK_GROUP_ROWS, *group)
    return dealt.groupBy(*group).applyInArrow(ranked, schema)


def _long_values(df: DataFrame, specs, group, key) -> DataFrame:
    entries = [F.struct(F.lit(i).alias("h"), F.col(value).cast("double").alias("v")) for i, (_, value) in enumerate(specs)]
    return df.select(*group, *key, F.explode(F.array(*entries)).alias("e")).select(
        *group, *key, F.col("e.h").alias("h"), F.col("e.v").alias("v")
    )


def _bucket_bounds(values: DataFrame, group, buckets: int, accuracy: int) -> DataFrame:
    """Per (group, h): ranked row count, null count and quantile bounds with the heavily repeated values."""
    levels = [i / buckets for i in range(1, buckets)]
    bounds = F.col("bounds")
    last = F.size(bounds) - F.lit(2)
    repeated = F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.when(F.get(bounds, i) == F.get(bounds, i + 1), F.get(bounds, i)),
    )
    return (
        values.groupBy(*group, "h")
        .agg(
            F.count("v").alias("n"),
            (F.count(F.lit(1)) - F.count("v")).alias("nulls"),
            F.percentile_approx("v", levels, accuracy).alias("bounds"),
        )
        .withColumn("heavy", F.array_distinct(F.filter(repeated, lambda x: x.isNotNull())))
    )


def _assign_buckets(values: DataFrame, stats: DataFrame, group, buckets: int, max_bytes: int) -> DataFrame:
    v = F.col("v")
    below = F.size(F.filter(F.col("bounds"), lambda x: x < v))
    is_heavy = F.coalesce(F.array_contains(F.col("heavy"), v), F.lit(False))
    bounds = stats.select(*group, "h", "bounds", "heavy")
    return (
        _join_stats(values.filter(v.isNotNull()), bounds, [*group, "h"], 16 * buckets + 64, max_bytes)
        .withColumn("heavy_row", is_heavy)
        .withColumn("b", below * F.lit(2) + F.when(is_heavy, F.lit(1)).otherwise(F.lit(0)))
        .drop("bounds", "heavy")
    )


def _bucket_offsets(bucketed: DataFrame, group) -> DataFrame:
    """Per (group, h, b): rows in lower buckets, and the bucket's size and value range."""
    per_bucket = bucketed.groupBy(*group, "h", "b").agg(
        F.count(F.lit(1)).alias("cnt"), F.min("v").alias("vmin"), F.max("v").alias("vmax")
    )
    lower = Window.partitionBy(*group, "h").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    return per_bucket.withColumn("offset", F.coalesce(F.sum("cnt").over(lower), F.lit(0)))


def _pivot_back(df: DataFrame, ranked: DataFrame, specs, group, key) -> DataFrame:
    wide = ranked.groupBy(*group, *key).agg(
        *[F.max(F.when(F.col("h") == F.lit(i), F.col("score"))).alias(name) for i, (name, _) in enumerate(specs)]
    )
    return df.join(wide, [*group, *key], "left")


def _finish_scores(
    ranked: DataFrame, specs, group, key, nulls_first: bool, stats: DataFrame, values: DataFrame, max_bytes: int
):
    """Adds NULL-valued rows back: NULL score, or rank 1 of all rows when NULLs rank first."""
    counts = stats.select(*group, "h", "n", "nulls")
    keys = [*group, "h"]
    if nulls_first:
        scored = _join_stats(ranked, counts, keys, 64, max_bytes).select(
            *group, *key, "h", percent_of_rank(F.col("r") + F.col("nulls"), F.col("n") + F.col("nulls")).alias("score")
        )
        null_rows = _join_stats(values.filter(F.col("v").isNull()), counts, keys, 64, max_bytes).select(
            *group, *key, "h", percent_of_rank(F.lit(1), F.col("n") + F.col("nulls")).alias("score")
        )
        return scored.unionByName(null_rows)
    return _join_stats(ranked, counts, keys, 64, max_bytes).select(
        *group, *key, "h", percent_of_rank(F.col("r"), F.col("n")).alias("score")
    )


def _bucket_count(group_rows_bound: int | None, bucket_rows: int) -> int:
    bound = group_rows_bound if group_rows_bound is not None else DEFAULT_MAX_GROUP_ROWS * 10
    return int(min(max(math.ceil(bound / max(bucket_rows, 1)) + 2, 3), 20_000))


def rank_percent(
    df: DataFrame,
    specs: Sequence[tuple[str, str]],
    group: Sequence[str] = ("trade_date",),
    key: Sequence[str] = ("symbol",),
    nulls_first: bool = False,
    strategy: str = "auto",
    group_rows_bound: int | None = None,
    max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
    salt: int = DEFAULT_SALT,
    max_broadcast_bytes: int = STATS_BROADCAST_BYTES,
) -> DataFrame:
    """Adds one exact percentile-rank column per ``(output, value)`` spec.

    ``key`` identifies a row within a group. ``group_rows_bound`` is a proven
    upper bound on rows per group; with ``strategy='auto'`` it selects the
    ``window`` strategy for small groups, ``arrays`` up to ``max_group_rows``,
    else ``bucketed``. Columns that are dropped after ranking by ``arrays`` are
    still read and shuffled, so select the needed ones before.
    Per-group statistics of the bucketed strategy are broadcast up to
    ``max_broadcast_bytes`` and joined salted beyond.
    """
    group, key = list(group), list(key)
    if strategy == "auto":
        fits = group_rows_bound is not None and group_rows_bound <= max_group_rows
        strategy = "bucketed" if not fits else "window" if group_rows_bound <= DEFAULT_WINDOW_ROWS else "arrays"
    if strategy == "window":
        return df.select("*", *_rank_window_columns(specs, group, nulls_first))
    if strategy == "arrays":
        return _rank_arrays(df, specs, group, nulls_first, group_rows_bound)
    if strategy != "bucketed":
        raise ValueError(f"unknown rank strategy {strategy!r}")

    buckets = _bucket_count(group_rows_bound, bucket_rows)
    values = materialize(_long_values(df, specs, group, key))
    stats = materialize(_bucket_bounds(values, group, buckets, max(10_000, 4 * buckets)))
    bucketed = _assign_buckets(values, stats, group, buckets, max_broadcast_bytes)
    salt_col = F.when(F.col("heavy_row"), F.pmod(F.xxhash64(*key), F.lit(salt))).otherwise(F.lit(0))
    within = Window.partitionBy(*group, "h", "b", "salt").orderBy("v")
    local = bucketed.withColumn("salt", salt_col).withColumn("local", F.rank().over(within))
    offsets = materialize(_bucket_offsets(bucketed, group).select(*group, "h", "b", "offset"))
    ranked = _join_stats(local, offsets, [*group, "h", "b"], 64, max_broadcast_bytes).withColumn(
        "r", F.col("offset") + F.col("local")
    )
    scores = _finish_scores(ranked, specs, group, key, nulls_first, stats, values, max_broadcast_bytes)
    return _pivot_back(df, scores, specs, group, key)


def _count_below(bounds: Column, coarse: Column, v: Column) -> Column:
    """Sorted ``bounds`` entries below ``v``: whole strides by ``coarse``, then one stride's slice."""
    strides = F.size(F.filter(coarse, lambda x: x < v))
    tail = F.slice(bounds, strides * F.lit(_STRIDE) + F.lit(1), _STRIDE)
    return (strides * F.lit(_STRIDE) + F.size(F.filter(tail, lambda x: x < v))).cast("double")


def approx_rank_percent(
    df: DataFrame,
    specs: Sequence[tuple[str, str]],
    group: Sequence[str] = ("trade_date",),
    levels: int = APPROX_LEVELS,
    accuracy: int = APPROX_ACCURACY,
    max_broadcast_bytes: int = APPROX_BROADCAST_BYTES,
    salt: int = DEFAULT_SALT,
) -> DataFrame:
    """Percentile ranks within one point of the exact ones, with no sort of the rows.

    One aggregation builds, per group and value column, the non-NULL count
    ``n`` and a quantile sketch at the levels ``i / levels`` (Spark combines
    the sketches map-side). A row's rank is then looked up in its group's
    sketch: ``c`` sketch values lie strictly below it, so the number of rows
    below it lies in ``[c * n / levels, (c + 1) * n / levels)`` and the
    smallest whole number there is taken, for groups of any size. The interval
    is ``100 / levels`` points wide, which with the sketch's ``100 / accuracy``
    bounds the error: under half a point with the defaults, and none where the
    interval is narrower than one row.
    ``levels`` is a power of two so every level is an exact binary fraction.

    The per-group sketches are joined back by broadcast when their measured
    size is under ``max_broadcast_bytes``; otherwise by a join salted over
    ``salt`` tasks per group, so no group's rows meet in one task. NULL stays
    NULL and a group of one row scores 0. ``df`` is read twice, by the
    sketches and by the lookups; pass a stored or checkpointed frame when it
    is expensive to compute.
    """
    group = list(group)
    qs = [i / levels for i in range(1, levels)]
    aggs = []
    for i, (_, value) in enumerate(specs):
        aggs.append(F.count(value).alias(f"_n{i}"))
        aggs.append(F.percentile_approx(F.col(value).cast("double"), qs, accuracy).alias(f"_q{i}"))
    coarse = [
        F.filter(F.col(f"_q{i}"), lambda x, j: j % F.lit(_STRIDE) == F.lit(_STRIDE - 1)).alias(f"_c{i}")
        for i in range(len(specs))
    ]
    stats = materialize(df.groupBy(*group).agg(*aggs).select("*", *coarse))
    joined = _join_stats(df, stats, group, len(specs) * (levels + 32) * 8, max_broadcast_bytes, salt)
    scores = []
    for i, (name, value) in enumerate(specs):
        v, n = F.col(value).cast("double"), F.col(f"_n{i}").cast("double")
        below = _count_below(F.col(f"_q{i}"), F.col(f"_c{i}"), v)
        width = n / F.lit(float(levels))
        smaller = F.least(F.ceil(below * width).cast("double"), n - F.lit(1.0))
        score = F.when(n <= F.lit(1.0), F.lit(0.0)).otherwise(F.lit(100.0) * smaller / (n - F.lit(1.0)))
        scores.append(F.when(v.isNotNull(), score).alias(name))
    helper = [c for i in range(len(specs)) for c in (f"_n{i}", f"_q{i}", f"_c{i}")]
    return joined.select(*[c for c in df.columns], *scores).drop(*helper)
