"""Sharding by a k-d tree over document metadata.

The corpus is split in two at the weighted median, by bytes, of the metadata
dimension that spreads widest, and each half again, until there are as many
leaves as shards. Shards come out near equal in bytes, and documents alike in
their metadata lie together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from relstrength.functions.lineage import Workspace
from relstrength.llm.running import running_total

_CELLS = 1 << 12


def metadata_dimensions() -> dict[str, Column]:
    """Length on a log scale, and source and language as points spread over 0 to 1."""
    place = lambda c: F.coalesce(F.crc32(F.col(c).cast("binary")) / float(1 << 32), F.lit(0.0))
    return {"length": F.log2(F.col("size")) / 64, "source": place("source"), "lang": place("lang")}


def _cut(rows: DataFrame, cell: Column, share: Column) -> dict[int, Row]:
    """Per node, the first cell by which its bytes reach the share, with the bytes in and before it.

    A node has at most 4,096 cells, so its running sum is small.
    """
    cells = rows.groupBy("node", cell.alias("cell")).agg(F.sum("size").alias("bytes"))
    through = Window.partitionBy("node").orderBy("cell").rowsBetween(Window.unboundedPreceding, 0)
    summed = cells.withColumn("before", F.sum("bytes").over(through) - F.col("bytes"))
    reached = summed.filter(F.col("before") + F.col("bytes") >= share)
    return {r.node: r.at for r in reached.groupBy("node").agg(F.min(F.struct("cell", "before", "bytes")).alias("at")).collect()}


def _lookup(values: dict[int, float | int | None], kind: str) -> Column:
    """The value of each row's node; at most one entry for each shard."""
    chosen = reduce(lambda c, kv: c.when(F.col("node") == kv[0], F.lit(kv[1])), values.items(), F.when(F.lit(False), F.lit(None)))
    return chosen.cast(kind)


def shard_of(docs: DataFrame, n_shards: int = 16, target_bytes: int | None = None) -> DataFrame:
    """One row for each document: doc_id, size, text_crc32, shard and slot.

    ``size`` is the text's UTF-8 bytes plus 1, a null text having none. With
    ``target_bytes`` the number of shards follows from it. ``slot`` numbers the
    documents of a shard from 0 without gaps. Documents equal in all metadata
    are told apart by a hash of their id, so large groups of them split too.
    Nulls in metadata share one place; rows equal in every column may trade
    slots.
    """
    work = Workspace(docs.sparkSession)
    have = set(docs.columns)
    slim = docs.select(
        "doc_id",
        *[F.col(c).cast("string").alias(c) if c in have else F.lit(None).cast("string").alias(c) for c in ("source", "lang")],
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    dims = metadata_dimensions()
    place = F.xxhash64(F.lit(5), "doc_id", "text_crc32").alias("place")
    columns = [c.alias(f"d_{n}") for n, c in dims.items()]
    stored = work.save(slim.select("doc_id", "size", "text_crc32", place, *columns), "sizes")
    total, rows = stored.agg(F.sum("size"), F.count("*")).first()
    if target_bytes:
        n_shards = max(1, -(-(total or 0) // target_bytes))
    # A node is named by its first shard; parts holds how many shards it becomes.
    parts, stored, name = {0: n_shards}, stored.withColumn("node", F.lit(0)), "sizes"
    while rows and max(parts.values()) > 1:
        splitting = {k: n for k, n in parts.items() if n > 1}
        at = stored.filter(F.col("node").isin(list(splitting)))
        spread = at.groupBy("node").agg(
            F.sum("size").alias("bytes"), *[f(f"d_{n}").alias(f"{f.__name__}_{n}") for n in dims for f in (F.min, F.max)]
        )
        spread = {r.node: r for r in spread.collect()}
        widest = {k: max(dims, key=lambda n: r[f"max_{n}"] - r[f"min_{n}"]) for k, r in spread.items()}
        low = {k: r[f"min_{widest[k]}"] for k, r in spread.items()}
        width = {k: r[f"max_{widest[k]}"] - low[k] for k, r in spread.items()}
        goal = {k: r.bytes * (splitting[k] // 2) / splitting[k] for k, r in spread.items()}
        value = reduce(lambda c, kv: c.when(F.col("node") == kv[0], F.col(f"d_{kv[1]}")), widest.items(), F.when(F.lit(False), F.lit(0.0)))
        # First the cell of the dimension that holds the median, then the place among that cell's documents.
        share = F.when(_lookup(width, "double") > 0, (value - _lookup(low, "double")) / _lookup(width, "double"))
        cell = F.floor(F.coalesce(share, F.lit(0.0)) * (_CELLS - 1)).cast("int")
        coarse = _cut(at, cell, _lookup(goal, "double"))
        edge = _lookup({k: c.cell for k, c in coarse.items()}, "int")
        place_cell = F.shiftrightunsigned("place", 64 - 12).cast("int")
        left = {k: goal[k] - c.before for k, c in coarse.items()}
        fine = _cut(at.filter(cell == edge), place_cell, _lookup(left, "double"))
        # The cell across the median goes to the side that it unbalances less.
        turn = _lookup({k: c.cell + (2 * (left[k] - c.before) >= c.bytes) for k, c in fine.items()}, "int")
        right = (cell > edge) | ((cell == edge) & (place_cell >= turn))
        halves = {k: n // 2 for k, n in splitting.items()}
        moved = F.when(right, F.col("node") + _lookup(halves, "int")).otherwise(F.col("node"))
        stored = work.save(stored.withColumn("node", F.coalesce(moved, F.col("node"))), f"below_{max(parts.values())}")
        work.drop(name)
        name = f"below_{max(parts.values())}"
        for k, half in halves.items():
            parts[k + half], parts[k] = parts[k] - half, half
    placed = stored.select("doc_id", "size", "text_crc32", "place", F.col("node").cast("int").alias("shard"), F.lit(1).alias("one"))
    slots = running_total(placed, ["shard"], "place", "one", "slot", rows)
    return slots.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot"))
