"""Mixing sources to target weights by weighted fair queueing.

Each source's documents stand in a shuffled queue. A document's virtual finish
time is the source's words up to and including it, divided by the source's
target share; ordering all documents by it interleaves the sources in
proportion, and the mix ends where the total budget is spent. A source whose
target exceeds its size queues again, up to a set number of times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relstrength.functions.lineage import Workspace
from relstrength.llm.running import running_total

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), budget: float = 1.5, repeats: float = 2
) -> DataFrame:
    """Per source its ``source_size`` and ``target``, from rows of (source, size).

    Sources take the ``weights`` in turn, in order of their code points with null
    last, and share ``budget`` times all sizes. No target exceeds ``repeats``
    times its source's size; what that leaves goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # From here on there is one row for each source.
    ordinal = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (ordinal % len(weights) + 1).cast("int"))
    everything = Window.orderBy("full_at", "source")
    before, onwards = everything.rowsBetween(Window.unboundedPreceding, -1), everything.rowsBetween(0, Window.unboundedFollowing)
    all_rows = Window.orderBy("full_at", "source").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    return (
        sources.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * float(repeats))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(all_rows) * float(budget))
        # Sources full below the common level keep their cap; the others share the rest by weight.
        .withColumn("level", F.when(level <= F.col("full_at"), level))
        .withColumn("level", F.max("level").over(all_rows))
        .select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))
    )


def _copy_times(repeats: int) -> Column:
    """When the queue reaches the middle of each copy of a document, as a share of its source's target."""
    middle = F.col("through") - F.col("size") / 2
    return F.transform(F.sequence(F.lit(1), F.lit(repeats)), lambda turn: F.try_divide(middle + (turn - 1) * F.col("source_size"), F.col("target")))


def closing_time(queue: DataFrame, repeats: int, rows: int) -> DataFrame:
    """One row with ``closes``: the time at which all sources together have spent the budget; null if they never do.

    All copies of all sources stand in one queue by their time, which is cut
    into ranges of bounded size. ``queue`` has size, through, source_size, target
    and budget for each document.
    """
    copies = queue.filter("size > 0 and target > 0").select("size", "budget", F.explode(_copy_times(repeats)).alias("at"))
    # Times from 0 to any number, in order over all 64-bit values.
    place = ((F.col("at") / (F.col("at") + 1) - 0.5) * float(1 << 64)).cast("long")
    spent = running_total(copies.withColumn("place", place), [], "place", "size", "spent", repeats * rows)
    return spent.agg(F.min(F.when(F.col("spent") - F.col("size") / 2 >= F.col("budget"), F.col("at"))).alias("closes"))


def fair_queue(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    budget: float = 1.5,
    repeats: int = 2,
    seed: int = 17,
    size: Column | None = None,
) -> DataFrame:
    """``docs`` with a struct column ``mix``: size, source_size, target, finish and copies.

    ``copies`` is how often the mix takes the document, ``finish`` its first
    virtual finish time as a share of the budget. The queue of all sources ends
    where the total budget is spent: a copy is in when the queue reaches its
    middle before. ``size`` is the words of ``text`` unless given. Documents
    without words are never taken. Equal rows share a place in the queue in any
    order; an existing column ``mix`` is replaced.
    """
    size = word_count(F.col("text")) if size is None else size
    kept = [c for c in docs.columns if c != "mix"]
    place = F.xxhash64(F.lit(seed), "doc_id", "source").alias("place")
    source = F.col("source").cast("string").alias("source")
    queued = docs.select(F.struct(*kept).alias("row"), source, place, size.alias("size"))
    slim = Workspace(docs.sparkSession).save(docs.select(source, place, size.alias("size")), "sizes")
    rows = slim.count()
    targets = source_targets(slim, weights, budget, repeats)
    total = F.sum("target").over(Window.partitionBy())
    goals = targets.select(F.col("source").alias("of"), "source_size", "target", total.alias("budget"))

    def timed(df: DataFrame) -> DataFrame:
        return running_total(df, ["source"], "place", "size", "through", rows).join(goals, F.col("source").eqNullSafe(F.col("of")))

    taken = F.filter(_copy_times(repeats), lambda at: F.col("closes").isNull() | (at < F.col("closes")))
    wanted = (F.col("size") > 0) & (F.col("target") > 0)
    # The closing time is a single row.
    return timed(queued).crossJoin(F.broadcast(closing_time(timed(slim), repeats, rows))).select(
        "row.*",
        F.struct(
            "size",
            "source_size",
            "target",
            F.when(F.col("target") > 0, F.col("through") / F.col("target")).alias("finish"),
            F.when(wanted, F.size(taken)).otherwise(0).cast("long").alias("copies"),
        ).alias("mix"),
    )


def mixed(docs: DataFrame, **options: object) -> DataFrame:
    """The mix itself: the columns of ``docs``, each taken copy a row, in order of finish time."""
    columns = [c for c in docs.columns if c != "mix"]
    queue = fair_queue(docs, **options).select(F.struct(*columns).alias("row"), "mix")
    copies = queue.filter("mix.copies > 0").select("*", F.explode(F.sequence(F.lit(1), F.col("mix.copies").cast("int"))).alias("turn"))
    at = F.col("mix.finish") + (F.col("turn") - 1) * F.col("mix.source_size") / F.col("mix.target")
    return copies.select("row", at.alias("at")).orderBy("at", "row.doc_id").select("row.*")
