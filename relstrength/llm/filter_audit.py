"""How five corpus filters interact: what each removes, first or after others, in every order."""

from __future__ import annotations

from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from relstrength.functions.lineage import Workspace
from relstrength.llm.term_matrix import row_totals, term_matrix

FILTERS = "ABCDE"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SYMBOLS = b"#$%&*|"
#: Bytes of UTF-8 that begin no character.
_FOLLOWING = bytes(range(0x80, 0xC0))


@F.arrow_udf(IntegerType())
def _character_failures(texts: pa.Array) -> pa.Array:
    """The bits of filters C and D."""
    masks = []
    for text in texts.cast(pa.large_binary()):
        text = text.as_py()
        capitals = len(text) - len(text.translate(None, _CAPITALS))
        too_many = 100 * capitals > 3 * len(text.translate(None, _FOLLOWING))
        masks.append(4 * too_many + 8 * (len(text.translate(None, _SYMBOLS)) < len(text)))
    return pa.array(masks, pa.int32())


def failures(docs: DataFrame) -> DataFrame:
    """(doc_id, part, mask) of each document: bit i of ``mask`` is set if it fails filter i of ``FILTERS``.

    A: fewer than 200 words. B: under half of the words are distinct. C: more
    than 3 % of all characters are A-Z. D: one of ``#$%&*|`` occurs. E: a document
    of smaller id has the same text. ``part`` is ``lang``, empty where null. Null
    texts are empty. A row without an id never fails E and makes no other fail.
    """
    work = Workspace(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    own = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.md5(text)).alias("digest"),
        _character_failures(text).alias("c_d"),
    )
    matrix = term_matrix(docs.select(own.alias("row"), text.alias("text")), work)
    rows = work.save(row_totals(matrix.shards).select("row.*", "n_words", "n_distinct"), "totals")
    work.drop("shards", "ranked", "columns")
    # The first of equal texts is found by its id, which few rows share, not by the text, which many may.
    firsts = rows.filter("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    a = F.when(F.col("n_words") < 200, 1).otherwise(0)
    b = F.when(100 * F.col("n_distinct") < 50 * F.col("n_words"), 2).otherwise(0)
    e = F.when(F.col("doc_id").isNotNull() & F.col("is_first").isNull(), 16).otherwise(0)
    return rows.join(firsts, ["doc_id", "digest"], "left").select("doc_id", "part", (a + b + F.col("c_d") + e).alias("mask"))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part, order of the five filters and step, with counts of documents.

    ``kept`` after the step; ``removed`` by it; ``redundant``, which fail its filter
    but went before; ``unique_fails``, which fail no other; ``good_lost`` and
    ``toxic_lost``, removed though labelled of good quality, or labelled toxic;
    ``shapley``, what its filter removes in all orders together. ``labels`` has
    doc_id, quality and toxic; where an id is repeated, any label of 1 counts.
    An empty table has no parts.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    one = lambda name: F.coalesce(F.col(name), F.lit(0)).alias(name)
    kinds = failures(docs).join(marks, "doc_id", "left").groupBy("part", "mask", one("good"), one("toxic")).agg(F.count("*").alias("n"))

    # From here on there are at most 128 rows a part, each spread over the 600 steps.
    steps = [
        F.struct(
            F.lit("".join(order)).alias("filter_order"), F.lit(i + 1).alias("step"),
            F.lit(1 << FILTERS.index(name)).alias("bit"), F.lit(sum(1 << FILTERS.index(f) for f in order[:i])).alias("before"),
        )
        for order in permutations(FILTERS) for i, name in enumerate(order)
    ]
    spread = kinds.select("*", F.explode(F.array(*steps)).alias("s")).select("*", "s.*")
    fails, gone = F.col("mask").bitwiseAND(F.col("bit")) > 0, F.col("mask").bitwiseAND(F.col("before")) > 0
    share = F.when(fails, F.floor(F.lit(120) / F.greatest(F.bit_count("mask"), F.lit(1)))).otherwise(0)
    count = lambda test: F.sum(F.when(test, F.col("n")).otherwise(0))
    removed = fails & ~gone
    return spread.groupBy("part", "filter_order", "step").agg(
        count(~fails & ~gone).alias("kept"),
        count(removed).alias("removed"),
        count(fails & gone).alias("redundant"),
        count(F.col("mask") == F.col("bit")).alias("unique_fails"),
        count(removed & (F.col("good") == 1)).alias("good_lost"),
        count(removed & (F.col("toxic") == 1)).alias("toxic_lost"),
        F.sum(F.col("n") * share).cast("long").alias("shapley"),
    )
