"""A sparse matrix of documents and words, in shards of compressed rows.

One pass over the texts counts the words of each document and numbers them
within its shard. The shards' word lists are then numbered for the whole corpus.
Only word lists are shuffled, never the far larger counts.
"""

from __future__ import annotations

from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from relstrength.functions.lineage import Workspace

#: Matrix cells after which a shard ends.
SHARD_CELLS = 4_000_000
_PIECE = 1 << 20
_BLANKS = b" \t\n\x0b\x0c\r"


def word_counts(text: bytes) -> Counter:
    """Occurrences of each word of a text; words are parted by ASCII white space."""
    if len(text) <= _PIECE:
        return Counter(text.split())
    found, at = Counter(), 0
    while at < len(text):
        end = min(at + _PIECE, len(text))
        while end < len(text) and text[end] not in _BLANKS:
            end += 1
        found.update(text[at:end].split())
        at = end
    return found


class _Shard:
    """Rows of counts under construction, with words numbered in order of appearance."""

    def __init__(self):
        self.ids: defaultdict[bytes, int] = defaultdict()
        self.ids.default_factory = self.ids.__len__
        self.ends, self.places, self.counts = array("i", [0]), array("i"), array("i")
        self.rows: list[pa.Array] = []

    def add(self, text: bytes | None) -> None:
        found = word_counts(text or b"")
        self.places.extend(map(self.ids.__getitem__, found))
        self.counts.extend(found.values())
        self.ends.append(len(self.places))

    def batch(self, number: int, schema: pa.Schema) -> pa.RecordBatch:
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        numbers = [one(pa.array(np.frombuffer(a, dtype=np.int32))) for a in (self.ends, self.places, self.counts)]
        words = pa.array(list(self.ids), pa.binary()).cast(pa.string())
        rows = pa.concat_arrays(self.rows) if len(self.rows) > 1 else self.rows[0]
        columns = [pa.array([number], pa.int64()), one(rows), *numbers, one(words)]
        return pa.record_batch(columns, names=["shard", "rows", "ends", "places", "counts", "words"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    shard = _Shard()
    for batch in batches:
        texts, rows, first = batch.column("text").cast(pa.large_binary()), batch.column("row"), 0
        for i in range(len(texts)):
            shard.add(texts[i].as_py())
            if len(shard.places) >= SHARD_CELLS:
                shard.rows.append(rows[first : i + 1])
                yield shard.batch(number, batch.schema)
                shard, number, first = _Shard(), number + 1, i + 1
        if first < len(texts):
            shard.rows.append(rows[first:])
    if shard.rows:
        yield shard.batch(number, None)


class TermMatrix(NamedTuple):
    """A document-term matrix as three tables; see :func:`term_matrix`."""

    shards: DataFrame
    columns: DataFrame
    vocabulary: DataFrame


def term_matrix(docs: DataFrame, work: Workspace) -> TermMatrix:
    """The matrix of ``docs``: ``row``, a struct that goes along, and ``text``.

    ``shards`` has a row for each group of documents: ``rows`` holds their
    structs, and the cells of document i are ``places`` and ``counts`` from
    ``ends[i]`` to ``ends[i + 1]``. A cell's column is ``ids[place]`` in the row of
    ``columns`` with the same ``shard``; few words of the corpus occur in one
    shard, so places are smaller than ids. ``vocabulary`` has each ``word`` and its
    ``id``, from 0 without gaps.

    Words are parted by ASCII white space and compared exactly. A null text has no
    words and an empty matrix row; repeated rows stay apart; an empty table has no
    shards. A text is counted piece by piece, so a very long one needs memory for
    its distinct words only.
    """
    numbers = ArrayType(IntegerType())
    kind = StructType([
        StructField("shard", LongType()), StructField("rows", ArrayType(docs.schema["row"].dataType)), StructField("ends", numbers),
        StructField("places", numbers), StructField("counts", numbers), StructField("words", ArrayType(StringType())),
    ])
    shards = work.save(docs.select("row", F.col("text").cast("string").alias("text")).mapInArrow(_counted, kind), "shards")

    # Words are numbered within slices of the vocabulary, and each slice after those before it.
    slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = shards.select("shard", F.posexplode("words").alias("place", "word")).withColumn("slice", F.pmod(F.xxhash64("word"), F.lit(slices)).cast("int"))
    ranked = words.selectExpr("shard", "place", "word", "slice", "dense_rank() over (partition by slice order by word) as rank")
    ranked = work.save(ranked, "ranked")
    before = ranked.groupBy("slice").agg(F.max("rank").alias("n")).selectExpr("slice", "sum(n) over (order by slice) - n - 1 as before")
    known = ranked.join(F.broadcast(before), "slice").withColumn("id", F.col("rank") + F.col("before"))
    ids = F.sort_array(F.collect_list(F.struct("place", "id"))).getField("id")
    columns = work.save(known.groupBy("shard").agg(ids.alias("ids")), "columns")
    return TermMatrix(shards.drop("words"), columns, known.select("word", "id").distinct())


def row_totals(shards: DataFrame) -> DataFrame:
    """The struct of each document with ``n_words``, its row's sum, and ``n_distinct``, its cells."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ends = batch.column("ends")[i].values.to_numpy().astype(np.int64)
                sums = np.concatenate([[0], np.cumsum(batch.column("counts")[i].values.to_numpy(), dtype=np.int64)])
                columns = [batch.column("rows")[i].values, pa.array(np.diff(sums[ends])), pa.array(np.diff(ends))]
                yield pa.record_batch(columns, names=["row", "n_words", "n_distinct"])

    row = shards.schema["rows"].dataType.elementType
    kind = StructType([StructField("row", row), StructField("n_words", LongType()), StructField("n_distinct", LongType())])
    return shards.select("rows", "ends", "counts").mapInArrow(totals, kind)
