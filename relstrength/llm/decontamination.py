"""Finding benchmark passages in documents by winnowing.

A text's fingerprint keeps, of each window of word k-gram hashes, the smallest.
Two texts that share enough consecutive words to fill a window keep a common
hash of it, so joining the fingerprints of documents and benchmark items finds
every such passage. Each match is then extended word by word in both directions
and only words inside full shared windows count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from relstrength.llm.words import ALPHANUMERIC, hashed_words, shingle_hashes

WINDOW = 13
_GRAM = 6
_PRINTS = "doc_id long, span int, hash long, place int"
_RESULT = StructType(
    [
        StructField("n_words", LongType()),
        StructField("n_hit", LongType()),
        StructField("items", ArrayType(StringType())),
    ]
)


def fingerprint(words: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places that any two sequences sharing ``span`` words have in common there."""
    k = min(_GRAM, span)
    if len(words) < span:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    grams, width = shingle_hashes(words, k), span - k + 1
    if width == 1:
        return grams, np.arange(len(grams))
    least = np.lib.stride_tricks.sliding_window_view(grams, width).argmin(1) + np.arange(len(grams) - width + 1)
    places = least[np.concatenate([[True], least[1:] != least[:-1]])]
    return grams[places], places


def _prints(id_column: str, spans: list[int] | None):
    """Fingerprints of each text: for items by their own window, for documents by every window in use."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, edges = hashed_words(batch.column("text"), ALPHANUMERIC)
            ids = batch.column(id_column)
            hashes, places, rows, used = [], [], [], []
            for i in range(batch.num_rows):
                own = words[edges[i] : edges[i + 1]]
                for span in spans or [min(WINDOW, len(own))] * bool(len(own)):
                    h, p = fingerprint(own, span)
                    hashes.append(h)
                    places.append(p)
                    rows.append(np.full(len(h), i))
                    used.append(np.full(len(h), span, dtype=np.int32))
            if rows:
                at = pa.array(np.concatenate(rows))
                columns = [np.concatenate(used), np.concatenate(hashes).view(np.int64), np.concatenate(places).astype(np.int32)]
                yield pa.record_batch([ids.take(at), *map(pa.array, columns)], names=["doc_id", "span", "hash", "place"])

    return made


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, edges = hashed_words(batch.column("text"), ALPHANUMERIC)
        lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(words.view(np.int64)))
        yield pa.record_batch([batch.column("key"), batch.column("item_id"), lists], names=["key", "item_id", "words"])


def _covered(words: np.ndarray, item: np.ndarray, shift: int) -> np.ndarray:
    """Pairs (start, end) of the runs of ``words`` that equal ``item`` moved by ``shift``, if a window long."""
    lo, hi = max(0, shift), min(len(words), shift + len(item))
    same = np.concatenate([[False], words[lo:hi] == item[lo - shift : hi - shift], [False]])
    turns = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
    return turns[turns[:, 1] - turns[:, 0] >= min(WINDOW, len(item))] + lo


@F.arrow_udf(_RESULT)
def _hits(texts: pa.Array, matches: pa.Array) -> pa.Array:
    words, edges = hashed_words(texts, ALPHANUMERIC)
    counts, items = np.zeros(len(texts), dtype=np.int64), [[] for _ in range(len(texts))]
    for i in np.flatnonzero(matches.is_valid().to_numpy(zero_copy_only=False)).tolist():
        own = words[edges[i] : edges[i + 1]]
        hit, found = np.zeros(len(own), dtype=bool), set()
        for match in matches[i]:
            item = match["words"].values.to_numpy().view(np.uint64)
            for shift in match["shifts"].as_py():
                for start, end in _covered(own, item, shift):
                    hit[start:end] = True
                    found.add(match["item_id"].as_py())
        counts[i], items[i] = np.count_nonzero(hit), sorted(x for x in found if x is not None)
    columns = [pa.array(np.diff(edges).astype(np.int64)), pa.array(counts), pa.array(items, pa.list_(pa.string()))]
    return pa.StructArray.from_arrays(columns, names=_RESULT.names)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, out: str = "hits") -> DataFrame:
    """``docs`` with a struct column ``out``: n_words, n_hit, items and contaminated.

    Words are runs of letters and digits, lower-cased. A word is hit if it lies
    inside an occurrence of 13 consecutive words of a benchmark item, or of a
    whole item that is shorter. A document is contaminated if a twentieth of its
    words or more are hit. Items without words match nothing; items without an
    id hit words but are not listed; items of equal id are listed once. A null
    text has no words. Documents of equal id are each judged by their own text.
    An existing column named ``out`` is replaced.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.withColumn("key", F.xxhash64("item_id", "text")).distinct()
    prints = items.select("key", "text").mapInArrow(_prints("key", None), _PRINTS)
    prints = prints.select(F.col("doc_id").alias("key"), "span", "hash", F.col("place").alias("item_place"))
    spans = sorted(r.span for r in prints.select("span").distinct().collect())  # 13 at most
    if not spans:
        spans = [WINDOW]
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    shifts = (
        own.mapInArrow(_prints("doc_id", spans), _PRINTS)
        .join(prints, ["span", "hash"])
        .groupBy("doc_id", "key")
        .agg(F.collect_set(F.col("place") - F.col("item_place")).alias("shifts"))
    )
    words = items.mapInArrow(_item_words, "key long, item_id string, words array<long>")
    matches = shifts.join(words, "key").groupBy(F.col("doc_id").alias("of")).agg(F.collect_list(F.struct("item_id", "words", "shifts")).alias("matches"))
    # The caller's columns travel as one, so that none can clash with those of the search.
    rows = docs.select(F.struct(*[c for c in docs.columns if c != out]).alias("row"))
    found = rows.join(matches, F.col("row.doc_id").eqNullSafe(F.col("of")), "left").withColumn("found", _hits(F.col("row.text").cast("string"), "matches"))
    h = F.col("found")
    contaminated = (h.n_hit > 0) & (20 * h.n_hit >= h.n_words)
    return found.select("row.*", h.withField("contaminated", contaminated).alias(out))
