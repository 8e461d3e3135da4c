"""Removing passages that repeat across documents, by windows of three units.

A unit is a line, or a part of a line of over 16 words: such lines are cut after
6 to 12 words, at the end of a sentence where there is one, else after a word
that only the words around it choose. So a passage is cut alike wherever it
stands, and one of 50 words fills a window even on a single line.

Every three consecutive units of a document are hashed together; a document of
fewer is one window. Where a window occurs again, later in the corpus or in the
same document, the units that later windows cover are removed; overlapping
windows merge, so a longer passage goes as a whole, and its first occurrence
stays.
"""

from __future__ import annotations

import re
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from relstrength.functions.lineage import Workspace
from relstrength.llm.sieve import likely_in

WINDOW = 3
#: Lines of more words are cut, into units of ``LEAST`` to ``MOST`` words; the last may be shorter.
LONG, LEAST, MOST = 16, 6, 12
_RESULT = StructType([StructField("text", StringType()), StructField("n_lines", LongType()), StructField("n_removed", LongType())])
_HASHES = StructType([StructField("a", LongType()), StructField("b", LongType())])
#: A word with the blanks around it; Chinese and Japanese characters count as one each.
_WORD = re.compile(rb"\s*(?:[\xe3-\xe9][\x80-\xbf]*|[^\s\xe3-\xe9]+)\s*")
_SENTENCE_ENDS = (b". ", b"! ", b"? ", *(mark.encode() for mark in "。！？"))


def units(line: bytes) -> list[bytes]:
    """``line`` whole or, if long, in parts that join to it."""
    words = _WORD.findall(line)
    if len(words) <= LONG:
        return [line]
    # The word of least rank in reach ends a unit.
    ranks = [crc32(word) if word.endswith(_SENTENCE_ENDS) else crc32(word) + (1 << 32) for word in words]
    parts, at = [], 0
    while len(words) - at > MOST:
        first = at + LEAST - 1
        end = ranks.index(min(ranks[first : at + MOST]), first) + 1
        parts.append(b"".join(words[at:end]))
        at = end
    return [*parts, b"".join(words[at:])]


@F.arrow_udf(ArrayType(_HASHES))
def _windows(texts: pa.Array) -> pa.Array:
    """A 128-bit hash of each window, in two halves; it tells windows apart at any corpus size."""
    digests, edges = [], [0]
    for text in texts.cast(pa.large_binary()).to_pylist():
        own = [unit.strip() for line in (text or b"").split(b"\n") if line.strip() for unit in units(line)]
        starts = range(max(len(own) - WINDOW + 1, min(len(own), 1)))
        digests.extend(blake2b(b"\n".join(own[i : i + WINDOW]), digest_size=16).digest() for i in starts)
        edges.append(len(digests))
    halves = np.frombuffer(b"".join(digests), dtype=np.int64)
    hashes = pa.StructArray.from_arrays([pa.array(halves[::2]), pa.array(halves[1::2])], names=_HASHES.names)
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), hashes)


def _rest(text: str, repeated: list[int]) -> tuple[str, int]:
    """``text`` without the units of the windows ``repeated``, and the number of lines they stood on."""
    lines = [units(line) if line.strip() else [line] for line in text.encode().split(b"\n")]
    full = [(i, j) for i, line in enumerate(lines) for j, unit in enumerate(line) if unit.strip()]
    gone = {at for k in repeated for at in full[k : k + WINDOW]}
    touched = {i for i, _ in gone}
    left = [(i, b"".join(unit for j, unit in enumerate(line) if (i, j) not in gone)) for i, line in enumerate(lines)]
    return b"\n".join(line for i, line in left if line or i not in touched).decode(), len(touched)


@F.arrow_udf(_RESULT)
def _without(texts: pa.Array, windows: pa.Array) -> pa.Array:
    rows = []
    for text, repeated in zip(texts.to_pylist(), windows.to_pylist()):
        n_lines = sum(1 for line in (text or "").split("\n") if line.encode().strip())
        rest, n_removed = _rest(text, repeated) if text and repeated else (text, 0)
        rows.append((rest, n_lines, n_removed))
    columns = zip(*rows) if rows else [[], [], []]
    kinds = [pa.string(), pa.int64(), pa.int64()]
    return pa.StructArray.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names=_RESULT.names)


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with later occurrences removed from ``text``, and ``n_lines`` and ``n_removed`` added.

    Order is by ``doc_id``, null first, then text, then place in the text. Units
    are compared without outer blanks; lines without a word are skipped over and
    stay. ``n_removed`` counts the lines that lost text, in part or whole. Rows equal in id and text count as one document and come out alike. A
    null text stays null. Existing columns ``n_lines`` and ``n_removed`` are
    replaced.
    """
    key = [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]
    windows = docs.select(*key, F.posexplode(_windows(F.col("text").cast("string"))).alias("place", "window"))
    windows = windows.select("window.a", "window.b", F.struct("doc_id", "text_hash", "place").alias("at"))
    # Read twice; a few numbers for each unit, so storing them spares a second pass over the texts.
    work = Workspace(docs.sparkSession)
    windows = work.save(windows, "windows")
    first = windows.groupBy("a", "b").agg(F.min("at").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    first = work.save(first, "first")
    later = likely_in(windows, "a", first.select("a")).join(first, ["a", "b"]).filter("at > first")
    covered = later.groupBy("at.doc_id", "at.text_hash").agg(F.collect_set("at.place").alias("places"))
    covered = covered.select(F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_hash"), "places")
    # The caller's columns travel as one, so that none can clash with those of the search.
    rows = docs.select(F.struct(*[c for c in docs.columns if c not in ("n_lines", "n_removed")]).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("of_id")) & (F.xxhash64("row.text") == F.col("of_hash"))
    found = rows.join(covered, same, "left").withColumn("rest", _without(F.col("row.text").cast("string"), "places"))
    return found.select(F.col("row").withField("text", F.col("rest.text")).alias("row"), "rest.n_lines", "rest.n_removed").select("row.*", "n_lines", "n_removed")
