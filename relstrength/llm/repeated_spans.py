"""Removing byte strings that an earlier place already holds, by suffix arrays.

Every string of 100 bytes has an anchor: of its 50-byte grams, the one of least
hash. Equal strings have equal anchors, so a string whose anchor occurs once in
the corpus is unique. Neighbouring strings with one anchor form a stretch. A
stretch that occurs again as a whole is dealt with by its hash; stretches that
share an anchor but differ go to the anchor's shard, where a suffix array and its
common prefixes show which of their strings are equal. The few anchors with more
stretches than a shard holds, such as a passage set in very many surroundings,
have their strings compared one by one over the whole cluster instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from relstrength.functions.lineage import Workspace
from relstrength.llm.sieve import likely_in, marked
from relstrength.llm.suffixes import common_prefixes, suffix_order
from relstrength.llm.words import BYTE_VALUES, FACTOR, INVERSE, mixed, power_table

LENGTH, GRAM = 100, 50
_PIECE = 1 << 19
#: A shard ends once it has this many bytes; one anchor adds ``SHARD_STRETCHES`` of 150 bytes at most.
SHARD_BYTES, SHARD_STRETCHES = 400_000, 3_000
_STRETCH = "doc_id long, hash long, anchor long, content long, start long, strings int"
_RESULT = StructType([StructField("text", BinaryType()), *[StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")]])


def _running_hash(text: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[text] * power_table(FACTOR, len(text)), out=sums[1:])
    return sums


def stretches(text: np.ndarray) -> tuple[np.ndarray, ...]:
    """(anchor, content, start, strings) of each run of 100-byte strings with one anchor."""
    n = len(text) - LENGTH + 1
    sums, back = _running_hash(text), power_table(INVERSE, len(text))
    grams = mixed((sums[GRAM:] - sums[:-GRAM]) * back[: len(text) - GRAM + 1])
    low = np.uint64((1 << 20) - 1)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while width < LENGTH - GRAM + 1:
        step = min(width, LENGTH - GRAM + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = (least & low).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    strings = np.diff(np.append(starts, n))
    content = mixed((sums[starts + strings + LENGTH - 1] - sums[starts]) * back[starts])
    return grams[at[starts]], content, starts, strings


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [[] for _ in range(5)]
        texts = batch.column("text").cast(pa.large_binary())
        for i in range(len(texts)):
            whole = np.frombuffer(texts[i].as_buffer(), dtype=np.uint8) if texts[i].is_valid else np.zeros(0, np.uint8)
            for lo in range(0, max(0, len(whole) - LENGTH + 1), _PIECE):
                anchor, content, start, strings = stretches(whole[lo : lo + _PIECE + LENGTH - 1])
                for column, value in zip(columns, (np.full(len(start), i), anchor.view(np.int64), content.view(np.int64), start + lo, strings.astype(np.int32))):
                    column.append(value)
        if columns[0]:
            row, *rest = [pa.array(np.concatenate(c)) for c in columns]
            yield pa.record_batch([batch.column("doc_id").take(row), batch.column("hash").take(row), *rest], names=["doc_id", "hash", "anchor", "content", "start", "strings"])


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Only the anchors, so that counting them moves no other column out of Python."""
    for batch in _stretches(batches):
        yield batch.select(["anchor"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each document's listed stretches."""
    for batch in batches:
        rows, anchors, starts, parts = [], [], [], []
        for i, (text, wanted) in enumerate(zip(batch.column("text").cast(pa.large_binary()).to_pylist(), batch.column("wanted").to_pylist())):
            for w in wanted:
                rows.append(i)
                anchors.append(w["anchor"])
                starts.append(w["start"])
                parts.append(text[w["start"] : w["start"] + w["strings"] + LENGTH - 1])
        at = pa.array(rows, pa.int64())
        columns = [batch.column("doc_id").take(at), batch.column("hash").take(at), pa.array(anchors, pa.int64()), pa.array(starts, pa.int64()), pa.array(parts, pa.binary())]
        yield pa.record_batch(columns, names=["doc_id", "hash", "anchor", "start", "part"])


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place and hash of every 100-byte string in the listed stretches."""
    for batch in _cut_out(batches):
        rows, contents, starts = [], [], []
        for i, (start, part) in enumerate(zip(batch.column("start").to_pylist(), batch.column("part"))):
            sums = _running_hash(np.frombuffer(part.as_buffer(), dtype=np.uint8))
            n = len(sums) - LENGTH
            contents.append((sums[LENGTH:] - sums[:n]) * power_table(INVERSE, n))
            rows.append(np.full(n, i))
            starts.append(start + np.arange(n))
        if rows:
            at = pa.array(np.concatenate(rows))
            columns = [batch.column(c).take(at) for c in ("doc_id", "hash", "anchor")]
            columns += [pa.array(mixed(np.concatenate(contents)).view(np.int64)), pa.array(np.concatenate(starts))]
            yield pa.record_batch(columns, names=["doc_id", "hash", "anchor", "content", "start"])


def repeats(parts: list[bytes], places: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(part, first, last) runs of 100-byte strings of ``parts`` that also start at an earlier place."""
    order_of = sorted(range(len(parts)), key=places.__getitem__)
    text = np.frombuffer(b"\0".join(parts[i] for i in order_of) + b"\0", dtype=np.uint8).astype(np.int16) + 1
    size = np.array([len(parts[i]) for i in order_of], dtype=np.int64)
    begin = np.concatenate([[0], np.cumsum(size + 1)])[:-1]
    text[begin + size] = 0
    order = suffix_order(text, LENGTH)
    hashes, power = [mixed(text.astype(np.uint64) + np.uint64(1))], 1
    while 2 * power <= LENGTH:
        hashes.append(mixed(hashes[-1][:-power] * np.uint64(FACTOR) + hashes[-1][power:]))
        power *= 2
    shared = common_prefixes(hashes, order, LENGTH)
    group = np.cumsum(shared[order] < LENGTH) - 1
    owner = np.repeat(np.arange(len(size)), size + 1)
    start = np.array([places[i][2] for i in order_of], dtype=np.int64)
    # A place in the text is earlier if its document is, or its position in the same one.
    documents = np.cumsum([0, *(places[a][:2] != places[b][:2] for a, b in zip(order_of, order_of[1:]))])
    inside = np.arange(len(text)) - begin[owner]
    rank = documents[owner] * (start.max() + size.max() + 1) + start[owner] + inside
    first = np.minimum.reduceat(rank[order], np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])))
    later = np.zeros(len(text), dtype=bool)
    later[order] = rank[order] > first[group]
    later &= inside + LENGTH <= size[owner]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], later, [False]]).astype(np.int8))).reshape(-1, 2)
    return [(order_of[owner[a]], int(inside[a]), int(inside[b - 1])) for a, b in edges.tolist()]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Covered spans, from stretches sorted by anchor; a shard ends where an anchor does."""

    def found(parts: list[bytes], places: list[tuple[int, int, int]]) -> pa.RecordBatch:
        rows = [(*places[i][:2], places[i][2] + a, places[i][2] + b + LENGTH) for i, a, b in repeats(parts, places)]
        columns = list(zip(*rows)) if rows else [[]] * 4
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "hash", "first", "end"])

    parts, places, held, last = [], [], 0, None
    for batch in batches:
        for anchor, doc_id, text_hash, start, part in zip(*[batch.column(c).to_pylist() for c in ("anchor", "doc_id", "hash", "start", "part")]):
            if held >= SHARD_BYTES and anchor != last:
                yield found(parts, places)
                parts, places, held = [], [], 0
            parts.append(part)
            places.append((doc_id, text_hash, start))
            held, last = held + len(part), anchor
    if parts:
        yield found(parts, places)


@F.arrow_udf(_RESULT)
def _remaining(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, covered in zip(texts.cast(pa.large_binary()).to_pylist(), spans.to_pylist()):
        kept, at, removed, runs = [], 0, 0, 0
        text = text or b""
        for span in sorted(covered or [], key=lambda s: (s["first"], s["end"])):
            if span["first"] > at or not runs:
                runs += 1
                kept.append(text[at : span["first"]])
            removed += max(0, span["end"] - max(at, span["first"]))
            at = max(at, span["end"])
        rows.append((b"".join([*kept, text[at:]]), len(text), removed, runs))
    columns = zip(*rows) if rows else [[]] * 4
    kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return pa.StructArray.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names=_RESULT.names)


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row for each document: doc_id, and ``rest`` with text (bytes), n_bytes, n_removed and n_spans.

    Removed is each byte inside a 100-byte string that also starts earlier: in a
    document of smaller id, or before in the same one. Strings are judged on the
    input, may overlap and never run across documents. What remains may cut a
    character, so it is binary. Null texts are empty. Rows equal in id and text
    count as one document; those without an id are left whole and cover nothing.
    """
    work = Workspace(docs.sparkSession)
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("hash"), F.col("text").cast("string").alias("text"))
    known = own.filter("doc_id is not null")
    counted = known.mapInArrow(_anchors, "anchor long").groupBy("anchor").count()
    again = work.save(counted.filter("count > 1").select("anchor"), "anchors")
    found = work.save(likely_in(known.mapInArrow(_stretches, _STRETCH), "anchor", again), "stretches")

    place = F.struct("doc_id", "hash", "start")
    key = ["anchor", "content", "strings"]
    firsts = found.groupBy(*key).agg(F.min(place).alias("first"), F.max(place).alias("last"))
    firsts = work.save(firsts, "firsts")
    whole = found.join(firsts.filter("first < last").select(*key, "first"), key).filter(place > F.col("first"))
    whole = whole.select("doc_id", "hash", F.col("start").alias("first"), (F.col("start") + F.col("strings") + LENGTH - 1).alias("end"))

    several = work.save(firsts.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1"), "several")

    def stretches_of(anchors: DataFrame, name: str) -> DataFrame:
        """The texts that first hold stretches of ``anchors``, with a list of these."""
        wanted = firsts.join(anchors.select("anchor"), "anchor", "left_semi").groupBy("first.doc_id", "first.hash")
        wanted = work.save(wanted.agg(F.collect_list(F.struct("anchor", "first.start", "strings")).alias("wanted")), name)
        texts = likely_in(known, "doc_id", wanted.select("doc_id")).dropDuplicates(["doc_id", "hash"]).join(wanted, ["doc_id", "hash"])
        return texts.select("doc_id", "hash", "text", "wanted")

    parts = stretches_of(several.filter(F.col("n") <= SHARD_STRETCHES), "wanted")
    parts = parts.mapInArrow(_cut_out, "doc_id long, hash long, anchor long, start long, part binary")
    partly = parts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_shards, "doc_id long, hash long, first long, end long")

    common = several.filter(F.col("n") > SHARD_STRETCHES)
    if common.limit(1).count():
        singles = stretches_of(common, "common").mapInArrow(_strings, "doc_id long, hash long, anchor long, content long, start long")
        singles = work.save(singles, "strings")
        earliest = singles.groupBy("anchor", "content").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first < last")
        later = singles.join(earliest.select("anchor", "content", "first"), ["anchor", "content"]).filter(place > F.col("first"))
        partly = partly.union(later.select("doc_id", "hash", F.col("start").alias("first"), (F.col("start") + LENGTH).alias("end")))

    spans = whole.union(partly).groupBy("doc_id", "hash").agg(F.collect_list(F.struct("first", "end")).alias("spans"))
    spans = work.save(spans, "spans")
    split = marked(own, "doc_id", spans.select("doc_id"), "_likely")
    touched = split.filter("_likely").join(spans, ["doc_id", "hash"], "left").select("doc_id", "text", "spans")
    clean = split.filter("not _likely").select("doc_id", "text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"))
    return touched.union(clean).select("doc_id", _remaining("text", "spans").alias("rest"))
