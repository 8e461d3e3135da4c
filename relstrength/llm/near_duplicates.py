"""Near-duplicate documents by fast similarity sketching and exact comparison.

A document is its set of word shingles. Its sketch is filled in rounds: each
round throws every shingle into a hashed place with a value above those of all
earlier rounds, and places keep their least value, until none is empty. Two
sketches agree in a place with the probability of the sets' Jaccard similarity.
Documents that agree in all places of a band become candidates and are compared
on their full sets; links then join them into groups.

Equal sets are taken together before anything else, so copies cost one row each
however many there are. Candidates of a band are compared in blocks of bounded
size that yield only the links that connect them, never all pairs. A band of
several blocks shows each of them a few representatives of the whole band. Most
of its members then stand in one group already, and only the others still meet
the rest of the band.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relstrength.functions.lineage import Workspace
from relstrength.llm.components import components
from relstrength.llm.sieve import likely_in
from relstrength.llm.words import BLANK_SEPARATED, hashed_words, mixed, shingle_hashes

#: A pair at the threshold of 0.8 shares no band with a probability of 4 in 10 million.
BANDS, ROWS = 28, 4
#: Shingles and sets in a block of candidates, about; a task holds two blocks.
BLOCK_SHINGLES, BLOCK_SETS = 400_000, 4_000
#: Members of a large band that all its blocks see.
REPRESENTATIVES = 8


def shingle_sets(texts: pa.Array, k: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    words, edges = hashed_words(texts, BLANK_SEPARATED)
    return [np.unique(shingle_hashes(words[a:b], k)) for a, b in zip(edges[:-1], edges[1:])]


def sketches(sets: list[np.ndarray], places: int = BANDS * ROWS) -> np.ndarray:
    """One row of ``places`` values for each set; every place of a non-empty set is filled."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    out = np.full(len(sets) * places, np.iinfo(np.uint64).max, dtype=np.uint64)
    if not sizes.sum():
        return out.reshape(-1, places)
    items, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    for turn in range(2 * places):
        hashes = mixed(items + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        # The second half of the rounds aims at one place each, so that none stays empty.
        place = (hashes >> np.uint64(40)).astype(np.int64) % places if turn < places else turn - places
        values = np.uint64(turn << 40) | (hashes & np.uint64((1 << 40) - 1))
        np.minimum.at(out, owner * places + place, values)
        open_sets = (out.reshape(-1, places) == np.iinfo(np.uint64).max).any(1)
        going = open_sets[owner]
        if not going.any():
            break
        items, owner = items[going], owner[going]
    return out.reshape(-1, places)


def _bands(sketch: np.ndarray) -> np.ndarray:
    parts = sketch.reshape(len(sketch), BANDS, ROWS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for r in range(ROWS):
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, r])
    return key.view(np.int64)


def _features(k: int):
    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                sets = shingle_sets(batch.column("text"), k)
                digests = np.frombuffer(b"".join(hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets), dtype=np.int64)
                bands = pa.FixedSizeListArray.from_arrays(pa.array(_bands(sketches(sets)).ravel()), BANDS).cast(pa.list_(pa.int64()))
                columns = [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests[::2]), pa.array(digests[1::2]), bands]
                yield pa.record_batch(columns, names=["doc_id", "n_shingles", "a", "b", "bands"])

    return made


def _sets(k: int):
    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                sets = [s.tobytes() for s in shingle_sets(batch.column("text"), k)]
                yield pa.record_batch([batch.column("doc_id"), pa.array(sets, pa.binary())], names=["node", "shingles"])

    return made


def linked(sets: list[np.ndarray], percent: int, groups: list[int] | None = None) -> list[tuple[int, int]]:
    """Links that join all sets connected by pairs of the given similarity or more: a forest, not all pairs.

    Sets of equal ``groups`` are known to be connected. One set at a time is
    compared with all others, until those still to come are of one group.
    Memory follows the number of shingles, not of pairs.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets], dtype=np.int64)
    group = np.arange(n) if groups is None else np.unique(np.array(groups), return_inverse=True)[1]
    if n == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        return [(0, 1)] if group[0] != group[1] and 100 * common >= percent * (sizes.sum() - common) else []
    column = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    held = np.zeros(int(column.max()) + 1, dtype=np.int32)
    links, waiting = [], np.ones(n, dtype=bool)
    while True:
        members = np.bincount(group[waiting], minlength=n)
        rest = np.flatnonzero(waiting & (group != members.argmax()))
        if not len(rest):
            return links
        i = int(rest[0])
        waiting[i] = False
        own = column[starts[i] : starts[i + 1]]
        held[own] = 1
        common = np.add.reduceat(held[column], starts[:-1]).astype(np.int64)
        held[own] = 0
        alike = np.flatnonzero((100 * common >= percent * (sizes[i] + sizes - common)) & (group != group[i]))
        joined, first = np.unique(group[alike], return_index=True)
        links.extend((i, int(j)) for j in alike[first])
        group[np.isin(group, joined)] = group[i]


def _compare(percent: int):
    """Links inside each block, from rows sorted by block."""

    def found(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        nodes = [r[0] for r in rows]
        links = linked([np.frombuffer(r[2], dtype=np.uint64) for r in rows], percent, [r[1] for r in rows])
        return pa.record_batch([pa.array([nodes[k[i]] for k in links], pa.int64()) for i in (0, 1)], names=["u", "v"])

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows = None, []
        for batch in batches:
            keys = zip(*[batch.column(name).to_pylist() for name in ("band", "i", "j")])
            for key, *row in zip(keys, *[batch.column(name).to_pylist() for name in ("node", "component", "shingles")]):
                if key != block:
                    if len(rows) > 1:
                        yield found(rows)
                    block, rows = key, []
                rows.append(row)
        if len(rows) > 1:
            yield found(rows)

    return made


def _blocks(sets: Column, shingles: Column, block_sets: int) -> Column:
    return F.greatest(F.ceil(shingles / BLOCK_SHINGLES), F.ceil(sets / block_sets), F.lit(1)).cast("int")


def _each(n: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n - 1))


def _first_meetings(members: DataFrame) -> DataFrame:
    """Every member in its own block, and the representatives of a large band in all of its blocks."""
    order = F.xxhash64("node", "band", F.lit(1))
    chosen = members.filter("blocks > 1").groupBy("band", "blocks", F.pmod(order, F.lit(REPRESENTATIVES))).agg(F.min_by("node", order).alias("node"))
    shown = chosen.select("node", "band", _each(F.col("blocks")).alias("i"))
    return members.select("node", "band", F.col("home").alias("i")).union(shown).distinct().select("*", F.lit(0).alias("j"), F.col("node").alias("component"))


def _second_meetings(members: DataFrame, groups: DataFrame, block_sets: int) -> DataFrame:
    """For large bands, the members outside the band's largest group so far, with all blocks of the band."""
    placed = members.filter("blocks > 1").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = placed.groupBy("band", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    bands = sizes.groupBy("band").agg(
        F.max(F.struct("n", "component", "shingles")).alias("most"), F.sum("n").alias("n"), F.sum("shingles").alias("shingles")
    )
    others = _blocks(F.col("n") - F.col("most.n"), F.col("shingles") - F.col("most.shingles"), block_sets)
    bands = bands.filter("n > most.n").select("band", F.col("most.component").alias("largest"), others.alias("others"))
    open_bands = placed.join(bands, "band")
    place = F.pmod(F.xxhash64("node", "band", F.lit(2)), F.col("others")).cast("int")
    apart = open_bands.filter("component <> largest").select("node", "band", place.alias("i"), _each(F.col("blocks")).alias("j"), "component")
    return open_bands.select("node", "band", _each(F.col("others")).alias("i"), F.col("home").alias("j"), "component").union(apart).distinct()


def duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80, block_sets: int = BLOCK_SETS) -> DataFrame:
    """One row for each document: doc_id, n_shingles, component_id and kept.

    Documents are linked if their sets of ``shingle``-word shingles have a
    Jaccard similarity of ``percent`` or more; a text with fewer words has one
    shingle, a null or blank text none and no link. ``component_id`` is the
    smallest id that links lead to, the document's own included, and the
    document of that id is ``kept``. Rows of equal id count as one document with
    all their links. Rows without an id are linked with nothing and kept.
    ``block_sets`` bounds the sets compared in one task; it changes no result.
    """
    spark = docs.sparkSession
    work = Workspace(spark)
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    features = own.mapInArrow(_features(shingle), "doc_id long, n_shingles long, a long, b long, bands array<long>")
    features = work.save(features, "features")
    sets = features.filter("n_shingles > 0 and doc_id is not null").groupBy("a", "b", "n_shingles")
    sets = sets.agg(F.min(F.struct("doc_id", "bands")).alias("first"))
    sets = work.save(sets.select("a", "b", "n_shingles", F.col("first.doc_id").alias("node"), "first.bands"), "sets")

    members = sets.select("node", "n_shingles", F.explode("bands").alias("band"))
    bands = members.groupBy("band").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"), F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("who"), F.min("node").alias("least")
    )
    # Bands with the same members are compared once.
    bands = bands.filter("n > 1").groupBy("n", "shingles", "who", "least").agg(F.min("band").alias("band"))
    bands = bands.select("band", _blocks(F.col("n"), F.col("shingles"), block_sets).alias("blocks"))
    home = F.pmod(F.xxhash64("node", "band"), F.col("blocks")).cast("int")
    members = work.save(members.join(bands, "band").withColumn("home", home), "members")

    def compared(meetings: DataFrame) -> DataFrame:
        texts = likely_in(own, "doc_id", meetings.select("node")).mapInArrow(_sets(shingle), "node long, shingles binary").filter("length(shingles) > 0")
        rows = meetings.join(texts, "node").repartition("band", "i", "j").sortWithinPartitions("band", "i", "j")
        return rows.select("band", "i", "j", "node", "component", "shingles").mapInArrow(_compare(percent), "u long, v long")

    links = compared(work.save(_first_meetings(members), "first_meetings"))
    if members.filter("blocks > 1").isEmpty():
        groups = components(links, work)
    else:
        links = work.save(links, "first_links")
        second = work.save(_second_meetings(members, components(links, work), block_sets), "second_meetings")
        groups = components(links.union(compared(second)), Workspace(spark))

    named = sets.join(groups, "node", "left").select("a", "b", F.coalesce("component", "node").alias("component"))
    found = features.select("doc_id", "n_shingles", "a", "b").join(named, ["a", "b"], "left")
    # Rows of equal id can stand in several sets: the least component holds for all.
    component = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("component")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )
