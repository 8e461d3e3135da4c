"""Token ids in Arrow files of equal-length sequences.

Documents are encoded in ascending ``doc_id`` order and their ids run on through
fixed-size lists, so any training sequence is one slice of a memory-mapped file,
without a copy. Only the last sequence of a file is padded; the mask tells real
ids from padding. Beside each sequence stand the documents that begin in it, so
the files alone give back every document.

Each task writes one file under a fresh name and reports it as a row; only files
whose rows were stored count. A task that is run again after a lost executor
leaves at most a file that nothing names.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from relstrength.functions.lineage import Workspace

SEQUENCE = 2048
_BATCH = 256  # sequences in a record batch
_MANIFEST = "part int, path string, n_docs long, n_ids long"
_DOCUMENTS = "part int, doc_id long, begin long, n_tokens long, ids_crc32 long"


def _schema(length: int) -> pa.Schema:
    document = pa.struct([("doc_id", pa.int64()), ("offset", pa.int32())])
    return pa.schema(
        [
            ("input_ids", pa.list_(pa.uint16(), length)),
            ("mask", pa.list_(pa.bool_(), length)),
            ("documents", pa.list_(document)),
        ]
    )


def _opened(path: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", path) if ":/" in path else f"file://{path}")


#: Latin and Cyrillic letters, then marks: two pieces, which the vocabulary encodes apart from each other.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿА-яЁё]+)([!-/:-@\\[-`{-~]*)")


class WordIds:
    """Ids of whole texts, encoding each distinct word once.

    Exact for vocabularies that drop white space, part letters from marks and
    close each such piece by a symbol of its own. Ids come from the tokenizers
    library; words of letters go to it many at a time, as their last ids tell
    them apart.
    """

    def __init__(self, definition: str, kept_words: int = 400_000):
        # Spark runs a task on each core; threads of the library would only compete with them.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        size, close = self._tokenizer.get_vocab_size(), json.loads(definition)["model"].get("end_of_word_suffix")
        if size > 1 << 16:
            raise ValueError("ids of this vocabulary don't fit 16 bits")
        if not close:
            raise ValueError("this vocabulary doesn't mark where words end")
        self._closes = np.zeros(size, dtype=bool)
        self._closes[[i for piece, i in self._tokenizer.get_vocab().items() if piece.endswith(close)]] = True
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        self._marks: dict[str, bytes] = {"": b""}
        self._kept_words = kept_words

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint16)

    def _of_letters(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word of letters with its ids."""
        for i in range(0, len(words), 1000):
            part = words[i : i + 1000]
            ids = self._ids(" ".join(part))
            ends = (2 * np.flatnonzero(self._closes[ids]) + 2).tolist()
            whole = ids.tobytes()
            yield from ((w, whole[a:b]) for w, a, b in zip(part, [0, *ends[:-1]], ends, strict=True))

    def learn(self, words: set[bytes]) -> None:
        """Encodes the words that the recent ones don't hold."""
        if len(self._recent) >= self._kept_words:
            self._older, self._recent = self._recent, {}
        plain = []
        for word in words.difference(self._recent):
            ids = self._older.get(word)
            if ids is None:
                text = word.decode()
                parts = _PLAIN.fullmatch(text)
                if parts:
                    plain.append((word, *parts.groups()))
                    continue
                ids = self._ids(text).tobytes()
            self._recent[word] = ids
        letters = dict(self._of_letters(list({core for _, core, _ in plain})))
        for word, core, marks in plain:
            if marks not in self._marks:
                if len(self._marks) >= self._kept_words:
                    self._marks = {"": b""}
                self._marks[marks] = self._ids(marks).tobytes()
            self._recent[word] = letters[core] + self._marks[marks]

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text, two bytes each."""
        for i in range(0, len(texts), 200):
            split = [t.split() for t in texts[i : i + 200]]
            self.learn({w for words in split for w in words})
            for words in split:
                yield b"".join(map(self._recent.__getitem__, words))


_encoders: dict[int, WordIds] = {}


def _encoder(definition: Broadcast) -> WordIds:
    key = hash(definition.value)
    if key not in _encoders:
        _encoders[key] = WordIds(definition.value)
    return _encoders[key]


class _SequenceWriter:
    """Cuts a run of ids into sequences and writes them in batches."""

    def __init__(self, sink, length: int):
        self._length, self._schema = length, _schema(length)
        self._file = pa.ipc.new_file(sink, self._schema)
        self._ids, self._held = [], 0
        self._documents: list[tuple[int | None, int]] = []  # id, and start among the held ids
        self.n_docs = self.n_ids = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._documents.append((doc_id, self._held))
        self._ids.append(ids)
        self._held += len(ids) // 2
        self.n_docs += 1
        self.n_ids += len(ids) // 2
        if self._held >= self._length * _BATCH:
            self._write(self._held // self._length)

    def _write(self, n: int) -> None:
        whole = np.frombuffer(b"".join(self._ids), dtype=np.uint16)
        size = n * self._length
        rows, mask = np.zeros(size, dtype=np.uint16), np.arange(size) < len(whole)
        rows[: len(whole)] = whole[:size]
        ids, starts = [d for d, s in self._documents if s < size], [s for _, s in self._documents if s < size]
        at = np.array(starts, dtype=np.int64)
        documents = pa.StructArray.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(at % self._length, pa.int32())], names=["doc_id", "offset"]
        )
        edges = np.searchsorted(at, np.arange(n + 1) * self._length)
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(rows), self._length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self._length),
            pa.ListArray.from_arrays(pa.array(edges, pa.int32()), documents),
        ]
        self._file.write_batch(pa.record_batch(columns, schema=self._schema))
        rest = whole[size:]
        self._ids, self._held = [rest.tobytes()], len(rest)
        self._documents = [(d, s - size) for d, s in self._documents if s >= size]

    def close(self) -> None:
        if self._held:
            self._write(-(-self._held // self._length))
        self._file.close()


def write_token_files(
    docs: DataFrame, definition: str, folder: str, end_id: int, length: int = SEQUENCE, parts: int | None = None,
    order: Column | None = None,
) -> DataFrame:
    """Encodes all texts and writes them to ``folder``; returns one row for each file.

    ``definition`` is the content of a tokenizers vocabulary file. ``end_id`` is
    appended to every document. Null and empty texts give the end id alone;
    documents without an id come first, equal ids stand in order of their text.
    ``order``, if given, is a number or text that documents follow instead.
    The result must be stored before it is read twice, as each evaluation writes
    new files.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)
    end = np.array([end_id], dtype=np.uint16).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, part, path = None, None, f"{folder}/{uuid.uuid4().hex}.arrow"
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                files, name = _opened(path)
                sink = files.open_output_stream(name)
                writer, part = _SequenceWriter(sink, length), batch.column("part")[0].as_py()
            texts = batch.column("text").cast(pa.large_binary()).fill_null(b"").to_pylist()
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), _encoder(shared).encode(texts)):
                writer.add(doc_id, ids + end)
        if writer is not None:
            writer.close()
            sink.close()
            row = {"part": [part], "path": [path], "n_docs": [writer.n_docs], "n_ids": [writer.n_ids]}
            kinds = [pa.int32(), pa.string(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(v, k) for v, k in zip(row.values(), kinds)], names=list(row))

    files, name = _opened(folder)
    files.create_dir(name, recursive=True)
    n = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    own = [F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")]
    keys = ["doc_id", "text"]
    if order is not None:
        own, keys = [*own, order.alias("place")], ["place", *keys]
    ordered = docs.select(*own).repartitionByRange(n, keys[0]).sortWithinPartitions(*keys)
    return ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text").mapInArrow(write, _MANIFEST)


def _documents_of(path: str) -> Iterator[tuple[int | None, int, int, int]]:
    """(id, first position, ids, crc32 over 32-bit ids) of each document in a file, batch by batch."""
    files, name = _opened(path)
    with files.open_input_file(name) as source:
        reader = pa.ipc.open_file(source)
        passed, current = 0, None
        for k in range(reader.num_record_batches):
            batch = reader.get_batch(k)
            lists, documents = batch.column("input_ids"), batch.column("documents")
            real = int(np.count_nonzero(batch.column("mask").flatten().to_numpy(zero_copy_only=False)))
            ids = lists.flatten().to_numpy()[:real].astype("<u4")
            rows = np.repeat(np.arange(len(documents)), documents.value_lengths().to_numpy(zero_copy_only=False))
            found = documents.flatten()
            starts = rows * lists.type.list_size + found.field("offset").to_numpy()
            cuts = [0, *starts.tolist(), real]
            names = [None, *found.field("doc_id").to_pylist()]
            for i, doc_id in enumerate(names):
                if i:
                    if current:
                        yield tuple(current)
                    current = [doc_id, passed + cuts[i], 0, 0]
                if current and cuts[i + 1] > cuts[i]:
                    current[2] += cuts[i + 1] - cuts[i]
                    current[3] = zlib.crc32(ids[cuts[i] : cuts[i + 1]].tobytes(), current[3])
            passed += real
        if current:
            yield tuple(current)


def read_token_files(manifest: DataFrame) -> DataFrame:
    """One row for each document in the files of ``manifest``, read back from them.

    ``start`` counts the ids of all documents before it, over all files.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64()] * 4
        for batch in batches:
            for part, path in zip(batch.column("part"), batch.column("path")):
                rows = []
                for row in _documents_of(path.as_py()):
                    rows.append(row)
                    if len(rows) == 10_000:
                        yield _batch(part, rows, kinds)
                        rows = []
                if rows:
                    yield _batch(part, rows, kinds)

    def _batch(part: pa.Scalar, rows: list[tuple], kinds: list[pa.DataType]) -> pa.RecordBatch:
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
        return pa.record_batch([pa.repeat(part, len(rows)), *columns], names=["part", "doc_id", "begin", "n_tokens", "ids_crc32"])

    # One row for each file: the running sum needs no more than one task.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = manifest.select(F.col("part").alias("of"), F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    files = manifest.select("part", "path")
    found = files.repartition(files.sparkSession.sparkContext.defaultParallelism * 2, "part").mapInArrow(read, _DOCUMENTS)
    return found.join(bases, F.col("part") == F.col("of")).select(
        "doc_id", (F.col("base") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_files(docs: DataFrame, definition: str, end_id: int, length: int = SEQUENCE, order: Column | None = None) -> DataFrame:
    """Writes the token files to the shared folder and returns their documents; see :func:`write_token_files`."""
    work = Workspace(docs.sparkSession)
    files = write_token_files(docs, definition, f"{work.folder}/ids", end_id, length, order=order)
    return read_token_files(work.save(files, "files"))
