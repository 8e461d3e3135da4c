"""The corpus operators applied to the tables of a folder, each over every row."""

from __future__ import annotations

import os
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relstrength.llm import decontamination, digest_index, filter_audit, mixing, near_duplicates, quality, repeated_lines, repeated_spans, shards, surrogates, token_counts, token_files


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    """The content of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to keep, by rules whose reliability the corpus itself shows."""
    return quality.judged(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "quality.*")


def document_tokens(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of ``limit`` tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    tokens = token_counts.token_count(docs, vocabulary("byte_bpe_50k.json"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", size.alias("n_bytes"), tokens.alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents alike in at least 80 % of their four-word shingles."""
    return near_duplicates.duplicate_groups(_table(spark, folder, "documents").select("doc_id", "text"), shingle=4)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document also stands in the benchmark."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.benchmark_hits(docs, _table(spark, folder, "benchmark"))
    items = F.sha2(F.array_join("hits.items", ","), 256)
    return found.select(
        "doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("long").alias("n_items"), items.alias("items_sha256"), "hits.contaminated"
    )


def private_data(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Documents with personal data and secrets replaced by surrogates that follow from ``key``.

    Without one, a key is drawn that nobody learns; other runs then give other surrogates.
    """
    key = key or secrets.token_hex(32)
    return surrogates.with_surrogates(_table(spark, folder, "documents").select("doc_id", "text"), key)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that an earlier place already holds."""
    return repeated_lines.without_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token ids and reads each one's place and checksum back."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return token_files.token_files(docs, vocabulary("word_bpe_49k.json"), end_id=1)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document earlier text repeats, and a digest of the remaining bytes."""
    found = repeated_spans.without_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "rest.n_bytes", "rest.n_removed", "rest.n_spans", F.sha2("rest.text", 256).alias("kept_sha256"))


def balanced_shards(spark: SparkSession, folder: str, n_shards: int = 16) -> DataFrame:
    """Sixteen shards near equal in bytes, alike documents together."""
    found = shards.shard_of(_table(spark, folder, "documents"), n_shards)
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    queue = mixing.fair_queue(docs, size=F.col("size"))
    return queue.select("doc_id", "size", "mix.source_size", "mix.target", (F.col("size") * F.col("mix.copies")).alias("taken"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies of a later one; a new index takes the newer half first, then the older."""
    index = digest_index.DigestIndex(spark, f"digests_{uuid.uuid4().hex}")
    found = digest_index.exact_copies(_table(spark, folder, "documents"), index, newest_first=2)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes from each language, in every order of the filters."""
    return filter_audit.filter_interactions(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
