"""From raw documents to token files for training, in five stages.

Each stage takes what the one before it kept; ``run`` applies them in turn and
stores every result, so a stage never recomputes an earlier one. Every stage
takes null and empty texts, repeated rows and empty tables: a text without words
is rejected by the first stage, and no rows give no rows. Further columns of the
documents go along, whatever their names, up to the token files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relstrength.functions.lineage import Workspace
from relstrength.llm import decontamination, mixing, near_duplicates, quality, token_files
from relstrength.llm.queries import vocabulary


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality.judged(docs, out="_quality").filter("_quality.kept").drop("_quality")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, the one of smallest id."""
    groups = near_duplicates.duplicate_groups(docs.select("doc_id", "text"))
    return docs.join(groups.filter("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def unseen_by_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of which a twentieth or more stands in the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontamination.benchmark_hits(docs, benchmark, out="_hits").filter("not _hits.contaminated").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes each source to its target weight; a document taken twice is two rows."""
    return mixing.mixed(docs)


def stored_order(docs: DataFrame) -> Column | None:
    """The place of each row in the files that ``docs`` was read from; None for rows that no file holds."""
    number = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    place = F.coalesce(number, F.lit(0)) * F.lit(1 << 40) + F.col("_metadata.row_index")
    try:
        docs.select(place)
    except AnalysisException:
        return None
    return place


def token_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes the token files in the order of the mix and returns each document's place in them."""
    return token_files.token_files(docs, vocabulary("word_bpe_49k.json"), end_id=1, order=stored_order(docs))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", unseen_by_benchmark),
    ("source mix", mixed_sources),
    ("token files", token_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    work = Workspace(spark)
    docs, before = spark.read.parquet(f"{folder}/documents.parquet"), None
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, folder), name.replace(" ", "_"))
        if before:
            work.drop(before)
        before = name.replace(" ", "_")
    return docs
