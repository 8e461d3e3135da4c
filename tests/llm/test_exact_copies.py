"""Exact copies through the digest index, against plain grouping."""

from __future__ import annotations

import hashlib
import uuid

import pytest
from pyspark.sql import functions as F

from relstrength.llm import queries
from relstrength.llm.digest_index import DigestIndex, digest_of, exact_copies

TEXTS = ["One text", "one TEXT", None, "", "É", "é", "one text ", "long " * 50_000, "LONG " * 50_000, *["same"] * 40]


@pytest.fixture
def index(spark):
    return DigestIndex(spark, f"digests_{uuid.uuid4().hex}", buckets=3)


def lowered(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def expected(texts):
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(lowered(text), []).append(i)
    return {i: (ids[-1], len(ids), i == ids[-1], hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}


def test_registered_query_equals_grouping(spark, tmp_path):
    rows = [(i, t, i % 3, "x") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, digest int, keep_id string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.exact_copies(spark, str(tmp_path)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == expected(TEXTS)
    assert len(found) == len(TEXTS)


def test_later_deliveries_meet_earlier_ones(spark, index):
    first = spark.createDataFrame([(7, "a"), (8, "A"), (9, "b")], "doc_id long, text string")
    second = spark.createDataFrame([(10, "a"), (11, "c"), (12, "C"), (None, "d"), (None, "c")], "doc_id long, text string")
    exact_copies(first, index).collect()
    again = DigestIndex(spark, index.table)
    assert again.buckets == 3
    found = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_copies(second, again).collect()}
    assert found == {(10, 8, 1, False), (11, 12, 3, False), (12, 12, 3, True), (None, None, 1, True), (None, 12, 3, False)}
    before = sorted(map(str, again.rows().collect()))
    again.add(second.select("doc_id", digest_of(F.col("text")).alias("digest")))
    assert sorted(map(str, again.rows().collect())) == before and len(before) == 4


def test_an_empty_table_has_no_rows(spark, index):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string"), index, newest_first=2).count() == 0
