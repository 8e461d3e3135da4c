"""The word matrix and the audit of filters, against plain counts."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from relstrength.functions.lineage import Workspace
from relstrength.llm import term_matrix
from relstrength.llm.queries import filter_interactions


@pytest.fixture(scope="module")
def rows():
    """Made-up documents that fail each filter, alone and together, with nulls, copies and a long text."""
    pick = random.Random(5)
    words = lambda n, kinds: " ".join(pick.choice("abcdefgh") + str(pick.randrange(kinds)) for _ in range(n))
    texts = [words(n, kinds) + end for n in (20, 250) for kinds in (40, 10_000) for end in ("", " #", " " + "QQ" * 60, " QQ|" * 60)]
    texts += [None, "", "", " \t\r\n", "x\x0by\x0cz\xa0w", texts[4], texts[4], texts[9], words(300_000, 50), "É" * 100 + "É"]
    return [(i, t, [None, "", "en", "de"][i % 4], "shard") for i, t in enumerate(texts)]


def test_matrix_holds_every_count(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, shard string").repartition(3)
    monkeypatch.setattr(term_matrix, "_PIECE", 1000)
    row = F.struct("doc_id", "shard").alias("row")
    matrix = term_matrix.term_matrix(docs.select(row, "text"), Workspace(spark))
    words = {r["id"]: r["word"].encode() for r in matrix.vocabulary.collect()}
    ids = {r["shard"]: r["ids"] for r in matrix.columns.collect()}
    assert sorted(words) == list(range(len(words))) and len(set(words.values())) == len(words)
    found = {}
    for shard in matrix.shards.collect():
        for i, document in enumerate(shard["rows"]):
            cells = slice(shard["ends"][i], shard["ends"][i + 1])
            found[document["doc_id"]] = {words[ids[shard["shard"]][p]]: n for p, n in zip(shard["places"][cells], shard["counts"][cells])}
    assert found == {i: Counter((t or "").encode().split()) for i, t, *_ in rows}


def expected(rows, labels):
    fails, seen = {}, set()
    for i, text, *_ in rows:
        text = text or ""
        words = text.encode().split()
        tests = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text), "E": text in seen,
        }
        seen.add(text)
        fails[i] = {name for name, failed in tests.items() if failed}
    out = {}
    for part in {r[2] or "" for r in rows}:
        mine = [r[0] for r in rows if (r[2] or "") == part]
        shapley = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in fails[i]]
                left = [i for i in left if name not in fails[i]]
                shapley[name] += len(gone)
                failing = [i for i in mine if name in fails[i]]
                lost = [sum(labels.get(i, (0, 0))[k] == 1 for i in gone) for k in (0, 1)]
                out[part, order, step] = [len(left), len(gone), len(failing) - len(gone), sum(fails[i] == {name} for i in mine), *lost]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return out


def test_registered_query_equals_plain_filtering(spark, rows, tmp_path):
    labels = {i: (i % 2, i % 3) for i in range(0, len(rows), 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, shard string")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    marks = [(i, q, t) for i, (q, t) in labels.items()] + [(None, 1, 1), (999, 1, None)]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {tuple(r)[:3]: list(r)[3:] for r in filter_interactions(spark, str(tmp_path)).collect()}
    assert found == expected(rows, labels)


def test_an_empty_table_has_no_parts(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert filter_interactions(spark, str(tmp_path)).count() == 0
