"""The corpus pipeline from documents to token files, on a small invented corpus."""

from __future__ import annotations

import random

import corpus_pipeline


def test_sources_stand_interleaved_and_no_clean_document_is_lost(spark, tmp_path):
    pick = random.Random(2)
    words = lambda n: " ".join("".join(pick.choice("abcdefgh") for _ in range(pick.randint(3, 8))) for _ in range(n))
    prose = lambda: " ".join(words(9) + "." for _ in range(12))
    exam = prose()
    rows = [(i, prose(), "en", "ab"[i % 2], "x") for i in range(80)]
    rows += [(80, rows[3][1], "en", "a", "x"), (81, f"{exam} {words(5)}", "en", "a", "x"), (82, None, None, None, None), (83, "", "en", "b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, turn string")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q", exam)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = sorted(corpus_pipeline.run(spark, str(tmp_path)).collect(), key=lambda r: r["start"])
    order = [r["doc_id"] for r in found]
    # Source a has 2.5 times the weight of b and may hold each document twice; b ends before all of it is taken.
    taken_a = {i for i in order if i % 2 == 0}
    assert taken_a == set(range(0, 80, 2)) and set(order) <= set(range(80))
    assert all(a != b for a, b in zip(order, order[1:])) and order != sorted(order)
    # Every quarter of the files holds both sources in like shares.
    quarter = len(order) // 4
    shares = [sum(i % 2 for i in order[k * quarter : (k + 1) * quarter]) / quarter for k in range(4)]
    assert max(shares) - min(shares) < 0.25 and min(shares) > 0


def test_an_empty_table_gives_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
