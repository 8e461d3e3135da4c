"""Stored tables: repeated runs, failed writes, changed values; CSV round trip; default ranges."""

from __future__ import annotations

import datetime as dt

import pytest

from relstrength.operators import reports
from relstrength.plans import exports, jobs
from relstrength.sources.store import TableStore


def _rows(spark, *rows):
    return spark.createDataFrame([(dt.date.fromisoformat(d), s, v) for d, s, v in rows], "trade_date date, symbol string, v int")


def _all(df):
    return sorted((str(r.trade_date), r.symbol, r.v) for r in df.collect())


def test_four_runs_with_a_new_store_each(spark, tables, scratch):
    for _ in range(4):
        report = {r.table_name: r.rows for r in jobs.refresh_dimensions(tables, TableStore(spark, scratch)).collect()}
        assert all(report.values())


def test_upsert_replaces_changed_values_and_keeps_other_rows(spark, scratch):
    key = ["trade_date", "symbol"]
    TableStore(spark, scratch).upsert("t", _rows(spark, ("2024-01-02", "a", 1), ("2024-02-01", "a", 2)), key)
    TableStore(spark, scratch).upsert("t", _rows(spark, ("2024-01-02", "a", 9), ("2024-01-03", "b", 3)), key)
    assert _all(TableStore(spark, scratch).read("t")) == [("2024-01-02", "a", 9), ("2024-01-03", "b", 3), ("2024-02-01", "a", 2)]


def test_failed_write_leaves_the_table(spark, scratch):
    store, key = TableStore(spark, scratch), ["trade_date", "symbol"]
    store.upsert("t", _rows(spark, ("2024-01-02", "a", 1)), key)
    broken = _rows(spark, ("2024-01-02", "a", 2)).selectExpr("trade_date", "symbol", "cast(raise_error('stop') as int) v")
    with pytest.raises(Exception, match="stop"):
        store.replace("t", broken)
    assert _all(TableStore(spark, scratch).read("t")) == [("2024-01-02", "a", 1)]


def test_emptied_month_leaves_other_months_untouched(spark, scratch):
    store, key = TableStore(spark, scratch), ["trade_date", "symbol"]
    store.upsert("t", _rows(spark, ("2024-01-02", "a", 1), ("2024-02-01", "a", 2)), key)
    before = store._state("t")["parts"]["202402"]
    store.replace_range("t", _rows(spark), key, "2024-01-01", "2024-01-31")
    assert store._state("t")["parts"]["202402"] == before
    assert _all(store.read("t")) == [("2024-02-01", "a", 2)]


def test_csv_keeps_values_as_they_are(spark, scratch):
    names = ["  x y ", 'a "quoted", name', "back\\slash", "", None]
    fields = exports.BOARD_CSV_SCHEMA
    rows = [tuple(n if f.name == "name" else i if f.name == "position" else None for f in fields) for i, n in enumerate(names)]
    path = exports.export_board_csv(spark.createDataFrame(rows, fields), scratch, "2024-01-02")
    assert [r["name"] for r in exports.read_board_csv(spark, path).orderBy("position").collect()] == names


def test_default_start_follows_the_given_end(tables):
    assert jobs.resolve_range(tables, None, "2023-02-28") == (dt.date(2021, 2, 28), dt.date(2023, 2, 28))
    with pytest.raises(ValueError, match="after its end"):
        jobs.resolve_range(tables, "2023-03-01", "2023-02-28")


def test_report_sections_hold_all_parts(spark):
    part = lambda n: spark.createDataFrame([(i,) for i in range(n)], "position int")
    whole = reports.in_sections(reports.DayReport(part(3), part(1), part(2), spark.createDataFrame([(3,)], "board_size long")))
    assert {r.section: r["count"] for r in whole.groupBy("section").count().collect()} == {"board": 3, "entries": 1, "exits": 2, "summary": 1}


def test_rows_that_come_by_whole_days_are_stored_as_they_come(spark, scratch):
    key, store = ["trade_date", "symbol"], TableStore(spark, scratch)
    rows = _rows(spark, *[(f"2024-01-{d:02}", s, d) for d in range(2, 30) for s in "abc"]).repartition(5, "trade_date")
    stored = store.upsert("t", rows, key, whole_days=True)
    assert _all(stored) == _all(rows)
    assert len(stored.inputFiles()) == 5
    later = _rows(spark, ("2024-01-03", "a", 70), ("2024-01-04", "b", 80), ("2024-01-20", "c", 90))
    store.replace_range("t", later, key, "2024-01-03", "2024-01-05", whole_days=True)
    kept = [r for r in _all(rows) if not "2024-01-03" <= r[0] <= "2024-01-05" and r[:2] != ("2024-01-20", "c")]
    assert _all(store.read("t")) == sorted([*kept, *_all(later)])
