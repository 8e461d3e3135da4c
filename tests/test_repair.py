"""Repairs after late bars: stored tables equal a full rebuild, and the report names every difference."""

from __future__ import annotations

import math
import os

import pytest
from relstrength.functions.lineage import materialize
from relstrength.operators.stocks import stock_strength
from relstrength.operators.watchlist import renumbered, watch_list
from relstrength.plans import jobs
from relstrength.sources.store import TableStore
from relstrength.sources.tables import MarketTables

VERSIONS = ["strict", "loose"]


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return MarketTables(spark, os.path.join(data_root, "sf0.001"))


@pytest.fixture(scope="module")
def full(tables):
    strength = materialize(stock_strength(tables))
    return {jobs.STOCK_STRENGTH: strength, jobs.WATCH_LIST: materialize(watch_list(strength, VERSIONS))}


def stored_as_of(tables, path, known):
    """A store with what the bars in ``known`` give."""
    store = TableStore(tables.spark, str(path))
    strength = materialize(stock_strength(tables.with_table("daily_bars", known)))
    store.upsert(jobs.STOCK_STRENGTH, strength, jobs.KEYS[jobs.STOCK_STRENGTH])
    store.upsert(jobs.WATCH_LIST, watch_list(strength, VERSIONS), jobs.KEYS[jobs.WATCH_LIST])
    return store


def same(a, b):
    close = lambda x, y: isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-9)
    return all(x == y or close(x, y) for x, y in zip(a, b))


def plain_report(before, after):
    """Differences by table and date, counted in plain Python."""
    out = {}
    for name, key in ((n, jobs.KEYS[n]) for n in before):
        old, new = ({tuple(r[k] for k in key): tuple(r) for r in side[name]} for side in (before, after))
        for k in old.keys() | new.keys():
            kind = 0 if k not in old else 1 if k not in new else None if same(old[k], new[k]) else 2
            if kind is not None:
                out.setdefault((name, k[0]), [0, 0, 0])[kind] += 1
    return {(*k, *v) for k, v in out.items()}


def test_only_days_before_the_last_renumber():
    assert not renumbered([1, 2, 4], [1, 2, 4, 5]) and not renumbered([], [1]) and not renumbered([1, 2], [1, 2])
    assert renumbered([1, 2, 4], [1, 2, 3, 4]) and renumbered([1, 2, 4], [1, 4])
