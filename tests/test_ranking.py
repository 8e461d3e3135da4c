"""Rank strategies against a brute-force count, with heavy ties and a dominant value."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from relstrength.operators.ranking import approx_rank_percent, rank_percent


def brute(pdf: pd.DataFrame, nulls_first: bool) -> dict:
    out = {}
    for _, g in pdf.groupby("trade_date"):
        vals = g["v"].to_numpy()
        ok = ~np.isnan(vals)
        n = len(vals) if nulls_first else int(ok.sum())
        for key, v in zip(g["symbol"], vals):
            if np.isnan(v):
                out[key] = (0.0 if nulls_first else None)
                continue
            smaller = int((vals[ok] < v).sum()) + (int((~ok).sum()) if nulls_first else 0)
            out[key] = 0.0 if n <= 1 else 100.0 * smaller / (n - 1)
    return out


@pytest.fixture(scope="module")
def panel(spark):
    rng = np.random.default_rng(7)
    rows = []
    for d, size in enumerate([1, 2, 40, 700, 3000]):
        vals = np.round(rng.normal(size=size), 1)
        vals[: size // 3] = 0.5  # one value held by a third of the group
        vals[rng.random(size) < 0.05] = np.nan
        for i, v in enumerate(vals):
            rows.append((pd.Timestamp("2024-01-01") + pd.Timedelta(days=d), f"{d}-{i}", float(v)))
    pdf = pd.DataFrame(rows, columns=["trade_date", "symbol", "v"])
    pdf["trade_date"] = pdf["trade_date"].dt.date
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "trade_date date, symbol string, v double")
    return df.cache(), pdf


@pytest.mark.parametrize("nulls_first", [False, True])
@pytest.mark.parametrize("strategy,broadcast_bytes", [("window", 0), ("arrays", 0), ("bucketed", 1 << 26), ("bucketed", 0)])
def test_exact_strategies_match_brute_force(panel, strategy, broadcast_bytes, nulls_first):
    df, pdf = panel
    want = brute(pdf, nulls_first)
    got = rank_percent(df, [("r", "v")], nulls_first=nulls_first, strategy=strategy, group_rows_bound=3000,
                       bucket_rows=100, salt=4, max_broadcast_bytes=broadcast_bytes)
    rows = {r["symbol"]: r["r"] for r in got.collect()}
    assert len(rows) == len(want)
    for k, w in want.items():
        assert (rows[k] is None) == (w is None), k
        if w is not None:
            assert rows[k] == pytest.approx(w, abs=1e-9), k


def test_ranks_of_a_market_share_one_sorted_copy_of_the_rows(panel):
    df, _ = panel
    ranked = rank_percent(df, [(f"r{i}", "v") for i in range(12)], group_rows_bound=5_000)
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and plan.count("Sort [") == 1


def test_approx_within_one_point(panel):
    df, pdf = panel
    want = brute(pdf, False)
    for levels in (256, 64):
        got = {r["symbol"]: r["r"] for r in approx_rank_percent(df, [("r", "v")], levels=levels).collect()}
        worst = max(abs(got[k] - w) for k, w in want.items() if w is not None)
        assert all((got[k] is None) == (w is None) for k, w in want.items())
        assert worst <= (1.0 if levels == 256 else 100.0 / levels + 0.1), worst


def test_approx_exact_for_small_groups(panel):
    df, pdf = panel
    want = brute(pdf, False)
    got = {r["symbol"]: r["r"] for r in approx_rank_percent(df, [("r", "v")], levels=1024).collect()}
    small = pdf[pdf["trade_date"] < pd.Timestamp("2024-01-05").date()]["symbol"]
    assert all(got[k] == pytest.approx(want[k], abs=1e-9) for k in small if want[k] is not None)


def test_approx_salted_join_when_sketches_are_large(panel):
    df, pdf = panel
    want = brute(pdf, False)
    got = {r["symbol"]: r["r"] for r in approx_rank_percent(df, [("r", "v")], max_broadcast_bytes=0, salt=3).collect()}
    assert len(got) == len(want)
    assert max(abs(got[k] - w) for k, w in want.items() if w is not None) <= 1.0


def test_approx_ranks_of_the_given_tables(spark, data_root):
    import os

    from pyspark.sql import functions as F

    from relstrength.plans import entrypoints as ep

    root = os.path.join(data_root, "sf0.01")
    approx = ep.approx_strength_rank(spark, root).alias("a")
    exact = ep.stock_strength_panel(spark, root).alias("e")
    joined = approx.join(exact, ["trade_date", "symbol"], "full")
    assert joined.filter(F.col("a.rps5").isNull() & F.col("e.pct_5d").isNotNull()).count() == 0
    for n in (5, 10, 20, 50, 120, 250):
        a, e = F.col(f"a.rps{n}"), F.col(f"e.rps{n}")
        assert joined.filter(a.isNull() != e.isNull()).count() == 0
        assert joined.agg(F.max(F.abs(a - e))).first()[0] <= 1.0


@pytest.mark.parametrize("variant", ["stock_strength", "stock_strength_clean"])
def test_bucketed_ranks_of_the_given_tables(spark, data_root, variant):
    import os

    from relstrength.operators import stocks
    from relstrength.sources.tables import MarketTables

    from oracle import rows_of

    tables = MarketTables(spark, os.path.join(data_root, "sf0.001"))
    fn = getattr(stocks, variant)
    window = fn(tables, rank_strategy="window").toPandas()
    bucketed = fn(tables, rank_strategy="bucketed").toPandas()
    assert len(window) > 0
    assert rows_of(bucketed, 9) == rows_of(window, 9)
