"""Whole jobs over a small market in which the lead changes hands, against plain arithmetic."""

from __future__ import annotations

import pytest

from builders import RELAY_DAYS, RELAY_GROWTH, RELAY_TURN, relay_day, relay_market, relay_price
from relstrength.config import RETURN_HORIZONS
from relstrength.operators import blocks, stocks, watchlist


@pytest.fixture(scope="module")
def market(spark):
    return relay_market(spark)


@pytest.fixture(scope="module")
def strength(market):
    return stocks.stock_strength(market).cache()


def plain_ranks(i: int, n: int) -> dict[str, float]:
    """Ranks of the returns over ``n`` bars up to day ``i``."""
    returns = {s: relay_price(s, i) / relay_price(s, i - n) for s in RELAY_GROWTH}
    return {s: 100 * sum(other < r for other in returns.values()) / (len(returns) - 1) for s, r in returns.items()}


def test_ranks_follow_returns_on_every_horizon(strength):
    rows = {(r["symbol"], r["trade_date"]): r for r in strength.collect()}
    assert set(rows) == {(s, relay_day(i)) for s in RELAY_GROWTH for i in range(5, RELAY_DAYS)}
    for i in range(5, RELAY_DAYS):
        for n in RETURN_HORIZONS:
            expected = plain_ranks(i, n) if i >= n else dict.fromkeys(RELAY_GROWTH)
            assert {s: rows[s, relay_day(i)][f"rps{n}"] for s in RELAY_GROWTH} == pytest.approx(expected)


def test_the_new_leader_joins_the_strict_list_with_a_full_history(strength):
    listed = sorted(watchlist.watch_list(strength, ["strict"]).collect(), key=lambda r: r["trade_date"])
    assert [(r["symbol"], r["trade_date"], r["consecutive_days"]) for r in listed] == [
        ("002202", relay_day(i), i - 249) for i in range(250, RELAY_DAYS)]
    assert {(r["join_date"], r["last_exit_date"]) for r in listed} == {(relay_day(250), None)}


def test_the_loose_list_takes_whoever_leads_on_any_horizon(strength):
    expected = set()
    for i in range(50, RELAY_DAYS):
        leaders = {s for n in (50, 120, 250) if i >= n for s, r in plain_ranks(i, n).items() if r == 100}
        highs = {s: max(relay_price(s, d) for d in range(max(0, i - 249), i + 1)) for s in leaders}
        expected |= {(s, relay_day(i)) for s in leaders if relay_price(s, i) >= 0.6 * highs[s]}
    listed = watchlist.watch_list(strength, ["loose"])
    assert {(r["symbol"], r["trade_date"]) for r in listed.collect()} == expected
    assert {s for s, _ in expected} >= {"601101", "002202"}


def test_block_days_and_ranks(market):
    daily = {(r["block_code"], r["trade_date"]): r for r in blocks.block_daily(market).collect()}
    assert len(daily) == 2 * RELAY_DAYS
    early, late = relay_day(RELAY_TURN), relay_day(RELAY_TURN + 1)
    figures = lambda r: (r["member_count"], r["rising_count"], r["limit_up_count"])
    assert daily["881701", early]["block_pct_1d"] == pytest.approx(0.15) and figures(daily["881701", early]) == (2, 1, 0)
    assert daily["881701", late]["block_pct_1d"] == pytest.approx(0.05) and figures(daily["881701", late]) == (2, 1, 0)
    assert daily["885702", early]["block_pct_1d"] == pytest.approx(-0.05)
    assert daily["885702", relay_day(0)]["block_pct_1d"] is None
    ranked = [r for r in blocks.block_strength(market).collect() if r["trade_date"] == relay_day(100)]
    assert {r["block_code"]: r["bkrps5"] for r in ranked} == {"881701": 100.0, "885702": 0.0}


def test_repeated_memberships_count_each_time(market):
    assert {r["block_code"]: r["member_count"] for r in blocks.block_member_count(market.block_members).collect()} == {"881701": 2, "885702": 3}
