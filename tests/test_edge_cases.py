"""Hand-made cases: ranks, returns, screens, streaks, block compounding and limit-ups."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from builders import bar, basic, market
from relstrength.functions.expressions import round_half_away
from relstrength.operators import blocks, limits, ranking, stocks, universe, watchlist
from relstrength.plans import jobs

D0 = dt.date(2024, 1, 1)


def day(i: int) -> dt.date:
    return D0 + dt.timedelta(days=i)


def values_frame(spark, values, date=D0):
    schema = "trade_date date, symbol string, v double"
    return spark.createDataFrame([(date, f"s{i}", v) for i, v in enumerate(values)], schema)


@pytest.mark.parametrize("strategy", ["window", "bucketed"])
def test_rank_ties_and_nulls(spark, strategy):
    df = values_frame(spark, [1.0, 2.0, 2.0, 3.0, None])
    got = ranking.rank_percent(df, [("r", "v")], strategy=strategy, group_rows_bound=5)
    r = {x["symbol"]: x["r"] for x in got.collect()}
    assert r["s0"] == 0.0 and r["s3"] == 100.0 and r["s4"] is None
    assert r["s1"] == pytest.approx(100 / 3) and r["s2"] == pytest.approx(100 / 3)
    first = ranking.rank_percent(df, [("r", "v")], nulls_first=True, strategy=strategy, group_rows_bound=5)
    r = {x["symbol"]: x["r"] for x in first.collect()}
    assert [r[f"s{i}"] for i in range(5)] == [25.0, 50.0, 50.0, 100.0, 0.0]


def test_single_row_ranks_zero(spark):
    df = values_frame(spark, [7.0])
    assert ranking.rank_percent(df, [("r", "v")], group_rows_bound=1).first()["r"] == 0.0
    assert ranking.approx_rank_percent(df, [("r", "v")]).first()["r"] == 0.0


def test_zero_base_drops_the_row_for_every_horizon(spark):
    closes = [0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0]
    t = market(
        spark,
        daily_bars=[bar("600001", day(i), c) for i, c in enumerate(closes)],
        daily_basics=[basic("600001", day(i), c) for i, c in enumerate(closes)],
        adjust_factors=[("600001", day(i), 1.0) for i in range(len(closes))],
        symbol_classes=[("600001", "stock")],
        symbol_names=[("600001", "甲", "stock")],
    )
    got = stocks.stock_strength(t).orderBy("trade_date").collect()
    # Day 5 looks back to the zero close: no 5-bar return, so the row is dropped.
    assert [r["trade_date"] for r in got] == [day(6), day(7)]
    assert got[0]["pct_5d"] == pytest.approx((6 / 1 - 1) * 100)


def test_pool_names_and_prefixes(spark):
    # Codes and names are made up for the test.
    classes = [("600001", "stock"), ("600002", "stock"), ("830001", "stock"), ("430001", "stock"),
               ("900001", "stock"), ("000300", "index"), ("600003", "stock")]
    names = [("600001", "*ST甲", "stock"), ("600002", "乙退", "stock"), ("830001", "丙", "stock"),
             ("430001", "丁", "stock"), ("900001", "戊", "stock"), ("000300", "指数", "index")]
    c, n = spark.createDataFrame(classes, "symbol string, class string"), spark.createDataFrame(
        names, "symbol string, name string, class string")
    pool = sorted(r[0] for r in universe.stock_pool(c, n).collect())
    assert pool == ["600001", "600002", "830001"]
    listable = [r[0] for r in universe.flagged_name_filter(universe.stock_pool(c, n)).collect()]
    assert listable == ["830001"]
    clean = sorted((r[0], r[1]) for r in universe.stock_pool_clean(c, n).collect())
    assert clean == [("600003", None)]


def _screen_row(rps50, rps120, rps250, r150, r250):
    return Row(trade_date=D0, symbol="600001", name="甲", rps50=rps50, rps120=rps120, rps250=rps250,
               h_div_hhv150=r150, h_div_hhv250=r250)


def test_screen_edges(spark):
    schema = "trade_date date, symbol string, name string, rps50 double, rps120 double, rps250 double, " \
             "h_div_hhv150 double, h_div_hhv250 double"
    at_edge = spark.createDataFrame([_screen_row(99.0, 99.0, 99.0, 0.85, 0.85)], schema)
    assert watchlist.screen_strict(at_edge).count() == 0
    loose = spark.createDataFrame([_screen_row(95.0, None, None, None, 0.6)], schema)
    assert watchlist.screen_loose(loose).count() == 1
    nulls = spark.createDataFrame([_screen_row(99.0, None, 99.0, 0.99, 0.99)], schema)
    assert watchlist.screen_strict(nulls).count() == 0


PANEL = (
    "trade_date date, symbol string, name string, rps50 double, rps120 double, rps250 double, h_div_hhv150 double, "
    "h_div_hhv250 double, close_bfq double, floatmv double, change_pct double, turnover double"
)


def panel_of(spark, **marks):
    """A strength panel drawn as text, a character a day: ``x`` fit for the list, ``.`` ranked only, a blank no row."""
    rows = []
    for symbol, days in marks.items():
        for i, mark in enumerate(days):
            rank = {"x": 97.0, ".": 40.0}.get(mark)
            if rank:
                rows.append((day(i), symbol, "甲股", rank, rank, rank, rank / 100, rank / 100, 12.5, 8e8, -0.5, 3.0))
    return spark.createDataFrame(rows, PANEL)


def stays(panel):
    """(consecutive days, listed days and entries in 60 days, join day, last day before) of each listed day."""
    number = lambda date: None if date is None else (date - D0).days
    return {
        number(r["trade_date"]): (
            r["consecutive_days"], r["total_days_60d"], r["enter_pool_count_60d"], number(r["join_date"]), number(r["last_exit_date"]))
        for r in watchlist.watch_list(panel).collect()
    }


def test_each_return_to_the_list_starts_a_new_run(spark):
    got = stays(panel_of(spark, A="xx.xxx" + "." * 58 + "xx"))
    assert got == {
        0: (1, 1, 1, 0, None), 1: (2, 2, 1, 0, None),
        3: (1, 3, 2, 3, 1), 4: (2, 4, 2, 3, 1), 5: (3, 5, 2, 3, 1),
        # Day 5 is the oldest of the 60 days up to day 64; its run began before them.
        64: (1, 2, 1, 64, 5), 65: (2, 2, 1, 64, 5),
    }


def test_a_run_longer_than_the_window_counts_60_days_and_no_entry(spark):
    got = stays(panel_of(spark, A="x" * 62))
    assert got[59] == (60, 60, 1, 0, None) and got[60] == (61, 60, 0, 0, None)


def test_own_gap_restarts_streak_but_market_gap_does_not(spark):
    assert stays(panel_of(spark, A="xxx xx", B="......"))[4] == (1, 4, 2, 4, 2)
    assert stays(panel_of(spark, A="xxx xx", B="... .."))[4] == (4, 4, 1, 0, None)


def _block_panel(spark, returns, counts=None):
    counts = counts or [3] * len(returns)
    rows = [(day(i), "880001", "板", "概念", r, c, 0, 0) for i, (r, c) in enumerate(zip(returns, counts))]
    return spark.createDataFrame(
        rows, "trade_date date, block_code string, block_name string, block_type string, block_pct_1d double, "
        "member_count int, rising_count int, limit_up_count int")


def test_block_compounding(spark):
    got = blocks.compound_returns(_block_panel(spark, [10.0, -10.0])).orderBy("trade_date").collect()
    assert got[1]["block_pct_5d"] == pytest.approx(-1.0)
    for r in (-100.0, None):
        one = blocks.compound_returns(_block_panel(spark, [r])).first()
        assert one["block_pct_5d"] == pytest.approx(-99.0)


def test_block_cap_drops_days_from_the_sequence(spark):
    got = blocks.compound_returns(_block_panel(spark, [10.0, 50.0, 10.0], [2, 3, 2]), max_members=2)
    rows = {r["trade_date"]: r["block_pct_5d"] for r in got.collect()}
    assert sorted(rows) == [day(0), day(2)]
    assert rows[day(2)] == pytest.approx((1.1 * 1.1 - 1) * 100)


def test_limit_up_rules(spark):
    t = market(
        spark,
        daily_basics=[basic("300001", D0, 10.0, 19.6), basic("830001", D0, 10.0, 10.0),
                      basic("688001", D0, 10.0, 19.5), basic("600001", D0, 10.0, 9.7),
                      basic("600002", D0, 10.0, None)],
        symbol_classes=[(s, "stock") for s in ("300001", "830001", "688001", "600001", "600002")],
    )
    status = {r["symbol"]: r["limit_status"] for r in limits.limit_up_status(
        t.daily_basics, t.symbol_classes, t.symbol_names).collect()}
    assert status == {"300001": "创业涨停", "830001": None, "688001": "科创涨停", "600001": "主板涨停", "600002": None}
    quotes = t.daily_basics.select(F.col("date").alias("trade_date"), F.lit("880001").alias("block_code"),
                                   "symbol", "change_pct")
    info = spark.createDataFrame([("880001", "概念", "板", "BK1", None, 1)], t.block_info.schema)
    counted = blocks.block_daily_from_quotes(quotes, info).first()
    # 830001 at +10 and 600001 at +9.7 count; 300001 at +19.6 and 688001 at +19.5 miss the 19.7 rule.
    assert counted["limit_up_count"] == 2 and counted["member_count"] == 5


def test_limit_up_streaks(spark):
    flags = [1, 1, 0, 1, 1, 0, 0, 1]
    t = market(
        spark,
        daily_basics=[basic("600001", day(i), 10.0, 10.0 if f else 1.0) for i, f in enumerate(flags)],
        symbol_classes=[("600001", "stock")],
    )
    status = limits.limit_up_status(t.daily_basics, t.symbol_classes, t.symbol_names)
    got = limits.limit_up_streak(status).orderBy("trade_date").collect()
    assert [r["is_lu"] for r in got] == flags
    assert [r["lianban_count"] for r in got] == [1, 2, 0, 2, 3, 0, 0, 2]
    assert [r["streak_days"] for r in got] == [1, 2, 0, 1, 2, 0, 0, 1]



def test_limit_up_board(spark):
    # Made-up stocks and industries for the test.
    flags = [1, 1, 0, 1]
    t = market(
        spark,
        daily_basics=[basic("600001", day(i), 10.0, 10.0 if f else 1.0) for i, f in enumerate(flags)]
        + [basic("300001", day(0), 10.0, 9.9), basic("300001", day(1), 10.0, 19.8),
           basic("300001", day(1), 10.0, 19.8)],
        symbol_classes=[("600001", "stock"), ("300001", "stock")],
        symbol_names=[("600001", "Test A", "stock")],
        block_info=[("881001", "tdx_research", "Beta", "BK1", None, 2),
                    ("881002", "tdx_research", "Alpha", "BK2", None, 2),
                    ("881003", "tdx_research", "Gamma", "BK3", None, 1)],
        block_members=[("600001", "881001"), ("600001", "881002"), ("300001", "881003")],
    )
    status = limits.limit_up_status(t.daily_basics, t.symbol_classes, t.symbol_names)
    board = limits.limit_up_board(status, blocks.industry_labels(t.block_info, t.block_members)).collect()
    got = [(r["trade_date"], r["symbol"], r["lianban_count"], r["streak_days"], r["name"], r["industry"])
           for r in board]
    # 300001's non-limit first day opens its group, so its first limit day counts 2 in the classic count.
    assert got == [
        (day(0), "600001", 1, 1, "Test A", "Alpha / Beta"),
        (day(1), "600001", 2, 2, "Test A", "Alpha / Beta"),
        (day(1), "300001", 2, 1, None, None),
        (day(3), "600001", 2, 1, "Test A", "Alpha / Beta"),
    ]
    assert {r["limit_status"] for r in board} == {"主板涨停", "创业涨停"}


def test_block_strength_board_leaders(spark):
    # Made-up blocks, stocks and ranks for the test.
    strength = spark.createDataFrame(
        [(D0, "B1", "One", "t", 50.0, 1.0, 3, 1, 0), (D0, "B2", "Two", "t", 100.0, 2.0, 2, 2, 1),
         (D0, "B3", "Three", "t", None, None, 1, 0, 0), (day(1), "B1", "One", "t", 0.0, -1.0, 3, 0, 0)],
        "trade_date date, block_code string, block_name string, block_type string, bkrps20 double, "
        "block_pct_20d double, member_count int, rising_count int, limit_up_count int",
    )
    ranks = spark.createDataFrame(
        [(D0, "s1", "A", 80.0), (D0, "s2", "B", 90.0), (D0, "s3", "C", 90.0), (D0, "s4", "D", None),
         (day(1), "s1", "A", 10.0), (day(1), "s2", "B", None)],
        "trade_date date, symbol string, name string, rps20 double",
    )
    members = spark.createDataFrame(
        [("s1", "B1"), ("s2", "B1"), ("s3", "B1"), ("s1", "B2"), ("s4", "B3")], "symbol string, block_code string")
    got = [(r["trade_date"], r["block_code"], r["leader_symbol"], r["leader_name"], r["leader_rps20"])
           for r in blocks.block_strength_board(strength, ranks, members).collect()]
    # s2 and s3 tie at 90 in B1: the smaller symbol leads; B3's only member has no rank.
    assert got == [
        (D0, "B2", "s1", "A", 80.0),
        (D0, "B1", "s2", "B", 90.0),
        (D0, "B3", None, None, None),
        (day(1), "B1", "s1", "A", 10.0),
    ]

def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (0.125,), (-0.0001,)], "x double")
    got = [r[0] for r in df.select(round_half_away("x", 0), round_half_away("x", 2)).collect()]
    assert got == [3.0, -3.0, 0.0, -0.0]
    two = [r[0] for r in df.select(round_half_away("x", 2)).collect()]
    assert two[2] == 0.13 and str(two[3]) == "0.0"


def test_default_range_clamps_month_end(spark):
    bars = spark.createDataFrame([bar("600001", dt.date(2024, 2, 29), 1.0)], market(spark).daily_bars.schema)
    row = jobs.default_date_range(bars).first()
    assert (row["start_date"], row["end_date"]) == (dt.date(2022, 2, 28), dt.date(2024, 2, 29))


def test_default_range_fails_without_bars(spark):
    with pytest.raises(Exception, match="holds no bars"):
        jobs.default_date_range(market(spark).daily_bars).collect()


def test_entries_exits_and_summary(spark):
    from relstrength.operators import reports

    listed = watchlist.watch_list(panel_of(spark, A="..xxx....xx..")).cache()
    labels = spark.createDataFrame([("A", "制造 / 电子")], "symbol string, industry string")
    info = spark.createDataFrame([("880001", "概念", "板", "BK1", None, 1)], market(spark).block_info.schema)
    members = spark.createDataFrame([("A", "880001"), ("A", "880001")], "stock_symbol string, block_code string")
    entries = reports.new_entries(listed, labels, day(9)).collect()
    assert [(r["position"], r["symbol"], r["industry"], r["last_exit_date"]) for r in entries] == [
        (1, "A", "制造 / 电子", day(4))]
    # Day 5 has no list rows: the exits still show, against the previous list date.
    exits = reports.list_exits(listed, labels, day(5)).collect()
    assert [(r["symbol"], r["days_before_exit"], r["price"]) for r in exits] == [("A", 3, 12.5)]
    assert reports.previous_list_date(listed, day(9)).first()["prev_date"] == day(4)
    assert reports.list_exits(listed, labels, day(2)).count() == 0
    board = reports.day_board(listed, labels, info, members, day(10), block_name="板").collect()
    assert [(r["symbol"], r["consecutive_days"], r["floatmv_100m"]) for r in board] == [("A", 2, 8.0)]
    assert reports.day_board(listed, labels, info, members, day(10), block_name="别的").count() == 0
    summary = reports.board_summary(listed, labels, info, members, day(9)).first()
    assert (summary["board_size"], summary["entries"], summary["exits"]) == (1, 1, 0)
    assert summary["avg_consecutive_days"] == 1.0 and summary["avg_rps50"] == 97.0
    names = [r["block_name"] for r in reports.blocks_on_board(listed, info, members, day(10)).collect()]
    assert names == ["板"]
