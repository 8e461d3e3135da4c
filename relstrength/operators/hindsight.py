"""The watch list as each evening's deliveries gave it, beside the list that corrected data give."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relstrength.config import DEFAULT_SCREENS, ScreenConfig
from relstrength.operators.ranking import rank_percent
from relstrength.operators.stocks import restrict_to_pool
from relstrength.operators.universe import stock_pool
from relstrength.operators.watchlist import qualified_rows
from relstrength.sources.bars import distinct_factors
from relstrength.sources.tables import MarketTables

# Horizons and widths that the screens read; the 5-bar return decides which rows are ranked.
HORIZONS, WIDTHS = (5, 50, 120, 250), (150, 250)
RANKS = ("rps50", "rps120", "rps250")
_KNOWN = [f"pct_{n}d" for n in HORIZONS] + [f"h_div_hhv{n}" for n in WIDTHS]


def deliveries(tables: MarketTables) -> DataFrame:
    """Adjusted close and high of each bar as of every day on which they changed, from the day they arrived.

    Only a day's last delivery counts, and only if it changes the prices, so
    histories that were sent again and again cost a row for each real change.
    Grouping is by symbol and date, never by symbol alone.
    """
    loaded = F.greatest(F.to_date("loaded_at"), F.col("date")).alias("known_from")
    last = tables.daily_bars.groupBy("symbol", "date", loaded).agg(F.max(F.struct("loaded_at", "close", "high")).alias("bar"))
    bars = last.select("symbol", "date", "known_from", F.struct("bar.close", "bar.high").alias("bar"))
    before = F.lag("bar").over(Window.partitionBy("symbol", "date").orderBy("known_from"))
    bars = bars.withColumn("before", before).filter(~F.col("bar").eqNullSafe(F.col("before")))
    with_basics = tables.daily_basics.select("symbol", "date").distinct()
    rows = bars.join(with_basics, ["symbol", "date"]).join(distinct_factors(tables.adjust_factors), ["symbol", "date"])
    factor = F.col("hfq_factor")
    return rows.select("symbol", "date", "known_from", (F.col("bar.close") * factor).alias("close"), (F.col("bar.high") * factor).alias("high"))


def _as_known(rows: pd.DataFrame) -> pd.DataFrame:
    """A stock's returns and nearness to highs on each of its days, from the bars known that evening."""
    dates, place = np.unique(rows["date"].to_numpy(dtype="datetime64[D]"), return_inverse=True)
    arrived = rows["known_from"].to_numpy(dtype="datetime64[D]")
    order = np.argsort(arrived, kind="stable")
    place, arrived = place[order], arrived[order]
    closes, highs = rows["close"].to_numpy()[order], rows["high"].to_numpy()[order]
    close, high, known = np.zeros(len(dates)), np.zeros(len(dates)), np.zeros(len(dates), dtype=bool)
    out, at = [], 0
    for i, day in enumerate(dates):
        upto = int(np.searchsorted(arrived, day, side="right"))
        for k in range(at, upto):
            close[place[k]], high[place[k]], known[place[k]] = closes[k], highs[k], True
        at = upto
        if not known[i]:
            continue
        past = np.flatnonzero(known[: i + 1])[-max(*HORIZONS, *WIDTHS) - 1 :]
        base = [close[past[-1 - n]] if len(past) > n else 0.0 for n in HORIZONS]
        tops = [high[past[-n:]].max() for n in WIDTHS]
        values = [(close[i] / b - 1) * 100 if b else None for b in base] + [high[i] / t if t else None for t in tops]
        out.append((rows["symbol"].iloc[0], day, *values))
    return pd.DataFrame(out, columns=["symbol", "trade_date", *_KNOWN])


def strength_as_known(tables: MarketTables) -> DataFrame:
    """What the screens read of ``stock_strength``, each date from only the bars delivered by that evening.

    A stock's deliveries meet in one task: at most one for each of its dates and
    each day of the trading span. Ranks compare all stocks of a date as known then.
    """
    pool = stock_pool(tables.symbol_classes, tables.symbol_names)
    n = pool.count()
    known = deliveries(tables).join(F.broadcast(pool.select("symbol")) if n <= 2_000_000 else pool.select("symbol"), "symbol", "left_semi")
    columns = ", ".join(f"{name} double" for name in _KNOWN)
    days = known.groupBy("symbol").applyInPandas(_as_known, f"symbol string, trade_date date, {columns}")
    specs = [(rank, f"pct_{rank[3:]}d") for rank in RANKS]
    ranked = rank_percent(days.filter(F.col("pct_5d").isNotNull()), specs, group_rows_bound=n)
    return restrict_to_pool(ranked, pool, n)


def watch_list_as_known(then: DataFrame, now: DataFrame, version: str = "strict", screens: ScreenConfig = DEFAULT_SCREENS) -> DataFrame:
    """One row for each date and stock listed that evening or by today's data, with both sets of ranks.

    ``then`` comes from ``strength_as_known``, ``now`` from ``stock_strength``;
    both should be stored tables.
    """
    quotes = [F.lit(None).cast("double").alias(c) for c in ("close_bfq", "floatmv", "change_pct", "turnover")]
    key = ["trade_date", "symbol"]

    def side(strength: DataFrame, when: str) -> DataFrame:
        listed = qualified_rows(strength, [version], screens).select(*key, F.lit(True).alias(f"listed_{when}"))
        return strength.select(*key, *[F.col(r).alias(f"{r}_{when}") for r in RANKS]).join(listed, key, "left")

    both = side(then.select("*", *quotes), "then").join(side(now, "now"), key, "full")
    flag = lambda when: F.coalesce(f"listed_{when}", F.lit(False)).alias(f"listed_{when}")
    ranks = [f"{r}_{when}" for when in ("then", "now") for r in RANKS]
    return both.select(*key, flag("then"), flag("now"), *ranks).filter("listed_then or listed_now")
