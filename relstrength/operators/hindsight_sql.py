"""Reference SQL (DuckDB, input tables as views) for the list as each evening's deliveries gave it.

Every evening gets its own copy of all bars known by then, so this suits small tables only.
"""

from relstrength.operators.stocks_sql import _rank
from relstrength.operators.watchlist_sql import LISTABLE, STRICT_WHERE, watch_ctes

_THEN = ", ".join(f"(close / NULLIF(lag(close, {n}) OVER s, 0) - 1) * 100 AS pct_{n}d" for n in (5, 50, 120, 250))

WATCH_LIST_AS_KNOWN_SQL = "WITH " + watch_ctes(("strict",)) + f""",
evenings AS (SELECT DISTINCT date AS evening FROM daily_bars),
delivered AS (
    SELECT e.evening, b.symbol, b.date, arg_max(b.close, b.loaded_at) AS close, arg_max(b.high, b.loaded_at) AS high
    FROM daily_bars b JOIN evenings e ON b.date <= e.evening AND CAST(b.loaded_at AS DATE) <= e.evening GROUP BY ALL
),
known AS (
    SELECT d.evening, d.symbol, d.date, p.name, d.close * f.hfq_factor AS close, d.high * f.hfq_factor AS high
    FROM delivered d JOIN pool p USING (symbol) JOIN factors f USING (symbol, date)
    SEMI JOIN daily_basics s ON s.symbol = d.symbol AND s.date = d.date
),
measured AS (
    SELECT evening, symbol, date AS trade_date, name, {_THEN},
           high / NULLIF(max(high) OVER (s ROWS BETWEEN 149 PRECEDING AND CURRENT ROW), 0) AS h_div_hhv150
    FROM known WINDOW s AS (PARTITION BY evening, symbol ORDER BY date)
),
ranked_then AS (
    SELECT *, {", ".join(_rank(f"pct_{n}d", False) + f" AS rps{n}" for n in (50, 120, 250))}
    FROM measured WHERE trade_date = evening AND pct_5d IS NOT NULL WINDOW d AS (PARTITION BY trade_date)
),
was AS (SELECT *, coalesce({LISTABLE} AND {STRICT_WHERE}, false) AS on_list FROM ranked_then),
present AS (SELECT *, coalesce({LISTABLE} AND {STRICT_WHERE}, false) AS on_list FROM strength)
SELECT trade_date, symbol, coalesce(w.on_list, false) AS listed_then, coalesce(n.on_list, false) AS listed_now,
       w.rps50 AS rps50_then, w.rps120 AS rps120_then, w.rps250 AS rps250_then, n.rps50 AS rps50_now, n.rps120 AS rps120_now, n.rps250 AS rps250_now
FROM was w FULL JOIN present n USING (trade_date, symbol) WHERE w.on_list OR n.on_list
"""
