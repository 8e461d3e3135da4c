"""Reference SQL (DuckDB, input tables as views) for forward tests, the threshold sweep and the backtest."""

from relstrength.operators.stocks_sql import HORIZONS, strength_ctes
from relstrength.operators.watchlist_sql import LISTABLE, watch_ctes

# Each adjusted bar's return to the symbol's 20th bar after it.
FORWARD_CTE = """,
forward AS (
    SELECT symbol, date AS trade_date,
           (NULLIF(lead(close, 20) OVER (PARTITION BY symbol ORDER BY date), 0) / NULLIF(close, 0) - 1) * 100 AS fwd
    FROM adjusted
)"""

_HORIZON_ROWS = " UNION ALL ".join(
    f"SELECT trade_date, {n} AS horizon, rps{n} AS rps, fwd FROM strength JOIN forward USING (symbol, trade_date) "
    f"WHERE rps{n} IS NOT NULL AND fwd IS NOT NULL"
    for n in HORIZONS
)

STRENGTH_FORWARD_TEST_SQL = "WITH " + strength_ctes() + FORWARD_CTE + f""",
tested AS ({_HORIZON_ROWS}),
places AS (
    SELECT *, rank() OVER (PARTITION BY trade_date, horizon ORDER BY rps)
                  + (count(*) OVER (PARTITION BY trade_date, horizon, rps) - 1) / 2e0 AS rps_place,
              rank() OVER (PARTITION BY trade_date, horizon ORDER BY fwd)
                  + (count(*) OVER (PARTITION BY trade_date, horizon, fwd) - 1) / 2e0 AS fwd_place
    FROM tested
),
figures AS (
    SELECT trade_date, CAST(horizon AS INTEGER) AS horizon, CAST(count(*) AS INTEGER) AS stocks,
           CASE WHEN min(rps) < max(rps) AND min(fwd) < max(fwd) THEN corr(rps_place, fwd_place) END AS rank_ic,
           avg(fwd) AS mean_fwd_pct, avg(fwd) FILTER (WHERE rps >= 90) AS top_fwd_pct, avg(fwd) FILTER (WHERE rps <= 10) AS bottom_fwd_pct
    FROM places GROUP BY trade_date, horizon HAVING count(*) >= 2
)
SELECT *, top_fwd_pct - bottom_fwd_pct AS spread_pct FROM figures
"""

THRESHOLD_SWEEP_SQL = "WITH " + strength_ctes() + FORWARD_CTE + f""",
market_days AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day_no FROM (SELECT DISTINCT trade_date FROM strength)),
minimums AS (
    SELECT a.v AS rps50_min, b.v AS rps120_min, c.v AS rps250_min, d.v AS hhv_ratio_min
    FROM (VALUES (85e0), (90e0), (93.1e0), (95.1e0)) a(v), (VALUES (85e0), (90e0), (93.1e0), (95.1e0)) b(v),
         (VALUES (85e0), (90e0), (93.1e0), (95.1e0)) c(v), (VALUES (0.75e0), (0.85e0), (0.95e0)) d(v)
),
passing AS (
    SELECT m.*, s.symbol, s.trade_date, t.day_no, f.fwd
    FROM strength s JOIN market_days t USING (trade_date) JOIN forward f USING (symbol, trade_date)
    JOIN minimums m ON s.rps50 >= m.rps50_min AND s.rps120 >= m.rps120_min AND s.rps250 >= m.rps250_min AND s.h_div_hhv150 > m.hhv_ratio_min
    WHERE {LISTABLE}
),
marked AS (
    SELECT *, lag(day_no) OVER (PARTITION BY rps50_min, rps120_min, rps250_min, hhv_ratio_min, symbol ORDER BY day_no) AS last_no FROM passing
)
SELECT m.*, count(p.symbol) AS listed, CAST(count(DISTINCT p.trade_date) AS INTEGER) AS list_days,
       count(p.symbol) FILTER (WHERE p.last_no IS NULL OR p.last_no < p.day_no - 1) AS entries,
       avg(p.fwd) AS mean_fwd_pct, 100e0 * count(*) FILTER (WHERE p.fwd > 0) / NULLIF(count(p.fwd), 0) AS hit_pct
FROM minimums m LEFT JOIN marked p USING (rps50_min, rps120_min, rps250_min, hhv_ratio_min)
GROUP BY ALL
"""

WATCH_LIST_BACKTEST_SQL = "WITH " + watch_ctes(("strict",)) + """,
steps AS (
    SELECT n.trade_date, p.trade_date AS before, q.trade_date AS before_that
    FROM market_days n JOIN market_days p ON p.day_no = n.day_no - 1 LEFT JOIN market_days q ON q.day_no = n.day_no - 2
),
moves AS (
    SELECT t.trade_date, t.before, t.before_that, s.symbol,
           coalesce(NULLIF(b.close, 0) / NULLIF(a.close, 0) - 1, 0) AS growth,
           s.symbol IN (SELECT w.symbol FROM wl w WHERE w.trade_date = t.before) AS held
    FROM steps t JOIN strength s ON s.trade_date = t.before
    LEFT JOIN adjusted a ON a.symbol = s.symbol AND a.date = t.before
    LEFT JOIN adjusted b ON b.symbol = s.symbol AND b.date = t.trade_date
),
days AS (
    SELECT t.trade_date, CAST(count(*) FILTER (WHERE held) AS INTEGER) AS holdings,
           (SELECT CAST(count(*) AS INTEGER) FROM wl w WHERE w.trade_date = t.before
                AND w.symbol NOT IN (SELECT o.symbol FROM wl o WHERE o.trade_date = t.before_that)) AS entered,
           (SELECT CAST(count(*) AS INTEGER) FROM wl w WHERE w.trade_date = t.before_that
                AND w.symbol NOT IN (SELECT o.symbol FROM wl o WHERE o.trade_date = t.before)) AS dropped,
           coalesce(avg(growth) FILTER (WHERE held), 0) AS list_growth, avg(growth) AS pool_growth
    FROM steps t JOIN moves m USING (trade_date, before) GROUP BY t.trade_date, t.before, t.before_that
),
equity AS (
    SELECT *, product(1 + list_growth) OVER d AS list_equity, product(1 + pool_growth) OVER d AS pool_equity
    FROM days WINDOW d AS (ORDER BY trade_date)
)
SELECT trade_date, holdings, entered, dropped, list_growth * 100 AS list_return_pct, pool_growth * 100 AS pool_return_pct,
       list_equity, pool_equity, (list_equity / greatest(1, max(list_equity) OVER (ORDER BY trade_date)) - 1) * 100 AS drawdown_pct
FROM equity
"""
