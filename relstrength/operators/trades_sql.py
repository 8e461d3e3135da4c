"""Reference SQL (DuckDB, input tables as views) for the trades that the watch list allows."""

from relstrength.operators.watchlist_sql import watch_ctes

WATCH_LIST_TRADES_SQL = "WITH " + watch_ctes(("strict",)) + """,
openings AS (
    SELECT a.symbol, a.date, a.open, (v.open / a.preclose - 1) * 100 AS gap,
           CASE WHEN a.symbol LIKE '688%' OR a.symbol LIKE '3%' THEN 19.5e0 WHEN a.symbol LIKE '8%' THEN 1e300 ELSE 9.7e0 END AS cap
    FROM adjusted a JOIN valid_bars v USING (symbol, date) WHERE a.open > 0 AND a.preclose > 0
),
held AS (
    SELECT formula_version, symbol, join_date, max(trade_date) AS end_date, max(day_no) AS last_no FROM stays GROUP BY ALL
),
leaving AS (SELECT h.*, d.trade_date AS off_day, coalesce(d.trade_date, DATE '9999-12-31') AS buy_upto FROM held h LEFT JOIN market_days d ON d.day_no = h.last_no + 1),
bought AS (
    SELECT l.*, (SELECT min(o.date) FROM openings o WHERE o.symbol = l.symbol AND o.date > l.join_date AND o.date <= l.buy_upto AND o.gap < o.cap) AS buy_date
    FROM leaving l
),
sold AS (
    SELECT b.*, (SELECT min(o.date) FROM openings o WHERE o.symbol = b.symbol AND b.buy_date IS NOT NULL AND o.date > b.off_day AND o.gap > -o.cap) AS sell_date
    FROM bought b
)
SELECT formula_version, symbol, join_date, end_date, buy_date, sell_date,
       CAST((SELECT count(*) FROM openings o WHERE o.symbol = s.symbol AND o.date > s.join_date AND o.date <= least(s.buy_upto, coalesce(s.buy_date, s.buy_upto))
             AND o.gap >= o.cap) AS INTEGER) AS missed_buys,
       CAST((SELECT count(*) FROM openings o WHERE o.symbol = s.symbol AND s.buy_date IS NOT NULL AND o.date > s.off_day
             AND o.date <= coalesce(s.sell_date, DATE '9999-12-31') AND o.gap <= -o.cap) AS INTEGER) AS missed_sells,
       ((SELECT o.open FROM openings o WHERE o.symbol = s.symbol AND o.date = s.sell_date)
        / (SELECT o.open FROM openings o WHERE o.symbol = s.symbol AND o.date = s.buy_date) - 1) * 100 AS return_pct
FROM sold s
"""
