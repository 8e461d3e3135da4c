"""Reference SQL (DuckDB, input tables as views) for the market's mood and the sectors behind the list."""

from relstrength.operators.blocks_sql import BLOCK_STRENGTH_SQL
from relstrength.operators.watchlist_sql import WATCH_LIST_SQL, watch_ctes

MARKET_SENTIMENT_SQL = "WITH " + watch_ctes(("strict",)) + """,
stock_days AS (
    SELECT DISTINCT b.symbol, b.date AS trade_date, b.change_pct,
           CASE WHEN b.symbol LIKE '688%' OR b.symbol LIKE '3%' THEN b.change_pct >= 19.5e0
                WHEN b.symbol LIKE '8%' THEN false ELSE b.change_pct >= 9.7e0 END IS TRUE AS at_limit
    FROM daily_basics b JOIN symbol_classes c ON c.symbol = b.symbol AND c.class = 'stock'
),
numbered AS (SELECT *, row_number() OVER s AS n, lag(at_limit) OVER s AS followed FROM stock_days WINDOW s AS (PARTITION BY symbol ORDER BY trade_date)),
streaks AS (
    SELECT *, CASE WHEN at_limit THEN n - coalesce(max(CASE WHEN NOT at_limit THEN n END) OVER (PARTITION BY symbol ORDER BY n), 0) ELSE 0 END AS streak
    FROM numbered
)
SELECT trade_date, CAST(count(*) AS INTEGER) AS stocks,
       CAST(count(*) FILTER (WHERE change_pct > 0) AS INTEGER) AS rising, CAST(count(*) FILTER (WHERE change_pct < 0) AS INTEGER) AS falling,
       CAST(count(*) FILTER (WHERE at_limit) AS INTEGER) AS limit_ups, CAST(max(streak) AS INTEGER) AS longest_streak,
       CAST(count(*) FILTER (WHERE followed) AS INTEGER) AS followers, CAST(count(*) FILTER (WHERE followed AND at_limit) AS INTEGER) AS continued,
       100e0 * count(*) FILTER (WHERE followed AND at_limit) / NULLIF(count(*) FILTER (WHERE followed), 0) AS continued_pct,
       avg(change_pct) FILTER (WHERE followed) AS follower_change_pct,
       (SELECT CAST(count(*) AS INTEGER) FROM strength h WHERE h.trade_date = s.trade_date AND h.pct_250d IS NOT NULL AND h.h_div_hhv250 = 1) AS new_highs,
       (SELECT CAST(count(*) AS INTEGER) FROM wl w WHERE w.trade_date = s.trade_date) AS listed
FROM streaks s GROUP BY trade_date
"""

WATCH_LIST_SECTOR_SUPPORT_SQL = f"""
WITH listed AS ({WATCH_LIST_SQL}),
strong AS (
    SELECT * FROM ({BLOCK_STRENGTH_SQL})
    WHERE (bkrps5 >= 90)::INTEGER + (bkrps10 >= 90)::INTEGER + (bkrps15 >= 90)::INTEGER + (bkrps20 >= 90)::INTEGER >= 3
),
members AS (SELECT DISTINCT stock_symbol AS symbol, block_code FROM block_members),
backed AS (
    SELECT m.symbol, s.*, row_number() OVER w AS place, count(*) OVER (PARTITION BY m.symbol, s.trade_date) AS n
    FROM members m JOIN strong s USING (block_code)
    WINDOW w AS (PARTITION BY m.symbol, s.trade_date ORDER BY CASE block_type WHEN '概念' THEN 0 ELSE 1 END, bkrps20 DESC, block_code)
)
SELECT l.trade_date, l.symbol, l.formula_version, l.name, l.consecutive_days, CAST(coalesce(b.n, 0) AS INTEGER) AS strong_blocks,
       b.block_code AS lead_block_code, b.block_name AS lead_block_name, b.block_type AS lead_block_type, b.bkrps20 AS lead_bkrps20
FROM listed l LEFT JOIN backed b ON b.symbol = l.symbol AND b.trade_date = l.trade_date AND b.place = 1
"""
