"""Reference SQL (DuckDB, input tables as views) for the spells of strong sectors and themes."""

from relstrength.operators.blocks_sql import BLOCK_MEMBER_QUOTES_SQL, BLOCK_STRENGTH_SQL
from relstrength.operators.watchlist_sql import WATCH_LIST_SQL

SECTOR_SPELLS_SQL = f"""
WITH ranked AS MATERIALIZED (SELECT *, dense_rank() OVER (ORDER BY trade_date) AS day_no FROM ({BLOCK_STRENGTH_SQL})),
member_days AS MATERIALIZED ({BLOCK_MEMBER_QUOTES_SQL}),
on_list AS MATERIALIZED ({WATCH_LIST_SQL}),
followed AS (
    SELECT *, list(1 + coalesce(block_pct_1d, 0) / 100) OVER (PARTITION BY block_code ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND 20 FOLLOWING) AS coming
    FROM ranked
),
strong AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY block_code ORDER BY day_no) AS spell FROM followed
    WHERE (bkrps5 >= 90)::INTEGER + (bkrps10 >= 90)::INTEGER + (bkrps15 >= 90)::INTEGER + (bkrps20 >= 90)::INTEGER >= 3
),
spells AS (
    SELECT block_code, min(trade_date) AS start_date, max(trade_date) AS end_date, block_name, block_type, CAST(count(*) AS INTEGER) AS days,
           max(trade_date) = (SELECT max(trade_date) FROM ranked) AS ongoing, (product(1 + coalesce(block_pct_1d, 0) / 100) - 1) * 100 AS gain_pct,
           arg_max(coming, trade_date) AS coming
    FROM strong GROUP BY block_code, block_name, block_type, spell
),
gains AS (
    SELECT s.block_code, s.start_date, q.symbol, (product(1 + coalesce(q.change_pct, 0) / 100) - 1) * 100 AS pct
    FROM spells s JOIN member_days q ON q.block_code = s.block_code AND q.trade_date BETWEEN s.start_date AND s.end_date GROUP BY ALL
),
leaders AS (
    SELECT block_code, start_date, min(symbol) AS leader, arg_min(pct, symbol) AS leader_pct
    FROM gains g WHERE pct >= (SELECT max(pct) FROM gains o WHERE o.block_code = g.block_code AND o.start_date = g.start_date) - 1e-9 GROUP BY ALL
),
counted AS (
    SELECT s.block_code, s.start_date, count(DISTINCT w.symbol) AS n
    FROM spells s JOIN block_members m USING (block_code) JOIN on_list w ON w.symbol = m.stock_symbol AND w.trade_date BETWEEN s.start_date AND s.end_date GROUP BY ALL
)
SELECT s.block_code, s.start_date, s.end_date, s.block_name, s.block_type, s.days, s.ongoing, s.gain_pct,
       CASE WHEN len(s.coming) = 20 THEN (list_product(s.coming) - 1) * 100 END AS after_pct,
       l.leader, l.leader_pct, CAST(coalesce(c.n, 0) AS INTEGER) AS listed_members
FROM spells s LEFT JOIN leaders l USING (block_code, start_date) LEFT JOIN counted c USING (block_code, start_date)
"""
