"""Reference SQL (DuckDB, input tables as views) for the stocks that moved most alike."""

from relstrength.operators.stocks_sql import strength_ctes

STOCK_PEERS_SQL = "WITH " + strength_ctes() + """,
recent AS (SELECT DISTINCT trade_date FROM strength ORDER BY trade_date DESC LIMIT 250),
moves AS (
    SELECT symbol, trade_date, growth FROM (
        SELECT symbol, trade_date, NULLIF(close_qfq, 0) / NULLIF(lag(close_qfq) OVER (PARTITION BY symbol ORDER BY trade_date), 0) - 1 AS growth FROM q
    ) JOIN recent USING (trade_date) WHERE growth IS NOT NULL
),
alike AS (
    SELECT a.symbol, b.symbol AS peer, corr(a.growth, b.growth) AS correlation, CAST(count(*) AS INTEGER) AS common_days
    FROM moves a JOIN moves b ON a.trade_date = b.trade_date AND a.symbol <> b.symbol
    GROUP BY ALL HAVING count(*) >= 200 AND min(a.growth) < max(a.growth) AND min(b.growth) < max(b.growth)
),
placed AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 12) DESC, peer) AS INTEGER) AS position FROM alike
)
SELECT p.symbol, p.position, a.name, p.peer, b.name AS peer_name, p.correlation, p.common_days,
       CAST((SELECT count(DISTINCT m.block_code) FROM block_members m JOIN block_members o USING (block_code) JOIN block_info USING (block_code)
             WHERE m.stock_symbol = p.symbol AND o.stock_symbol = p.peer) AS INTEGER) AS shared_blocks
FROM placed p JOIN pool a ON a.symbol = p.symbol JOIN pool b ON b.symbol = p.peer WHERE p.position <= 10
"""
