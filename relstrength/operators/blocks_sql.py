"""Reference SQL (DuckDB, input tables as views) for block membership and strength."""

from relstrength.operators.stocks_sql import POOL_CTE, STOCK_STRENGTH_SQL

BLOCK_DAILY_CTES = POOL_CTE + """,
members AS (
    SELECT DISTINCT stock_symbol AS symbol, block_code FROM block_members
    WHERE block_code IN (SELECT block_code FROM block_info) AND stock_symbol IN (SELECT symbol FROM pool)
),
day_basics AS (SELECT DISTINCT symbol, date, change_pct FROM daily_basics),
quotes AS (
    SELECT b.date AS trade_date, m.block_code, b.symbol, b.change_pct
    FROM day_basics b JOIN members m ON m.symbol = b.symbol
),
daily AS (
    SELECT q.trade_date, q.block_code, i.block_name, i.block_type,
           avg(q.change_pct) AS block_pct_1d,
           CAST(count(*) AS INTEGER) AS member_count,
           CAST(count(*) FILTER (WHERE q.change_pct > 0) AS INTEGER) AS rising_count,
           CAST(count(*) FILTER (WHERE CASE WHEN q.symbol LIKE '688%' OR q.symbol LIKE '3%'
                                            THEN q.change_pct >= 19.7e0 ELSE q.change_pct >= 9.7e0 END)
                AS INTEGER) AS limit_up_count
    FROM quotes q JOIN block_info i ON i.block_code = q.block_code
    GROUP BY q.trade_date, q.block_code, i.block_name, i.block_type
)"""


def _product(n: int) -> str:
    return (
        f"(list_reduce(list(growth) OVER (PARTITION BY block_code ORDER BY trade_date "
        f"ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW), lambda a, x: a * x) - 1) * 100 AS block_pct_{n}d"
    )


def compound_ctes(horizons=(5, 10, 15, 20), max_members: int = 100) -> str:
    products = ",\n           ".join(_product(n) for n in horizons)
    return BLOCK_DAILY_CTES + f""",
kept AS (
    SELECT *, CASE WHEN block_pct_1d IS NULL THEN 0.01e0
                   ELSE greatest(1 + block_pct_1d / 100e0, 0.01e0) END AS growth
    FROM daily WHERE member_count <= {max_members}
),
compounded AS (
    SELECT *,
           {products}
    FROM kept
)"""


def _block_rank(v: str) -> str:
    return (
        f"CASE WHEN count(*) OVER d <= 1 THEN 0e0 ELSE 100e0 * (rank() OVER (PARTITION BY trade_date "
        f"ORDER BY {v} ASC NULLS FIRST) - 1) / (count(*) OVER d - 1) END"
    )


BLOCK_MEMBER_QUOTES_SQL = "WITH " + BLOCK_DAILY_CTES + " SELECT trade_date, block_code, symbol, change_pct FROM quotes"

BLOCK_DAILY_SQL = "WITH " + BLOCK_DAILY_CTES + " SELECT * FROM daily"

BLOCK_COMPOUND_RETURNS_SQL = "WITH " + compound_ctes() + """
SELECT trade_date, block_code, block_pct_5d, block_pct_10d, block_pct_15d, block_pct_20d FROM compounded
"""

BLOCK_STRENGTH_SQL = "WITH " + compound_ctes() + f"""
SELECT trade_date, block_code, block_name, block_type,
       {_block_rank('block_pct_5d')} AS bkrps5,
       {_block_rank('block_pct_10d')} AS bkrps10,
       {_block_rank('block_pct_15d')} AS bkrps15,
       {_block_rank('block_pct_20d')} AS bkrps20,
       {_block_rank('block_pct_20d')} AS bkrps50,
       block_pct_1d, block_pct_5d, block_pct_10d, block_pct_20d, member_count, rising_count, limit_up_count
FROM compounded
WINDOW d AS (PARTITION BY trade_date)
"""

BLOCK_STRENGTH_TRUE50_SQL = "WITH " + compound_ctes((5, 10, 15, 20, 50)) + f"""
SELECT trade_date, block_code, block_name, block_type,
       {_block_rank('block_pct_5d')} AS bkrps5,
       {_block_rank('block_pct_10d')} AS bkrps10,
       {_block_rank('block_pct_15d')} AS bkrps15,
       {_block_rank('block_pct_20d')} AS bkrps20,
       {_block_rank('block_pct_50d')} AS bkrps50,
       block_pct_1d, block_pct_5d, block_pct_10d, block_pct_20d, member_count, rising_count, limit_up_count,
       block_pct_50d
FROM compounded
WINDOW d AS (PARTITION BY trade_date)
"""

INDUSTRY_LABELS_SQL = """
SELECT m.stock_symbol AS symbol, string_agg(i.block_name, ' / ' ORDER BY i.block_name) AS industry
FROM block_members m JOIN block_info i ON i.block_code = m.block_code
WHERE i.block_type = 'tdx_research' AND i.block_level = 2
GROUP BY m.stock_symbol
"""

BLOCK_STRENGTH_BOARD_SQL = "WITH bs AS (" + BLOCK_STRENGTH_SQL + "),\nss AS (" + STOCK_STRENGTH_SQL + """),
members AS (
    SELECT DISTINCT stock_symbol AS symbol, block_code FROM block_members
    WHERE block_code IN (SELECT block_code FROM block_info)
),
leaders AS (
    SELECT ss.trade_date, m.block_code, ss.symbol, ss.name, ss.rps20,
           row_number() OVER (PARTITION BY ss.trade_date, m.block_code ORDER BY ss.rps20 DESC, ss.symbol) AS rn
    FROM ss JOIN members m ON m.symbol = ss.symbol
    WHERE ss.rps20 IS NOT NULL
)
SELECT bs.trade_date, bs.block_code, bs.block_name, bs.block_type, bs.bkrps20, bs.block_pct_20d,
       bs.member_count, bs.rising_count, bs.limit_up_count,
       l.symbol AS leader_symbol, l.name AS leader_name, l.rps20 AS leader_rps20
FROM bs LEFT JOIN leaders l ON l.trade_date = bs.trade_date AND l.block_code = bs.block_code AND l.rn = 1
ORDER BY bs.trade_date, bs.bkrps20 DESC NULLS LAST, bs.block_code
"""
