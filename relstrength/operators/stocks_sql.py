"""Reference SQL (DuckDB, input tables as views) for universes and stock strength."""

from relstrength.sources.bars_sql import ADJUSTED_CTES

# Ranking universe: class stock, a name row, code not starting 4 or 9.
POOL_CTE = """pool AS (
    SELECT c.symbol, n.name
    FROM symbol_classes c JOIN symbol_names n ON n.symbol = c.symbol
    WHERE c.class = 'stock' AND c.symbol NOT LIKE '4%' AND c.symbol NOT LIKE '9%'
)"""

# Narrow universe: also no code starting 8 and no ST or 退 in a present name.
CLEAN_POOL_CTE = """pool AS (
    SELECT c.symbol, n.name
    FROM symbol_classes c LEFT JOIN symbol_names n ON n.symbol = c.symbol
    WHERE c.class = 'stock' AND c.symbol NOT LIKE '4%' AND c.symbol NOT LIKE '8%'
      AND c.symbol NOT LIKE '9%'
      AND (n.name IS NULL OR (n.name NOT LIKE '%ST%' AND n.name NOT LIKE '%退%'))
)"""

HORIZONS = (5, 10, 20, 50, 120, 250)


def _returns(price: str = "close_qfq") -> str:
    return ",\n".join(
        f"        ({price} / NULLIF(lag({price}, {n}) OVER s, 0) - 1) * 100 AS pct_{n}d" for n in HORIZONS
    )


def _rank(v: str, nulls_first: bool) -> str:
    if nulls_first:
        return (
            f"CASE WHEN count(*) OVER d <= 1 THEN 0e0 ELSE 100e0 * (rank() OVER "
            f"(PARTITION BY trade_date ORDER BY {v} ASC NULLS FIRST) - 1) / (count(*) OVER d - 1) END"
        )
    return (
        f"CASE WHEN {v} IS NULL THEN NULL WHEN count({v}) OVER d <= 1 THEN 0e0 ELSE 100e0 * (rank() OVER "
        f"(PARTITION BY trade_date, {v} IS NULL ORDER BY {v}) - 1) / (count({v}) OVER d - 1) END"
    )


def strength_ctes(pool_cte: str = POOL_CTE, nulls_first: bool = False) -> str:
    """CTEs ending in ``strength``: the stock strength panel over all dates."""
    ranks = ",\n".join(f"        {_rank(f'pct_{n}d', nulls_first)} AS rps{n}" for n in HORIZONS)
    return (
        ADJUSTED_CTES
        + ",\n"
        + pool_cte
        + f""",
q AS (
    SELECT a.symbol, a.date AS trade_date, p.name, a.close AS close_qfq, a.high AS high_qfq,
           a.close_bfq, a.floatmv, a.totalmv, a.turnover, a.amount, a.change_pct
    FROM adjusted a JOIN pool p ON p.symbol = a.symbol
),
w AS (
    SELECT *,
{_returns()},
        max(high_qfq) OVER (s ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS hhv60_qfq,
        max(high_qfq) OVER (s ROWS BETWEEN 149 PRECEDING AND CURRENT ROW) AS hhv150_qfq,
        max(high_qfq) OVER (s ROWS BETWEEN 249 PRECEDING AND CURRENT ROW) AS hhv250_qfq
    FROM q
    WINDOW s AS (PARTITION BY symbol ORDER BY trade_date)
),
k AS (SELECT * FROM w WHERE pct_5d IS NOT NULL),
r AS (
    SELECT *,
{ranks}
    FROM k
    WINDOW d AS (PARTITION BY trade_date)
),
strength AS (
    SELECT trade_date, symbol, name, rps5, rps10, rps20, rps50, rps120, rps250,
           pct_5d, pct_10d, pct_20d, pct_50d, pct_120d, pct_250d,
           close_qfq, hhv60_qfq, hhv150_qfq, hhv250_qfq,
           high_qfq / NULLIF(hhv150_qfq, 0) AS h_div_hhv150,
           high_qfq / NULLIF(hhv250_qfq, 0) AS h_div_hhv250,
           close_bfq, floatmv, totalmv, turnover, amount, change_pct
    FROM r
)"""
    )


STOCK_POOL_SQL = "WITH " + POOL_CTE + " SELECT symbol, name FROM pool"
STOCK_POOL_CLEAN_SQL = "WITH " + CLEAN_POOL_CTE + " SELECT symbol, name FROM pool"
FLAGGED_NAME_FILTER_SQL = (
    "WITH " + POOL_CTE + " SELECT symbol, name FROM pool "
    "WHERE name IS NOT NULL AND name NOT LIKE '%ST%' AND name NOT LIKE '%退%'"
)

POOL_BARS_SQL = "WITH " + ADJUSTED_CTES + ",\n" + POOL_CTE + """
SELECT a.symbol, a.date, p.name, a.close AS close_qfq, a.high AS high_qfq
FROM adjusted a JOIN pool p ON p.symbol = a.symbol
"""

PERIOD_RETURNS_SQL = "WITH " + ADJUSTED_CTES + f"""
SELECT symbol, date AS trade_date, close_qfq,
{_returns()}
FROM (SELECT symbol, date, close AS close_qfq FROM adjusted)
WINDOW s AS (PARTITION BY symbol ORDER BY date)
"""

ROLLING_HIGH_SQL = "WITH " + ADJUSTED_CTES + """,
h AS (
    SELECT symbol, date AS trade_date, high AS high_qfq,
           max(high) OVER (s ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS hhv60_qfq,
           max(high) OVER (s ROWS BETWEEN 149 PRECEDING AND CURRENT ROW) AS hhv150_qfq,
           max(high) OVER (s ROWS BETWEEN 249 PRECEDING AND CURRENT ROW) AS hhv250_qfq
    FROM adjusted
    WINDOW s AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, trade_date, high_qfq, hhv60_qfq, hhv150_qfq, hhv250_qfq,
       high_qfq / NULLIF(hhv150_qfq, 0) AS h_div_hhv150, high_qfq / NULLIF(hhv250_qfq, 0) AS h_div_hhv250
FROM h
"""

NEAR_HIGH_RATIO_SQL = (
    "SELECT symbol, trade_date, h_div_hhv150, h_div_hhv250 FROM ("
    + ROLLING_HIGH_SQL
    + ")"
)

STRENGTH_RANK_SQL = "WITH " + strength_ctes() + """
SELECT trade_date, symbol, pct_50d AS pct_nd, rps50 AS rps FROM strength
"""

STOCK_STRENGTH_SQL = "WITH " + strength_ctes() + " SELECT * FROM strength"
# Strength rows of the default backfill range (24 months up to the latest bar); windows read all history.
STOCK_STRENGTH_RANGE_SQL = "WITH " + strength_ctes() + """
SELECT * FROM strength
WHERE trade_date >= (SELECT CAST(max(date) - INTERVAL 24 MONTH AS DATE) FROM daily_bars)
  AND trade_date <= (SELECT max(date) FROM daily_bars)
"""
STOCK_STRENGTH_CLEAN_SQL = "WITH " + strength_ctes(CLEAN_POOL_CTE, nulls_first=True) + " SELECT * FROM strength"

TRADING_CALENDAR_SQL = "WITH " + strength_ctes() + """
SELECT trade_date, CAST(row_number() OVER (ORDER BY trade_date) AS INTEGER) AS td_idx
FROM (SELECT DISTINCT trade_date FROM strength)
"""

SCREEN_STRICT_SQL = "WITH " + strength_ctes() + """
SELECT trade_date, symbol, name, rps50, rps120, rps250, h_div_hhv150, h_div_hhv250
FROM strength
WHERE rps50 >= 90e0 AND rps120 >= 93.1e0 AND rps250 >= 95.1e0 AND h_div_hhv150 > 0.85e0
"""

SCREEN_LOOSE_SQL = "WITH " + strength_ctes() + """
SELECT trade_date, symbol, name, rps50, rps120, rps250, h_div_hhv150, h_div_hhv250
FROM strength
WHERE (rps50 >= 95e0 OR rps120 >= 95e0 OR rps250 >= 95e0) AND h_div_hhv250 >= 0.6e0
"""
