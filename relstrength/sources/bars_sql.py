"""Reference SQL (DuckDB, input tables as views) for the bar cleaning queries.

Shared common-table-expression fragments used by the other reference SQL
modules live here too.
"""

# The valid bar per (symbol, date): the delivery with the latest loaded_at.
VALID_BARS_CTE = """valid_bars AS (
    SELECT * FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY loaded_at DESC) = 1
)"""

# Adjusted bars with basics and factors, keeping the raw close and amount.
ADJUSTED_CTES = VALID_BARS_CTE + """,
basics AS (SELECT DISTINCT * FROM daily_basics),
factors AS (SELECT DISTINCT * FROM adjust_factors),
adjusted AS (
    SELECT b.symbol, b.date,
           b.open * f.hfq_factor AS open, b.high * f.hfq_factor AS high,
           b.low * f.hfq_factor AS low, b.close * f.hfq_factor AS close,
           s.turnover, s.floatmv, s.totalmv, s.change_pct, s.amplitude, s.preclose, f.hfq_factor,
           b.close AS close_bfq, b.amount
    FROM valid_bars b
    JOIN basics s ON s.symbol = b.symbol AND s.date = b.date
    JOIN factors f ON f.symbol = b.symbol AND f.date = b.date
)"""

CLEAN_BARS_SQL = "WITH " + VALID_BARS_CTE + """
SELECT symbol, date, open, high, low, close, amount, volume, loaded_at
FROM valid_bars
WHERE open > 0 AND high > 0 AND low > 0 AND close > 0 AND low <= high
"""

BAR_QUARANTINE_SQL = "WITH " + VALID_BARS_CTE + """
SELECT symbol, date, open, high, low, close, amount, volume, loaded_at,
       CASE WHEN NOT (open > 0 AND high > 0 AND low > 0 AND close > 0) THEN 'nonpositive_price'
            ELSE 'low_above_high' END AS reason
FROM valid_bars
WHERE NOT (open > 0 AND high > 0 AND low > 0 AND close > 0) OR low > high
"""

ADJUSTED_BARS_SQL = "WITH " + ADJUSTED_CTES + """
SELECT symbol, date, open, high, low, close, turnover, floatmv, totalmv, change_pct, amplitude,
       preclose, hfq_factor
FROM adjusted
"""

UNADJUSTED_BARS_SQL = "WITH " + VALID_BARS_CTE + """,
basics AS (SELECT DISTINCT * FROM daily_basics)
SELECT b.symbol, b.date, b.open, b.high, b.low, b.close, b.amount, s.preclose, s.turnover,
       s.floatmv, s.totalmv, s.change_pct, s.amplitude
FROM valid_bars b JOIN basics s ON s.symbol = b.symbol AND s.date = b.date
"""

RESTATED_BARS_SQL = """WITH before AS (
    SELECT * FROM daily_bars WHERE loaded_at <= TIMESTAMP '2023-01-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY loaded_at DESC) = 1
),
changed AS (
    SELECT DISTINCT b.symbol, b.date
    FROM before b
    JOIN daily_bars a ON a.symbol = b.symbol AND a.date = b.date
     AND a.loaded_at > TIMESTAMP '2023-01-01 00:00:00'
    WHERE a.open IS DISTINCT FROM b.open OR a.high IS DISTINCT FROM b.high
       OR a.low IS DISTINCT FROM b.low OR a.close IS DISTINCT FROM b.close
       OR a.amount IS DISTINCT FROM b.amount OR a.volume IS DISTINCT FROM b.volume
)
SELECT symbol, date, min(date) OVER (PARTITION BY symbol) AS first_date FROM changed
"""

DEFAULT_DATE_RANGE_SQL = """
SELECT CAST(max(date) - INTERVAL 24 MONTH AS DATE) AS start_date, max(date) AS end_date FROM daily_bars
"""
