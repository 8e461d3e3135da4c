"""Reference SQL (DuckDB, input tables as views) for the audit of the delivered tables."""

from relstrength.sources.bars_sql import VALID_BARS_CTE

FEED_AUDIT_SQL = "WITH " + VALID_BARS_CTE + """,
basics AS (SELECT DISTINCT symbol, date, close, preclose FROM daily_basics),
factors AS (SELECT DISTINCT symbol, date, hfq_factor FROM adjust_factors),
last_bars AS (
    SELECT b.symbol, b.date, b.close, f.hfq_factor,
           lag(b.close) OVER s * lag(f.hfq_factor) OVER s / NULLIF(f.hfq_factor, 0) AS carried
    FROM valid_bars b LEFT JOIN factors f USING (symbol, date) WINDOW s AS (PARTITION BY b.symbol ORDER BY b.date)
)
SELECT symbol, date, 'no_basics' AS issue, CAST(NULL AS DOUBLE) AS bar_value, CAST(NULL AS DOUBLE) AS basics_value
FROM valid_bars ANTI JOIN basics USING (symbol, date)
UNION ALL SELECT symbol, date, 'no_factor', NULL, NULL FROM valid_bars ANTI JOIN factors USING (symbol, date)
UNION ALL SELECT symbol, date, 'no_class', NULL, NULL FROM valid_bars ANTI JOIN symbol_classes USING (symbol)
UNION ALL SELECT symbol, date, 'no_name', NULL, NULL FROM valid_bars
    SEMI JOIN (SELECT symbol FROM symbol_classes WHERE class = 'stock') USING (symbol) ANTI JOIN symbol_names USING (symbol)
UNION ALL SELECT v.symbol, v.date, 'close_differs', v.close, b.close
    FROM valid_bars v JOIN basics b USING (symbol, date) WHERE abs(v.close - b.close) > 0.005e0
UNION ALL SELECT v.symbol, v.date, 'preclose_differs', v.carried, b.preclose
    FROM last_bars v JOIN basics b USING (symbol, date) WHERE abs(v.carried - b.preclose) > 0.015e0
"""
