"""Reference SQL (DuckDB, input tables as views) for the day reports.

The report day is the latest date of the strict watch list.
"""

from relstrength.operators.blocks_sql import INDUSTRY_LABELS_SQL
from relstrength.operators.watchlist_sql import watch_ctes


def _round(x: str, places: int) -> str:
    scale = f"{10 ** places}e0"
    return f"(sign({x}) * floor(abs({x}) * {scale} + 0.5e0) / {scale} + 0e0)"


REPORT_CTES = watch_ctes(("strict",)) + f""",
labels AS ({INDUSTRY_LABELS_SQL}),
day AS (SELECT max(trade_date) AS d FROM wl WHERE formula_version = 'strict'),
prev AS (SELECT max(trade_date) AS p FROM wl WHERE formula_version = 'strict' AND trade_date < (SELECT d FROM day)),
shown AS (
    SELECT w.trade_date, w.symbol, w.name, l.industry, w.rps50, w.rps120, w.rps250,
           {_round('w.h_div_hhv150', 3)} AS high_ratio, w.consecutive_days, w.total_days_60d,
           w.enter_pool_count_60d, w.join_date, w.last_exit_date,
           {_round('w.close_bfq', 2)} AS price, {_round('w.change_pct', 2)} AS change_pct,
           {_round('w.turnover', 2)} AS turnover, {_round('w.floatmv / 1e8', 1)} AS floatmv_100m
    FROM wl w LEFT JOIN labels l ON l.symbol = w.symbol
    WHERE w.formula_version = 'strict'
),
board AS (SELECT * FROM shown WHERE trade_date = (SELECT d FROM day)),
entries AS (SELECT * FROM board WHERE consecutive_days = 1),
exits AS (
    SELECT * FROM shown
    WHERE trade_date = (SELECT p FROM prev) AND symbol NOT IN (SELECT symbol FROM board)
)"""

BOARD_COLUMNS = """symbol, name, industry, rps50, rps120, rps250, high_ratio, consecutive_days, total_days_60d,
       enter_pool_count_60d, join_date, last_exit_date, price, change_pct, turnover, floatmv_100m"""

DAY_BOARD_SQL = "WITH " + REPORT_CTES + f"""
SELECT CAST(row_number() OVER (ORDER BY consecutive_days DESC NULLS LAST, rps50 DESC NULLS LAST, symbol)
            AS INTEGER) AS position,
       {BOARD_COLUMNS}
FROM board
"""

BOARD_SORT_BY_SQL = "WITH " + REPORT_CTES + f"""
SELECT CAST(row_number() OVER (ORDER BY rps50 DESC NULLS LAST, symbol) AS INTEGER) AS position,
       {BOARD_COLUMNS}
FROM board
"""

NEW_ENTRIES_SQL = "WITH " + REPORT_CTES + """
SELECT CAST(row_number() OVER (ORDER BY rps50 DESC NULLS LAST, symbol) AS INTEGER) AS position,
       symbol, name, industry, rps50, rps120, rps250, high_ratio, last_exit_date, price, change_pct, floatmv_100m
FROM entries
"""

LIST_EXITS_SQL = "WITH " + REPORT_CTES + """
SELECT CAST(row_number() OVER (ORDER BY consecutive_days DESC NULLS LAST, symbol) AS INTEGER) AS position,
       symbol, name, industry, rps50, rps120, rps250, high_ratio, consecutive_days AS days_before_exit,
       price, change_pct, floatmv_100m
FROM exits
"""

PREVIOUS_LIST_DATE_SQL = "WITH " + REPORT_CTES + " SELECT p AS prev_date FROM prev"

BLOCKS_ON_BOARD_SQL = "WITH " + REPORT_CTES + """
SELECT CAST(row_number() OVER (ORDER BY block_name) AS INTEGER) AS position, block_name
FROM (
    SELECT DISTINCT i.block_name
    FROM block_info i JOIN block_members m ON m.block_code = i.block_code
    WHERE m.stock_symbol IN (SELECT symbol FROM board)
)
"""

BOARD_SUMMARY_SQL = "WITH " + REPORT_CTES + f"""
SELECT (SELECT count(*) FROM board) AS board_size,
       (SELECT {_round('avg(consecutive_days)', 1)} FROM board) AS avg_consecutive_days,
       (SELECT {_round('avg(rps50)', 1)} FROM board) AS avg_rps50,
       (SELECT {_round('avg(floatmv_100m)', 1)} FROM board) AS avg_floatmv_100m,
       (SELECT count(*) FROM entries) AS entries,
       (SELECT count(*) FROM exits) AS exits
"""

RECENT_LIST_DATES_SQL = "WITH " + REPORT_CTES + """
SELECT CAST(row_number() OVER (ORDER BY trade_date DESC) AS INTEGER) AS position, trade_date
FROM (SELECT DISTINCT trade_date FROM wl ORDER BY trade_date DESC LIMIT 120)
"""
