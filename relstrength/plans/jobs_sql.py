"""Reference SQL (DuckDB, input tables as views) for the job reports.

Each derived table after a run over a fresh store holds exactly the rows of
its query dated in the run's range, so a report is a count over that query.
"""

from relstrength.operators.blocks_sql import BLOCK_DAILY_SQL, BLOCK_STRENGTH_SQL
from relstrength.operators.stocks_sql import STOCK_POOL_SQL, STOCK_STRENGTH_SQL
from relstrength.operators.watchlist_sql import WATCH_LIST_SQL

LATEST_BAR_DATE = "(SELECT max(date) FROM daily_bars)"
DEFAULT_START = f"CAST({LATEST_BAR_DATE} - INTERVAL 24 MONTH AS DATE)"

DIMENSION_COUNTS = f"""
SELECT 'stock_pool' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM ({STOCK_POOL_SQL}) p
UNION ALL
SELECT 'block_member_count', CAST(count(DISTINCT block_code) AS BIGINT) FROM block_members"""

DERIVED = (
    ("block_daily_pct", BLOCK_DAILY_SQL),
    ("stock_strength_daily", STOCK_STRENGTH_SQL),
    ("block_strength_daily", BLOCK_STRENGTH_SQL),
)


def _dated_counts(start: str, end: str, with_version: bool) -> str:
    version = ", CAST(NULL AS VARCHAR) AS formula_version" if with_version else ""
    parts = [
        f"SELECT '{name}' AS table_name{version}, CAST(count(*) AS BIGINT) AS rows "
        f"FROM ({sql}) t WHERE trade_date BETWEEN {start} AND {end}"
        for name, sql in DERIVED
    ]
    listed = ", 'strict' AS formula_version" if with_version else ""
    parts.append(
        f"SELECT 'watch_list_daily' AS table_name{listed}, CAST(count(*) AS BIGINT) AS rows "
        f"FROM ({WATCH_LIST_SQL}) w WHERE trade_date BETWEEN {start} AND {end}"
    )
    return "\nUNION ALL\n".join(parts)


REFRESH_DIMENSIONS_SQL = DIMENSION_COUNTS
DAILY_UPDATE_SQL = DIMENSION_COUNTS + "\nUNION ALL\n" + _dated_counts(LATEST_BAR_DATE, LATEST_BAR_DATE, False)
BACKFILL_RANGE_SQL = DIMENSION_COUNTS + "\nUNION ALL\n" + _dated_counts(DEFAULT_START, LATEST_BAR_DATE, False)
ROWS_IN_RANGE_SQL = _dated_counts(DEFAULT_START, LATEST_BAR_DATE, True)
