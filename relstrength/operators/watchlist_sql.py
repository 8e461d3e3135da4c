"""Reference SQL (DuckDB, input tables as views) for the watch list and its runs."""

from relstrength.operators.stocks_sql import strength_ctes

STRICT_WHERE = "rps50 >= 90e0 AND rps120 >= 93.1e0 AND rps250 >= 95.1e0 AND h_div_hhv150 > 0.85e0"
LOOSE_WHERE = "(rps50 >= 95e0 OR rps120 >= 95e0 OR rps250 >= 95e0) AND h_div_hhv250 >= 0.6e0"
LISTABLE = "name IS NOT NULL AND name NOT LIKE '%ST%' AND name NOT LIKE '%退%'"


def watch_ctes(versions=("strict",), strict_where: str = STRICT_WHERE) -> str:
    """CTEs ending in ``wl``, the watch-list rows of all dates.

    ``listed`` has every row on a list, ``begun`` those without a row on the
    market day before, and ``stays`` joins each row to the latest begin up to it.
    """
    names = ", ".join(f"('{v}')" for v in versions)
    return strength_ctes() + f""",
market_days AS (
    SELECT trade_date, dense_rank() OVER (ORDER BY trade_date) AS day_no FROM strength GROUP BY trade_date
),
listed AS (
    SELECT s.*, d.day_no, v.formula_version
    FROM (VALUES {names}) v(formula_version), strength s JOIN market_days d USING (trade_date)
    WHERE {LISTABLE} AND CASE WHEN v.formula_version = 'strict' THEN {strict_where} ELSE {LOOSE_WHERE} END
),
begun AS (
    SELECT formula_version, symbol, day_no, trade_date FROM listed ANTI JOIN
        (SELECT formula_version, symbol, day_no + 1 AS day_no FROM listed) USING (formula_version, symbol, day_no)
),
stays AS (
    SELECT l.*, b.day_no AS first_no, b.trade_date AS join_date
    FROM listed l ASOF JOIN begun b
        ON l.formula_version = b.formula_version AND l.symbol = b.symbol AND l.day_no >= b.day_no
),
wl AS (
    SELECT trade_date, symbol, name, rps50, rps120, rps250,
           CASE formula_version WHEN 'strict' THEN h_div_hhv150 ELSE h_div_hhv250 END AS h_div_hhv150,
           formula_version, join_date, CAST(1 + day_no - first_no AS INTEGER) AS consecutive_days,
           CAST((SELECT count(*) FROM listed o WHERE o.symbol = s.symbol AND o.formula_version = s.formula_version
                 AND o.day_no > s.day_no - 60 AND o.day_no <= s.day_no) AS INTEGER) AS total_days_60d,
           CAST((SELECT count(*) FROM begun o WHERE o.symbol = s.symbol AND o.formula_version = s.formula_version
                 AND o.day_no > s.day_no - 60 AND o.day_no <= s.day_no) AS INTEGER) AS enter_pool_count_60d,
           (SELECT max(o.trade_date) FROM listed o WHERE o.symbol = s.symbol
                AND o.formula_version = s.formula_version AND o.trade_date < s.join_date) AS last_exit_date,
           close_bfq, floatmv, change_pct, turnover
    FROM stays s
)"""


WATCH_LIST_SQL = "WITH " + watch_ctes(("strict",)) + " SELECT * FROM wl"
WATCH_LIST_STRICT_SQL = WATCH_LIST_SQL
WATCH_LIST_LOOSE_SQL = "WITH " + watch_ctes(("loose",)) + " SELECT * FROM wl"

LIST_RUNS_SQL = "WITH " + watch_ctes(("strict",)) + """
SELECT formula_version, symbol, join_date, max(trade_date) AS end_date, CAST(count(*) AS INTEGER) AS days,
       max(trade_date) = (SELECT max(trade_date) FROM market_days) AS ongoing
FROM stays GROUP BY ALL
"""

# The strict screen re-run with tighter thresholds (92, 95, 97 and a ratio above 0.9) over the
# default range; a fresh store first holds the default strict list of all dates.
TIGHT_STRICT_WHERE = "rps50 >= 92e0 AND rps120 >= 95e0 AND rps250 >= 97e0 AND h_div_hhv150 > 0.9e0"
WATCH_LIST_RERUN_REPLACE_SQL = (
    "WITH " + watch_ctes(("strict",), TIGHT_STRICT_WHERE) + " SELECT * FROM wl WHERE trade_date BETWEEN "
    "CAST((SELECT max(date) FROM daily_bars) - INTERVAL 24 MONTH AS DATE) AND (SELECT max(date) FROM daily_bars)"
)
