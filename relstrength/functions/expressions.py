"""Column expressions shared by the operators.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from relstrength.config import FLAGGED_NAME_MARKS


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero, on the binary value.

    ``sign(x) * floor(|x| * 10^k + 0.5) / 10^k``; adding ``0.0`` turns a
    negative zero into zero.
    """
    x = col_or_name(c)
    scale = float(10**places)
    return F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale) + F.lit(0.0)


def pct_change(current: Column | str, base: Column | str) -> Column:
    """Percent change ``(current / base - 1) * 100``; NULL on a NULL or zero base."""
    return (F.try_divide(col_or_name(current), F.nullif(col_or_name(base), F.lit(0.0))) - F.lit(1.0)) * F.lit(
        100.0
    )


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den``, NULL when ``den`` is zero or NULL."""
    return F.try_divide(col_or_name(num), F.nullif(col_or_name(den), F.lit(0.0)))


def starts_with_any(code: Column | str, prefixes: Iterable[str]) -> Column:
    c = col_or_name(code)
    out = F.lit(False)
    for p in prefixes:
        out = out | c.startswith(p)
    return out


def contains_any(text: Column | str, marks: Iterable[str] = FLAGGED_NAME_MARKS) -> Column:
    t = col_or_name(text)
    out = F.lit(False)
    for m in marks:
        out = out | t.contains(m)
    return out


def name_is_listable(name: Column | str) -> Column:
    """A name that may enter the watch list: non-NULL and free of special-treatment marks."""
    n = col_or_name(name)
    return n.isNotNull() & ~contains_any(n)


def percent_of_rank(rank: Column, count: Column) -> Column:
    """``100 * (r - 1) / (n - 1)`` as a double; a group of one row scores 0."""
    r = rank.cast("double")
    n = count.cast("double")
    return F.when(n <= F.lit(1.0), F.lit(0.0)).otherwise(F.lit(100.0) * (r - F.lit(1.0)) / (n - F.lit(1.0)))


def breadth_limit_up(symbol: Column | str, change_pct: Column | str) -> Column:
    """Limit-up test used by block breadth: 19.7% for codes 688/3, 9.7% otherwise."""
    s = col_or_name(symbol)
    c = col_or_name(change_pct)
    return F.when(s.startswith("688") | s.startswith("3"), c >= F.lit(19.7)).otherwise(c >= F.lit(9.7))


# Labels of the limit-up status, per board: STAR market, ChiNext, main board.
LIMIT_STAR = "科创涨停"
LIMIT_CHINEXT = "创业涨停"
LIMIT_MAIN = "主板涨停"


def limit_up_label(symbol: Column | str, change_pct: Column | str) -> Column:
    """Daily limit-up label by board; NULL when the close is not at the limit.

    STAR (688) and ChiNext (3) close at the limit at +19.5%, the main boards
    at +9.7%. Beijing exchange codes (8) are never labelled.
    """
    s = col_or_name(symbol)
    c = col_or_name(change_pct)
    return (
        F.when(s.startswith("688") & (c >= F.lit(19.5)), F.lit(LIMIT_STAR))
        .when(s.startswith("3") & (c >= F.lit(19.5)), F.lit(LIMIT_CHINEXT))
        .when(~starts_with_any(s, ("688", "3", "8")) & (c >= F.lit(9.7)), F.lit(LIMIT_MAIN))
    )
