"""Ranking universes built from the instrument dimensions.

Both dimension tables hold one row per code, so these are small frames; the
fact-side joins that use them broadcast them only after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relstrength.config import CLEAN_POOL_EXCLUDED_PREFIXES, POOL_EXCLUDED_PREFIXES
from relstrength.functions.expressions import contains_any, name_is_listable, starts_with_any


def _stocks(symbol_classes: DataFrame) -> DataFrame:
    return symbol_classes.filter(F.col("class") == F.lit("stock")).select("symbol")


def stock_pool(symbol_classes: DataFrame, symbol_names: DataFrame) -> DataFrame:
    """Listed stocks with a name row, excluding third-board (4) and B-share (9) codes.

    Names are kept as stored, marks such as ``ST`` included; those are removed
    only after ranking (:func:`flagged_name_filter`). Codes starting 8 stay.
    """
    names = symbol_names.select("symbol", "name")
    return (
        _stocks(symbol_classes)
        .filter(~starts_with_any("symbol", POOL_EXCLUDED_PREFIXES))
        .join(names, "symbol", "inner")
        .select("symbol", "name")
    )


def stock_pool_clean(symbol_classes: DataFrame, symbol_names: DataFrame) -> DataFrame:
    """Narrow universe: also drops codes starting 8 and names marked ``ST`` or ``退``.

    A stock without a name row, or with a NULL name, stays with a NULL name.
    """
    names = symbol_names.select("symbol", "name")
    return (
        _stocks(symbol_classes)
        .filter(~starts_with_any("symbol", CLEAN_POOL_EXCLUDED_PREFIXES))
        .join(names, "symbol", "left")
        .filter(~F.coalesce(contains_any("name"), F.lit(False)))
        .select("symbol", "name")
    )


def flagged_name_filter(pool: DataFrame) -> DataFrame:
    """Pool symbols eligible for the watch list: a name without ``ST`` or ``退``."""
    return pool.filter(name_is_listable("name")).select("symbol", "name")
