"""Input tables: declared schemas and a reader.

Schemas are declared rather than inferred, so a scan reads only the columns a
plan needs (``ReadSchema``) and date filters reach the Parquet reader
(``PushedFilters``).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _F, _L, _I, _TS = T.StringType(), T.DateType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DAILY_BARS = _schema(
    ("symbol", _S), ("date", _D), ("open", _F), ("high", _F), ("low", _F), ("close", _F),
    ("amount", _F), ("volume", _L), ("loaded_at", _TS),
)
DAILY_BASICS = _schema(
    ("symbol", _S), ("date", _D), ("close", _F), ("preclose", _F), ("change_pct", _F),
    ("amplitude", _F), ("turnover", _F), ("floatmv", _F), ("totalmv", _F),
)
ADJUST_FACTORS = _schema(("symbol", _S), ("date", _D), ("hfq_factor", _F))
SYMBOL_CLASSES = _schema(("symbol", _S), ("class", _S))
SYMBOL_NAMES = _schema(("symbol", _S), ("name", _S), ("class", _S))
BLOCK_INFO = _schema(
    ("block_code", _S), ("block_type", _S), ("block_name", _S), ("block_symbol", _S),
    ("parent_code", _S), ("block_level", _I),
)
BLOCK_MEMBERS = _schema(("stock_symbol", _S), ("block_code", _S))

SCHEMAS: dict[str, T.StructType] = {
    "daily_bars": DAILY_BARS,
    "daily_basics": DAILY_BASICS,
    "adjust_factors": ADJUST_FACTORS,
    "symbol_classes": SYMBOL_CLASSES,
    "symbol_names": SYMBOL_NAMES,
    "block_info": BLOCK_INFO,
    "block_members": BLOCK_MEMBERS,
}


@dataclass(frozen=True)
class MarketTables:
    """The seven input relations of one market, read lazily from Parquet.

    ``root`` is a folder holding ``<name>.parquet`` for every table (a file or
    a folder of part files). ``overrides`` replaces single tables with given
    DataFrames, which is how stream jobs and tests feed their own rows.
    ``one_bar_a_day`` says that ``daily_bars`` holds the valid bars only, once each.
    """

    spark: SparkSession
    root: str
    overrides: tuple[tuple[str, DataFrame], ...] = ()
    one_bar_a_day: bool = False

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        for key, df in self.overrides:
            if key == name:
                return df
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def with_table(self, name: str, df: DataFrame) -> MarketTables:
        kept = tuple((k, v) for k, v in self.overrides if k != name)
        return MarketTables(self.spark, self.root, kept + ((name, df),))

    @property
    def daily_bars(self) -> DataFrame:
        return self.table("daily_bars")

    @property
    def daily_basics(self) -> DataFrame:
        return self.table("daily_basics")

    @property
    def adjust_factors(self) -> DataFrame:
        return self.table("adjust_factors")

    @property
    def symbol_classes(self) -> DataFrame:
        return self.table("symbol_classes")

    @property
    def symbol_names(self) -> DataFrame:
        return self.table("symbol_names")

    @property
    def block_info(self) -> DataFrame:
        return self.table("block_info")

    @property
    def block_members(self) -> DataFrame:
        return self.table("block_members")


def scan_market_tables(spark: SparkSession, root: str) -> MarketTables:
    """Open the market tables stored under ``root``."""
    return MarketTables(spark, root)
