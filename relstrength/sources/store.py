"""Stored tables on Parquet: keyed upserts, full replacement and range replacement.

Dated tables are split by month, so a daily run writes one month and a range run
only the months it touches. Parquet has no MERGE, and readers must never see a
half-written table: every write goes to a fresh folder, and a small state file
then names the folders that make up the table. The state with the highest number
counts. A write that fails midway leaves the table as it was, and folders that no
state names any more stay on disk until the owner of the store removes them.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from relstrength.functions.lineage import materialize, shared_folder

MONTH = "month"
# Prices and returns take about a tenth less room than with Spark's default codec.
CODEC = "zstd"


def _sized(rows: DataFrame, date_col: str | None) -> DataFrame:
    """Rows regrouped by month before a partitioned write, in files of a useful size.

    The rebalance hint lets adaptive execution split a large month over
    several tasks and merge small ones, instead of every task writing a
    small file into every month it holds.
    """
    return rows.hint("rebalance", MONTH) if date_col else rows


def month_of(date_col: str) -> F.Column:
    return (F.year(date_col) * F.lit(100) + F.month(date_col)).cast("int")


def months_between(start, end) -> list[int]:
    """Every yyyymm from ``start`` to ``end`` inclusive."""
    s, e = _to_date(start), _to_date(end)
    out, y, m = [], s.year, s.month
    while (y, m) <= (e.year, e.month):
        out.append(y * 100 + m)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def _to_date(v) -> dt.date:
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, dt.date):
        return v
    return dt.date.fromisoformat(str(v))


class TableStore:
    """A folder of stored tables, one sub-folder per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- table states ----------------------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _state_numbers(self, name: str) -> list[int]:
        fs, folder = self._fs_path(f"{self.path(name)}/states")
        if not fs.exists(folder):
            return []
        names = [f.getPath().getName() for f in fs.listStatus(folder)]
        return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json"))

    def _state(self, name: str) -> dict | None:
        """The table's schema, and the folder of each month (or of the whole table, under "")."""
        numbers = self._state_numbers(name)
        if not numbers:
            return None
        fs, p = self._fs_path(f"{self.path(name)}/states/{numbers[-1]}.json")
        stream = fs.open(p)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _switch(self, name: str, schema: StructType, parts: dict[str, str]) -> DataFrame:
        """Makes ``parts`` the table, in one rename; fails if another writer was faster."""
        number = (self._state_numbers(name) or [0])[-1] + 1
        fs, fresh = self._fs_path(f"{self.path(name)}/states/{uuid.uuid4().hex}.new")
        stream = fs.create(fresh, False)
        stream.write(bytearray(json.dumps({"schema": schema.jsonValue(), "parts": parts}).encode()))
        stream.close()
        _, target = self._fs_path(f"{self.path(name)}/states/{number}.json")
        if fs.exists(target) or not fs.rename(fresh, target):
            raise OSError(f"{name} was written by another run meanwhile")
        return self.read(name)

    def _write(self, name: str, rows: DataFrame, date_col: str | None, whole_days: bool = False) -> dict[str, str]:
        """Writes rows to a fresh folder; returns the folder of each month in it.

        With ``whole_days`` every task holds all rows of its dates, so its files
        are of a useful size as they are and the rows are not regrouped.
        """
        folder = f"data-{uuid.uuid4().hex}"
        target = f"{self.path(name)}/{folder}"
        if date_col is None:
            rows.write.option("compression", CODEC).parquet(target)
            return {"": folder}
        dated = rows.withColumn(MONTH, month_of(date_col))
        (dated if whole_days else _sized(dated, date_col)).write.option("compression", CODEC).partitionBy(MONTH).parquet(target)
        fs, p = self._fs_path(target)
        months = [f.getPath().getName() for f in fs.listStatus(p) if f.isDirectory()]
        return {m.removeprefix(f"{MONTH}="): f"{folder}/{m}" for m in months if m.startswith(f"{MONTH}=")}

    def exists(self, name: str) -> bool:
        return bool(self._state_numbers(name))

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._state(name)["schema"])

    def _scan(self, name: str, state: dict, months: Sequence[int] | None = None) -> DataFrame:
        """The stored rows, or those of some months."""
        schema = StructType.fromJson(state["schema"])
        wanted = None if months is None else {str(m) for m in months}
        folders = [f"{self.path(name)}/{f}" for m, f in sorted(state["parts"].items()) if wanted is None or m in wanted]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    # -- notes -----------------------------------------------------------------------
    def put_note(self, key: str, value: str) -> None:
        """Keeps a short text value in the store, such as how far its history is complete."""
        text = self.spark.createDataFrame([(value,)], "s string").coalesce(1)
        text.write.mode("overwrite").text(f"{self.root}/_notes/{key}")

    def get_note(self, key: str) -> str | None:
        path = f"{self.root}/_notes/{key}"
        if not self._exists(path):
            return None
        row = self.spark.read.text(path).first()
        return None if row is None else row[0]

    # -- reads -----------------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        state = self._state(name)
        if state is None:
            raise FileNotFoundError(self.path(name))
        return self._scan(name, state)

    def read_or_empty(self, name: str, schema) -> DataFrame:
        """The stored table, or no rows of ``schema`` when nothing was stored yet."""
        if self.exists(name):
            return self.read(name)
        return self.spark.createDataFrame([], schema)

    def read_range(self, name: str, start, end, date_col: str = "trade_date") -> DataFrame:
        """Rows dated in [start, end]; only their months are read."""
        rows = self._scan(name, self._state(name), months_between(start, end))
        return rows.filter(F.col(date_col).between(F.lit(start).cast("date"), F.lit(end).cast("date")))

    # -- writes ----------------------------------------------------------------------
    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Empties the table and refills it in one step."""
        return self._switch(name, rows.schema, self._write(name, rows, None))

    def upsert(
        self, name: str, rows: DataFrame, key: Sequence[str], date_col: str | None = "trade_date", whole_days: bool = False
    ):
        """Inserts ``rows``, replacing stored rows with the same key; all other rows stay.

        ``whole_days`` says that all rows of a date lie in one partition of
        ``rows``, which spares a first write, or one of a range, an exchange.
        """
        return self._merge(name, rows, key, date_col, None, whole_days=whole_days)

    def upsert_latest(
        self, name: str, rows: DataFrame, key: Sequence[str], order_col: str, date_col: str = "date", whole_days: bool = False
    ):
        """Upsert where, per key, the row with the largest ``order_col`` wins, stored or new.

        Rows that tie on ``order_col`` must be identical. Applying the same rows
        twice changes nothing, so a replayed stream batch is harmless.
        """
        return self._merge(name, rows, key, date_col, None, latest_by=order_col, whole_days=whole_days)

    def replace_range(
        self, name: str, rows: DataFrame, key: Sequence[str], start, end, date_col: str = "trade_date",
        versions: Sequence[str] | None = None, version_col: str = "formula_version", whole_days: bool = False,
    ):
        """Makes the stored rows dated in [start, end] (of ``versions``, if given) equal ``rows``.

        Rows outside the range, or of other versions, are kept.
        """
        stale = F.col(date_col).between(F.lit(start).cast("date"), F.lit(end).cast("date"))
        if versions is not None:
            stale = stale & F.col(version_col).isin(list(versions))
        return self._merge(name, rows, key, date_col, (stale, months_between(start, end)), whole_days=whole_days)

    def _merge(self, name, rows: DataFrame, key, date_col, stale, latest_by: str | None = None, whole_days: bool = False) -> DataFrame:
        state = self._state(name)
        if state is None:
            return self._switch(name, rows.schema, self._write(name, rows, date_col, whole_days))
        # The rows are read twice below (their months, then the merge): compute them once.
        new = materialize(rows)
        touched = None
        keys = new.select(*key)
        if date_col:
            touched = {r[0] for r in new.select(month_of(date_col)).distinct().collect()}
            touched |= set(stale[1]) if stale is not None else set()
        old = self._scan(name, state, touched)
        if stale is not None:
            old = old.filter(~stale[0])
            # Stored rows in the range are gone, so only new rows outside it can meet a stored key.
            keys = new.filter(~F.coalesce(stale[0], F.lit(False))).select(*key)
        if latest_by is None:
            merged = old.join(keys, list(key), "left_anti").unionByName(new.select(*old.columns))
        else:
            rest = [c for c in old.columns if c not in key]
            pick = F.max_by(F.struct(*rest), latest_by).alias("_row")
            both = old.unionByName(new.select(*old.columns))
            merged = both.groupBy(*key).agg(pick).select(*key, *[F.col(f"_row.{c}").alias(c) for c in rest])
        untouched = {m: f for m, f in state["parts"].items() if touched is not None and int(m) not in touched}
        return self._switch(name, StructType.fromJson(state["schema"]), untouched | self._write(name, merged.select(*old.columns), date_col, whole_days and stale is not None))

    def rows_in_range(self, name: str, start, end, by: str | None = None) -> DataFrame:
        df = self.read_range(name, start, end)
        if by is None:
            return df.agg(F.count(F.lit(1)).alias("rows"))
        return df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"))


def session_store(spark: SparkSession, name: str = "relstrength-store") -> TableStore:
    """A fresh store inside the session's checkpoint folder, which the cluster shares."""
    return TableStore(spark, f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}")
