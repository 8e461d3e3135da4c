"""CSV export of the day board for download."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BOARD_CSV_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("rps50", T.DoubleType()),
        T.StructField("rps120", T.DoubleType()),
        T.StructField("rps250", T.DoubleType()),
        T.StructField("high_ratio", T.DoubleType()),
        T.StructField("consecutive_days", T.IntegerType()),
        T.StructField("total_days_60d", T.IntegerType()),
        T.StructField("enter_pool_count_60d", T.IntegerType()),
        T.StructField("join_date", T.DateType()),
        T.StructField("last_exit_date", T.DateType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("change_pct", T.DoubleType()),
        T.StructField("turnover", T.DoubleType()),
        T.StructField("floatmv_100m", T.DoubleType()),
    ]
)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


#: Keeps values as they are: outer spaces, quotes, and empty text apart from null.
CSV_FORMAT = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "escape": '"',
}


def export_board_csv(board: DataFrame, folder: str, trade_date, version: str = "strict") -> str:
    """Writes the board, in position order, as one UTF-8 CSV with English headers.

    The file is ``<folder>/board_<date>_<version>.csv``; an existing file of
    that name is never replaced (the call fails instead). Spark writes the
    board as a single part into a scratch folder this call creates, which is
    renamed into place and then removed. A board is one day's list, so one
    writer task suffices.
    """
    spark = board.sparkSession
    target = f"{folder.rstrip('/')}/board_{trade_date}_{version}.csv"
    scratch = f"{folder.rstrip('/')}/_scratch-{uuid.uuid4().hex}"
    fs, target_path = _fs(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    (
        board.coalesce(1)
        .sortWithinPartitions("position")
        .write.mode("overwrite")
        .options(**CSV_FORMAT)
        .option("encoding", "UTF-8")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(scratch)
    )
    _, scratch_path = _fs(spark, scratch)
    parts = [s.getPath() for s in fs.listStatus(scratch_path) if s.getPath().getName().startswith("part-")]
    if not fs.rename(parts[0], target_path):
        raise OSError(f"could not move the board into {target}")
    fs.delete(scratch_path, True)
    return target


def read_board_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads an exported board back with its declared column types; only an unquoted empty cell is null."""
    return spark.read.schema(BOARD_CSV_SCHEMA).options(**CSV_FORMAT).option("nullValue", "\0").option("dateFormat", "yyyy-MM-dd").csv(path)
