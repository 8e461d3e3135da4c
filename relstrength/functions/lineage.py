"""Lineage cuts and stored intermediate tables, kept where every executor can read them."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share.

    It is what ``spark.checkpoint.dir`` or ``setCheckpointDir`` named. Where
    neither did, a session whose executors run inside this process gets a fresh
    temporary folder; any other session gets an error, as files in a folder of
    one machine would be missing on the others.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local") or context.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="relstrength-"))
    return context.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the session's shared folder.

    A checkpoint survives the loss of executors, unlike cached or locally
    checkpointed blocks.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


class Workspace:
    """Intermediate Parquet tables of one run, in a folder of its own under the shared one.

    Columnar files are smaller than checkpointed rows and later reads prune
    columns. ``drop`` removes a table that this workspace wrote.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{shared_folder(spark)}/{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Writes ``df`` once and returns the stored rows."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    @property
    def written(self) -> set[str]:
        """Names of the tables that ``save`` wrote and ``drop`` has not removed."""
        return set(self._written)

    def drop(self, *names: str) -> None:
        """Removes tables written by ``save`` that no later step reads."""
        for name in names:
            if name in self._written:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                self._written.discard(name)
