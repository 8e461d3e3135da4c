"""A lasting index of text digests, for removing exact copies delivery by delivery."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relstrength.functions.lineage import Workspace, shared_folder

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Most texts whose groups are broadcast; see :func:`_with_group`.
HOT_TEXTS = 100_000


def digest_of(text: Column) -> Column:
    """SHA-256 of a text with A-Z lower-cased, other letters as they are; null is the empty text."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text.cast("string"), F.lit("")), _UPPER, _LOWER), 256))


class DigestIndex:
    """A catalog table with one row for each text seen: its digest and the document that stays.

    The table is bucketed and sorted by digest, so comparing a delivery with it
    shuffles the delivery alone. Choose ``buckets`` for the size that the index
    shall reach; by default there is one for each shuffle partition. An index
    that the catalog already holds under ``table`` is continued, with the buckets
    it was made with.
    """

    def __init__(self, spark: SparkSession, table: str, buckets: int | None = None):
        self.spark, self.table = spark, table
        if not spark.catalog.tableExists(table):
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            spark.sql(
                f"CREATE TABLE {table} (digest BINARY, doc_id BIGINT) USING parquet "
                f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{shared_folder(spark)}/{uuid.uuid4().hex}'"
            )
        about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
        self.buckets = int(about["Num Buckets"])

    def rows(self) -> DataFrame:
        """(digest, doc_id) of every text seen."""
        return self.spark.table(self.table)

    def add(self, digests: DataFrame) -> None:
        """Appends the texts of ``digests`` (doc_id, digest) that the index lacks.

        Of equal texts in one delivery the largest doc_id is kept; a text that an
        earlier delivery held keeps its document. Copies are combined before the
        shuffle, so a text that fills much of a delivery costs one row a task.
        Adding a delivery again appends nothing, which makes a repeat after a
        failure safe.
        """
        firsts = digests.groupBy("digest").agg(F.max("doc_id").alias("doc_id"))
        fresh = firsts.join(self.rows().select("digest").hint("merge"), "digest", "left_anti")
        fresh.repartition(self.buckets, "digest").select("digest", "doc_id").write.insertInto(self.table)


def _with_group(digests: DataFrame, groups: DataFrame, n_rows: int) -> DataFrame:
    """Joins each row to the group of its text.

    Fewer than ``HOT_TEXTS`` texts can each hold more than one in ``HOT_TEXTS``
    of all rows. Their groups are broadcast, so their many rows stay where they
    are; all other texts have too few rows to burden one task.
    """
    common = F.col("group_size") > n_rows // HOT_TEXTS + 1
    hot = groups.filter(common)
    spread = digests.join(F.broadcast(hot), "digest", "left")
    found = spread.filter("group_size is not null")
    rest = spread.filter("group_size is null").select(*digests.columns).join(groups.filter(~common), "digest")
    return found.select(*rest.columns).union(rest)


def exact_copies(docs: DataFrame, index: DigestIndex, newest_first: int = 1) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest) of every row of ``docs``, whose texts join the index.

    Texts are equal if they are identical once A-Z are lower-cased; null counts
    as empty. ``keep_id`` is the document that stays: the one in the index, else
    the largest doc_id. ``group_size`` counts the rows of ``docs`` with the text.
    Rows of equal id and text are all kept, if their id is. A row without an id
    is kept if no row with that text has one. Other columns play no part; empty
    tables give no rows. With ``newest_first`` above 1 the index takes the rows
    in that many deliveries of falling doc_id, each of a size to suit a cluster.
    """
    work = Workspace(docs.sparkSession)
    digests = work.save(docs.select(F.col("doc_id").cast("long").alias("doc_id"), digest_of(F.col("text")).alias("digest")), "digests")
    n_rows, low, high = digests.agg(F.count("*"), F.min("doc_id"), F.max("doc_id")).first()
    step = ((high or 0) - (low or 0)) // newest_first + 1
    age = F.coalesce(F.floor((F.lit(high or 0) - F.col("doc_id")) / step), F.lit(newest_first - 1))
    for delivery in range(newest_first):
        index.add(digests.filter(age == delivery) if newest_first > 1 else digests)
    sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
    groups = work.save(sizes.join(index.rows().withColumnRenamed("doc_id", "keep_id").hint("merge"), "digest"), "groups")
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return _with_group(digests, groups, n_rows).select("doc_id", "keep_id", "group_size", kept.alias("kept"), "digest")
