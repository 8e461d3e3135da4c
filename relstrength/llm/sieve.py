"""A bitmap filter that spares a join most of the rows it would drop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The bitmap has 16 MB at most, whatever it holds: 4,096 rows of 4 KB.
BITS = 1 << 27


def marked(df: DataFrame, key: str, wanted: DataFrame, flag: str) -> DataFrame:
    """``df`` with a boolean ``flag``: true for every ``key`` in the only column of ``wanted``, and a few others.

    No wide row is shuffled: a bitmap of hashed keys goes to every task, which
    its fixed size allows. With ``n`` wanted keys about ``n / BITS`` of the other
    rows are marked as well, so an exact join must follow; past some 100 million
    keys the filter lets most rows through and the join does all the work.
    """
    slot = lambda column: F.pmod(F.xxhash64(column), F.lit(BITS)) + 1
    held = wanted.select(slot(F.col(wanted.columns[0]).cast("long")).alias("slot"))
    bitmap = held.groupBy(F.bitmap_bucket_number("slot").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_bits")
    )
    at = slot(F.col(key).cast("long"))
    bit = F.bitmap_bit_position(at)
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    joined = df.join(F.broadcast(bitmap), F.bitmap_bucket_number(at) == F.col("_bucket"), "left")
    return joined.select(*df.columns, F.coalesce(F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1, F.lit(False)).alias(flag))


def likely_in(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows that ``marked`` marks."""
    return marked(df, key, wanted, "_likely").filter("_likely").drop("_likely")
