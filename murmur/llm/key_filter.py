"""Joins of a long table with few of its keys, without moving the whole table.

The keys leave marks in a table of bits of fixed size, which every executor can
hold however many keys there are. Rows without a mark surely have none of the keys
and stay where they are; the few others are left to an ordinary join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits in all, 4 MB. Eight million keys mark a fifth of them.
SLOTS = 2**25


def split_by_keys(rows: DataFrame, column: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` whose ``column`` may be among the ``keys`` (first column), and those whose ``column`` surely isn't."""
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(SLOTS))
    key = keys.schema[0]
    marks = (keys.select(slot(key.name).alias("_slot")).groupBy(F.bitmap_bucket_number("_slot").alias("_part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_slot")).alias("_marks")))
    own = slot(F.col(column).try_cast(key.dataType))
    place = F.bitmap_bit_position(own).cast("int")
    byte = F.conv(F.hex(F.substring("_marks", F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, place % 8) == 1, F.lit(False))
    joined = rows.withColumn("_part", F.bitmap_bucket_number(own)).join(F.broadcast(marks), "_part", "left")
    return joined.where(marked).select(rows.columns), joined.where(~marked).select(rows.columns)


def drop_keys(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose ``column`` isn't among the ``keys``, a table of one column of the same name."""
    maybe, others = split_by_keys(rows, column, keys)
    return others.union(maybe.join(keys, column, "left_anti").select(rows.columns))
