"""A coarse filter by key that drops most rows without a partner before they are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
MOST_BITS = 1 << 27


def likely_members(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose ``column``, a hash, is among those of ``keys``, and a few others.

    Every hash of ``keys`` sets one bit of a bitmap, which is broadcast (16 MB at most). A join of
    wide rows with few keys then moves little more than the rows that match.
    """
    bits = min(MOST_BITS, 1 << (BITS_PER_KEY * keys.count()).bit_length())
    place = F.pmod(column, F.lit(bits))
    bitmap = keys.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("__bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("__bits"))
    position = F.bitmap_bit_position(place).cast("int")
    byte = F.conv(F.hex(F.substring("__bits", F.shiftright(position, 3) + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, position.bitwiseAND(F.lit(7))) == 1
    return rows.withColumn("__bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bitmap), "__bucket").filter(is_set).select(*rows.columns)
