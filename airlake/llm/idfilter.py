"""A filter of fixed size that spares most rows the shuffle of a join."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# 256 bitmaps of 32,768 bits: 1 MB to broadcast, whatever the number of ids.
BITMAPS, BITS = 256, 32_768


def possibly_in(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``rows`` whose ``id`` is in ``ids``, and a few others.

    Each id sets one of eight million bits by its hash. With tens of millions of ids nearly
    all rows pass; the join that follows gives the same result either way.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(BITMAPS * BITS))
    bit, bitmap = (place % BITS).alias("_bit"), F.floor(place / BITS).alias("_bitmap")
    bitmaps = ids.select(bit, bitmap).groupBy("_bitmap").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = rows.select("*", bit, bitmap).join(F.broadcast(bitmaps), "_bitmap")
    return marked.where(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1).select(*rows.columns)
