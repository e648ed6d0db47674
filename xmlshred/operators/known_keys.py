"""Find out which keys are stored already without reading all stored keys into a shuffle.

Next to a table of keys lies a small table of bitmaps: each key sets one bit, at a
place that its hash names. A key whose bit isn't set is certainly new. Only the few
others are looked up in the stored keys, and as they are few, they go to the stored
keys and not the other way round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 28  # places for keys: 32 MB of bitmaps once all are in use


def _place(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS)) + 1


def key_bitmaps(keys: DataFrame, key: str, *by: str) -> DataFrame:
    """``bucket`` and ``bits`` of the keys, one set of bitmaps for each value of ``by``."""
    place = _place(key)
    return (keys.select(*by, F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
            .groupBy(*by, "bucket").agg(F.bitmap_construct_agg("bit").alias("bits")))


def maybe_known(keys: DataFrame, key: str, bitmaps: DataFrame) -> DataFrame:
    """The keys whose bit is set in any of ``bitmaps``: all known ones, and few others."""
    at = F.bitmap_bit_position(_place(key))
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    sets = bitmaps.groupBy("bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
    return (keys.select(key, F.bitmap_bucket_number(_place(key)).alias("bucket")).join(sets, "bucket")
            .where(F.getbit(byte, (at % 8).cast("int")) == 1).select(key))


def known_keys(stored: DataFrame, maybe: DataFrame, key: str) -> DataFrame:
    """Those of the keys ``maybe``, a written table, that ``stored`` really has."""
    return stored.join(maybe, key, "left_semi").select(key).distinct()
