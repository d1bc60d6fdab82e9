"""Tell rows that cannot have a partner before a join shuffles them.

The keys of the other table set bits in a bitmap of fixed size (a Bloom filter
with one hash), which every task gets. A row whose bit is not set has no partner
for certain. The more keys there are, the more rows without one pass as well; a
join afterwards settles those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 8 MB, whatever the number of keys.
BITS = 26
_BLOCK_BITS = 15  # bits of one bitmap of Spark's bitmap functions
_PIECE_BITS = 9  # bits that a row is joined with


def with_possible_match(df: DataFrame, key: Column, keys: DataFrame, name: str) -> DataFrame:
    """``df`` with boolean ``name``: False only where ``key`` is surely not in the one column of ``keys``.

    A NULL key matches NULL. ``df`` is not shuffled.
    """
    def bit(value: Column) -> Column:
        return F.xxhash64(value).bitwiseAND((1 << BITS) - 1)

    def place(value: Column, bits: int) -> Column:
        return bit(value).bitwiseAND((1 << bits) - 1)

    one = F.col(f"`{keys.columns[0]}`")
    bitmaps = keys.groupBy(F.shiftright(bit(one), _BLOCK_BITS).alias("_block")).agg(
        F.bitmap_construct_agg(place(one, _BLOCK_BITS)).alias("_bitmap")
    )
    per_block, size = 1 << (_BLOCK_BITS - _PIECE_BITS), 1 << (_PIECE_BITS - 3)
    pieces = bitmaps.select("*", F.explode(F.sequence(F.lit(0), F.lit(per_block - 1))).alias("_i")).select(
        (F.col("_block") * per_block + F.col("_i")).alias("_piece"),
        F.substring("_bitmap", F.col("_i") * size + 1, F.lit(size)).alias("_bits"),
    )
    byte = F.substring("_bits", F.shiftright(place(key, _PIECE_BITS), 3).cast("int") + 1, F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), place(key, 3).cast("int")) == 1
    # At most 131072 pieces of 64 bytes.
    joined = df.join(F.broadcast(pieces.where(F.bitmap_count("_bits") > 0)), F.shiftright(bit(key), _PIECE_BITS) == F.col("_piece"), "left")
    return joined.withColumn(name, F.coalesce(is_set, F.lit(False))).drop("_piece", "_bits")
