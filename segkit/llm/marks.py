"""A map of marked hashes that every task can look into, to pick rows where they are read.

So only rows that may be wanted are shuffled to the join that needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows are marked in a map of 2**26 bits (8 MB).  With far more of them than that, others are picked too.
MAP_BITS = 26


def pick(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """All of ``rows`` whose values are in ``wanted``, and perhaps a few others.

    Rows are compared by the columns of ``wanted``, which ``rows`` must have too.
    The map is broadcast in blocks, and each row looks up its bit in one of them.
    """
    at = F.shiftrightunsigned(F.xxhash64(*wanted.columns), 64 - MAP_BITS) + 1
    bit = F.bitmap_bit_position(at)
    blocks = (wanted.groupBy(F.bitmap_bucket_number(at).alias("_block"))
              .agg(F.bitmap_construct_agg(bit).alias("_bits")).checkpoint())
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_marked = F.getbit(byte, (bit % 8).cast("int")) == 1
    return rows.join(F.broadcast(blocks), (F.bitmap_bucket_number(at) == F.col("_block")) & is_marked, "left_semi")
