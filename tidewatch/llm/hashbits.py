"""Sets of 64-bit hashes as bitmaps of a fixed size.

A bitmap answers whether a hash may be in a set: never a wrong no, and some wrong yeses
that a later exact step removes. Its size does not depend on the data, so it can be sent
to every task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27
_BUCKET = 1 << 15  # bits in one bitmap of Spark's bitmap functions


def hash_bitmap(hashes: DataFrame, column: str, bits: int = BITS) -> np.ndarray:
    """The bitmap of a column of longs: ``bits / 8`` bytes at most reach the driver."""
    place = F.pmod(F.col(column), F.lit(bits)) + 1
    rows = (
        hashes.select(place.alias("p"))
        .groupBy(F.bitmap_bucket_number("p").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bitmap"))
    )
    out = np.zeros(bits // 8, np.uint8)
    for row in rows.toLocalIterator():
        start = (row["bucket"] - 1) * _BUCKET // 8
        out[start : start + _BUCKET // 8] = np.frombuffer(row["bitmap"], np.uint8)
    return out


def may_contain(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes.astype(np.uint64) & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
