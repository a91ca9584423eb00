"""A set of 64-bit hashes as a bitmap of fixed size, built by Spark and sent to every task."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2^26 bits, 8 MB. A fuller bitmap lets more strangers pass but never misses a member.
BITS = 26
_PART = 15  # bits per row of the aggregation, as many as Spark's bitmap functions hold


def hash_bitmaps(hashes: DataFrame, members: dict[str, Column], bits: int = BITS) -> dict[str, Broadcast]:
    """One bitmap per condition in ``members``: the values of column ``hash`` for which it holds."""
    slot = F.col("hash").bitwiseAND((1 << bits) - 1)
    place = slot.bitwiseAND((1 << _PART) - 1)
    rows = hashes.groupBy(F.shiftright(slot, _PART).alias("part")).agg(
        *[F.bitmap_construct_agg(F.when(condition, place)).alias(name) for name, condition in members.items()]).collect()
    made = {}
    for name in members:
        bitmap = np.zeros((1 << (bits - _PART), 1 << (_PART - 3)), "u1")
        for row in rows:
            bitmap[row["part"]] = np.frombuffer(row[name], "u1")
        made[name] = hashes.sparkSession.sparkContext.broadcast(bitmap.reshape(-1))
    return made


def contained(bitmap: Broadcast, hashes: np.ndarray) -> np.ndarray:
    """Whether each unsigned hash may be in the set; members always are."""
    data = bitmap.value
    slot = hashes & np.uint64(len(data) * 8 - 1)
    return (data[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype("u1")) & 1 == 1
