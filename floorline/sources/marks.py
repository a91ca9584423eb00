"""Find the rows that may hold one of many keys, without a shuffle of the rows.

The keys are hashed into a set of marks of bounded size, at most ``SLOTS`` rows
of 64 bits, which every task can hold. A row with one of the keys is always
marked; few others are, more of them the more keys there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 20


def _place(keys: tuple[Column, ...]) -> tuple[Column, Column]:
    return F.pmod(F.hash(*keys), F.lit(SLOTS)), F.call_function("shiftleft", F.lit(1).cast("bigint"), F.xxhash64(*keys).bitwiseAND(63).cast("int"))


def marks_of(rows: DataFrame, *keys: Column) -> DataFrame:
    """The marks of the ``keys`` of all ``rows``."""
    slot, bit = _place(keys)
    return rows.select(slot.alias("slot"), bit.alias("bits")).groupBy("slot").agg(F.bit_or("bits").alias("bits"))


def merge_marks(marks: DataFrame, more: DataFrame) -> DataFrame:
    return marks.unionByName(more).groupBy("slot").agg(F.bit_or("bits").alias("bits"))


def marked(rows: DataFrame, marks: DataFrame, *keys: Column, inside: bool = True) -> DataFrame:
    """The ``rows`` whose ``keys`` are marked, or with ``inside=False`` all others."""
    slot, bit = _place(keys)
    marks = F.broadcast(marks.select(F.col("slot").alias("_slot"), F.col("bits").alias("_bits")))
    found = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    return rows.join(marks, slot == F.col("_slot"), "inner" if inside else "left").where(found if inside else ~found).select(*rows.columns)
