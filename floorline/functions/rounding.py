"""Rounding and division that never fail a whole query."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(value: Column, scale: int = 0) -> Column:
    """Round to ``scale`` decimals with halves away from zero (Spark's ``round``)."""
    return F.round(value, scale)


def ratio_or_null(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
