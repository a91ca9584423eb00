"""Text clean-up for scanned barcodes and free-typed labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_order_barcode(barcode: Column) -> Column:
    """Order number from a scanned barcode.

    Removes every capital ``O``, then every ``#1#1``, then every ``#1#2``,
    in that order: ``O1001#1#1O`` gives ``1001``. Nothing is trimmed, so a
    leading space, a lower-case ``o`` or ``#1#3`` survive; NULL stays NULL.
    """
    without_o = F.replace(barcode, F.lit("O"), F.lit(""))
    return F.replace(F.replace(without_o, F.lit("#1#1"), F.lit("")), F.lit("#1#2"), F.lit(""))


def normalize_label(label: Column, fold_accent: bool = False) -> Column:
    """Upper-case a label; optionally fold a lower-case ``í`` to ``i`` first."""
    if fold_accent:
        label = F.replace(label, F.lit("í"), F.lit("i"))
    return F.upper(label)


def trailing_number(text: Column) -> Column:
    """The integer formed by the last run of ASCII digits, NULL if there is none or it is too long for one.

    ``celula-3``, ``CELULA-3`` and ``Célula 3`` all give 3.
    """
    digits = F.regexp_extract(text, r"([0-9]+)[^0-9]*$", 1)
    return F.when(digits != "", digits.try_cast("int"))
