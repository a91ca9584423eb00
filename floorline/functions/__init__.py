"""Column-level building blocks, all built from Spark's own expressions."""

from floorline.functions.parsing import (
    parse_day_first_timestamp,
    parse_utc_instant,
    numeric_text,
    seconds_of_day,
    local_date_of_instant,
)
from floorline.functions.text import clean_order_barcode, normalize_label, trailing_number
from floorline.functions.rounding import round_half_away, ratio_or_null

__all__ = [
    "parse_day_first_timestamp",
    "parse_utc_instant",
    "numeric_text",
    "seconds_of_day",
    "local_date_of_instant",
    "clean_order_barcode",
    "normalize_label",
    "trailing_number",
    "round_half_away",
    "ratio_or_null",
]
