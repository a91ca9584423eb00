"""Boundary cases of the parsing and validation rules."""

import datetime as dt

from pyspark.sql import functions as F

from floorline.functions.parsing import numeric_text, parse_day_first_timestamp
from floorline.functions.text import clean_order_barcode, trailing_number
from floorline.operators import cleaning
from floorline.operators.staging import type_work_log
from floorline.sources.worklog import SNAPSHOT_SCHEMA


def _one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first().v


def test_day_first_timestamps(spark):
    schema = "d string, t string"
    parse = parse_day_first_timestamp(F.col("d"), F.col("t"))
    assert _one(spark, parse, schema, ("1/2/2024", "8:5:3")) == dt.datetime(2024, 2, 1, 8, 5, 3)
    assert _one(spark, parse, schema, ("01/02/2024", "08:05")) is None
    assert _one(spark, parse, schema, ("31/02/2025", "08:00:00")) is None
    assert _one(spark, parse, schema, ("01/02/2024", "08:05:60")) is None
    assert _one(spark, parse, schema, ("01/02/2024", None)) is None


def test_numbers(spark):
    schema = "q string"
    for text in ("1,5", "12d", "NaN", "", "12 pcs", "abc", None):
        assert _one(spark, numeric_text(F.col("q")), schema, (text,)) is None
    assert _one(spark, numeric_text(F.col("q")), schema, (" 12",)) == 12.0
    assert _one(spark, numeric_text(F.col("q")), schema, ("-7",)) == -7.0
    assert _one(spark, numeric_text(F.col("q")), schema, ("2.5",)) == 2.5


def test_barcodes(spark):
    schema = "b string"
    clean = clean_order_barcode(F.col("b"))
    assert _one(spark, clean, schema, ("O123#1#10",)) == "1230"
    assert _one(spark, clean, schema, ("o123",)) == "o123"
    assert _one(spark, clean, schema, ("0123",)) == "0123"
    assert _one(spark, clean, schema, ("O1001#1#1O",)) == "1001"
    assert _one(spark, clean, schema, (None,)) is None


def test_cell_numbers(spark):
    schema = "c string"
    for text, want in (("celula-3", 3), ("CELULA-3", 3), ("Célula 3", 3), ("none", None), (None, None)):
        assert _one(spark, trailing_number(F.col("c")), schema, (text,)) == want


def _item(item_id, start, end, quantity="1", barcode="1001"):
    d, h = start.split(" ") if start else (None, None)
    de, he = end.split(" ") if end else (None, None)
    return (item_id, barcode, d, h, de, he, quantity, None, None, None,
            "2025-01-15T20:00:00Z", "2025-01-15T19:00:00Z")


def test_lunch_and_limits(spark):
    rows = [
        _item("1", "15/01/2025 11:59:59", "15/01/2025 13:00:01"),
        _item("2", "15/01/2025 11:00:00", "15/01/2025 13:00:00"),
        _item("3", "15/01/2025 11:00:00", "16/01/2025 09:00:00"),
        _item("4", "15/01/2025 08:00:00", "16/01/2025 08:00:00", "10000", "1234567"),
        _item("5", "15/01/2025 10:00:00", "15/01/2025 08:00:00", "-3"),
        _item("6", "31/02/2025 08:00:00", None, None, "a very long free-text barcode"),
        _item("7", "15/01/2025 08:00:00", "16/01/2025 08:00:01"),
    ]
    log = {r.item_id: r for r in cleaning.clean_work_log(spark.createDataFrame(rows, SNAPSHOT_SCHEMA)).collect()}
    assert round(log[1].hours * 3600) == 2
    assert round(log[2].hours, 6) == 2.0
    assert round(log[3].hours, 6) == 22.0
    assert round(log[4].hours, 6) == 24.0
    assert round(log[5].hours, 6) == -2.0
    assert log[6].started_at is None and log[6].ended_at is None
    assert 7 not in log


def test_quantity_rounds_half_to_even(spark):
    df = spark.createDataFrame([(2.5, 1.0), (3.5, 1.0)], "quantity double, hours double")
    df = df.selectExpr("'1' as order_id", "timestamp_ntz'2025-01-15 08:00:00' as started_at",
                       "timestamp_ntz'2025-01-15 09:00:00' as ended_at", "quantity", "hours")
    assert [r.quantity for r in type_work_log(df).collect()] == [2, 4]
