"""A hand-worked example: three orders, thirteen work-log items, today = 2025-01-15.

Every value below is made up for the tests. The expected results were worked
out by hand from the rules (see test_golden.py).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from floorline.sources.worklog import LIST_FIELDS, PAGE_SCHEMA

AS_OF = dt.date(2025, 1, 15)

# (ID, barcode, start date, start time, end date, end time, quantity)
ITEMS = [
    ("1", "O1001#1#1O", "14/01/2025", "08:00:00", "14/01/2025", "10:00:00", "40"),
    ("2", "O1001#1#2", "15/01/2025", "11:00:00", "15/01/2025", "14:00:00", "20"),
    ("3", "1002", "15/01/2025", "12:00:00", "15/01/2025", "13:30:00", "30"),
    ("4", "1002", "15/01/2025", "12:00:00", "15/01/2025", "13:30:00", "2.5"),
    ("5", "1001", "15/01/2025", "15:00:00", None, None, None),
    ("6", "1003", "30/12/2024", "08:00:00", "30/12/2024", "09:00:00", "10"),
    ("7", "1002", "13/01/2025", "08:00:00", "14/01/2025", "08:00:01", "5"),
    ("8", "1002", "13/01/2025", "08:00:00", "13/01/2025", "09:00:00", "10001"),
    ("9", "1001#1#3", "13/01/2025", "08:00:00", "13/01/2025", "09:00:00", "5"),
    ("10", "9999", "15/01/2025", "16:00:00", "15/01/2025", "17:00:00", "7"),
    ("11", "1002", "15/01/2025", "07:00:00", None, None, "5"),
    ("12", "1002", "14/01/2025", "09:00:00", "14/01/2025", "10:00:00", "abc"),
    ("13", "1001", "31/02/2025", "08:00:00", "14/01/2025", "09:00:00", "5"),
]


def snapshot_rows():
    rows = []
    for item_id, barcode, d, h, de, he, q in ITEMS:
        closed = de is not None
        rows.append((item_id, barcode, d, h, de, he, q, "Saída" if closed else "Entrada",
                     "Total" if closed else None, "celula-1",
                     f"2025-01-15T20:00:{int(item_id):02d}Z", "2025-01-15T19:00:00Z"))
    return rows


def write_tables(spark: SparkSession, folder: str, produtos_schema: T.StructType) -> str:
    """Write the example's raw tables as ``<folder>/<name>.parquet``; returns the folder."""
    snapshot_schema = T.StructType([T.StructField(n, T.StringType()) for n in LIST_FIELDS])
    tables = {
        "shop_entries": spark.createDataFrame(snapshot_rows(), snapshot_schema),
        "entry_pages": spark.createDataFrame([], PAGE_SCHEMA),
        "ords1": spark.createDataFrame(
            [(1001, dt.datetime(2025, 1, 2)), (1002, dt.datetime(2025, 1, 10)),
             (1003, dt.datetime(2024, 12, 20))],
            "Numero bigint, Data_EM timestamp_ntz"),
        "ords2": spark.createDataFrame(
            [(1001, "P1", "line", 100.0, 40.0, dt.datetime(2025, 1, 20), 0, 0),
             (1001, "P1", "line", 100.0, 40.0, dt.datetime(2025, 1, 20), 0, 0),
             (1002, "P2", "line", 50.0, 18.0, dt.datetime(2025, 1, 25), 0, 1),
             (1003, "P3", "line", 20.0, 10.0, dt.datetime(2025, 1, 5), 0, 2)],
            "Numero bigint, Codigo string, Descr string, Quantidade double, Saldo double, "
            "Data_ET timestamp_ntz, Situacao_MRP int, Situacao int"),
        "class_fiscal": spark.createDataFrame([(1, "9405.10.00")], "Codigo bigint, Codigo_Fiscal string"),
        "marcas": spark.createDataFrame([(1, "L1"), (2, "L2")], "codigo bigint, descricao string"),
        "grupos": spark.createDataFrame([(1, "G1"), (2, "G2")], "Codigo bigint, Descricao string"),
        "fotos_produtos": spark.createDataFrame([], "Codigo string, Caminho string"),
    }
    products = []
    for code, ref, brand, group in (("P1", "REF-A", 1, 1), ("P2", "REF-B", 1, 2), ("P3", "REF-A", 2, 1)):
        values = {f.name: None for f in produtos_schema}
        values.update(Codigo=code, Referencia=ref, Marca=brand, Grupo=group, Planejador=1020,
                      Classificacao_Fiscal=1, AXEntrada=3, Situacao=0)
        products.append(tuple(values[f.name] for f in produtos_schema))
    tables["produtos"] = spark.createDataFrame(products, produtos_schema)
    for name, df in tables.items():
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
