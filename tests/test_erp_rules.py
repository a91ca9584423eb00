"""The ERP extract on rows worked out by hand; each excluded row breaks one rule."""

import datetime as dt
import os

import pytest

from floorline.operators import erp

ISSUED = dt.datetime(2024, 3, 5, 9, 30)
LINE = "Numero bigint, Codigo string, Descr string, Quantidade double, Saldo double, Data_ET timestamp_ntz, Situacao_MRP int, Situacao int"


def line(number, code="A", status=0, mrp=0, due=dt.datetime(2024, 4, 9)):
    return (number, code, "lamp", 10.0, 4.0, due, mrp, status)


@pytest.fixture
def products(spark, data_root):
    """Products that differ from the active ``A`` in one thing each."""
    schema = spark.read.parquet(os.path.join(data_root, "sf0.001", "produtos.parquet")).schema
    base = {"Codigo": "A", "Planejador": 1020, "AXEntrada": 3, "Situacao": 0, "Descricao": "Lamp A", "Referencia": "RA",
            "Classificacao_Fiscal": 1, "Marca": 2, "Grupo": 3, "Produtos_Volume": 12, "Peso_Liquido": 0.5}
    changed = [{}, {"Codigo": "P25", "Planejador": 1025}, {"Codigo": "P30", "Planejador": 1030}, {"Codigo": "P35", "Planejador": 1035},
               {"Codigo": "P10", "Planejador": 1010}, {"Codigo": "PNULL", "Planejador": None}, {"Codigo": "OFF", "Situacao": 1},
               {"Codigo": "AX2", "AXEntrada": 2}, {"Codigo": "AXNULL", "AXEntrada": None}, {"Codigo": "BARE", "Marca": 99, "Grupo": None}]
    return spark.createDataFrame([tuple((base | c).get(f.name) for f in schema) for c in changed], schema)


def test_only_eligible_lines_stay(spark, products):
    lines = [line(1), line(1), line(2, "P25", 1), line(3, "P30", 2, 2), line(4, "P35", due=None), line(9, "OFF"),
             *(line(1, status=status) for status in (3, 4, 9, None)), line(1, mrp=1), line(1, mrp=None),
             line(1, "P10"), line(1, "PNULL"), line(1, "missing"), line(5), line(6), line(7)]
    headers = [*((n, ISSUED) for n in (1, 2, 3, 4, 9)), (5, dt.datetime(2020, 12, 31, 23, 59)), (6, None), (8, ISSUED)]
    found = erp.erp_order_lines(spark.createDataFrame(lines, LINE),
                                spark.createDataFrame(headers, "Numero bigint, Data_EM timestamp_ntz"), products)
    assert found.columns == ["NUMERO", "CODIGO", "DESCRICAO", "QUANTIDADE", "SALDO", "DATA_ENTREGA", "DATA_EMISSAO", "CELULA",
                             "SITUACAO_MRP", "SITUACAO_ORDEM"]
    first = (1, "A", "lamp", 10.0, 4.0, "09/04/2024", "05/03/2024", "CELULA-1", 0, 0)
    assert sorted(map(tuple, found.collect()), key=str) == [
        first, first,
        (2, "P25", "lamp", 10.0, 4.0, "09/04/2024", "05/03/2024", "CELULA-2", 0, 1),
        (3, "P30", "lamp", 10.0, 4.0, "09/04/2024", "05/03/2024", "CELULA-5", 2, 2),
        (4, "P35", "lamp", 10.0, 4.0, None, "05/03/2024", "CELULA-4", 0, 0),
        (9, "OFF", "lamp", 10.0, 4.0, "09/04/2024", "05/03/2024", "CELULA-1", 0, 0)]


def test_active_products_get_their_lookups_once_per_photo(spark, products):
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    found = erp.product_catalog(
        products, table([(1, "9405")], "Codigo bigint, Codigo_Fiscal string"), table([(2, "Line 2")], "codigo bigint, descricao string"),
        table([(3, "Group 3")], "Codigo bigint, Descricao string"),
        table([("A", "a1.jpg"), ("A", None), ("A", "a1.jpg"), ("OFF", "x.jpg"), ("none", "y.jpg")], "Codigo string, Caminho string"))
    rows = {}
    for r in found.collect():
        rows.setdefault(r.CODIGO, []).append(r)
    assert set(rows) == {"A", "P10", "P25", "P30", "P35", "PNULL", "BARE"} and len(found.columns) == 23
    assert sorted((r.FOTO for r in rows["A"]), key=str) == [None, "a1.jpg", "a1.jpg"]
    a, bare = rows["A"][0], rows["BARE"][0]
    assert (a.DESCRICAO, a.LINHA, a.REFERENCIA, a.GRUPO, a.CODIGO_FISCAL, a.QUANTIDADE_EMBALAGEM, a.PESO_PRODUTO) == (
        "Lamp A", "Line 2", "RA", "Group 3", "9405", 12, 0.5)
    assert (bare.LINHA, bare.GRUPO, bare.CODIGO_FISCAL, bare.FOTO, len(rows["BARE"])) == (None, None, "9405", None, 1)
