"""ERP extract: eligible production-order lines, the product catalogue and the
landed order table, then the staged order rows and the order dimension.

Lines and headers are both large and meet in one shuffle on the order number.
The catalogue joins on the product code; AQE broadcasts it when its measured
size allows and otherwise shuffles. Only the code lists (brands, groups, tax
classes) are broadcast explicitly, and only after their size is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Work cell of each production planner; any other planner is "not informed".
PLANNER_CELLS = {1020: "CELULA-1", 1025: "CELULA-2", 1035: "CELULA-4", 1030: "CELULA-5"}
UNKNOWN_CELL = "NAO-INFORMADO"
OPEN_ORDER_STATUSES = (0, 1, 2)
BLOCKED_MRP_STATUS = 1
ERP_DATE_FORMAT = "dd/MM/yyyy"

EXTRACT_COLUMNS = ("NUMERO", "CODIGO", "REFERENCIA", "LINHA", "GRUPO", "QUANTIDADE", "SALDO",
                   "DATA_EMISSAO", "DATA_ENTREGA")


def format_erp_date(ts: Column) -> Column:
    """Render a date or timestamp as ``dd/MM/yyyy`` text; NULL stays NULL."""
    return F.date_format(ts, ERP_DATE_FORMAT)


def parse_erp_date(text: Column) -> Column:
    """Read ``dd/MM/yyyy`` text back as a date; malformed text gives NULL."""
    return F.try_to_date(text, ERP_DATE_FORMAT)


def planner_to_cell(planner: Column, mapping: dict[int, str] | None = None) -> Column:
    """Work cell for a planner code."""
    mapping = mapping or PLANNER_CELLS
    expr = None
    for code, cell in mapping.items():
        expr = (F.when(planner == F.lit(code), F.lit(cell)) if expr is None
                else expr.when(planner == F.lit(code), F.lit(cell)))
    return expr.otherwise(F.lit(UNKNOWN_CELL))


def eligible_line_filter(min_year: int = 2021, planners=tuple(PLANNER_CELLS)) -> Column:
    """Open order status, MRP not blocked, a known planner, issued in ``min_year`` or later.

    A NULL in any of them fails. The year test is written as a lower bound on
    the issue time so that it can be pushed to the scan.
    """
    issued_from = F.lit(f"{min_year}-01-01 00:00:00").cast("timestamp_ntz")
    return (F.col("line.Situacao").isin(*OPEN_ORDER_STATUSES)
            & (F.col("line.Situacao_MRP") != F.lit(BLOCKED_MRP_STATUS))
            & F.col("product.Planejador").isin(*planners)
            & (F.col("header.Data_EM") >= issued_from))


def active_products(products: DataFrame) -> DataFrame:
    """Products open for production: ``AXEntrada = 3`` and ``Situacao = 0``."""
    return products.where((F.col("AXEntrada") == 3) & (F.col("Situacao") == 0))


def erp_order_lines(lines: DataFrame, headers: DataFrame, products: DataFrame,
                    min_year: int = 2021) -> DataFrame:
    """Eligible order lines with text dates and the planner's work cell.

    Repeated lines stay. The filter needs a header and a product, so both left
    joins act as inner joins and Catalyst plans them as such.
    """
    joined = (lines.alias("line")
              .join(headers.alias("header"), F.col("line.Numero") == F.col("header.Numero"), "left")
              .join(products.select("Codigo", "Planejador").alias("product"),
                    F.col("line.Codigo") == F.col("product.Codigo"), "left"))
    return joined.where(eligible_line_filter(min_year)).select(
        F.col("line.Numero").alias("NUMERO"),
        F.col("line.Codigo").alias("CODIGO"),
        F.col("line.Descr").alias("DESCRICAO"),
        F.col("line.Quantidade").alias("QUANTIDADE"),
        F.col("line.Saldo").alias("SALDO"),
        format_erp_date(F.col("line.Data_ET")).alias("DATA_ENTREGA"),
        format_erp_date(F.col("header.Data_EM")).alias("DATA_EMISSAO"),
        planner_to_cell(F.col("product.Planejador")).alias("CELULA"),
        F.col("line.Situacao_MRP").alias("SITUACAO_MRP"),
        F.col("line.Situacao").alias("SITUACAO_ORDEM"),
    )


def product_catalog(products: DataFrame, tax_classes: DataFrame, brands: DataFrame,
                    groups: DataFrame, photos: DataFrame) -> DataFrame:
    """Active products with their lookups: 23 columns, one row per photo.

    A product without photos gives one row with ``FOTO`` NULL; repeated photo
    rows repeat the product.
    """
    p = active_products(products).alias("p")
    tax = tax_classes.select(F.col("Codigo").alias("tax_code"), "Codigo_Fiscal")
    brand = brands.select(F.col("codigo").alias("brand_code"), F.col("descricao").alias("brand_name"))
    group = groups.select(F.col("Codigo").alias("group_code"), F.col("Descricao").alias("group_name"))
    photo = photos.select(F.col("Codigo").alias("photo_code"), "Caminho")
    joined = (p.join(tax, F.col("p.Classificacao_Fiscal") == F.col("tax_code"), "left")
              .join(brand, F.col("p.Marca") == F.col("brand_code"), "left")
              .join(group, F.col("p.Grupo") == F.col("group_code"), "left")
              .join(photo, F.col("p.Codigo") == F.col("photo_code"), "left"))
    return joined.select(
        F.col("p.Codigo").alias("CODIGO"),
        F.col("p.Descricao").alias("DESCRICAO"),
        F.col("brand_name").alias("LINHA"),
        F.col("p.Referencia").alias("REFERENCIA"),
        F.col("p.Complemento").alias("COMPLEMENTO"),
        F.col("group_name").alias("GRUPO"),
        F.col("p.Ean13").alias("CODIGO_BARRAS"),
        F.col("p.Produtos_Volume").alias("QUANTIDADE_EMBALAGEM"),
        F.col("Codigo_Fiscal").alias("CODIGO_FISCAL"),
        F.col("p.Altura").alias("ALTURA_MASTER"),
        F.col("p.Largura").alias("LARGURA_MASTER"),
        F.col("p.Comprimento").alias("COMPRIMENTO_MASTER"),
        F.col("p.Peso_Bruto").alias("PESO_CAIXA_MASTER"),
        F.col("p.embalagemindividualaltura").alias("ALTURA_EMBALAGEM_INDIVIDUAL"),
        F.col("p.embalagemindividuallargura").alias("LARGURA_EMBALAGEM_INDIVIDUAL"),
        F.col("p.embalagemindividualcomprimento").alias("COMPRIMENTO_EMBALAGEM_INDIVIDUAL"),
        F.col("p.embalagemindividualpeso").alias("PESO_EMBALAGEM_INDIVIDUAL"),
        F.col("p.produtoaltura").alias("ALTURA_PRODUTO"),
        F.col("p.produtolargura").alias("LARGURA_PRODUTO"),
        F.col("p.produtocomprimento").alias("COMPRIMENTO_PRODUTO"),
        F.col("p.Peso_Liquido").alias("PESO_PRODUTO"),
        F.col("p.Amperagem").alias("LAMPADA"),
        F.col("Caminho").alias("FOTO"),
    )


def erp_orders_extract(order_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """The landed order table: eligible lines joined to catalogue rows on the product code.

    One row per line and catalogue row (so one per photo); duplicates stay.
    """
    c = catalog.select(F.col("CODIGO").alias("c_code"), "REFERENCIA", "LINHA", "GRUPO")
    return (order_lines.join(c, F.col("CODIGO") == F.col("c_code"), "inner")
            .select("NUMERO", "CODIGO", "REFERENCIA", "LINHA", "GRUPO", "QUANTIDADE", "SALDO",
                    "DATA_EMISSAO", "DATA_ENTREGA"))


def _nulls_last(c: Column) -> Column:
    return F.struct(c.isNull().alias("missing"), c.alias("value"))


def latest_order_row(extract: DataFrame, text_order: bool = False) -> DataFrame:
    """One extract row per order number, the one with the latest issue date.

    Ties go to the smallest CODIGO, then REFERENCIA, LINHA, GRUPO, QUANTIDADE,
    SALDO and DATA_ENTREGA, NULLs last. ``text_order=True`` compares the issue
    date as its ``dd/MM/yyyy`` text instead of as a date. The order number
    becomes decimal text. A hash aggregate with a partial min, not a sort.
    """
    issued = F.col("DATA_EMISSAO") if text_order else parse_erp_date(F.col("DATA_EMISSAO"))
    # Latest first: a missing date ranks last, later dates before earlier ones.
    issue_rank = (F.struct(issued.isNull().alias("missing"),
                           (-F.unix_date(issued)).alias("value")) if not text_order else None)
    rank = F.struct(
        issue_rank if issue_rank is not None else F.lit(0).alias("unused"),
        *[_nulls_last(F.col(c)).alias(c) for c in
          ("CODIGO", "REFERENCIA", "LINHA", "GRUPO", "QUANTIDADE", "SALDO", "DATA_ENTREGA")],
    )
    row = F.struct(*[F.col(c) for c in EXTRACT_COLUMNS])
    if text_order:
        # Text order: greatest text first, so take the max of the text and the min of the rest.
        best_text = extract.groupBy("NUMERO").agg(F.max("DATA_EMISSAO").alias("_best_text"))
        extract = (extract.join(best_text, "NUMERO")
                   .where(F.col("DATA_EMISSAO").eqNullSafe(F.col("_best_text"))))
    best = extract.groupBy("NUMERO").agg(F.min(F.struct(rank.alias("rank"), row.alias("row"))).alias("_b"))
    return best.select(
        F.col("NUMERO").cast("string").alias("NUMERO"),
        *[F.col("_b.row")[c].alias(c) for c in EXTRACT_COLUMNS[1:]],
    )


def order_dimension(latest: DataFrame) -> DataFrame:
    """One row per order with its product, line, group, planned quantity and issue date."""
    return latest.select(
        F.col("NUMERO").cast("string").alias("order_id"),
        F.col("CODIGO").alias("product_code"),
        F.col("REFERENCIA").alias("product_ref"),
        F.col("LINHA").alias("product_line"),
        F.col("GRUPO").alias("product_group"),
        F.col("QUANTIDADE").alias("planned_quantity"),
        parse_erp_date(F.col("DATA_EMISSAO")).alias("issued_on"),
    )
