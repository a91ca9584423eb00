"""Data-quality checks. Each returns the violations; an empty result passes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorline.operators.erp import active_products


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL, with all their columns."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row, with ``n_rows``."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1))


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Distinct non-NULL values of ``column`` outside ``values``, with ``n_rows``."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(column).agg(F.count(F.lit(1)).alias("n_rows")))


@dataclass(frozen=True)
class DataTest:
    """A test declared on a column of a published model: ``not_null``, ``unique`` or ``accepted_values``."""

    model: str
    column: str
    kind: str
    values: tuple = ()

    def violations(self, df: DataFrame) -> DataFrame:
        if self.kind == "accepted_values":
            return check_accepted_values(df, self.column, self.values)
        return {"not_null": check_not_null, "unique": check_unique}[self.kind](df, self.column)


def run_data_tests(tests: tuple[DataTest, ...], models: dict[str, DataFrame]) -> DataFrame:
    """One row per test with its number of violations; a failing test doesn't stop the others."""
    return reduce(DataFrame.unionByName, [
        test.violations(models[test.model]).agg(F.count("*").alias("failures")).select(
            F.lit(test.model).alias("model"), F.lit(test.column).alias("column_name"), F.lit(test.kind).alias("test"),
            "failures", (F.col("failures") == 0).alias("passed")) for test in tests])


def catalog_missing_lookups(products: DataFrame, tax_classes: DataFrame, brands: DataFrame,
                            groups: DataFrame) -> DataFrame:
    """Active products whose tax class, brand or group code is NULL or matches no lookup row."""
    def present(lookup: DataFrame, key: str, alias: str) -> DataFrame:
        return lookup.select(F.col(key).alias(alias)).distinct().withColumn(f"{alias}_found", F.lit(True))

    p = active_products(products).select("Codigo", "Classificacao_Fiscal", "Marca", "Grupo")
    joined = (p.join(present(tax_classes, "Codigo", "tax"), F.col("Classificacao_Fiscal") == F.col("tax"), "left")
              .join(present(brands, "codigo", "brand"), F.col("Marca") == F.col("brand"), "left")
              .join(present(groups, "Codigo", "grp"), F.col("Grupo") == F.col("grp"), "left"))
    flags = joined.select(
        "Codigo",
        F.col("tax_found").isNull().alias("missing_tax"),
        F.col("brand_found").isNull().alias("missing_brand"),
        F.col("grp_found").isNull().alias("missing_group"),
    )
    return flags.where(F.col("missing_tax") | F.col("missing_brand") | F.col("missing_group"))
