"""ERP production-order and catalogue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Table name -> file stem in a folder of Parquet tables.
ERP_TABLES = ("ords1", "ords2", "produtos", "fotos_produtos", "class_fiscal", "marcas", "grupos")


def read_erp_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The ERP tables landed as ``<data_dir>/<name>.parquet``."""
    return {name: spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ERP_TABLES}


def read_sql_source(spark: SparkSession, url: str, relation: str,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None,
                    properties: dict | None = None, fetch_size: int = 10000) -> DataFrame:
    """Read a table or a parenthesised query from a database over JDBC.

    With ``partition_column`` the read is split into ``num_partitions``
    parallel range queries between ``lower_bound`` and ``upper_bound`` (rows
    outside the bounds still land in the first or last split). Filters and
    column selections applied afterwards are pushed into the queries.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", relation)
              .option("fetchsize", str(fetch_size)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()
