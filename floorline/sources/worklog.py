"""The shop-floor work-log list: snapshot items and change-feed pages.

A list item is a bag of text fields. The snapshot holds one column per field;
change-feed pages hold, per page, an array of item revisions whose fields are
name/value pairs, with names in any case. Both are read with explicit schemas,
so a missing column or a renamed field shows up as NULL instead of a schema
drift.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The list's fields, in the order used to compare revisions.
LIST_FIELDS = (
    "ID", "OrdemProducao", "Data", "Hora", "DataSaida", "HoraSaida", "Quantidade",
    "TipoMovimento", "TipoSaida", "Celula", "Modified", "Created",
)

SNAPSHOT_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in LIST_FIELDS])

FIELD_PAIR = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
])
ITEM_REVISION = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("eTag", T.StringType()),
    T.StructField("fields", T.ArrayType(FIELD_PAIR)),
])
PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("next_link", T.StringType()),
    T.StructField("value", T.ArrayType(ITEM_REVISION)),
])

# A page as the list's web interface returns it: fields keyed by name.
JSON_PAGE_SCHEMA = T.StructType([
    T.StructField("value", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("eTag", T.StringType()),
        T.StructField("fields", T.MapType(T.StringType(), T.StringType())),
    ]))),
    T.StructField("@odata.nextLink", T.StringType()),
])


def read_snapshot(spark: SparkSession, path: str, id_type: str = "string") -> DataFrame:
    """Read landed list items as text, one column per field; some lists store the ID as ``id_type``."""
    schema = T.StructType([T.StructField("ID", T._parse_datatype_string(id_type)), *SNAPSHOT_SCHEMA.fields[1:]])
    return spark.read.schema(schema).parquet(path).withColumn("ID", F.col("ID").cast("string"))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read landed change-feed pages (Parquet) with the explicit nested schema."""
    return spark.read.schema(PAGE_SCHEMA).parquet(path)


def json_items(value: Column) -> Column:
    """The items of a JSON page in the shape of :func:`read_pages`."""
    return F.transform(value, lambda item: F.struct(
        item["id"].alias("id"),
        item["eTag"].alias("eTag"),
        F.transform(F.map_entries(item["fields"]),
                    lambda e: F.struct(e["key"].alias("name"), e["value"].alias("value"))).alias("fields"),
    ))


def read_json_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read raw JSON pages as fetched from the list's web interface.

    Each file holds one page; the result has the same shape as
    :func:`read_pages`, with ``fetched_at`` taken from the file's modification
    time and ``page_id`` from a hash of the file name.
    """
    raw = (spark.read.schema(JSON_PAGE_SCHEMA).option("multiLine", True).json(path)
           .select("*", F.col("_metadata.file_path").alias("_file"),
                   F.col("_metadata.file_modification_time").alias("_mtime")))
    return raw.select(
        F.xxhash64("_file").alias("page_id"),
        F.col("_mtime").alias("fetched_at"),
        F.col("`@odata.nextLink`").alias("next_link"),
        json_items(F.col("value")).alias("value"),
    )


def page_items(pages: DataFrame) -> DataFrame:
    """One row per delivered item revision, one text column per list field.

    A page landed twice yields its items twice; a NULL or empty ``value``
    yields nothing.
    """
    return item_fields(pages.select("page_id", "fetched_at", F.explode("value").alias("item")), "page_id", "fetched_at")


def item_fields(revisions: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep``, then ``item_id`` and the list fields of the column ``item``.

    A field's value is that of the first name/value pair whose name equals the
    field name ignoring case; values are verbatim and unknown names are
    ignored. Names are upper-cased once per item (the only lambda, which Spark
    interprets row by row); each field is then found with ``array_position``,
    which is code-generated.
    """
    names = F.transform(F.col("item.fields"), lambda pair: F.upper(pair["name"]))
    values = F.col("item.fields.value")

    def field(name: str) -> Column:
        return F.get(values, F.array_position(F.col("_names"), name.upper()).cast("int") - 1)

    return (revisions.select(*keep, "item", names.alias("_names"))
            .select(*keep, F.col("item.id").alias("item_id"), *[field(name).alias(name) for name in LIST_FIELDS]))


def feed_revisions(pages: DataFrame) -> DataFrame:
    """Item revisions from pages as list rows (the snapshot's twelve text columns).

    The item key falls back to the revision's own id when its ``ID`` field is
    absent.
    """
    items = page_items(pages)
    return items.select(
        F.coalesce(F.col("ID"), F.col("item_id")).alias("ID"),
        *[F.col(name) for name in LIST_FIELDS[1:]],
    )
