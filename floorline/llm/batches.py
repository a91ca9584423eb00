"""Run a Python function over Arrow batches of a DataFrame.

Operators that come back to a document's text number the rows as they read
them. Their input must therefore be a stored table, or a projection of one,
which gives its rows in the same partitions each time; store other results
with ``floorline.session.materialize`` first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

import floorline.llm

# Executors get these functions with the job, so the package needn't be installed there.
cloudpickle.register_pickle_by_value(floorline.llm)


def map_stream(df: DataFrame, convert: Callable[[Iterator[dict]], Iterator[dict]], schema: str) -> DataFrame:
    """Map a task's stream of column batches ``{column: list}`` to another such stream of ``schema``."""
    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ({name: b.column(i).to_pylist() for i, name in enumerate(b.schema.names)} for b in batches)
        for out in convert(columns):
            yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def map_blocks(df: DataFrame, convert: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: str) -> DataFrame:
    """Map a task's stream of Arrow batches to column batches of ``schema``, for vectorised code."""
    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in convert(batches):
            yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def map_columns(df: DataFrame, make: Callable[[], Callable[[dict], dict]], schema: str) -> DataFrame:
    """Map each batch by itself.

    ``make`` runs once per task, so what it opens (a tokenizer, a cache) serves
    all batches of the task. The function that it returns may return another
    number of rows than it gets.
    """
    return map_stream(df, lambda batches: map(make(), batches), schema)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def read_table(spark, data_dir: str, name: str) -> DataFrame:
    """One input table of the folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
