"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from starcast.cluster import materialize, estimate_source_bytes, eager_shuffle_cleanup
from starcast.llm.words import SLICE_BYTES, slice_by_bytes

# Composite key that identifies a document, even if its id is null or duplicated.
ROW_KEY = ["id_key", "content_key"]

# Tables in this size range benefit from several tasks, but are too small for Spark to split files.
_REPARTITION_BYTE_RANGE = range(512 << 10, 64 << 20)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read Parquet table ``name`` from ``folder``, repartitioning if it would leave cores idle."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    if (
        estimate_source_bytes(df) in _REPARTITION_BYTE_RANGE
        and len(df.inputFiles()) < parallelism
    ):
        return df.repartition(parallelism)
    return df


def clean_text(column: str) -> Column:
    """Cast a column to valid UTF-8 text, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def row_key(id_column: str, *content_columns: str | Column) -> dict[str, Column]:
    """Build the non-null ``ROW_KEY`` columns by hashing the id and ``content_columns``."""
    hash_inputs = [
        expr for column in content_columns for expr in (isnull(column), column)
    ]
    return {"id_key": xxhash64(id_column), "content_key": xxhash64(*hash_inputs)}


def nest_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct and add ``temp_columns``, avoiding name collisions."""
    return rows.select(
        struct("*").alias("row"), *(c.alias(n) for n, c in temp_columns.items())
    )


def unnest_columns(rows: DataFrame, **output_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct, adding ``output_columns`` or replacing same-named columns."""
    row = col("row")
    for name, column in output_columns.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def batched_text_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``kernel`` to text batches of about ``max_bytes`` each."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slice_by_bytes(texts, max_bytes):
                yield kernel(texts[batch_slice])

    return arrow_udf(apply_kernel, return_type)


def with_kernel_columns(
    rows: DataFrame,
    text_column: str,
    kernel: Callable[[pa.Array], list],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``; ``kernel`` maps a batch of texts to one array per column."""
    field_names = StructType.fromDDL(schema).names
    kernel_udf = batched_text_udf(
        lambda texts: pa.StructArray.from_arrays(kernel(texts), field_names),
        schema,
        max_bytes,
    )
    nested_df = nest_columns(rows, result=kernel_udf(clean_text(text_column)))
    return unnest_columns(
        nested_df, **{name: col("result")[name] for name in field_names}
    )


def settle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and clean up the upstream shuffle files."""
    with eager_shuffle_cleanup(rows.sparkSession):
        return materialize(rows)
