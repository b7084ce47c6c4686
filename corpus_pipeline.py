"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns and keep ``n_chars`` consistent with the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from starcast.cluster import ScratchFolder, scratch_scope, eager_shuffle_cleanup
from starcast.llm.boilerplate import remove_boilerplate
from starcast.llm.frames import read_table, nest_columns, unnest_columns
from starcast.llm.near_duplicates import drop_near_duplicates
from starcast.llm.packing import pack_documents
from starcast.llm.quality import QualityFilter
from starcast.llm.secret_scan import SecretScanner


def _unnest_with_updated_text(nested_df: DataFrame) -> DataFrame:
    """Unnest documents, replacing their text with the top-level ``text`` and updating ``n_chars``."""
    return unnest_columns(
        nested_df, text=col("text"), n_chars=length("text").cast("long")
    )


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules. Null and empty texts always fail."""
    return QualityFilter().filter(docs)


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each source's boilerplate lines and drop documents that contain only boilerplate.

    Texts that were already null or blank are left unchanged.
    """
    nested_df = nest_columns(
        docs, doc_id=col("doc_id"), source=col("source"), text=col("text")
    )
    cleaned_df = remove_boilerplate(nested_df, host="source")
    return _unnest_with_updated_text(
        cleaned_df.filter(r"n_removed_lines = 0 OR text RLIKE '\\S'")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the lowest id per group. Texts without words are all kept."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets without dropping any documents. Null texts become empty."""
    return _unnest_with_updated_text(
        SecretScanner().redact(nest_columns(docs, text=col("text")))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, pack its segments into 1024-token sequences and add checksums."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", drop_boilerplate_lines),
    ("near_dedup", keep_one_of_each),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        output_folder = ScratchFolder(spark, name)
        with scratch_scope(), eager_shuffle_cleanup(spark):
            stage(spark, docs, sf_dir).write.parquet(output_folder.path)
        if previous_folder:
            previous_folder.drop()
        docs = spark.read.parquet(output_folder.path)
        previous_folder = output_folder
    return docs
