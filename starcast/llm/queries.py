"""Queries that run each corpus operator with production settings on a table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    btrim,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
)

from starcast.llm.boilerplate import remove_boilerplate
from starcast.llm.bpe import encode_texts
from starcast.llm.frames import read_table
from starcast.llm.hamming_search import find_nearest_codes, sign_code
from starcast.llm.kneser_ney import score_texts, train_language_model
from starcast.llm.main_text import extract_main_text
from starcast.llm.minhash import MinHash
from starcast.llm.near_duplicates import group_near_duplicates
from starcast.llm.packing import pack_documents
from starcast.llm.quality import QualityFilter
from starcast.llm.repeated_spans import remove_repeated_spans
from starcast.llm.secret_scan import KINDS, PATTERN_KINDS, SecretScanner


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on a 90% split."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 10 == 0
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", is_held_out)
    model = train_language_model(docs.filter("NOT held_out"))
    return score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using MinHash over four-word shingles."""
    return group_near_duplicates(
        read_table(spark, sf_dir, "documents"), MinHash(shingle_words=4)
    )


def hamming_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 20th embedding by Hamming distance on sign bits."""
    codes = read_table(spark, sf_dir, "embeddings").withColumn(
        "code", sign_code("embedding")
    )
    return find_nearest_codes(
        codes, codes.filter("vec_id % 20 = 0"), k=10, id_column="vec_id"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, sf_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's findings as ``kind:start:end``; count and hash the regex-based ones."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def to_sortable_match(span: Column) -> Column:
        kind_rank = array_position(lit(list(KINDS)), span["kind"])
        text = concat_ws(":", span["kind"], span["match_start"], span["end"])
        return struct(span["match_start"], kind_rank, text.alias("text"))

    def format_spans(spans: Column) -> Column:
        formatted = sort_array(transform(spans, to_sortable_match))["text"]
        return array_join(formatted, ",")

    findings_df = SecretScanner().find(read_table(spark, sf_dir, "documents"))
    return findings_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def texts_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the boilerplate lines that recur across its source."""
    docs = remove_boilerplate(read_table(spark, sf_dir, "documents"), host="source")
    return docs.select("doc_id", "source", "text", "n_lines", "n_removed_lines")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules for its language and source."""
    return QualityFilter().assess(read_table(spark, sf_dir, "documents"))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's position and checksum."""
    chunks_df = pack_documents(read_table(spark, sf_dir, "documents"))
    return chunks_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return encode_texts(read_table(spark, sf_dir, "documents"), round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids").cast("binary"), lit(b"[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def texts_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and report the removed ranges."""
    docs = remove_repeated_spans(read_table(spark, sf_dir, "documents"))
    return docs.select("doc_id", "text", "n_removed_chars", "removed")
