"""Readers for training and scoring inputs stored as text files or Parquet tables.

Both formats are validated by default: a record with a missing or malformed field fails the job
before training starts. With ``strict=False``, as used by data profiling reports, Parquet tables are
not validated, and an unparseable sign-up date is accepted and results in a null tenure.
Feeds that may contain invalid records or duplicate line numbers go through
``starcast.plans.ingest`` instead.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starcast import schemas
from starcast.cluster import run_concurrently
from starcast.sources import files, parsing
from starcast.sources.lines import Parser, is_parquet, read_lines, store_parsed_lines


def _read_records(
    spark: SparkSession,
    path: str,
    schema: str,
    parse: Parser,
    validate: Parser,
    strict: bool,
) -> DataFrame:
    if is_parquet(path):
        df = spark.read.schema(schema).parquet(path)
        if strict:
            parsing.require_valid(validate(df), path)
        return df
    parsed_df = store_parsed_lines(spark, path, parse)
    parsing.require_valid(parsed_df, path)
    return parsing.accepted(parsed_df).to(StructType.fromDDL(schema))


def read_ratings(
    spark: SparkSession, path: str, strict: bool = True, require_stars: bool = True
) -> DataFrame:
    """Read training ratings from Parquet, or from CSV with or without header lines."""
    parse = partial(
        parsing.parse_ratings, require_stars=require_stars, keep_headers=True
    )
    validate = partial(parsing.judge_ratings, require_stars=require_stars)
    return _read_records(spark, path, schemas.RATINGS, parse, validate, strict)


def read_labelled_pairs(
    spark: SparkSession, path: str, strict: bool = True
) -> DataFrame:
    """Read validation pairs, which use the ratings schema with ``stars`` optional."""
    return read_ratings(spark, path, strict, require_stars=False)


def read_users(
    spark: SparkSession,
    path: str,
    json_keys: Mapping[str, str] | None = None,
    strict: bool = True,
) -> DataFrame:
    """Read user profiles from JSON Lines or Parquet."""
    parse = partial(parsing.parse_users, json_keys=json_keys, require_date=strict)
    validate = partial(parsing.judge_rows, fields=parsing.USER_FIELDS)
    return _read_records(spark, path, schemas.USER_PROFILES, parse, validate, strict)


def read_businesses(
    spark: SparkSession,
    path: str,
    json_keys: Mapping[str, str] | None = None,
    strict: bool = True,
) -> DataFrame:
    """Read business profiles from JSON Lines or Parquet."""
    parse = partial(parsing.parse_businesses, json_keys=json_keys)
    validate = partial(parsing.judge_rows, fields=parsing.BUSINESS_FIELDS)
    return _read_records(
        spark, path, schemas.BUSINESS_PROFILES, parse, validate, strict
    )


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read the pairs to score, keeping duplicates and dropping the header and malformed lines."""
    return parsing.accepted(parsing.parse_pairs(read_lines(spark, path)))


@dataclass(frozen=True)
class TrainingData:
    """The input DataFrames needed to train an ensemble."""

    ratings: DataFrame
    users: DataFrame
    businesses: DataFrame


@dataclass(frozen=True)
class Layout:
    """Overrides for a data folder's default file names and JSON keys.

    ``file_names`` maps an input such as ``ratings`` to its file, and ``json_keys`` maps a profile
    field such as ``member_since`` to its key in the source JSON.
    """

    file_names: Mapping[str, str] = field(default_factory=dict)
    json_keys: Mapping[str, str] = field(default_factory=dict)


class DataFolder:
    """A folder with one entry per input, such as ``ratings.csv`` or ``ratings.parquet``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout | None = None,
        strict: bool = True,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout or Layout()
        self.strict = strict

    def locate(self, name: str) -> str:
        """Return the path of an input, preferring Parquet over text files of the same name."""
        if name in self.layout.file_names:
            return f"{self.path}/{self.layout.file_names[name]}"
        matches = files.glob(self.spark, f"{self.path}/{name}.*")
        matches = [
            path for path in matches if path.endswith(f"/{name}.parquet")
        ] or matches
        if len(matches) != 1:
            raise FileNotFoundError(
                f"expected one {name}.* in {self.path}, found {len(matches)}"
            )
        return matches[0]

    def ratings(self) -> DataFrame:
        """Read the training ratings."""
        return read_ratings(self.spark, self.locate("ratings"), self.strict)

    def holdout(self) -> DataFrame:
        """Read all validation pairs, including unlabelled ones."""
        return read_labelled_pairs(
            self.spark, self.locate("holdout_ratings"), self.strict
        )

    def labelled_holdout(self) -> DataFrame:
        """Read the validation pairs with non-null ``stars``."""
        return self.holdout().filter("stars IS NOT NULL")

    def users(self) -> DataFrame:
        """Read all user profiles, including superseded versions."""
        path = self.locate("user_profiles")
        return read_users(self.spark, path, self.layout.json_keys, self.strict)

    def businesses(self) -> DataFrame:
        """Read all business profiles, including superseded versions."""
        path = self.locate("business_profiles")
        return read_businesses(self.spark, path, self.layout.json_keys, self.strict)

    def training_data(self) -> TrainingData:
        """Read the ratings, user profiles and business profiles concurrently."""
        return TrainingData(
            *run_concurrently(self.spark, self.ratings, self.users, self.businesses)
        )
