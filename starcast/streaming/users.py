"""Incrementally update user features from a stream of profile updates."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.operators.features import (
    FeatureTable,
    user_feature_columns,
    user_features,
)
from starcast.operators.ordering import get_latest_rows
from starcast.schemas import USER_FEATURES
from starcast.sources import parsing
from starcast.streaming.base import LineStreamJob

# Tenure is stored as of this date and offset on read, so stored rows never become stale.
_TENURE_EPOCH = date(1970, 1, 1)


class UserFeaturesJob(LineStreamJob):
    """Maintain one feature row per user, seeded by ``profiles``.

    Streamed profiles override the initial one, and the highest ``line_no`` takes precedence
    regardless of arrival order. ``delivered_line_no`` is that number, or null for an initial profile.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        profiles: DataFrame,
        json_keys: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, folder)
        self._json_keys = json_keys
        initial_df = user_features(profiles, _TENURE_EPOCH)
        self.table.initialise(
            initial_df.selectExpr(
                "user_id", "bigint(NULL) AS delivered_line_no", *USER_FEATURES
            )
        )

    def parse(self, lines: DataFrame) -> DataFrame:
        return parsing.parse_users(lines, self._json_keys)

    def changes(self, records: DataFrame) -> DataFrame:
        line_no = col("line_no").alias("delivered_line_no")
        return records.select("user_id", line_no, *user_feature_columns(_TENURE_EPOCH))

    def combine(self, df: DataFrame) -> DataFrame:
        return get_latest_rows(df, "user_id", order="coalesce(delivered_line_no, -1)")

    def read(self, as_of: date | None = None) -> DataFrame:
        """Return the features with tenure computed at ``as_of``, which defaults to today."""
        offset_days = ((as_of or date.today()) - _TENURE_EPOCH).days
        return self.table.read().withColumn(
            "tenure_days", col("tenure_days") + offset_days
        )

    def feature_table(self, as_of: date | None = None) -> FeatureTable:
        """Return the features and their means, for use with ``Ensemble.score``."""
        return FeatureTable.of("user", self.read(as_of).drop("delivered_line_no"))
