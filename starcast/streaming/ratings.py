"""Streaming jobs for ratings. Late lines are never dropped; redelivered lines are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starcast.operators.baselines import MeanModel, explode_by_side
from starcast.schemas import PAIR_KEY
from starcast.sources import parsing
from starcast.streaming.base import LineStreamJob


def _sum_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(expr(f"sum({c}) AS {c}") for c in df.drop(*keys).columns)
    )


class _RatingStreamJob(LineStreamJob):
    redelivered = True

    def parse(self, lines: DataFrame) -> DataFrame:
        return parsing.parse_ratings(lines)


class LatestRatingsJob(_RatingStreamJob):
    """Maintain each pair's latest rating by ``line_no``, and its rating count in ``n_versions``."""

    def changes(self, records: DataFrame) -> DataFrame:
        return records.selectExpr(
            *PAIR_KEY, "line_no", "stars", "sent_at", "1L AS n_versions"
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*PAIR_KEY).agg(
            *(
                expr(f"max_by({c}, line_no) AS {c}")
                for c in ("line_no", "stars", "sent_at")
            ),
            expr("sum(n_versions) AS n_versions"),
        )


class RatingTotalsJob(_RatingStreamJob):
    """Maintain rating counts and sums per user, per business and overall, seeded by ``ratings``."""

    def __init__(self, spark: SparkSession, folder: str, ratings: DataFrame):
        super().__init__(spark, folder)
        self.table.initialise(self.combine(self.changes(ratings, is_new=False)))

    def changes(self, records: DataFrame, is_new: bool = True) -> DataFrame:
        return explode_by_side(records, "stars", with_total=True).selectExpr(
            "side", "id", "1L AS n", f"bigint({is_new}) AS n_new", "stars AS total"
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return _sum_by(df, "side", "id")

    def read(self) -> DataFrame:
        """Return each group's mean stars, total count ``n`` and streamed count ``n_new``."""
        return self.table.read().selectExpr(
            "side", "id", "n", "n_new", "total / n AS mean_stars"
        )


class ErrorMonitorJob(_RatingStreamJob):
    """Track volume, cold starts and prediction error per send date, to signal when to retrain.

    Incoming ratings are compared with an additive mean baseline fitted on the training ``ratings``.
    The baseline is fixed, so a change in the metrics indicates data drift.
    """

    def __init__(self, spark: SparkSession, folder: str, ratings: DataFrame):
        super().__init__(spark, folder)
        self._model = MeanModel.fit(ratings).materialized()

    def changes(self, records: DataFrame) -> DataFrame:
        return self._model.predict(records).selectExpr(
            "date(sent_at) AS sent_date",
            "1L AS n",
            "bigint(NOT user_seen) AS n_unseen_user",
            "bigint(NOT business_seen) AS n_unseen_business",
            "stars AS total_stars",
            "additive AS total_prediction",
            "pow(stars - additive, 2) AS squared_error",
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return _sum_by(df, "sent_date")

    def read(self) -> DataFrame:
        """Return the daily metrics. Late lines update the day on which they were sent."""
        return self.table.read().selectExpr(
            "sent_date",
            "n",
            "n_unseen_user",
            "n_unseen_business",
            "total_stars / n AS mean_stars",
            "total_prediction / n AS mean_prediction",
            "sqrt(squared_error / n) AS rmse",
        )
