"""Rating matrix statistics and the mean-based baseline predictors built on them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    var_pop,
)

from starcast.cluster import materialize
from starcast.functions.literals import double_sql
from starcast.functions.scores import clamp_rating
from starcast.operators.evaluation import mean_stars, summarise_folds
from starcast.operators.lookup import join_dimensions, prune_dimension
from starcast.operators.ordering import get_latest_rows
from starcast.schemas import PAIR_KEY, SIDE_KEYS


def explode_by_side(
    df: DataFrame, *passthrough_cols: str | Column, with_total: bool = False
) -> DataFrame:
    """Explode each row into two ``(side, id)`` rows, one for its user and one for its business.

    ``with_total`` adds a third row with side ``all`` and an empty id.
    """
    id_exprs = {**SIDE_KEYS, "all": "''"} if with_total else SIDE_KEYS
    sides_sql = ", ".join(
        f"struct('{side}' AS side, {key} AS id)" for side, key in id_exprs.items()
    )
    return df.select(expr(f"inline(array({sides_sql}))"), *passthrough_cols)


def rating_matrix_stats(ratings: DataFrame) -> DataFrame:
    """Compute rating count, distinct pairs and mean stars per user, per business and overall."""
    pairs = ratings.groupBy(*PAIR_KEY).agg(
        count("*").alias("n"), F.sum("stars").alias("total")
    )
    return (
        explode_by_side(pairs, "n", "total", with_total=True)
        .groupBy("side", "id")
        .agg(
            F.sum("n").alias("n"),
            count("*").alias("n_pairs"),
            (F.sum("total") / F.sum("n")).alias("mean_stars"),
        )
    )


@dataclass(frozen=True)
class MeanModel:
    """Baseline model holding the global mean rating and the per-user and per-business ``means``."""

    global_mean: Column
    means: dict[str, DataFrame]

    @classmethod
    def fit(cls, ratings: DataFrame) -> MeanModel:
        """Compute the global, per-user and per-business means of ``ratings``."""
        means = {
            side: ratings.groupBy(key).agg(avg("stars").alias(f"{side}_mean"))
            for side, key in SIDE_KEYS.items()
        }
        return cls(mean_stars(ratings), means)

    def materialized(self) -> MeanModel:
        """Return a copy with materialized ``means``, for scoring many batches."""
        return MeanModel(
            self.global_mean, {side: materialize(df) for side, df in self.means.items()}
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``global_mean``, ``user_mean``, ``business_mean`` and a clamped ``additive`` baseline.

        Ids without ratings (``user_seen`` or ``business_seen`` is false) get the global mean.
        """
        dimensions = (
            (prune_dimension(self.means[side], pairs, key), key)
            for side, key in SIDE_KEYS.items()
        )
        joined = join_dimensions(pairs, *dimensions)
        columns = {"global_mean": self.global_mean}
        for side in SIDE_KEYS:
            columns[f"{side}_seen"] = col(f"{side}_mean").isNotNull()
            columns[f"{side}_mean"] = coalesce(f"{side}_mean", self.global_mean)
        additive = col("user_mean") + col("business_mean") - col("global_mean")
        return joined.withColumns(columns).withColumn(
            "additive", clamp_rating(additive)
        )


def mean_fold_metrics(ratings: DataFrame, folds: int) -> DataFrame:
    """Compute per-fold errors of the out-of-fold user mean and business mean predictors.

    The error of a constant prediction follows from a group's count, mean and variance, so the
    ratings are aggregated to one row per id and fold and no join is needed.
    """
    fold_totals = (
        ratings.groupBy("fold")
        .agg(count("*").alias("n"), F.sum("stars").alias("total"))
        .collect()
    )

    def compute_out_of_fold_mean(held_out_fold: int) -> Column:
        train_totals = [row for row in fold_totals if row.fold != held_out_fold]
        fallback = (
            sum(row.total for row in train_totals) / sum(row.n for row in train_totals)
            if train_totals
            else None
        )
        total, n = (
            expr(f"sum(IF(fold = {held_out_fold}, NULL, {column}))").over(
                Window.partitionBy("side", "id")
            )
            for column in ("total", "n")
        )
        return coalesce(total / n, expr(double_sql(fallback)))

    id_fold_stats = (
        explode_by_side(ratings, "fold", "stars")
        .groupBy("side", "id", "fold")
        .agg(
            count("*").alias("n"),
            F.sum("stars").alias("total"),
            var_pop("stars").alias("variance"),
        )
    )
    errors = (
        id_fold_stats.withColumn(
            "estimates", array(*map(compute_out_of_fold_mean, range(folds)))
        )
        .select("*", posexplode("estimates").alias("member", "estimate"))
        .selectExpr(
            "member",
            "concat(side, '_mean') AS family",
            "fold",
            "n",
            "n * (variance + pow(total / n - estimate, 2)) AS squared_error",
        )
    )
    return summarise_folds(errors, folds, [f"{side}_mean" for side in SIDE_KEYS])


def published_averages(users: DataFrame, businesses: DataFrame) -> dict[str, DataFrame]:
    """Return ``published_stars`` and ``review_count`` from each id's latest profile, by side."""
    sources = {"user": (users, "average_stars"), "business": (businesses, "stars")}
    return {
        side: get_latest_rows(
            profiles.selectExpr(
                "line_no",
                SIDE_KEYS[side],
                f"{stars_col} AS published_stars",
                "review_count",
            ),
            SIDE_KEYS[side],
        ).drop("line_no")
        for side, (profiles, stars_col) in sources.items()
    }


def with_published_stars(
    pairs: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    default: float | None = None,
) -> DataFrame:
    """Add ``user_stars`` and ``business_stars``, the published averages from each profile.

    An id without a profile gets ``default`` if given, otherwise the mean over that side's profiles.
    """
    dimensions, imputed_cols = [], {}
    for side, averages in published_averages(users, businesses).items():
        stars_col = f"{side}_stars"
        dimensions.append(
            (
                averages.selectExpr(SIDE_KEYS[side], f"published_stars AS {stars_col}"),
                SIDE_KEYS[side],
            )
        )
        fallback = (
            averages.agg(avg("published_stars")).scalar()
            if default is None
            else lit(default)
        )
        imputed_cols[stars_col] = coalesce(stars_col, fallback)
    return join_dimensions(pairs, *dimensions).withColumns(imputed_cols)
