"""Score user-business pairs with every ensemble member and blend the tree and factor models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, concat, sqrt, transform, zip_with

from starcast.cluster import repartition_small_input
from starcast.functions.scores import array_mean, blend, clamp_rating
from starcast.operators.factor_model import FactorModelSet, FactorModel
from starcast.operators.features import FeatureTable, build_design_matrix
from starcast.operators.forest import Forest
from starcast.operators.trees import FittedTrees
from starcast.settings import EnsembleSettings


@dataclass(frozen=True)
class EnsembleMember:
    """A tree model and a factor model trained with the same fold held out."""

    tree: GBTRegressionModel
    factors: FactorModel


@dataclass(frozen=True)
class Ensemble:
    """Tree and factor models, in fold order, with the business features they were trained on.

    User features are not stored because scoring always reads them from the latest profiles.
    """

    settings: EnsembleSettings
    businesses: FeatureTable
    trees: Forest | FittedTrees
    factors: FactorModelSet

    @classmethod
    def of(
        cls,
        settings: EnsembleSettings,
        businesses: FeatureTable,
        members: Sequence[EnsembleMember],
        factor_set: FactorModelSet | None = None,
    ) -> Ensemble:
        """Build an ensemble from newly fitted members, reusing ``factor_set`` if provided."""
        factors = factor_set or FactorModelSet.of(
            [member.factors for member in members]
        )
        return cls(
            settings,
            businesses,
            FittedTrees([member.tree for member in members]),
            factors,
        )

    def _design(
        self, pairs: DataFrame, users: FeatureTable, *user_tables: DataFrame
    ) -> DataFrame:
        factor_tables = self.factors.tables()
        extra_tables = factor_tables | {"user": [factor_tables["user"], *user_tables]}
        design_matrix = build_design_matrix(pairs, users, self.businesses, extra_tables)
        return repartition_small_input(
            design_matrix.drop(*users.names, *self.businesses.names), source=pairs
        )

    def score(
        self, pairs: DataFrame, users: FeatureTable, *user_tables: DataFrame
    ) -> DataFrame:
        """Add ``prediction`` and its intermediate columns to each pair.

        These are ``has_user``, ``has_business``, ``features``, the user and business factor terms,
        the per-member ``tree_estimates`` and ``factor_estimates``, ``factor_mean`` and
        ``tree_mean``. Pairs are shuffled at most once per join key, and unselected columns are
        pruned. Any ``user_tables`` are also joined in and must have one row per ``user_id``.
        """
        estimates = self.trees.with_estimates(self._design(pairs, users, *user_tables))
        return self._blended(
            estimates.withColumn("factor_estimates", self.factors.estimates())
        )

    def rescore(self, scored: DataFrame, user_features: Column) -> DataFrame:
        """Rescore the output of ``score`` with a new user feature array, without a join."""
        business_width = len(self.businesses.names)
        features = concat(
            user_features, F.slice("features", -business_width, business_width)
        )
        return self._blended(
            self.trees.with_estimates(scored.withColumn("features", features))
        )

    def _blended(self, estimates: DataFrame) -> DataFrame:
        blended = blend(
            col("factor_mean"), col("tree_mean"), self.settings.blend_weight
        )
        means = {
            "factor_mean": array_mean(col("factor_estimates")),
            "tree_mean": array_mean(col("tree_estimates")),
        }
        return estimates.withColumns(means).withColumn(
            "prediction", clamp_rating(blended)
        )

    def score_out_of_fold(self, ratings: DataFrame, users: FeatureTable) -> DataFrame:
        """Add tree and factor estimates from the saved member that held out each row's ``fold``."""
        return self._design(ratings, users).select(
            *ratings.columns,
            self.trees.estimate_of(col("fold")).alias("tree_estimate"),
            self.factors.estimate_of("fold").alias("factor_estimate"),
        )


def with_spread(scored: DataFrame, blend_weight: float) -> DataFrame:
    """Add ``spread``, the population standard deviation of the per-member blended estimates."""
    member_blends = zip_with(
        "factor_estimates", "tree_estimates", lambda f, t: blend(f, t, blend_weight)
    )
    mean_blend = blend(col("factor_mean"), col("tree_mean"), blend_weight)
    squared_deviations = transform(
        member_blends, lambda value: F.pow(value - mean_blend, 2)
    )
    return scored.withColumn("spread", sqrt(array_mean(squared_deviations)))


def with_max_estimate_diff(
    scored: DataFrame, other: DataFrame, output_col: str
) -> DataFrame:
    """Add each row's maximum absolute difference in member estimates between two scoring runs."""
    estimates = concat("tree_estimates", "factor_estimates")
    joined = scored.join(other.select("line_no", estimates.alias("_other")), "line_no")
    abs_diffs = zip_with(estimates, "_other", lambda a, b: F.abs(a - b))
    return joined.withColumn(output_col, array_max(abs_diffs)).drop("_other")
