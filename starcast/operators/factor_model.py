"""Fitted factor models, and scoring of user-business pairs with one or more of them.

    estimate = global mean + user bias + business bias + user factors . business factors

Terms that depend on an id unseen in training are omitted. The sum is clipped to the rating scale.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_remove, col, expr, size, transform, zip_with

from starcast.functions.literals import double_sql
from starcast.functions.scores import array_mean, clamp_rating
from starcast.operators.lookup import join_dimensions
from starcast.schemas import SIDE_KEYS

# The additive components of an estimate.
ESTIMATE_COMPONENTS = ("global_mean", "user_bias", "business_bias", "interaction")


@dataclass(frozen=True)
class FactorModel:
    """A fitted model. ``terms`` has one ``(side, id, n, bias, factors)`` row per training id."""

    global_mean: float
    n_factors: int
    terms: DataFrame

    def side(self, side: str) -> DataFrame:
        """Return one side's ``n``, ``bias`` and ``factors``, keyed by that side's id column."""
        side_df = self.terms.filter(f"side = '{side}'")
        return side_df.selectExpr(f"id AS {SIDE_KEYS[side]}", "n", "bias", "factors")


@dataclass(frozen=True)
class FactorModelSet:
    """Multiple factor models in one table, so scoring takes two joins regardless of model count.

    ``rows`` has one ``(side, id, terms)`` row per id. ``terms`` concatenates each model's bias and
    factors, with nulls for models that did not see the id in training.
    """

    global_means: list[float]
    n_factors: int
    rows: DataFrame

    @classmethod
    def of(cls, models: Sequence[FactorModel]) -> FactorModelSet:
        """Combine models that have the same number of factors."""
        (n_factors,) = {model.n_factors for model in models}
        exprs = ["bias", *(f"factors[{i}]" for i in range(n_factors))]
        if len(models) == 1:
            terms_df = models[0].terms.selectExpr(
                "side", "id", f"array({', '.join(exprs)}) AS terms"
            )
        else:
            tagged_dfs = (
                m.terms.selectExpr("*", f"{index} AS model")
                for index, m in enumerate(models)
            )
            aggs = (
                f"max(IF(model = {m}, {e}, NULL))"
                for m in range(len(models))
                for e in exprs
            )
            terms = expr(f"array({', '.join(aggs)}) AS terms")
            # Ids are unique per model, so map-side aggregation would only widen the shuffled rows.
            partitioned_df = reduce(DataFrame.unionByName, tagged_dfs).repartition(
                "side", "id"
            )
            terms_df = partitioned_df.groupBy("side", "id").agg(terms)
        return cls([model.global_mean for model in models], n_factors, terms_df)

    def in_single_precision(self) -> FactorModelSet:
        """Cast terms to float to halve their size. Lossless for terms produced by a fit."""
        terms = col("terms").cast("array<float>")
        return replace(self, rows=self.rows.withColumn("terms", terms))

    def tables(self) -> dict[str, DataFrame]:
        """Return ``user_terms`` and ``business_terms`` lookup tables; scoring requires both."""
        return {
            side: self.rows.filter(f"side = '{side}'").selectExpr(
                f"id AS {key}", f"terms AS {side}_terms"
            )
            for side, key in SIDE_KEYS.items()
        }

    def join(self, pairs: DataFrame) -> DataFrame:
        """Join the user and business terms onto each pair."""
        return join_dimensions(
            pairs, *((df, SIDE_KEYS[side]) for side, df in self.tables().items())
        )

    def _parts_sql(self, model_index: int | str) -> dict[str, str]:
        """Return SQL for a model's components. ``model_index`` is a literal or a column name."""
        offset = f"{model_index} * {self.n_factors + 1}"
        indices = [f"{offset} + {1 + factor}" for factor in range(self.n_factors)]
        dot_product = " + ".join(
            f"double(user_terms[{i}]) * business_terms[{i}]" for i in indices
        )
        return {
            "user_seen": f"user_terms[{offset}] IS NOT NULL",
            "business_seen": f"business_terms[{offset}] IS NOT NULL",
            "global_mean": f"array({', '.join(map(double_sql, self.global_means))})[{model_index}]",
            "user_bias": f"coalesce(user_terms[{offset}], 0D)",
            "business_bias": f"coalesce(business_terms[{offset}], 0D)",
            "interaction": f"coalesce({dot_product or 'NULL'}, 0D)",
        }

    def part(self, *names: str) -> Column:
        """Return an array with the named component, or the sum of several, for each model."""
        model_exprs = map(self._parts_sql, range(len(self.global_means)))
        return expr(
            f"array({', '.join(' + '.join(exprs[n] for n in names) for exprs in model_exprs)})"
        )

    def estimates(self) -> Column:
        """Return an array with each model's clipped estimate."""
        return transform(
            self.part(*ESTIMATE_COMPONENTS), lambda estimate: clamp_rating(estimate)
        )

    def estimate_of(self, model_column: str) -> Column:
        """Return each row's clipped estimate, evaluating only the model in ``model_column``."""
        exprs = self._parts_sql(model_column)
        return clamp_rating(
            expr(" + ".join(exprs[name] for name in ESTIMATE_COMPONENTS))
        )


def predict_factors(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """Add one model's component columns and ``prediction`` to each pair."""
    model_set = FactorModelSet.of([model])
    components = (
        model_set.part(name)[0].alias(name)
        for name in ("user_seen", "business_seen", *ESTIMATE_COMPONENTS)
    )
    return model_set.join(pairs).select(
        *pairs.columns, *components, model_set.estimates()[0].alias("prediction")
    )


def add_mean_factor_prediction(
    pairs: DataFrame, model_set: FactorModelSet
) -> DataFrame:
    """Add the number of models trained on both ids and the mean clipped estimate of all models."""
    both_seen = zip_with(
        model_set.part("user_seen"), model_set.part("business_seen"), lambda a, b: a & b
    )
    return model_set.join(pairs).select(
        *pairs.columns,
        size(array_remove(both_seen, False)).alias("n_members_knowing"),
        array_mean(model_set.estimates()).alias("factor_mean"),
    )
