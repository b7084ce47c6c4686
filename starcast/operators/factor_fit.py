"""Fit batches of biased matrix factorization models with alternating least squares (ALS).

    loss = sum over ratings of (stars - estimate)^2 + penalty * (both biases^2 + all factors^2)

Spark ML's ALS is not used because it has no bias terms, requires integer ids and fits one model
per run. Here, ensemble members or hyperparameter candidates share each pass over the ratings. This
module handles batching and stopping criteria, ``factor_stages`` defines the shuffles, and
``factor_blocks`` implements the per-task computation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from starcast.cluster import materialize, create_small_df
from starcast.operators.factor_blocks import ModelSpec, term_count
from starcast.operators.factor_model import FactorModelSet, FactorModel
from starcast.operators.factor_stages import BlockedRatings
from starcast.settings import FactorSettings

# Maximum passes per Spark job, and the interval between convergence checks. Between jobs, the
# terms are checkpointed and the job's shuffle files are released.
PASSES_PER_JOB = 5
# A job's shuffle size scales with ratings * passes * terms per id across all its models. That
# product is capped at JOB_VALUES or JOB_WIDTH per rating, whichever is larger.
JOB_VALUES = 75_000_000
JOB_WIDTH = 15

_NO_FOLD = -1


@dataclass(frozen=True)
class FitRequest:
    """A request to fit one model, optionally holding out one fold."""

    settings: FactorSettings
    held_out_fold: int = _NO_FOLD


@dataclass(frozen=True)
class PassMetrics:
    """A model's metrics after one pass. RMSE is computed on clipped estimates."""

    mean_loss: float
    train_rmse: float
    held_out_rmse: float | None


@dataclass
class FitHistory:
    """Per-pass training metrics for one model."""

    n_train: int
    n_held_out: int
    reports: list[PassMetrics] = field(default_factory=list)

    @property
    def n_ratings(self) -> int:
        """Total number of training and held-out ratings."""
        return self.n_train + self.n_held_out

    def record(self, loss: float, train_sse: float, held_out_sse: float) -> None:
        """Append the next pass's metrics, given its total loss and sums of squared errors."""
        held_out_rmse = (
            math.sqrt(held_out_sse / self.n_held_out) if self.n_held_out else None
        )
        self.reports.append(
            PassMetrics(
                loss / self.n_train, math.sqrt(train_sse / self.n_train), held_out_rmse
            )
        )

    def is_finished(self, settings: FactorSettings) -> bool:
        """Return whether the pass limit has been reached or the loss has converged."""
        if len(self.reports) >= settings.passes:
            return True
        if len(self.reports) % PASSES_PER_JOB:
            # Check only at fixed intervals, so a shorter job cannot change when this model stops.
            return False
        previous_loss, last_loss = (metrics.mean_loss for metrics in self.reports[-2:])
        return previous_loss - last_loss <= settings.tolerance * previous_loss

    def after(self, passes: int) -> PassMetrics:
        """Return the metrics after ``passes`` passes, or the final ones if it stopped earlier."""
        return self.reports[min(passes, len(self.reports)) - 1]


@dataclass(frozen=True)
class FactorFits:
    """Results of a multi-model fit, in request order."""

    histories: list[FitHistory]
    _problems: list[ModelSpec]
    _terms: dict[ModelSpec, DataFrame]

    def models(self) -> list[FactorModel]:
        """Return the fitted models. Requires a fit with ``keep_terms=True``."""
        return [self._model(spec) for spec in self._problems]

    def _model(self, spec: ModelSpec) -> FactorModel:
        bias, *factors = spec.term_names
        terms = self._terms[spec].selectExpr(
            "side",
            "id",
            f"{spec.count_name} AS n",
            f"double({bias}) AS bias",
            f"CAST(array({', '.join(factors)}) AS ARRAY<DOUBLE>) AS factors",
        )
        return FactorModel(spec.global_mean, len(factors), terms.filter("n > 0"))

    def bank(self) -> FactorModelSet:
        """Combine the models into one set. Models that finished together already share a table."""
        (n_factors,) = {spec.settings.n_factors for spec in self._problems}
        tables = {id(table): table for table in self._terms.values()}.values()
        union_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tables
        )
        agg_sql = ", ".join(
            f"max(IF({spec.count_name} > 0, {name}, NULL))"
            for spec in self._problems
            for name in spec.term_names
        )
        by_id = union_df.repartition("side", "id").groupBy("side", "id")
        means = [spec.global_mean for spec in self._problems]
        return FactorModelSet(
            means, n_factors, by_id.agg(expr(f"array({agg_sql}) AS terms"))
        )


def _init_histories(
    ratings: DataFrame, requests: Sequence[FitRequest]
) -> dict[ModelSpec, FitHistory]:
    """Build a model spec and an empty history per request from its training mean and count."""
    fold_stats = sorted(
        ratings.groupBy("fold").agg(F.count("*"), F.sum("stars")).collect()
    )
    n_ratings = sum(count for _, count, _ in fold_stats)
    histories = {}
    for index, request in enumerate(requests):
        train_stats = [
            (count, total)
            for fold, count, total in fold_stats
            if fold != request.held_out_fold
        ]
        if not train_stats:
            raise ValueError("a factor model needs at least one rating to learn from")
        n_train, total = map(sum, zip(*train_stats))
        spec = ModelSpec(
            index, request.settings, request.held_out_fold, total / n_train
        )
        histories[spec] = FitHistory(n_train, n_ratings - n_train)
    return histories


def _batch_models(
    problems: Sequence[ModelSpec], job_width: int
) -> list[list[ModelSpec]]:
    """Group consecutive models into batches small enough for one job to run a pass."""
    batches = []
    for spec in problems:
        if not batches or term_count([*batches[-1], spec]) > job_width:
            batches.append([])
        batches[-1].append(spec)
    return batches


def _run_passes(
    packed: BlockedRatings,
    histories: dict[ModelSpec, FitHistory],
    job_width: int,
    keep_terms: bool,
) -> dict[ModelSpec, DataFrame]:
    """Train each model until it finishes, updating ``histories``, and return the fitted terms."""
    prev_active = active = list(histories)
    state = packed.start(active)
    passes_done = 0
    terms = {}
    last_checkpoint = None
    while active:
        last_pass = min(
            (passes_done // PASSES_PER_JOB + 1) * PASSES_PER_JOB,
            passes_done + max(job_width // term_count(active), 1),
            *(spec.settings.passes for spec in active),
        )
        passes = range(passes_done + 1, last_pass + 1)
        checkpoint = packed.advance(state, prev_active, active, passes)
        if last_checkpoint:
            last_checkpoint.drop()
        state = checkpoint.rows
        last_checkpoint = checkpoint
        errors = packed.errors(state)
        for i, spec in enumerate(active * len(passes)):
            histories[spec].record(*errors[3 * i : 3 * i + 3])
        finished = [
            spec for spec in active if histories[spec].is_finished(spec.settings)
        ]
        if finished and keep_terms:
            terms_df = materialize(packed.unpack(state, active, finished))
            terms |= dict.fromkeys(finished, terms_df)
        prev_active, active, passes_done = (
            active,
            [s for s in active if s not in finished],
            last_pass,
        )
    last_checkpoint.drop()
    return terms


def fit_factor_models(
    ratings: DataFrame, requests: Sequence[FitRequest], keep_terms: bool = True
) -> FactorFits:
    """Fit one model per request, batching models so that they share passes over ``ratings``.

    ``ratings`` needs a ``fold`` column if any request holds out a fold. Each model has its own
    global mean and known ids and stops on its own training loss, so held-out ratings cannot leak
    into it. If ``keep_terms`` is false, the result contains histories but no models.
    """
    if "fold" not in ratings.columns:
        ratings = ratings.withColumn("fold", lit(0))
    histories = _init_histories(ratings, requests)
    specs = list(histories)
    n_ratings = histories[specs[0]].n_ratings
    job_width = max(JOB_WIDTH, JOB_VALUES // n_ratings)
    batches = _batch_models(specs, job_width)
    terms = {}
    with closing(
        BlockedRatings(ratings, n_ratings, max(map(term_count, batches)))
    ) as packed:
        for batch in batches:
            terms |= _run_passes(
                packed, {s: histories[s] for s in batch}, job_width, keep_terms
            )
    return FactorFits(list(histories.values()), specs, terms)


def fit_factors(
    ratings: DataFrame, settings: FactorSettings = FactorSettings()
) -> FactorModel:
    """Fit one model on all ``ratings``."""
    return fit_factor_models(ratings, [FitRequest(settings)]).models()[0]


def fit_biases(
    ratings: DataFrame, penalty: float = 0.1, accuracy: float = 3e-5
) -> FactorModel:
    """Fit a bias-only model to within about ``accuracy`` stars of its unique optimum.

    Plain ALS shrinks the error by a factor of 1 / (1 + penalty) per half-pass on any data. This
    determines the optimal over-relaxation factor and its convergence rate (Young, 1954), and
    therefore the number of passes required.
    """
    relaxation = 2 / (1 + math.sqrt(1 - (1 + penalty) ** -2))
    passes = 2
    while passes * (relaxation - 1) ** passes > accuracy:
        passes += 1
    settings = FactorSettings(
        penalty, n_factors=0, passes=passes, tolerance=0.0, relaxation=relaxation
    )
    return fit_factors(ratings, settings)


def loss_curve(
    ratings: DataFrame, holdout: DataFrame, settings: FactorSettings
) -> DataFrame:
    """Return loss and RMSE for each pass up to the limit. Values repeat after convergence."""
    union_df = ratings.withColumn("fold", lit(0)).unionByName(
        holdout.withColumn("fold", lit(1))
    )
    history = fit_factor_models(
        union_df, [FitRequest(settings, held_out_fold=1)]
    ).histories[0]
    pass_metrics = {
        pass_no: history.after(pass_no) for pass_no in range(1, settings.passes + 1)
    }
    return create_small_df(
        ratings.sparkSession,
        (
            (
                pass_no,
                history.n_train,
                history.n_held_out,
                metrics.mean_loss,
                metrics.train_rmse,
                metrics.held_out_rmse,
            )
            for pass_no, metrics in pass_metrics.items()
        ),
        "pass_no INT, n_train BIGINT, n_holdout BIGINT, "
        "mean_loss DOUBLE, train_rmse DOUBLE, holdout_rmse DOUBLE",
    )
