"""Cross-validated hyperparameter search and learning curves for boosted trees.

Holdout ratings are used only for evaluation, never for model selection.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from statistics import fmean
from typing import Generic, TypeVar, get_type_hints

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.cluster import create_small_df
from starcast.functions.scores import rmse
from starcast.operators.boosting import TreeRequest
from starcast.operators.factor_fit import FitRequest, fit_factor_models, fit_factors
from starcast.operators.factor_model import FactorModel, predict_factors
from starcast.operators.forest import Forest
from starcast.operators.ordering import assign_folds
from starcast.operators.trees import TreeTrainer, predict_trees, staged_rmse
from starcast.settings import SEED, FactorSettings, TreeSettings

Settings = TypeVar("Settings", TreeSettings, FactorSettings)
Model = TypeVar("Model", GBTRegressionModel, FactorModel)

TUNING_FOLDS = 5

# Hyperparameter values for a full grid search.
TREE_GRID = {
    "max_depth": (3, 5, 7),
    "min_leaf_rows": (1, 3, 5),
    "row_sample": (0.8, 0.9, 1.0),
    "column_sample": (0.8, 0.9, 1.0),
    "learning_rate": (0.01, 0.1, 0.2),
    "trees": (100, 200, 500),
}
FACTOR_GRID = {"penalty": (0.02, 0.1), "n_factors": (2, 5, 10), "passes": (5, 20, 50)}


@dataclass(frozen=True)
class GridSearchResult(Generic[Settings, Model]):
    """Per-candidate results, the best settings, and their model refitted on all ratings."""

    candidates: DataFrame
    winner: Settings
    model: Model


def expand_grid(
    base_settings: Settings, grid: Mapping[str, Sequence]
) -> list[Settings]:
    """Return a copy of ``base_settings`` for every distinct combination of the grid's values."""
    combinations = product(*grid.values())
    return list(
        dict.fromkeys(
            replace(base_settings, **dict(zip(grid, values))) for values in combinations
        )
    )


def _select_and_refit_best(
    spark: SparkSession,
    fold_errors: Mapping[Settings, list[float]],
    param_names: Collection[str],
    metric: str,
    n_rows: int,
    refit: Callable[[Settings], Model],
    predict_holdout: Callable[[Model], DataFrame],
) -> GridSearchResult[Settings, Model]:
    """Refit the candidate with the lowest mean error and evaluate it on the holdout set.

    Ties go to the first candidate. The result lists each candidate's ``param_names`` and errors.
    """
    best = min(fold_errors, key=lambda candidate: fmean(fold_errors[candidate]))
    model = refit(best)
    holdout_rmse = predict_holdout(model).agg(rmse(col("prediction"))).first()[0]
    rows = [
        (
            *(getattr(candidate, name) for name in param_names),
            n_rows,
            errors,
            fmean(errors),
            candidate == best,
            holdout_rmse if candidate == best else None,
        )
        for candidate, errors in fold_errors.items()
    ]
    param_types = get_type_hints(type(best))
    schema_fields = [
        *(
            f"{name} {'INT' if param_types[name] is int else 'DOUBLE'}"
            for name in param_names
        ),
        f"n BIGINT, fold_{metric} ARRAY<DOUBLE>, mean_{metric} DOUBLE",
        "is_best BOOLEAN, holdout_rmse DOUBLE",
    ]
    return GridSearchResult(
        create_small_df(spark, rows, ", ".join(schema_fields)), best, model
    )


def tune_trees(
    design: DataFrame,
    holdout_design: DataFrame,
    grid: Mapping[str, Sequence] = TREE_GRID,
    base_settings: TreeSettings = TreeSettings(),
) -> GridSearchResult[TreeSettings, GBTRegressionModel]:
    """Cross-validate every candidate on the ``fold`` column of ``design``, by mean squared error.

    Candidates that differ only in their number of trees are evaluated as prefixes of a single fit.
    """
    candidates = expand_grid(base_settings, grid)
    max_trees = max(candidate.trees for candidate in candidates)
    fold_sizes = dict(sorted(design.groupBy("fold").count().collect()))
    fit_settings = dict.fromkeys(replace(c, trees=max_trees) for c in candidates)
    n_rows = sum(fold_sizes.values())
    trainer = TreeTrainer(design, n_rows)
    staged_mse = trainer.staged_fold_mse(
        [TreeRequest(*args) for args in product(fit_settings, fold_sizes)]
    )
    fold_errors = {
        c: [
            staged_mse[TreeRequest(replace(c, trees=max_trees), fold)][c.trees - 1]
            for fold in fold_sizes
        ]
        for c in candidates
    }
    return _select_and_refit_best(
        design.sparkSession,
        fold_errors,
        {**TREE_GRID, **grid},
        "mse",
        n_rows,
        trainer.fit,
        partial(predict_trees, holdout_design),
    )


def tune_factors(
    ratings: DataFrame,
    holdout: DataFrame,
    grid: Mapping[str, Sequence] = FACTOR_GRID,
    base_settings: FactorSettings = FactorSettings(),
    folds: int = TUNING_FOLDS,
    seed: int = SEED,
) -> GridSearchResult[FactorSettings, FactorModel]:
    """Cross-validate every candidate on shuffled folds, by root mean squared error.

    All candidates and folds are trained and evaluated in the same passes over the ratings.
    Candidates that differ only in their number of passes share one fit.
    """
    candidates = expand_grid(base_settings, grid)
    max_passes = max(candidate.passes for candidate in candidates)
    fit_settings = dict.fromkeys(replace(c, passes=max_passes) for c in candidates)
    requests = [
        FitRequest(settings, fold)
        for settings, fold in product(fit_settings, range(folds))
    ]
    ratings_with_folds = assign_folds(ratings, folds, seed)
    histories = fit_factor_models(
        ratings_with_folds, requests, keep_terms=False
    ).histories
    history_by_request = dict(zip(requests, histories))
    if not all(history.n_held_out for history in history_by_request.values()):
        raise ValueError(f"{folds} folds need at least {folds} ratings")
    fold_errors = {
        c: [
            history_by_request[FitRequest(replace(c, passes=max_passes), fold)]
            .after(c.passes)
            .held_out_rmse
            for fold in range(folds)
        ]
        for c in candidates
    }
    return _select_and_refit_best(
        ratings.sparkSession,
        fold_errors,
        {**FACTOR_GRID, **grid},
        "rmse",
        histories[0].n_ratings,
        partial(fit_factors, ratings),
        partial(predict_factors, holdout),
    )


def tree_learning_curve(
    design: DataFrame, holdout_design: DataFrame, model: GBTRegressionModel | Forest
) -> DataFrame:
    """Return a model's training and holdout RMSE after each boosting iteration."""
    n_train = design.count()
    n_holdout = holdout_design.count()
    train_rmse = staged_rmse(design, model)
    holdout_rmse = (
        staged_rmse(holdout_design, model) if n_holdout else [None] * len(train_rmse)
    )
    best_index = holdout_rmse.index(min(holdout_rmse)) if n_holdout else None
    return create_small_df(
        design.sparkSession,
        (
            (i + 1, n_train, n_holdout, train_rmse[i], holdout_rmse[i], i == best_index)
            for i in range(len(train_rmse))
        ),
        "trees INT, n_train BIGINT, n_holdout BIGINT, train_rmse DOUBLE, holdout_rmse DOUBLE, "
        "is_best BOOLEAN",
    )
