"""Test reports on a saved ensemble by recomputing them in pandas from member predictions."""

import numpy as np
import pandas as pd
import pytest

from starcast.cluster import materialize
from starcast.operators.ensemble import with_spread
from starcast.queries import workspace
from starcast.queries.workspace import Workspace
from starcast.schemas import SIDE_KEYS
from starcast.sources.files import exists
from starcast.sources.inputs import read_pairs
from tests.support import (
    FEW_TREES_OPTIONS,
    to_sorted_pandas,
    mean_rmse,
    rmse,
    table,
)


@pytest.fixture(scope="module")
def data(spark, data_dir):
    return Workspace(spark, data_dir, FEW_TREES_OPTIONS)


@pytest.fixture(scope="module")
def holdout(data):
    return to_sorted_pandas(with_spread(data.score(data.holdout()), 0.2), "line_no")


def test_predictions_blend_ten_members_per_model_family(data_dir, holdout):
    tree_preds = np.stack(holdout.tree_estimates)
    factor_preds = np.stack(holdout.factor_estimates)
    assert (
        tree_preds.shape
        == factor_preds.shape
        == (len(table(data_dir, "holdout_ratings")), 10)
    )
    assert (
        np.isfinite(tree_preds).all()
        and factor_preds.min() >= 1
        and factor_preds.max() <= 5
    )
    blended_preds = 0.2 * factor_preds + 0.8 * tree_preds
    np.testing.assert_allclose(
        holdout.prediction, blended_preds.mean(axis=1).clip(1, 5)
    )
    np.testing.assert_allclose(holdout.spread, blended_preds.std(axis=1))
    assert holdout.groupby(list(SIDE_KEYS.values())).prediction.nunique().max() == 1
    for column in ("prediction", "tree_mean", "factor_mean"):
        assert rmse(holdout.stars, holdout[column]) < 0.9 * mean_rmse(data_dir)


def test_temporary_training_tables_are_deleted_before_scoring(
    spark, odd_dir, monkeypatch
):
    temp_files = []
    monkeypatch.setattr(
        workspace,
        "fit_ensemble",
        lambda data, *_: temp_files.extend(materialize(data.ratings).inputFiles()),
    )
    Workspace(spark, odd_dir).saved_ensemble()
    assert temp_files and not any(exists(spark, path) for path in temp_files)
