"""Tests for the factor model: NumPy reference checks, fit invariance and resource usage."""

import re
import tracemalloc
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from starcast.cluster import get_shared_folder, create_small_df
from starcast.operators import factor_blocks, factor_fit, factor_stages, tuning
from starcast.operators.factor_fit import FitRequest, fit_factor_models
from starcast.operators.factor_model import (
    FactorModelSet,
    FactorModel,
    add_mean_factor_prediction,
    predict_factors,
)
from starcast.operators.ordering import assign_folds
from starcast.plans.upsert import add_new_users
from starcast.queries.workspace import Workspace
from starcast.schemas import RATINGS, SIDE_KEYS
from starcast.settings import FactorSettings
from starcast.sources.model_store import load_factor_model, save_factor_model
from tests.support import (
    assert_same_rows,
    to_sorted_pandas,
    mean_rmse,
    get_physical_plan,
    rmse,
    table,
)

FACTORS_SCHEMA = "side STRING, id STRING, n BIGINT, bias DOUBLE, factors ARRAY<DOUBLE>"


def get_weight_matrix(weights: pd.DataFrame, side: str, ids) -> np.ndarray:
    """Return ``[bias, *factors]`` for each of ``ids``, with zeros for IDs not in the model."""
    side_weights = weights[weights.side == side]
    matrix = pd.DataFrame(
        np.column_stack([side_weights.bias, np.stack(side_weights.factors)]),
        index=side_weights.id,
    )
    return matrix.reindex(ids, fill_value=0.0).to_numpy()


def estimates(
    weights: pd.DataFrame, global_mean: float, pairs: pd.DataFrame
) -> np.ndarray:
    p, q = (
        get_weight_matrix(weights, side, pairs[key]) for side, key in SIDE_KEYS.items()
    )
    return global_mean + p[:, 0] + q[:, 0] + (p[:, 1:] * q[:, 1:]).sum(axis=1)


def solve_least_squares(
    partner_weights: np.ndarray, centred_stars: np.ndarray
) -> tuple[np.ndarray, float]:
    """Solve the ridge regression for one ID with NumPy and return its weights and loss."""
    n_weights = partner_weights.shape[1]
    x = np.column_stack([np.ones(len(partner_weights)), partner_weights[:, 1:]])
    x = np.vstack([x, np.sqrt(0.1 * len(partner_weights)) * np.eye(n_weights)])
    solution, (loss,), *_ = np.linalg.lstsq(
        x, np.pad(centred_stars - partner_weights[:, 0], (0, n_weights))
    )
    return solution, loss


@pytest.fixture
def hand_made(spark):
    weights = [
        ("user", "x", 1, 0.5, [1.0, 2.0]),
        ("business", "x", 1, -1.0, [3.0, 0.5]),
    ]
    return FactorModel(3.0, 2, create_small_df(spark, weights, FACTORS_SCHEMA))


def test_unseen_ids_contribute_no_bias_or_factors(spark, hand_made):
    pairs = create_small_df(
        spark,
        [("x", "x"), ("x", "X"), ("X", "x"), ("", "")],
        "user_id STRING, business_id STRING",
    )
    assert_same_rows(
        predict_factors(pairs, hand_made),
        [
            ("x", "x", True, True, 3.0, 0.5, -1.0, 4.0, 5.0),
            ("x", "X", True, False, 3.0, 0.5, 0.0, 0.0, 3.5),
            ("X", "x", False, True, 3.0, 0.0, -1.0, 0.0, 2.0),
            ("", "", False, False, 3.0, 0.0, 0.0, 0.0, 3.0),
        ],
    )
    business_only_model = FactorModel(
        1.5, 2, hand_made.terms.where("side = 'business'")
    )
    assert_same_rows(
        add_mean_factor_prediction(
            pairs, FactorModelSet.of([hand_made, business_only_model])
        ),
        [("x", "x", 1, 3.0), ("x", "X", 0, 2.5), ("X", "x", 0, 1.5), ("", "", 0, 2.25)],
    )


def test_fit_is_independent_of_held_out_labels_block_size_and_other_models(
    spark, odd_dir, monkeypatch, request
):
    ratings = assign_folds(Workspace(spark, odd_dir).ratings(), 3)
    settings = FactorSettings(passes=3)
    single_fit = fit_factor_models(ratings.where("fold != 1"), [FitRequest(settings)])

    request.getfixturevalue("everything_is_large")
    monkeypatch.setattr(factor_stages, "MAX_BLOCK_VALUES", 5_000)
    perturbed_ratings = ratings.withColumn(
        "stars", expr("IF(fold = 1, 6 - stars, stars)")
    )
    requests = [
        FitRequest(FactorSettings(n_factors=4, passes=1), 0),
        FitRequest(settings, 1),
    ]
    batch_fit = fit_factor_models(perturbed_ratings, requests)

    assert [len(history.reports) for history in batch_fit.histories] == [1, 3]
    assert batch_fit.histories[1].after(3).mean_loss == pytest.approx(
        single_fit.histories[0].after(3).mean_loss
    )
    expected, actual = (
        to_sorted_pandas(model.terms, "side", "id")
        for model in (single_fit.models()[0], batch_fit.models()[1])
    )
    assert actual[["side", "id", "n"]].equals(expected[["side", "id", "n"]])
    np.testing.assert_allclose(actual.bias, expected.bias, atol=1e-6)
    np.testing.assert_allclose(
        np.stack(actual.factors), np.stack(expected.factors), atol=1e-6
    )


def test_fit_handles_single_pair_with_empty_blocks(spark, monkeypatch):
    monkeypatch.setattr(factor_stages, "MAX_BLOCK_VALUES", 100)
    ratings = create_small_df(
        spark, [(line_no, "u", "b", 4.0) for line_no in range(6)], RATINGS
    )
    model = factor_fit.fit_factors(ratings, FactorSettings(passes=1))
    assert_same_rows(
        model.terms,
        [("user", "u", 6, 0.0, [0.0, 0.0]), ("business", "b", 6, 0.0, [0.0, 0.0])],
    )
    with pytest.raises(ValueError, match="at least one rating"):
        factor_fit.fit_factors(ratings.limit(0))


def test_iterations_shuffle_weights_but_not_ratings(spark, odd_dir, monkeypatch):
    plans = []
    original_checkpoint = factor_stages.checkpoint
    monkeypatch.setattr(factor_stages, "MAX_BLOCK_VALUES", 10_000)
    monkeypatch.setattr(
        factor_stages,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    factor_fit.fit_factors(
        Workspace(spark, odd_dir).ratings(), FactorSettings(passes=1)
    )
    # Expect one exchange per step, for its messages. Strip the subplan that populated the cache.
    plan = re.sub(
        r"== Final Plan ==.*?== Initial Plan ==.*?Scan", "", plans[-1], flags=re.DOTALL
    )
    assert [
        plan.count(node) for node in ("CoGroups", "InMemoryTableScan", "Exchange")
    ] == [4, 4, 4]
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_block_solve_uses_bounded_memory_per_rating():
    line_nos = np.arange(500_000)
    zeros = np.zeros(len(line_nos), np.int32)
    partner_weights = np.ones((100, 3))
    columns = dict.fromkeys(["block", "partner_block", "fold"], zeros) | {
        "id": pa.array(line_nos // 50).cast(pa.string()),
        "partner": pa.array(line_nos % len(partner_weights)).cast(pa.string()),
        "split": zeros > 0,
        "line_no": line_nos,
        "stars": 1.0 + line_nos % 5,
    }
    mailbox = factor_blocks.Mailbox.of(
        pa.Table.from_batches(factor_blocks.pack(pa.table(columns)))
    )
    block = mailbox.take_block()
    spec = factor_blocks.ModelSpec(0, FactorSettings(), -1, 3.0)
    mailbox.keep_terms("business", np.ones((len(block.starts), 3)))
    mailbox.keep_terms("partners", partner_weights)
    tracemalloc.start()
    factor_blocks.SideUpdate("business", 2, [spec]).solve(mailbox, block, n_blocks=1)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 16 * len(line_nos)


def test_ids_split_across_blocks_add_no_shuffles(spark, monkeypatch, request):
    rows = [(n, f"u{n % 2 * n}", f"b{n % 3 // 2 * n}", 1.0 + n % 5) for n in range(300)]
    ratings = create_small_df(spark, rows, RATINGS)
    settings = FactorSettings(passes=6, tolerance=0.0)
    expected = to_sorted_pandas(
        factor_fit.fit_factors(ratings, settings).terms, "side", "id"
    )

    request.getfixturevalue("everything_is_large")
    plans = []
    original_checkpoint = factor_stages.checkpoint
    monkeypatch.setattr(factor_stages, "MAX_BLOCK_VALUES", 4_000)
    monkeypatch.setattr(
        factor_stages,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    actual = to_sorted_pandas(
        factor_fit.fit_factors(ratings, settings).terms, "side", "id"
    )
    assert [plans[-1].count(node) for node in ("CoGroups", "MapInArrow")] == [3, 0]
    assert actual[["side", "id", "n"]].equals(expected[["side", "id", "n"]])
    np.testing.assert_allclose(actual.bias, expected.bias, atol=1e-6)
    np.testing.assert_allclose(
        np.stack(actual.factors), np.stack(expected.factors), atol=1e-6
    )


def test_temp_files_do_not_accumulate_across_iterations(spark, odd_dir, monkeypatch):
    # Keep a reference to each job's DataFrame so garbage collection cannot clean up its files.
    retained_dfs = []
    original_checkpoint = factor_stages.checkpoint
    monkeypatch.setattr(
        factor_stages,
        "checkpoint",
        lambda df: retained_dfs.append(df) or original_checkpoint(df),
    )
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_temp_files() -> set[Path]:
        shuffle_files = (
            file for folder in local_dirs for file in Path(folder).glob("*/*.data")
        )
        return {*shared_dir.glob("rdd-*"), *shuffle_files}

    def count_leftover_files(passes: int) -> int:
        files_before = list_temp_files()
        settings = FactorSettings(passes=passes, tolerance=-1.0)
        fit_factor_models(Workspace(spark, odd_dir).ratings(), [FitRequest(settings)])
        return len(list_temp_files() - files_before)

    assert count_leftover_files(11) < count_leftover_files(1) + 10


def test_models_exceeding_job_width_are_batched_with_same_results(
    spark, odd_dir, monkeypatch
):
    ratings = Workspace(spark, odd_dir).ratings()
    requests = [FitRequest(FactorSettings(n_factors=n, passes=2)) for n in (1, 2, 4)]
    expected_models = fit_factor_models(ratings, requests).models()

    jobs = []
    original_advance = factor_stages.BlockedRatings.advance

    def spy_advance(blocked_ratings, state, previous, specs, passes):
        jobs.append(([spec.number for spec in specs], list(passes)))
        return original_advance(blocked_ratings, state, previous, specs, passes)

    monkeypatch.setattr(factor_stages.BlockedRatings, "advance", spy_advance)
    monkeypatch.setattr(factor_fit, "JOB_VALUES", 0)
    monkeypatch.setattr(factor_fit, "JOB_WIDTH", 5)
    for actual, expected in zip(
        fit_factor_models(ratings, requests).models(), expected_models, strict=True
    ):
        assert_same_rows(actual.terms, expected.terms.collect())
    assert jobs == [([0, 1], [1]), ([0, 1], [2]), ([2], [1]), ([2], [2])]


def test_grid_search_matches_separate_fits(spark, odd_dir):
    workspace = Workspace(spark, odd_dir)
    grid = {"penalty": (0.02, 5.0), "passes": (1, 2)}
    report = to_sorted_pandas(
        tuning.tune_factors(
            workspace.ratings(), workspace.labelled_holdout(), grid, folds=3
        ).candidates,
        "penalty",
        "passes",
    )
    assert (
        list(report.is_best)
        == list(report.index == report.mean_rmse.idxmin())
        == list(report.holdout_rmse.notna())
    )
    np.testing.assert_allclose(report.mean_rmse, report.fold_rmse.map(np.mean))

    folded_ratings = assign_folds(workspace.ratings(), 3)
    model = factor_fit.fit_factors(
        folded_ratings.where("fold != 2"), FactorSettings(penalty=0.02, passes=1)
    )
    predictions = to_sorted_pandas(
        predict_factors(folded_ratings.where("fold = 2"), model)
    )
    assert report.fold_rmse[0][2] == pytest.approx(
        rmse(predictions.stars, predictions.prediction)
    )
    assert len(tuning.expand_grid(FactorSettings(), tuning.FACTOR_GRID)) == 18


def test_add_new_users_is_idempotent(spark, hand_made, tmp_path):
    save_factor_model(replace(hand_made, global_mean=3.9), str(tmp_path))
    new_ratings = create_small_df(
        spark, [(1, "new", "unknown", 5.0), (2, "x", "x", 1.0)], RATINGS
    )
    assert [add_new_users(str(tmp_path), new_ratings).count() for _ in range(2)] == [
        1,
        0,
    ]
    expected = [*hand_made.terms.collect(), ("user", "new", 1, 1.0, [0.0, 0.0])]
    assert_same_rows(load_factor_model(spark, str(tmp_path)).terms, expected)


def test_fit_cleans_up_checkpoints(spark):
    rows = [(n, f"u{n % 7}", f"b{n % 4}", 1.0 + n % 5) for n in range(60)]
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    checkpoints_before = set(shared_dir.glob("rdd-*"))
    model = factor_fit.fit_factors(
        create_small_df(spark, rows, RATINGS), FactorSettings(passes=1)
    )
    assert set(shared_dir.glob("rdd-*")) <= checkpoints_before
    assert model.terms.count() == 11


def test_single_precision_weights_give_same_predictions(spark):
    rows = [(n, f"u{n % 47}", f"b{n % 4}", 1.0 + n % 5, n % 2) for n in range(60)]
    ratings = create_small_df(spark, rows, f"{RATINGS}, fold INT")
    requests = [FitRequest(FactorSettings(passes=2), fold) for fold in (0, 1)]
    model_set = FactorModelSet.of(fit_factor_models(ratings, requests).models())
    float32_model_set = model_set.in_single_precision()
    assert dict(float32_model_set.rows.dtypes)["terms"] == "array<float>"
    actual, expected = (
        sorted(models.join(ratings).select("line_no", models.estimates()).collect())
        for models in (float32_model_set, model_set)
    )
    assert actual == expected


def test_batched_solve_matches_numpy_for_skewed_rating_counts(monkeypatch):
    monkeypatch.setattr(factor_blocks, "_TILE_VALUES", 64)
    rng = np.random.default_rng(3)
    rating_counts = [1, 150, 10, 9, 2, 1, 31, 28]
    user_ids = np.arange(len(rating_counts)).repeat(rating_counts)
    line_nos = np.arange(len(user_ids))
    business_ids = line_nos % 9
    folds = np.int32(line_nos % 4)
    stars = 1.0 + line_nos % 5
    columns = dict.fromkeys(["block", "partner_block"], 0 * folds) | {
        "id": user_ids.astype(str),
        "partner": business_ids.astype(str),
        "split": line_nos < 0,
        "line_no": line_nos,
        "fold": folds,
        "stars": stars,
    }
    mailbox = factor_blocks.Mailbox.of(
        pa.Table.from_batches(factor_blocks.pack(pa.table(columns)))
    )
    block = mailbox.take_block()
    partner_weights = np.float32(rng.normal(size=(9, 4, 3))).astype(float)
    mailbox.keep_terms("user", np.zeros((len(rating_counts), 12)))
    mailbox.keep_terms("partners", partner_weights)
    specs = [
        factor_blocks.ModelSpec(m, FactorSettings(0.1 + m), m, 3.0 + m)
        for m in range(4)
    ]
    factor_blocks.SideUpdate("user", 1, specs).solve(mailbox, block, n_blocks=1)

    actual = mailbox.take_terms("user", block).reshape(-1, 4, 3)
    for user_id, model_idx in np.ndindex(actual.shape[:2]):
        train_mask = (user_ids == user_id) & (folds != model_idx)
        x = partner_weights[business_ids[train_mask], model_idx]
        y, x[:, 0] = stars[train_mask] - (3.0 + model_idx) - x[:, 0], 1
        ridge = (0.1 + model_idx) * max(train_mask.sum(), 1) * np.eye(3)
        expected = np.linalg.solve(x.T @ x + ridge, x.T @ y)
        np.testing.assert_allclose(actual[user_id, model_idx], expected, atol=1e-6)


def test_take_bytes_does_not_copy_remaining_messages():
    mailbox = factor_blocks.Mailbox(0, factor_blocks.MESSAGE_SCHEMA.empty_table())
    mailbox.post("partners", payload=[bytes(1000)])
    mailbox.post("user", payload=[b"terms"])
    mailbox.rows = original_rows = mailbox.rows.combine_chunks()
    assert mailbox.take_bytes("user") == b"terms"
    address_before, address_after = (
        rows["payload"].chunk(0).buffers()[2].address
        for rows in (original_rows, mailbox.rows)
    )
    assert address_before == address_after


def test_estimate_of_evaluates_only_the_selected_model(spark):
    weights = [
        ("user", "u", [0.5, 2.0, None, None]),
        ("business", "b", [0.25, 3.0, -0.5, 1.0]),
    ]
    weights_df = create_small_df(
        spark, weights, "side STRING, id STRING, terms ARRAY<FLOAT>"
    )
    model_set = FactorModelSet([3.0, 4.0], 1, weights_df)
    pairs = [(1, "u", "b", 0), (2, "u", "b", 1), (3, "u", "x", 0), (4, "x", "x", 1)]
    pairs = create_small_df(
        spark, pairs, "line_no INT, user_id STRING, business_id STRING, fold INT"
    )
    actual = model_set.join(pairs).select("line_no", model_set.estimate_of("fold"))
    assert_same_rows(actual, [(1, 5.0), (2, 3.5), (3, 3.5), (4, 4.0)])
    assert "transform" not in get_physical_plan(actual)


def test_models_finishing_in_same_iteration_are_stored_with_one_row_per_id(spark):
    rows = [(n, f"u{n % 47}", f"b{n % 4}", 1.0 + n % 5, n % 3) for n in range(60)]
    ratings = create_small_df(spark, rows, f"{RATINGS}, fold INT")
    requests = [
        FitRequest(FactorSettings(passes=1 + fold // 2), fold) for fold in range(3)
    ]
    fits = fit_factor_models(ratings, requests)
    assert spark.read.parquet(*fits.models()[0].terms.inputFiles()).count() == 47 + 4
    actual = fits.bank()
    expected = FactorModelSet.of(fits.models())
    assert actual.global_means == expected.global_means
    assert sorted(actual.rows.collect()) == sorted(expected.rows.collect())
