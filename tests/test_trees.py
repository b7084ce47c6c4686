"""Test boosted trees: training, batch scoring, feature importance, learning curves and tuning."""

import gc
import math
import pickle

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.ml.regression import GBTRegressor

from starcast.cluster import create_small_df
from starcast.functions.arrays import to_list_array
from starcast.operators import boosting, tree_blocks, tuning
from starcast.operators.boosting import TreeRequest
from starcast.operators.forest import Forest
from starcast.operators.trees import (
    FittedTrees,
    TreeTrainer,
    fit_trees,
    predict_trees,
    staged_rmse,
    with_vector,
)
from starcast.queries.workspace import Options, Workspace
from starcast.settings import TreeSettings
from starcast.sources.model_store import load_tree_nodes, save_trees
from tests.support import to_sorted_pandas, mean_rmse, rmse, table

SMALL_TREE_SETTINGS = TreeSettings(trees=3, max_depth=3)


@pytest.fixture(scope="module")
def design(spark):
    """Return a synthetic training set.

    Stars increase with feature 0 and when feature 1 is non-finite. Feature 2 is constant.
    """
    rng = np.random.default_rng(0)
    rows = []
    for line_no in range(600):
        signal = rng.random()
        is_missing = rng.random() < 0.3
        stars = 1 + 3 * signal + is_missing + rng.normal(0, 0.1)
        maybe_missing = (
            rng.choice([math.nan, math.inf, -math.inf]) if is_missing else rng.normal()
        )
        rows.append((line_no, [signal, maybe_missing, 7.0], stars, line_no % 2))
    return create_small_df(
        spark, rows, "line_no BIGINT, features ARRAY<FLOAT>, stars DOUBLE, fold INT"
    )


@pytest.fixture(scope="module")
def models(design):
    trainer = TreeTrainer(design, 600)
    return [
        trainer.fit(SMALL_TREE_SETTINGS),
        trainer.fit(SMALL_TREE_SETTINGS, held_out_fold=0),
        trainer.fit(TreeSettings(trees=1, max_depth=0)),
    ]


@pytest.fixture(scope="module")
def nodes(spark, models, tmp_path_factory):
    folders = [str(tmp_path_factory.mktemp("trees") / "model") for _ in models]
    for model, folder in zip(models, folders):
        save_trees(spark, model, folder)
    return load_tree_nodes(spark, folders)


def test_batch_scoring_of_saved_trees_matches_spark_ml(design, models, nodes):
    expected = np.stack(
        to_sorted_pandas(
            FittedTrees(models).with_estimates(design), "line_no"
        ).tree_estimates
    )
    forest = Forest.of(nodes)
    actual = to_sorted_pandas(
        forest.with_estimates(design).withColumn("parts", forest.contributions()),
        "line_no",
    )
    np.testing.assert_allclose(np.stack(actual.tree_estimates), expected, rtol=1e-12)
    contributions = np.stack(actual.parts)
    np.testing.assert_allclose(
        forest.base_value() + contributions.sum(axis=1), expected.mean(axis=1)
    )
    assert not contributions[:, 2].any()

    inputs = np.stack(actual.features)
    np.testing.assert_array_equal(
        forest.estimate(inputs[-1:]), forest.estimate(inputs)[-1:]
    )
    np.testing.assert_allclose(Forest.of(nodes[2:]).estimate(inputs), expected[:, 2:])


def test_fit_all_matches_separate_spark_ml_fits(design, monkeypatch):
    monkeypatch.setattr(boosting, "MAX_TASK_ROWS", 30)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 1)
    # The added feature is constant over runs of consecutive rows, like a business-level feature.
    df = design.selectExpr(
        "line_no",
        "fold",
        "stars + sin(line_no DIV 15) AS stars",
        "array_append(features, float(sin(line_no DIV 15))) AS features",
    )
    settings = TreeSettings(trees=4, max_depth=3, max_bins=32)
    fold_models = TreeTrainer(df, 600).fit_all(
        [TreeRequest(settings, fold) for fold in (0, 1)]
    )
    reference_gbt = GBTRegressor(
        featuresCol="vector",
        maxIter=4,
        maxDepth=3,
        minInstancesPerNode=5,
        stepSize=0.05,
    )
    vector_df = with_vector(df).selectExpr("*", "double(float(stars)) AS label")
    for fold, model in enumerate(fold_models):
        expected = (
            reference_gbt.fit(vector_df.where(f"fold != {fold}"))
            .transform(vector_df)
            .drop("vector")
        )
        np.testing.assert_allclose(
            to_sorted_pandas(predict_trees(df, model), "line_no").prediction,
            to_sorted_pandas(expected, "line_no").prediction,
            rtol=1e-9,
        )


def test_additional_models_add_no_spark_jobs(spark, design):
    def count_jobs(folds: list[int]) -> int:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"folds {folds}")
        TreeTrainer(design, 600).staged_fold_mse(
            [TreeRequest(SMALL_TREE_SETTINGS, fold) for fold in folds]
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"folds {folds}")
        )

    assert count_jobs([0]) == count_jobs([0, 1]) > 0


def test_subsequent_trees_are_scaled_by_learning_rate(design, nodes):
    pdf = to_sorted_pandas(design)
    one_tree_pred, two_tree_pred = (
        Forest.of([nodes[0][nodes[0].tree < n]]).estimate(np.stack(pdf.features))[:, 0]
        for n in (1, 2)
    )
    leaf_residuals = (
        (pdf.stars - one_tree_pred)
        .groupby((two_tree_pred - one_tree_pred).round(10))
        .mean()
    )
    np.testing.assert_allclose(
        leaf_residuals.index,
        SMALL_TREE_SETTINGS.learning_rate * leaf_residuals,
        atol=1e-6,
    )


def test_learning_curve_ends_at_full_model_rmse(design, models):
    holdout = design.where("line_no < 100")
    curve = to_sorted_pandas(
        tuning.tree_learning_curve(design, holdout, models[0]), "trees"
    )
    expected_rmses = [
        rmse(pdf.stars, pdf.prediction)
        for pdf in (
            to_sorted_pandas(predict_trees(df, models[0])) for df in (design, holdout)
        )
    ]
    assert list(curve.iloc[-1])[:5] == pytest.approx([3, 600, 100, *expected_rmses])
    assert curve.train_rmse.is_monotonic_decreasing
    assert list(curve.index[curve.is_best]) == [curve.holdout_rmse.idxmin()]


def test_grid_search_metrics_match_separate_fits(design, models):
    search = tuning.tune_trees(
        design, design, {"max_depth": (1, 3), "trees": (1, 3)}, SMALL_TREE_SETTINGS
    )
    report = to_sorted_pandas(search.candidates, "max_depth", "trees")
    assert search.winner == SMALL_TREE_SETTINGS
    assert (
        list(report.is_best)
        == list(report.holdout_rmse.notna())
        == [False, False, False, True]
    )
    fold_pdf = to_sorted_pandas(predict_trees(design.where("fold = 0"), models[1]))
    refit_pdf = to_sorted_pandas(predict_trees(design, models[0]))
    assert report.fold_mse[3][0] == pytest.approx(
        rmse(fold_pdf.stars, fold_pdf.prediction) ** 2
    )
    assert report.holdout_rmse[3] == pytest.approx(
        rmse(refit_pdf.stars, refit_pdf.prediction)
    )
    assert len(tuning.expand_grid(TreeSettings(), tuning.TREE_GRID)) == 729


def test_each_tuned_hyperparameter_affects_mse(design):
    base = TreeSettings(trees=2, max_depth=2, max_bins=16)
    overrides = dict(zip(tuning.TREE_GRID, (1, 100, 0.5, 0.3, 0.5, 1), strict=True))
    for name, value in overrides.items():
        search = tuning.tune_trees(
            design, design, {name: (getattr(base, name), value)}, base
        )
        assert to_sorted_pandas(search.candidates).mean_mse.nunique() == 2, name


def test_reports_default_to_production_settings(spark, data_dir):
    assert Workspace(spark, data_dir).ensemble_settings.tree.trees == 500
    assert Options().tree_grid == tuning.TREE_GRID


def test_training_is_independent_of_parallelism_and_partitioning(spark, monkeypatch):
    def fit_and_describe(cores: int) -> list[str]:
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        df = spark.range(0, 450_000, 1, cores).selectExpr(
            "id AS line_no",
            "array(float(sin(id)), float(cos(7 * id))) AS features",
            "round(3 + sin(id) + cos(7 * id)) AS stars",
        )
        return fit_trees(
            df, TreeSettings(trees=1, max_depth=3)
        ).toDebugString.splitlines()[1:]

    assert fit_and_describe(cores=2) == fit_and_describe(cores=7)


def test_row_and_column_subsampling_changes_model(design, models):
    subsampled_model = fit_trees(
        design, TreeSettings(trees=3, max_depth=3, row_sample=0.8, column_sample=0.5)
    )
    assert staged_rmse(design, subsampled_model) != staged_rmse(design, models[0])


def encode_features(bin_edges: list[np.ndarray], **features: pa.Array) -> list[bytes]:
    line_nos = np.arange(len(features["numbers"]))
    columns = {
        "line_no": line_nos,
        "fold": np.int32(line_nos % 3),
        "label": np.float32(1 + line_nos % 5),
    }
    return list(
        tree_blocks.encode_binned_chunks(pa.record_batch(columns | features), bin_edges)
    )


@pytest.mark.parametrize("share", [0.002, 1.0])
@pytest.mark.parametrize("n_slots", [1, 8, 300])
def test_compressed_block_histograms_match_row_wise_sums(share, n_slots):
    rng = np.random.default_rng(1)
    n_rows = 40_000
    n_bins = 200
    # Two features vary by row, two by business, and ten by the business's town.
    business = np.arange(n_rows) // 10
    town = rng.integers(20, size=n_rows // 10)
    by_row, by_business, by_town = (
        rng.integers(n_bins, size=size)
        for size in ((n_rows, 2), (len(town), 2), (20, 10))
    )
    bins = np.hstack([by_row, by_business[business], by_town[town][business]])
    bin_edges = [np.arange(n_bins - 1) + 0.5] * 14
    (block,) = tree_blocks.build_blocks(
        encode_features(bin_edges, numbers=to_list_array(np.float32(bins))), False
    )
    assert [len(bundle.features) for bundle in block.bundles] == [1, 1, 10]
    assert len(pickle.dumps(block)) < 6 * n_rows

    row_indices = np.flatnonzero(rng.random(n_rows) < share)
    slots = rng.integers(n_slots, size=len(row_indices))
    weights = 1 + 1j * (row_indices % 7)
    offsets = n_bins * np.arange(15)
    actual, expected = np.zeros((2, n_slots, offsets[-1]), complex)
    cell_map = tree_blocks.HistogramCellMap(np.arange(offsets[-1]), offsets)
    block.add_to(
        actual, cell_map, row_indices, block.runs()[row_indices], slots, weights
    )
    np.add.at(
        expected, (slots[:, None], bins[row_indices] + offsets[:-1]), weights[:, None]
    )
    np.testing.assert_array_equal(actual, expected)


def test_sparse_indicator_encoding_is_compact_and_matches_dense():
    n_rows, n_features = 5_000, 700
    indices = np.random.default_rng(2).integers(
        n_features, size=(n_rows, 1), dtype=np.int32
    )
    values = np.where(np.arange(n_rows) % 50, 1.0, math.nan)[:, None]
    dense = np.zeros((n_rows, n_features))
    bin_edges = [np.array([-0.5, 0.5])] * n_features
    np.put_along_axis(dense, indices, values, axis=1)
    chunks = encode_features(
        bin_edges, numbers=to_list_array(values), places=to_list_array(indices)
    )
    assert chunks == encode_features(bin_edges, numbers=to_list_array(dense))
    assert sum(map(len, chunks)) < 20 * n_rows


def test_staged_fold_mse_adds_no_evaluation_job_per_tree(spark, design):
    def count_jobs(n_trees: int) -> int:
        request = TreeRequest(TreeSettings(trees=n_trees, max_depth=1), 0)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"stumps {n_trees}")
        assert (
            len(TreeTrainer(design, 600).staged_fold_mse([request])[request]) == n_trees
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"stumps {n_trees}")
        )

    assert count_jobs(7) - count_jobs(1) == 6


def test_staged_rmse_of_saved_trees_matches_spark_ml(spark, design, tmp_path):
    model = fit_trees(design, TreeSettings(trees=10, max_depth=2))
    folder = str(tmp_path / "model")
    save_trees(spark, model, folder)
    forest = Forest.of(load_tree_nodes(spark, [folder]))
    df = design.crossJoin(spark.range(5)).repartition(2)
    np.testing.assert_allclose(
        staged_rmse(df, forest), staged_rmse(df, model), rtol=1e-10
    )


def test_batch_predictions_of_saved_trees_match_original_model(design, models, nodes):
    actual, expected = (
        to_sorted_pandas(predict_trees(design, model), "line_no")
        for model in (Forest.of(nodes[:1]), models[0])
    )
    assert list(actual.columns) == list(expected.columns)
    np.testing.assert_allclose(actual.prediction, expected.prediction, rtol=1e-12)


def test_gc_freeze_runs_at_most_once_per_worker(monkeypatch):
    gc_calls = []
    for name in ("freeze", "get_freeze_count"):
        monkeypatch.setattr(gc, name, lambda: gc_calls.append(1) or 10**9)
    assert [boosting._run(sum, [task, 1]) for task in range(3)] == [[1], [2], [3]]
    assert len(gc_calls) <= 1


def test_rows_are_routed_to_correct_nodes_with_hundreds_of_splits():
    rng = np.random.default_rng(5)
    bin_edges = [np.arange(49) + 0.5] * 2
    bins = np.column_stack([rng.integers(50, size=1003), np.arange(1003) // 21])
    (block,) = tree_blocks.build_blocks(
        encode_features(bin_edges, numbers=to_list_array(np.float32(bins))), False
    )
    splits = [
        tree_blocks.Split(n, n % 2, int(rng.integers(50)), 2 * n + 1)
        for n in range(200)
    ]
    expected = np.zeros(len(bins), int)
    for node, feature, split_bin, left_child in splits:
        expected = np.where(
            expected == node, left_child + (bins[:, feature] > split_bin), expected
        )
    np.testing.assert_array_equal(block.nodes(splits), expected)
    assert not block.nodes([]).any()
