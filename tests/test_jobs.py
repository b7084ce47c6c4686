"""End-to-end job tests on small text files: train, resume, score, validate and retrain.

All input files, including their corrupt lines, are synthetic.
"""

import json
import random
import shutil
import threading
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from starcast import cli
from starcast.operators import evaluation
from starcast.operators.ensemble import Ensemble, with_max_estimate_diff
from starcast.operators.features import user_table
from starcast.operators.ordering import append_rows
from starcast.plans import score, train
from starcast.queries.workspace import Options, Workspace
from starcast.settings import (
    EmbeddingSettings,
    EnsembleSettings,
    FactorSettings,
    TreeSettings,
)
from starcast.sources import model_store
from starcast.sources.feature_store import FeatureStore
from starcast.sources.inputs import DataFolder
from starcast.sources.model_store import ModelFolder
from starcast.sources.parsing import BadRecordError
from starcast.sources.tables import StoredTable
from tests.odd_data import business_profile, user_profile
from tests.support import (
    assert_same_rows,
    snapshot_file_stats,
    to_sorted_pandas,
    get_physical_plan,
    rmse,
)

AS_OF = date(2020, 1, 1)
SETTINGS = EnsembleSettings(
    members=3,
    embedding=EmbeddingSettings(min_city_count=2, min_category_count=2, components=2),
    tree=TreeSettings(trees=2, max_depth=2),
    factor=FactorSettings(passes=2),
)


def write_lines(path, lines):
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("jobs")
    rng = random.Random(11)
    (base_dir / "data").mkdir()
    ratings = [
        f"u{rng.randrange(22)},b{rng.randrange(16)},{rng.randint(1, 5)}.0"
        for _ in range(200)
    ]
    write_lines(base_dir / "data/ratings.csv", ["user_id,business_id,stars", *ratings])
    write_lines(
        base_dir / "data/holdout_ratings.csv",
        ["user_id,business_id,stars", "u1,b1,5", "u2,b2,", "x,b3,1"],
    )
    write_lines(
        base_dir / "data/user_profiles.jsonl",
        (json.dumps(user_profile(rng, f"u{n}")) for n in range(20)),
    )
    write_lines(
        base_dir / "data/business_profiles.jsonl",
        (json.dumps(business_profile(rng, f"b{n}")) for n in range(15)),
    )
    return base_dir


@pytest.fixture(scope="module")
def data(spark, home):
    return DataFolder(spark, str(home / "data"))


@pytest.fixture(scope="module")
def run(data, home):
    return train.train(data, str(home / "model"), SETTINGS, AS_OF)


def test_training_metrics_match_saved_members(run):
    scored = to_sorted_pandas(run.version.load().score(run.folded_ratings, run.users))
    expected = [
        (
            member,
            family,
            split,
            len(rows),
            rmse(rows.stars, rows[f"{family}_estimates"].str[member]),
        )
        for member in range(3)
        for family in ("tree", "factor")
        for split, rows in (
            ("train", scored[scored.fold != member]),
            ("validation", scored[scored.fold == member]),
        )
    ]
    assert_same_rows(run.version.report("fold_metrics").read(), expected)
    sweep = to_sorted_pandas(run.version.report("blend_sweep").read(), "step")
    assert sweep.rmse[4] == pytest.approx(
        rmse(scored.stars, 0.2 * scored.factor_mean + 0.8 * scored.tree_mean)
    )


def test_save_and_load_preserves_predictions(run):
    reloaded = run.version.load()
    in_memory = Ensemble.of(SETTINGS, reloaded.businesses, list(run.fitted.values()))
    scored_dfs = (
        ensemble.score(run.folded_ratings, run.users)
        for ensemble in (reloaded, in_memory)
    )
    assert (
        to_sorted_pandas(
            with_max_estimate_diff(*scored_dfs, "gap").select("gap")
        ).gap.max()
        < 1e-12
    )


def test_validation_fold_labels_do_not_leak_into_member(data, run, tmp_path):
    perturbed_ratings = run.folded_ratings.selectExpr(
        "line_no", "user_id", "business_id", "IF(fold = 1, 1D, stars) AS stars"
    )
    perturbed_run = train.fit_ensemble(
        replace(data.training_data(), ratings=perturbed_ratings),
        str(tmp_path),
        SETTINGS,
        AS_OF,
    )
    before, after = (
        to_sorted_pandas(
            r.version.load().score(run.folded_ratings, run.users), "line_no"
        )
        for r in (run, perturbed_run)
    )
    for column in ("tree_estimates", "factor_estimates"):
        assert list(after[column].str[1]) == pytest.approx(
            list(before[column].str[1]), abs=1e-12
        )
        assert list(after[column].str[0]) != pytest.approx(
            list(before[column].str[0]), abs=0.01
        )


def test_interrupted_training_resumes_from_saved_members(
    spark, data, run, tmp_path, monkeypatch
):
    original_save = model_store.save_factor_model

    def fail_on_last_member(model, path):
        if "/members/2/" in path:
            raise OSError("made-up outage")
        original_save(model, path)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(model_store, "save_factor_model", fail_on_last_member)
        train.train(data, str(tmp_path), SETTINGS, AS_OF)
    model_folder = ModelFolder(spark, str(tmp_path))
    partial_files = snapshot_file_stats(tmp_path)
    assert not model_folder.versions.exists()
    assert (
        model_folder.resumable(
            replace(SETTINGS, seed=1), AS_OF, run.version.fingerprints
        )
        is None
    )
    assert (
        model_folder.resumable(SETTINGS, date(2021, 1, 1), run.version.fingerprints)
        is None
    )

    resumed_run = train.train(data, str(tmp_path), SETTINGS)
    assert (list(resumed_run.fitted), resumed_run.version.as_of) == ([2], AS_OF)
    final_files = snapshot_file_stats(tmp_path)
    assert partial_files.items() <= final_files.items()
    assert not any(
        "/features/" in path for path in final_files.keys() - partial_files.keys()
    )
    summary = train.member_summary(resumed_run)
    assert_same_rows(
        summary.select("member", "reused", "n_validation"),
        [(0, True, 67), (1, True, 67), (2, False, 66)],
    )
    assert_same_rows(summary.drop("reused"), train.member_summary(run).drop("reused"))

    assert not train.fit_ensemble(data.training_data(), str(tmp_path), SETTINGS).fitted
    assert snapshot_file_stats(tmp_path) == final_files


def test_bad_record_fails_training_before_any_write(spark, home, tmp_path):
    shutil.copytree(home / "data", tmp_path / "data")
    write_lines(tmp_path / "data/business_profiles.jsonl", ['{"business_id": "b1"}'])
    with pytest.raises(
        BadRecordError, match="business_profiles.jsonl, line 1: bad_field"
    ):
        train.train(
            DataFolder(spark, str(tmp_path / "data")), str(tmp_path / "model"), SETTINGS
        )
    assert not (tmp_path / "model").exists()


def test_scoring_requires_only_model_and_user_profiles(home, run, tmp_path):
    shutil.copy(home / "data/user_profiles.jsonl", tmp_path)
    pair_lines = ["u3,b1", "who,where", "u1,b9,4.0", "u3,b1", "nobody,nowhere"]
    pairs_path = write_lines(
        tmp_path / "pairs.csv", ["any header,at all", *pair_lines, "cut off"]
    )
    output_path = tmp_path / "output.csv"
    model_files = snapshot_file_stats(home / "model")

    cli.main(
        [
            "score",
            str(tmp_path),
            pairs_path,
            str(output_path),
            "--model",
            str(home / "model"),
            "--single-file",
        ]
    )
    header, *rows = (line.split(",") for line in output_path.read_text().splitlines())
    assert header == ["user_id", " business_id", " prediction"]
    assert [row[:2] for row in rows] == [line.split(",")[:2] for line in pair_lines]
    predictions = [float(row[2]) for row in rows]
    assert all(1 <= prediction <= 5 for prediction in predictions)
    assert predictions[:2] == predictions[3:]
    assert snapshot_file_stats(home / "model") == model_files


def test_validation_counts_only_labelled_pairs(data, home, run):
    report = to_sorted_pandas(
        score.validate(data, data.locate("holdout_ratings"), str(home / "model"), AS_OF)
    )
    scored = to_sorted_pandas(
        run.version.load().score(data.holdout(), user_table(data.users(), AS_OF))
    )
    assert (report.n_absolute.sum(), report.n_signed.sum(), report.n_total[0]) == (
        2,
        2,
        2,
    )
    assert report.rmse[0] == pytest.approx(rmse(scored.stars, scored.prediction))
    assert report.baseline_rmse[0] == pytest.approx(
        rmse(scored.stars, to_sorted_pandas(data.ratings()).stars.mean())
    )


def test_retraining_adds_version_and_preserves_previous(spark, home, run, tmp_path):
    model_dir = shutil.copytree(home / "model", tmp_path / "model")
    rng = random.Random(2)
    previous_files = snapshot_file_stats(model_dir)
    incoming_paths = [
        write_lines(tmp_path / "ratings.csv", ["u1,b1,5", "u1,b1,5", "new,b2,9"]),
        write_lines(
            tmp_path / "users.jsonl",
            [json.dumps(user_profile(rng, user_id)) for user_id in ("u1", "new")],
        ),
        write_lines(tmp_path / "businesses.jsonl", ["{"]),
    ]
    cli.main(
        [
            "retrain",
            str(home / "data"),
            *incoming_paths,
            str(tmp_path / "ingested"),
            "--model",
            str(model_dir),
        ]
    )

    comparison = (
        ModelFolder(spark, str(model_dir)).current().report("comparison").read()
    )
    assert_same_rows(
        comparison.drop("rmse", "baseline_rmse"),
        [("previous", 200, 20, 15, 2), ("retrained", 202, 21, 15, 2)],
    )
    assert previous_files.items() <= snapshot_file_stats(model_dir).items()
    quarantine = StoredTable(spark, str(tmp_path / "ingested/ratings/quarantine"))
    assert_same_rows(quarantine.read(), [(3, "bad_stars", "new,b2,9")])


def test_write_reports_persists_only_aggregates(
    spark, home, run, tmp_path, monkeypatch
):
    version = ModelFolder(
        spark, str(shutil.copytree(home / "model", tmp_path / "model"))
    ).current()
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path):
        original_write(writer, path)
        row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    train.write_reports(replace(run, version=version))
    assert max(row_counts) == 12
    scored = version.load().score(run.folded_ratings, run.users)
    sweep = evaluation.blend_sweep(scored, "factor_mean", "tree_mean")
    assert_same_rows(version.report("blend_sweep").read(), sweep)
    assert_same_rows(
        version.report("fold_metrics").read(), evaluation.fold_metrics(scored, 3)
    )


@pytest.fixture
def built_stores(monkeypatch):
    """Record every feature store built during a test."""
    stores, original_build = [], FeatureStore.build

    def spy_build(*args):
        stores.append(store := original_build(*args))
        return store

    monkeypatch.setattr(FeatureStore, "build", spy_build)
    return stores


def test_single_model_and_ensemble_share_feature_store(spark, data, run, built_stores):
    single_model, ensemble_dir = Workspace(
        spark, data.path, Options(SETTINGS)
    ).saved_trees_and_ensemble()
    assert len(built_stores) == 1
    actual = ModelFolder(spark, ensemble_dir).current().load()
    expected = run.version.load()
    assert_same_rows(single_model.businesses.rows, expected.businesses.rows)
    scored_dfs = (
        ensemble.score(run.folded_ratings, run.users) for ensemble in (actual, expected)
    )
    assert_same_rows(*(scored.select("line_no", "prediction") for scored in scored_dfs))


def test_rescoring_adds_no_shuffles_on_business_id(data, run, everything_is_large):
    ensemble = run.version.load()
    profiles = data.users()
    pairs = data.ratings()
    profile_updates = profiles.replace("u1", "u21", "user_id").where(
        "user_id IN ('u2', 'u21')"
    )
    profile_updates = profile_updates.withColumn(
        "average_stars", 6 - profile_updates["average_stars"]
    )
    actual = score.rescore_with_delivery(
        ensemble, pairs, profiles, profile_updates, AS_OF
    )
    plan = get_physical_plan(actual)
    for suffix, users in (
        ("before", profiles),
        ("after", append_rows(profiles, profile_updates)),
    ):
        expected = ensemble.score(pairs, user_table(users, AS_OF)).select(
            "line_no", "prediction"
        )
        shuffle_node = "Exchange hashpartitioning(business_id"
        assert (
            plan.count(shuffle_node)
            == get_physical_plan(expected).count(shuffle_node)
            > 0
        )
        assert_same_rows(actual.select("line_no", f"prediction_{suffix}"), expected)
