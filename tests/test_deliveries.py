"""Tests for ingesting and upserting incremental batches, including idempotency."""

import pytest

from starcast.cluster import create_small_df
from starcast.operators import merging
from starcast.plans import upsert
from starcast.queries.workspace import Workspace
from starcast.schemas import RATINGS
from starcast.sources.feature_store import FeatureStore
from starcast.sources.tables import BatchTable, KeyedTable
from tests.support import assert_same_rows, snapshot_file_stats, get_physical_plan


@pytest.mark.parametrize(
    ("read", "start", "merge", "lines"),
    [
        (Workspace.users, merging.current_users, upsert.upsert_users, "user_lines"),
        (
            Workspace.businesses,
            merging.current_businesses,
            upsert.upsert_businesses,
            "business_lines",
        ),
    ],
    ids=["users", "businesses"],
)
def test_profile_upsert_is_idempotent_and_does_not_rewrite_files(
    spark, odd_dir, tmp_path, read, start, merge, lines
):
    workspace = Workspace(spark, odd_dir)
    table = KeyedTable(spark, str(tmp_path), lines.replace("lines", "id"))
    table.initialise(start(read(workspace)))
    initial_files = table.read().inputFiles()
    merge(table, workspace.locate(lines))
    merged_once = merging.get_actions_since(table.read())
    merge(table, workspace.locate(lines))
    merged_twice = merging.get_actions_since(table.read(), table.last_batch())
    assert_same_rows(merged_twice.drop("action"), merged_once.drop("action"))
    assert merged_twice.filter("action IN ('inserted', 'updated')").isEmpty()
    assert set(initial_files) <= set(table.read().inputFiles())
    written_df = spark.read.parquet(f"{table.versions.current()}/rows")
    assert (
        written_df.count()
        == merged_once.filter("action != 'kept'").count()
        < merged_once.count()
    )


def test_keyed_table_keeps_latest_rows_across_compactions(spark, tmp_path):
    def make_batch(keys: range, action: str):
        return spark.range(keys.start, keys.stop).selectExpr(
            "id", f"'{action}' AS action"
        )

    table = KeyedTable(spark, str(tmp_path), "id", max_parts=3)
    table.initialise(make_batch(range(10), "kept"))
    expected = dict.fromkeys(range(10), "kept")
    for index, keys in enumerate(
        [range(2, 6), range(4, 12), range(0), range(5, 7), range(1, 3)]
    ):
        table.upsert(make_batch(keys, f"batch {index}"))
        expected |= dict.fromkeys(keys, f"batch {index}")
        assert_same_rows(
            merging.get_actions_since(table.read()), list(expected.items())
        )
    last_batch_df = merging.get_actions_since(table.read(), table.last_batch()).filter(
        "action != 'kept'"
    )
    assert_same_rows(last_batch_df, [(1, "batch 4"), (2, "batch 4")])


def test_small_batch_shuffles_only_matching_stored_rows(
    spark, spark_conf, data_dir, tmp_path
):
    profiles = Workspace(spark, data_dir).users()
    table = KeyedTable(spark, str(tmp_path), "user_id")
    table.initialise(merging.current_users(profiles))
    spark_conf("spark.sql.autoBroadcastJoinThreshold", "20000")
    batch_df = spark.createDataFrame(profiles.limit(3).toArrow())
    changes = merging.compute_user_changes(table.read(), batch_df)
    assert "LeftSemi, BuildRight" in get_physical_plan(changes)
    table.upsert(changes)
    assert "Exchange hashpartitioning" not in get_physical_plan(table.read())


def test_ratings_upsert_is_idempotent_and_does_not_rewrite_files(
    spark, odd_dir, tmp_path
):
    workspace = Workspace(spark, odd_dir)
    table = BatchTable(spark, str(tmp_path))
    table.initialise(merging.build_rating_log(workspace.ratings()))
    initial_stats = snapshot_file_stats(tmp_path)
    upsert.upsert_ratings(table, workspace.locate("rating_lines"))
    merged_once = table.read()
    upsert.upsert_ratings(table, workspace.locate("rating_lines"))
    assert_same_rows(
        merging.get_latest_ratings(table.read()),
        merging.get_latest_ratings(merged_once),
    )
    assert initial_stats.items() <= snapshot_file_stats(tmp_path).items()
    assert set(merged_once.inputFiles()) <= set(table.read().inputFiles())


@pytest.mark.parametrize(
    ("suffix", "deliveries"),
    [
        ("numbered", ["10\tu,b,5", "11\tu,b,1", "10\tu,b,5\n12\tv,b,4"]),
        ("numbered", ["11\tu,b,1", "10\tu,b,5", "12\tv,b,4"]),
        ("csv", ["u,b,5", "u,b,1", "u,b,5", "v,b,4"]),
    ],
    ids=["overlapping", "late", "plain text"],
)
def test_stale_record_does_not_overwrite_newer_record(
    spark, tmp_path, suffix, deliveries
):
    # These ratings are synthetic test data.
    table = BatchTable(spark, str(tmp_path / "ratings"))
    table.initialise(
        merging.build_rating_log(create_small_df(spark, [(99, "u", "b", 3.0)], RATINGS))
    )
    for index, lines in enumerate(deliveries):
        (tmp_path / f"{index}.{suffix}").write_text(lines)
        upsert.upsert_ratings(table, str(tmp_path / f"{index}.{suffix}"))
    assert_same_rows(
        merging.get_latest_ratings(table.read(), since_delivery=table.last_batch()),
        [("u", "b", 1.0, 1.0, 3, "kept"), ("v", "b", 4.0, None, 1, "inserted")],
    )


def test_pending_business_embedding_is_imputed_with_mean(spark, odd_dir, tmp_path):
    workspace = Workspace(spark, odd_dir)
    store = FeatureStore.build(workspace.businesses(), str(tmp_path))
    upsert.upsert_businesses(store.businesses, workspace.locate("business_lines"))
    features = FeatureStore(spark, str(tmp_path)).feature_table()
    pending, *_ = store.businesses.read().filter("action = 'inserted'").collect()
    row = features.rows.filter(features.rows.business_id == pending.business_id).first()
    assert pending.needs_embedding and row.business_stars == pending.business_stars
    assert list(row[5:]) == list(features.means.values())[4:]
