"""Test input files, stored tables and the predictions CSV. All test data is synthetic."""

import json
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, xxhash64

from starcast import cluster, schemas
from starcast.cluster import create_small_df
from starcast.sources import files, inputs
from starcast.sources.lines import read_distinct_lines, read_lines
from starcast.sources.parsing import BadRecordError
from starcast.sources.tables import BatchTable, StoredTable, VersionedFolder
from tests.odd_data import user_profile, write_table
from tests.support import assert_same_rows

PREDICTIONS_SCHEMA = (
    "line_no BIGINT, user_id STRING, business_id STRING, prediction DOUBLE"
)


def test_plain_lines_are_numbered_across_files_and_splits(spark, spark_conf, tmp_path):
    spark_conf("spark.sql.files.maxPartitionBytes", "700")
    lines = [f"line {i}" if i % 7 else "" for i in range(900)]
    for file_index, name in enumerate(("part-2.txt", "part-10.txt", "tail.txt")):
        line_ending = "\r\n" if file_index == 1 else "\n"
        (tmp_path / name).write_bytes(
            "".join(
                line + line_ending for line in lines[300 * file_index :][:300]
            ).encode()
        )
    (tmp_path / "empty.txt").touch()
    assert_same_rows(read_lines(spark, str(tmp_path)), list(enumerate(lines, start=1)))


def test_numbered_input_preserves_line_numbers(spark, tmp_path):
    path = tmp_path / "lines.numbered"
    path.write_text("9000000000\ta\tb\n4\t\n9000000000\ta\tb\n")
    assert_same_rows(
        read_distinct_lines(spark, str(path)), [(9000000000, "a\tb"), (4, "")]
    )
    path.write_text("no number\n")
    with pytest.raises(PySparkException, match="without a number"):
        read_lines(spark, str(path)).collect()


def test_read_ratings_skips_headers_and_raises_on_bad_record(spark, tmp_path):
    path = tmp_path / "ratings.csv"
    path.write_text("u1,b1,5.0\nuser_id,business_id,stars\nu2,b2,3\n")
    assert_same_rows(
        inputs.read_ratings(spark, str(path)),
        [(1, "u1", "b1", 5.0), (3, "u2", "b2", 3.0)],
    )
    path.write_text("u1,b1,5.0\nu2,b2,many\n")
    with pytest.raises(BadRecordError, match="line 2: bad_stars"):
        inputs.read_ratings(spark, str(path))


def test_parquet_inputs_are_validated_like_text_in_strict_mode(spark, tmp_path):
    profile = user_profile(random.Random(1), "u") | {"member_since": "not a date"}
    ratings = [(7, "u", "b", None), (5, "u", "b", 9.0), (4, "u", "b", 5.0)]
    write_table(tmp_path / "ratings.parquet", schemas.RATINGS, ratings)
    write_table(tmp_path / "holdout_ratings.parquet", schemas.RATINGS, ratings[::2])
    write_table(
        tmp_path / "user_profiles.parquet",
        schemas.USER_PROFILES,
        [(3, *profile.values())],
    )
    strict, lenient = (
        inputs.DataFolder(spark, str(tmp_path), strict=s) for s in (True, False)
    )
    with pytest.raises(BadRecordError, match="ratings.parquet, line 5: bad_stars"):
        strict.ratings()
    with pytest.raises(
        BadRecordError, match="user_profiles.parquet, line 3: bad_field"
    ):
        strict.users()
    assert strict.holdout().count() == 2
    assert (lenient.ratings().count(), lenient.users().count()) == (3, 1)

    (tmp_path / "users.jsonl").write_text(json.dumps(profile))
    jsonl_df = inputs.read_users(spark, str(tmp_path / "users.jsonl"), strict=False)
    assert_same_rows(jsonl_df, [(1, *profile.values())])


def test_data_layout_overrides_file_names_and_json_keys(spark, tmp_path):
    profile = user_profile(random.Random(1), "u") | {"member_since": "2014-03-07"}
    (tmp_path / "people.json").write_text(
        json.dumps(profile).replace("member_since", "joined")
    )
    with pytest.raises(FileNotFoundError):
        inputs.DataFolder(spark, str(tmp_path)).users()
    file_names = {"user_profiles": "people.json"}
    with pytest.raises(BadRecordError, match="line 1: bad_field"):
        inputs.DataFolder(spark, str(tmp_path), inputs.Layout(file_names)).users()
    folder = inputs.DataFolder(
        spark, str(tmp_path), inputs.Layout(file_names, {"member_since": "joined"})
    )
    assert_same_rows(folder.users(), [(1, *profile.values())])


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(3), source="first")
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).filter(assert_true(col("id") < 99).isNull()),
            source="broken",
        )
    assert (table.read().count(), table.notes()) == (3, {"source": "first"})
    table.replace(table.read().filter("id > 5"))
    assert (table.read().columns, table.read().count()) == (["id"], 0)


def test_batch_writes_are_idempotent_and_compacted(spark, tmp_path):
    def make_batch(key):
        return create_small_df(spark, [(key, 1), ("all", 1)], "key STRING, n BIGINT")

    table = BatchTable(
        spark,
        str(tmp_path),
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        max_parts=2,
    )
    table.initialise(make_batch("a"))
    for batch_id, key in [(0, "a"), (0, "a"), (1, "b"), (0, "a"), (2, "b")]:
        table.add(batch_id, make_batch(key))
    table.initialise(make_batch("ignored"))
    assert_same_rows(table.read(), [("a", 2), ("b", 2), ("all", 4)])
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) <= 2


def test_compaction_bounds_versions_without_rewriting_large_initial_load(
    spark, tmp_path
):
    initial_df = spark.range(50_000).select(xxhash64("id").alias("id"))
    BatchTable(spark, str(tmp_path)).initialise(initial_df)
    table = BatchTable(spark, str(tmp_path), max_parts=3)
    for batch_id in range(14):
        table.add(batch_id, spark.range(batch_id, batch_id + 1, 1, 1))
        assert len(table.versions.started()) <= 6
    assert_same_rows(table.read().exceptAll(initial_df), spark.range(14))
    assert any("v00000001" in path for path in table.read().inputFiles())


def test_uncommitted_version_is_not_visible(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    uncommitted = folder.begin()
    with pytest.raises(FileNotFoundError):
        folder.current()
    with folder.new_version() as version:
        assert version != uncommitted and not folder.exists()
    assert folder.current() == version


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = cluster.materialize(spark.range(2))
    with cluster.scratch_scope(), ThreadPoolExecutor(1) as pool:
        other_thread_df = pool.submit(cluster.materialize, spark.range(2)).result()
        scoped_dfs = cluster.map_concurrently(spark, cluster.materialize, [outer_df])
        scoped_dfs.append(cluster.materialize(outer_df))
        scoped_paths = [path for df in scoped_dfs for path in df.inputFiles()]
    assert scoped_paths and not any(files.exists(spark, path) for path in scoped_paths)
    assert outer_df.count() == other_thread_df.count() == 2


def _mock_cluster_session(conf):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        cluster.get_shared_folder(
            _mock_cluster_session({"spark.checkpoint.dir": "hdfs:/x"})
        )
        == "hdfs:/x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        cluster.get_shared_folder(_mock_cluster_session({}))


@pytest.mark.parametrize("is_scratch", [True, False])
def test_table_write_cleans_up_shuffle_files(spark, tmp_path, is_scratch):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {file for folder in local_dirs for file in Path(folder).glob("*/*.data")}

    write = (
        cluster.materialize if is_scratch else StoredTable(spark, str(tmp_path)).replace
    )
    files_before = list_shuffle_files()
    write(spark.range(1000).repartition(3, "id"))
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before
