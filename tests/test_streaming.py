"""Test streaming jobs across micro-batches with late data, redelivery and an injected failure."""

import os
from datetime import date

import pytest

from starcast.cluster import get_shared_folder
from starcast.queries import shared_sql, streams_sql
from starcast.queries.workspace import Workspace
from starcast.streaming.base import read_line_stream
from starcast.streaming.ratings import (
    ErrorMonitorJob,
    LatestRatingsJob,
    RatingTotalsJob,
)
from starcast.streaming.users import UserFeaturesJob
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_with_injected_failure,
)


@pytest.mark.parametrize(
    ("job_class", "sql"),
    [
        (LatestRatingsJob, streams_sql.LATEST_RATINGS),
        (RatingTotalsJob, streams_sql.RATING_TOTALS),
        (ErrorMonitorJob, streams_sql.DAILY_ERRORS),
    ],
    ids=["latest", "totals", "errors"],
)
def test_rating_streams_process_each_line_exactly_once(
    spark, odd_dir, tmp_path, job_class, sql
):
    job_args = (
        [] if job_class is LatestRatingsJob else [Workspace(spark, odd_dir).ratings()]
    )
    job = run_with_injected_failure(
        spark,
        lambda: job_class(spark, str(tmp_path / "job"), *job_args),
        f"{odd_dir}/rating_lines.parquet",
        tmp_path / "inbox.parquet",
    )
    assert_matches_sql(job.read(), odd_dir, sql)
    rejected_sql = f"SELECT line_no, status FROM ({shared_sql.PARSED_RATINGS}) WHERE status <> 'ok'"
    assert_matches_sql(job.quarantine.read().drop("raw_line"), odd_dir, rejected_sql)


def test_user_stream_keeps_highest_line_no_regardless_of_arrival_order(
    spark, odd_dir, tmp_path
):
    job = run_with_injected_failure(
        spark,
        lambda: UserFeaturesJob(
            spark, str(tmp_path / "job"), Workspace(spark, odd_dir).users()
        ),
        f"{odd_dir}/user_lines.parquet",
        tmp_path / "inbox.parquet",
    )
    assert_matches_sql(
        job.read(date(2020, 1, 1)), odd_dir, streams_sql.FRESH_USER_FEATURES
    )
    earlier, later = (
        job.feature_table(date(2020, 1, day)).means["tenure_days"] for day in (1, 8)
    )
    assert later - earlier == pytest.approx(7)


def test_text_streams_require_line_numbers(spark, tmp_path):
    input_dir = tmp_path / "inbox.numbered"
    input_dir.mkdir()
    # Synthetic test data.
    (input_dir / "a.txt").write_text("8\tu,b,2\n3\tu,b,5\n8\tu,b,2\n")
    job = LatestRatingsJob(spark, str(tmp_path / "job"))
    job.catch_up(read_line_stream(spark, str(input_dir)))
    assert_same_rows(
        job.read().filter("sent_at IS NOT NULL").drop("sent_at"),
        [("u", "b", 8, 2.0, 2)],
    )
    assert list(
        tmp_path.glob("job/checkpoint/state/**/*.sst")
    ), "line numbers are kept on disk"
    with pytest.raises(ValueError, match="numbered"):
        read_line_stream(spark, str(input_dir / "a.txt"))


def test_batches_with_hot_key_do_not_leak_scratch_tables(
    spark, everything_is_large, tmp_path
):
    ratings = spark.range(50).selectExpr(
        "string(id) AS user_id", "'b' AS business_id", "4D stars"
    )
    # Synthetic test data.
    lines = spark.range(50).selectExpr(
        "id AS line_no",
        "id || ',b,3' AS raw_line",
        "TIMESTAMP_NTZ '2019-12-01' AS sent_at",
    )
    job = ErrorMonitorJob(spark, str(tmp_path / "job"), ratings)
    scratch_dir = get_shared_folder(spark).removeprefix("file:")
    entries_before = set(os.listdir(scratch_dir))
    for batch_id in range(2):
        job.process(job.parse(lines), batch_id)
    assert set(os.listdir(scratch_dir)) <= entries_before
    assert_same_rows(job.read().select("n", "rmse"), [(100, 1.0)])


def test_stream_output_is_readable_before_any_input(spark, tmp_path):
    (tmp_path / "inbox.parquet").mkdir()
    job = LatestRatingsJob(spark, str(tmp_path / "job"))
    job.catch_up(read_line_stream(spark, str(tmp_path / "inbox.parquet")))
    assert job.read().isEmpty() and job.quarantine.read().isEmpty()
