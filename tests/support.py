"""Shared test helpers for comparing rows, reading tables without Spark and failing streams."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from starcast.queries.workspace import Options
from starcast.settings import EnsembleSettings, TreeSettings
from starcast.streaming.base import read_line_stream

FEW_TREES_OPTIONS = Options(settings=EnsembleSettings(tree=TreeSettings(trees=20)))


def _sort_key(row: tuple) -> list:
    return [repr(value) for value in row if not isinstance(value, float)]


def _values_equal(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: DataFrame, expected: list[tuple] | DataFrame) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    expected = expected.collect() if isinstance(expected, DataFrame) else expected
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual.collect(), expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert _values_equal(left, right), f"{left} instead of {right}"


def _run_sql_to_arrow(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(sql))


def run_sql(folder: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query with the Parquet tables in ``folder`` registered as views."""
    return _run_sql_to_arrow(folder, sql).to_pandas()


def assert_matches_sql(actual: DataFrame, folder: str, sql: str) -> None:
    """Assert that the columns and rows match the result of ``sql`` on the tables in ``folder``."""
    expected = _run_sql_to_arrow(folder, sql)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, [tuple(row.values()) for row in expected.to_pylist()])


def table(folder: str, name: str) -> pd.DataFrame:
    """Read a Parquet table into pandas, sorted by ``line_no``."""
    return pd.read_parquet(f"{folder}/{name}.parquet").sort_values(
        "line_no", ignore_index=True
    )


def to_sorted_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    """Convert a Spark DataFrame to a pandas DataFrame sorted by ``sort_cols``."""
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string (the final plan if ``df`` has been collected)."""
    return df._jdf.queryExecution().executedPlan().toString()


def rmse(stars: pd.Series, predictions) -> float:
    """Compute the root mean squared error over rows with non-null stars."""
    return float(np.sqrt(((stars - predictions) ** 2).mean()))


def mean_rmse(folder: str) -> float:
    """Compute the holdout RMSE of a baseline that always predicts the mean rating."""
    return rmse(
        table(folder, "holdout_ratings").stars, table(folder, "ratings").stars.mean()
    )


def snapshot_file_stats(folder: str | Path) -> dict[str, tuple[int, int]]:
    """Return the size and modification time of every file, for detecting changes."""
    paths = (
        path
        for path in Path(str(folder).removeprefix("file:")).rglob("*")
        if path.is_file()
    )
    return {str(path): (path.stat().st_size, path.stat().st_mtime_ns) for path in paths}


def run_with_injected_failure(spark, make_job, lines_path, input_dir):
    """Stream the lines as three files, failing once between a batch's write and its commit."""
    lines = pq.read_table(lines_path)
    parts = [lines.take(list(range(start, len(lines), 3))) for start in range(3)]
    input_dir.mkdir()
    for index in (0, 1):
        pq.write_table(parts[index], input_dir / f"{index}.parquet")

    job = make_job()
    original_process = job.process

    def process_then_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        if batch_id == 1:
            raise OSError("made-up outage")

    job.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="outage"):
        job.catch_up(read_line_stream(spark, str(input_dir), max_files_per_batch=1))
    assert not job.read().isEmpty()

    pq.write_table(parts[2], input_dir / "2.parquet")
    job = make_job()
    job.catch_up(read_line_stream(spark, str(input_dir), max_files_per_batch=1))
    return job
