"""Shared streaming infrastructure: the file source, checkpointing and the quarantine table."""

from __future__ import annotations

import posixpath
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starcast import schemas
from starcast.cluster import (
    materialized,
    run_concurrently,
    scratch_scope,
    session_setting,
    create_small_df,
)
from starcast.sources import files, parsing
from starcast.sources.lines import is_numbered_text, is_parquet, parse_numbered_lines
from starcast.sources.tables import BatchTable

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_line_stream(
    spark: SparkSession, path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``(line_no, raw_line, sent_at)`` rows from the files that arrive under ``path``.

    Lines may be late or duplicated, so they must include their line numbers: ``path`` must end in
    ``.parquet`` or ``.numbered``. Numbered text uses the file modification time as ``sent_at``.
    """
    reader = spark.readStream
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    source_path = path
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so match a single file with a glob.
        folder, filename = posixpath.split(path)
        source_path = f"{folder}/{{{filename}}}"
    if is_parquet(path):
        return reader.schema(schemas.SENT_LINES).parquet(source_path)
    if is_numbered_text(path):
        sent_at = "CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ) AS sent_at"
        return parse_numbered_lines(
            reader.text(source_path, lineSep="\n").selectExpr("value", sent_at)
        )
    raise ValueError(f"{path} must end in .parquet or .numbered to be streamed")


class LineStreamJob(ABC):
    """Base class for jobs that parse lines and apply each micro-batch to a table exactly once.

    All state is stored under ``folder``: ``table``, ``quarantine`` and Spark's ``checkpoint``.
    After a restart, Spark replays the unfinished batch with the same lines and batch ID, and the
    tables skip any batch ID that they have already committed.
    """

    # Whether lines may be redelivered. If so, they are deduplicated on line number, and the
    # deduplication state is kept on disk indefinitely.
    redelivered = False
    # A method that merges table rows into one per key. It must be commutative and associative.
    # None for append-only jobs.
    combine: Callable[[DataFrame], DataFrame] | None = None

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.table = BatchTable(spark, f"{folder}/table", self.combine)
        self.quarantine = BatchTable(spark, f"{folder}/quarantine")
        self._checkpoint = f"{folder}/checkpoint"

    @abstractmethod
    def parse(self, lines: DataFrame) -> DataFrame:
        """Validate the lines and parse them into typed records."""

    @abstractmethod
    def changes(self, records: DataFrame) -> DataFrame:
        """Transform a batch of valid records into the rows to add to the table."""

    def read(self) -> DataFrame:
        """Read the result as of the last committed batch."""
        return self.table.read()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of parsed lines, then release its scratch space."""
        # Spark can only commit its state if the batch is fully consumed, even on a replay.
        with scratch_scope(), materialized(batch_df) as parsed_df:
            run_concurrently(
                self.spark,
                lambda: self.quarantine.add(
                    batch_id, parsing.get_rejected_lines(parsed_df)
                ),
                lambda: self.table.add(
                    batch_id, self.changes(parsing.accepted(parsed_df))
                ),
            )

    def start(self, lines: DataFrame, **trigger) -> StreamingQuery:
        """Start the query. ``trigger`` is passed to Spark, e.g. ``processingTime="1 minute"``."""
        if self.redelivered:
            lines = lines.dropDuplicates(["line_no"])
        writer = self.parse(lines).writeStream.option(
            "checkpointLocation", self._checkpoint
        )
        if trigger:
            writer = writer.trigger(**trigger)
        with session_setting(self.spark, _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER):
            return writer.foreachBatch(self.process).start()

    def catch_up(self, lines: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(lines, availableNow=True).awaitTermination()
        if not self.quarantine.exists():
            # No data has arrived yet, but both tables should still exist for readers.
            empty_df = self.parse(create_small_df(self.spark, [], schemas.SENT_LINES))
            self.table.initialise(self.changes(parsing.accepted(empty_df)))
            self.quarantine.initialise(parsing.get_rejected_lines(empty_df))
