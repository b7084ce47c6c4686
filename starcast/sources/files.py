"""File utilities built on the Hadoop FileSystem API, so they work on any path Spark can read."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def resolve_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def natural_order(path: str) -> list:
    """Return a natural sort key, so that ``part-9`` sorts before ``part-10``."""
    return [
        int(token) if i % 2 else token
        for i, token in enumerate(re.split("([0-9]+)", path))
    ]


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching ``pattern`` in natural sort order."""
    fs, hadoop_path = resolve_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    # Join in the JVM: fetching one string over Py4J is far faster than thousands of objects.
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined = _java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    return sorted(joined.split("\n"), key=natural_order)


def get_signature(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the size and modification time, used to detect a rewritten file or folder."""
    fs, hadoop_path = resolve_path(spark, path)
    size = fs.getContentSummary(hadoop_path).getLength()
    return size, fs.getFileStatus(hadoop_path).getModificationTime()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_json(spark: SparkSession, path: str, value) -> None:
    """Write a small JSON document."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(json.dumps(value, indent=2).encode())


def read_json(spark: SparkSession, path: str):
    """Read a small JSON document."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def concatenate(spark: SparkSession, parts: Iterable[str], target: str) -> None:
    """Stream the bytes of ``parts``, in order, into the file ``target``."""
    io_utils = _java_class(spark, "org.apache.hadoop.io.IOUtils")
    fs, hadoop_path = resolve_path(spark, target)
    with closing(fs.create(hadoop_path)) as sink:
        for part in parts:
            part_fs, part_path = resolve_path(spark, part)
            with closing(part_fs.open(part_path)) as source:
                io_utils.copyBytes(source, sink, _COPY_BUFFER_BYTES, False)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path next to ``path`` and rename it to ``path`` on success.

    Existing data is never deleted: it is kept in the same folder as a ``.NAME.previous-*`` backup.
    """
    fs, hadoop_path = resolve_path(spark, path)
    target = fs.makeQualified(hadoop_path)
    unique_id = uuid.uuid4().hex
    staging_path, backup_path = (
        resolve_path(
            spark, f"{target.getParent()}/.{target.getName()}.{label}-{unique_id}"
        )[1]
        for label in ("draft", "previous")
    )
    try:
        yield staging_path.toString()
        if fs.exists(target) and not fs.rename(target, backup_path):
            raise OSError(f"could not set {path} aside")
        if not fs.rename(staging_path, target):
            fs.rename(backup_path, target)
            raise OSError(f"could not put the new {path} in place")
    finally:
        fs.delete(staging_path, True)
