"""Hadoop file system operations that Spark's readers and writers do not provide."""

import re

from pyspark.sql import SparkSession

# Entries created by a batch write: data files, partitions, markers, checksums and staging folders.
_BATCH_OUTPUT_PATTERN = re.compile(
    r"part-.*|\w+=.*|_(?!spark_metadata).*|\..*\.crc|\.spark-staging-.*"
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.isFile(hadoop_path)


def has_entries(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and has at least one entry."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        filesystem.exists(hadoop_path)
        and filesystem.listStatusIterator(hadoop_path).hasNext()
    )


def list_entry_names(spark: SparkSession, path: str) -> list[str]:
    """List the names of a folder's direct children, or a file's own name; empty if ``path`` is missing."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = (
        filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else ()
    )
    return [entry.getPath().getName() for entry in entries]


def find_data_file(spark: SparkSession, path: str) -> str | None:
    """Search a folder recursively and return one file that Spark would read, or ``None``."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = filesystem.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        name = entry.getPath().getName()
        if name[0] not in "._":
            if data_file := (
                find_data_file(spark, f"{path}/{name}")
                if entry.isDirectory()
                else f"{path}/{name}"
            ):
                return data_file
    return None


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything other than batch output, since overwriting would delete it."""
    for name in list_entry_names(spark, path):
        if not _BATCH_OUTPUT_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"{path} is not replaced, because no batch job wrote its {name}"
            )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``, which must not exist."""
    filesystem, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if filesystem.exists(target_path) or not filesystem.rename(
        source_path, target_path
    ):
        raise OSError(f"Cannot move {source} to {target}")
