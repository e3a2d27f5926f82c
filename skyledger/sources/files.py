"""File utilities for any Hadoop-compatible file system. None of them overwrite existing files."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_last_sequence_number(
    spark: SparkSession, folder: str, pattern: str, known: int = 0
) -> int:
    """Return the highest number among a folder's consecutively numbered entries, or 0 if there are none.

    ``pattern`` formats a number as an entry name. An exponential search from ``known`` keeps the number of file system
    calls logarithmic. The folder is listed only if the starting entry is missing, e.g. because it has expired.
    """

    def entry_exists(number: int) -> bool:
        return exists(spark, f"{folder}/{pattern.format(number)}")

    latest, step = max(known, 1), 1
    if not entry_exists(latest):
        matches = filter(
            None, (re.search(r"\d+", name) for name in names_in(spark, folder))
        )
        return max(
            (
                int(match[0])
                for match in matches
                if pattern.format(int(match[0])) == match.string
            ),
            default=0,
        )
    while entry_exists(latest + step):
        latest, step = latest + step, 2 * step
    while step := step // 2:
        latest += step * entry_exists(latest + step)
    return latest


def get_disk_usage(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes of ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising ``FileExistsError`` if ``target`` already exists."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)


class FolderAllocator:
    """Allocates unique folder names and supports cleanup limited to the folders it allocated."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark, self._parent = spark, parent
        self._made: set[str] = set()

    def new_name(self) -> str:
        """Allocate a unique name within the parent folder."""
        self._made.add(name := uuid.uuid4().hex)
        return name

    def remove_all_but(self, retained_paths: set[str]) -> None:
        """Delete the allocated folders, except for the subfolders listed in ``retained_paths``."""
        for name in self._made:
            paths = {
                f"{self._parent}/{name}/{child}"
                for child in names_in(self._spark, f"{self._parent}/{name}")
            }
            for path in (
                paths - retained_paths
                if paths & retained_paths
                else [f"{self._parent}/{name}"]
            ):
                fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
                fs.delete(hadoop_path, True)
