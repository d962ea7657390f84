"""File system utilities that work with any Hadoop-compatible URL."""

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URL."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def _matches(spark: SparkSession, folder: str, pattern: str) -> JavaObject | tuple:
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    file_system, hadoop_path = _get_fs_and_path(spark, f"{escaped_folder}/{pattern}")
    return file_system.globStatus(hadoop_path) or ()


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under `folder` that match a Hadoop glob pattern."""
    return [status.getPath().toString() for status in _matches(spark, folder, pattern)]


def glob_recursive(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Recursively list the paths under `folder` whose basename matches a Hadoop glob pattern."""
    paths, prefix = [], ""
    while _matches(spark, folder, f"{prefix}*"):
        paths += glob(spark, folder, prefix + pattern)
        prefix += "*/"
    return paths


def publish_file(spark: SparkSession, staged_path: str, path: str) -> None:
    """Rename a staged file to its final path so that readers never see a partial write."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    hadoop.FileUtil.rename(file_system, hadoop.Path(staged_path), hadoop_path, options)


class OwnedFolder:
    """A folder that can be deleted only if this instance created it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._located = _get_fs_and_path(spark, path)
        self._is_own = not self._file_system.exists(self._located)
        self._file_system.mkdirs(self._located)

    def remove(self) -> None:
        """Recursively delete the folder if this instance created it."""
        if self._is_own:
            self._file_system.delete(self._located, True)
            self._file_system.cancelDeleteOnExit(self._located)


class TemporaryFolder(OwnedFolder):
    """A new, randomly named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._file_system.deleteOnExit(self._located)
