"""Folder operations on the Hadoop file system that Spark is configured to use."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from sightmill.session import get_shared_folder

# Looking up the fully qualified name takes one Py4J call instead of one per name segment.
_PATH_CLASS = "org.apache.hadoop.fs.Path"


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, _PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"Cannot create the folder {path}")


def move(spark: SparkSession, source: str, target: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Cannot move {source} to {target}")


def create_temp_folder(spark: SparkSession) -> str:
    """Create an empty folder inside the cluster's shared folder. It is deleted when the application exits."""
    path = f"{get_shared_folder(spark).rstrip('/')}/scratch-{uuid.uuid4().hex}"
    make_folder(spark, path)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new temporary folder and delete it when the context exits."""
    path = create_temp_folder(spark)
    try:
        yield path
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)
