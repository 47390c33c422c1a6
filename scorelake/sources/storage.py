"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from scorelake.errors import MissingInputError, OutputPathConflictError


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and path, resolved with Spark's Hadoop configuration."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so all nodes resolve it alike."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``MissingInputError``, mentioning ``description``, if the path does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"{description} not found at {path}")


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's children, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, directory)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise unless the path is missing, empty, or the output of a complete or partial Spark write.

    Overwrite mode clears the directory first, so a mistyped output path must be caught beforehand.
    """
    if exists(spark, f"{path}/_SUCCESS"):
        return
    for name in list_child_names(spark, path):
        if not name.startswith(("part-", ".part-", "_temporary", ".spark-staging")):
            raise OutputPathConflictError(
                f"{path} holds {name}, so it is not a table to replace"
            )


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small file, overwriting ``target``, or a small directory to a new ``target``."""
    delete_source = False
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path_args = (
        *resolve_hadoop_path(spark, source),
        *resolve_hadoop_path(spark, target),
    )
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *path_args, delete_source, hadoop_conf
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write or overwrite a small UTF-8 file, creating parent directories as needed."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(filesystem.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_json(
    spark: SparkSession, path: str, document: Any, indent: int | None = 2
) -> None:
    write_text(
        spark, path, json.dumps(document, indent=indent, ensure_ascii=False) + "\n"
    )


def read_json(spark: SparkSession, path: str, description: str = "document") -> Any:
    require_exists(spark, path, description)
    return json.loads(read_text(spark, path))
