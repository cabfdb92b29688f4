"""Facts about stored files, asked of Hadoop's file systems, so that any storage Spark reads will do."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``. A storage error is raised, never read as "no"."""
    fs, place = _open(spark, path)
    return fs.exists(place)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, place = _open(spark, path)
    return fs.exists(place) and fs.getFileStatus(place).isFile()


def folder_tag(spark: SparkSession, folder: str) -> str:
    """A short name for ``folder`` that doesn't depend on how its path is written."""
    fs, place = _open(spark, folder)
    return hashlib.sha1(fs.makeQualified(place).toString().encode()).hexdigest()[:12]


def file_versions(spark: SparkSession, paths: Iterable[str]) -> tuple[tuple[str, int, int], ...]:
    """(path, bytes, time of the last change) of every file at or below ``paths``, sorted."""
    found = []
    for path in paths:
        fs, place = _open(spark, path)
        files = fs.listFiles(place, True)
        while files.hasNext():
            status = files.next()
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(found))
