"""Reading corpus tables, telling their rows and columns apart, and cutting lineage with tables in the shared checkpoint folder."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import checkpoint_dir
from encore.sources.tables import table_path

_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # paths of the tables that ``stored`` wrote


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of the corpus in ``folder``, as stored."""
    return spark.read.parquet(table_path(folder, name))


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new path below the shared checkpoint folder; Hadoop removes it when the session's JVM ends."""
    name = f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return name


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as compressed Parquet in the shared folder and read it back.

    Later steps then read the same rows however often they run and whichever executors are lost.
    Shuffle files of the finished plan are only deleted once the driver has collected its garbage,
    so that is asked for here: a job of several steps then needs disk for one step at a time. Spark's
    events may still hold a plan that has just ended; it goes before the next one starts.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    spark._jvm.System.gc()
    df.write.option("compression", "zstd").parquet(path)
    gc.collect()
    spark._jvm.System.gc()
    table = spark.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that ``stored`` has written and returned, once nothing reads it any more."""
    path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_written.pop(table))
    path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_unique_ids(texts: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``texts`` (``id``, ``text``) with ids that no two rows share, and a function that puts the given ids back.

    Ids that are unique already stay as they are. If any is repeated or null, the rows are numbered in
    the order of their ids, then texts, and stored, so that a row keeps its number however often it is read.
    """
    rows, distinct = texts.agg(F.count("*"), F.count_distinct("id")).first()
    if rows == distinct:
        return texts, lambda result: result
    # Equal rows are in any order, so that many of them don't all go to one task.
    numbered = stored(texts.orderBy("id", "text", F.rand(1)).select(F.monotonically_increasing_id().alias("row"), "id", "text"), "numbered-texts")

    def put_back(result: DataFrame) -> DataFrame:
        given = numbered.select(F.col("row").alias("id"), F.col("id").alias("_given"))
        return result.join(given, "id").select(*[F.col("_given").alias("id") if c == "id" else F.col(c) for c in result.columns])
    return numbered.select(F.col("row").alias("id"), "text"), put_back
