"""A keyed table maintained by micro-batches, with exactly-once upserts.

Each micro-batch writes its upserted rows to its own folder ``batch_id=<n>``, replacing that folder
if the batch is replayed after a failure, so a replay never duplicates rows. Reading takes, per
key, the row of the highest batch id (merge on read), an aggregate that is combined map-side.
Every ``COMPACT_EVERY`` batches the current rows are also written as one base version. Reads start
from the latest complete base, so they grow with the table and not with the number of batches.

A table may be divided into ``PARTS`` parts by a whole-number key column, values that far apart together. Each
part then has folders of its own, and readers who name the parts they need open no others.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.files import file_versions, path_exists

BATCH_COL = "batch_id"
PART_COL = "part"
COMPACT_EVERY = 10
PARTS, FILES_PER_PART = 64, 4


class KeyedTable:
    def __init__(self, path: str, key: Sequence[str], columns: Sequence[str], divided_by: str | None = None):
        self.path = path
        self.bases = f"{path}-bases"
        self.key = list(key)
        self.columns = [c for c in columns if c not in self.key]
        self.divided_by = divided_by

    def _write(self, rows: DataFrame, path: str) -> None:
        if self.divided_by is None:
            rows.write.mode("overwrite").parquet(path)
        else:
            # A part gets few files, however many tasks there are, and a large part several tasks. Within a
            # streaming query Spark doesn't rebalance at run time, so the rows are dealt out here.
            portion = F.pmod(F.xxhash64(*self.key), F.lit(FILES_PER_PART))
            (rows.withColumn(PART_COL, F.pmod(F.col(self.divided_by), F.lit(PARTS))).repartition(PART_COL, portion)
             .write.mode("overwrite").partitionBy(PART_COL).parquet(path))

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Write this batch's rows (one per key), replacing any earlier attempt of the batch."""
        self._write(rows.select(*self.key, *self.columns), os.path.join(self.path, f"{BATCH_COL}={batch_id}"))
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            self._write(self._latest(rows.sparkSession, batch_id, self._base(rows.sparkSession, batch_id - 1)),
                        f"{self.bases}/up_to={batch_id}")

    def exists(self, spark: SparkSession) -> bool:
        """Whether a batch has been written. A storage error is raised, as it doesn't mean "empty"."""
        return path_exists(spark, self.path)

    def last_batch(self, spark: SparkSession) -> int:
        """The highest batch id written."""
        return spark.read.parquet(self.path).agg(F.max(BATCH_COL)).first()[0]

    def parts_of(self, spark: SparkSession, batch_id: int) -> list[int]:
        """The parts that a batch's rows are in, by its folders."""
        files = file_versions(spark, [os.path.join(self.path, f"{BATCH_COL}={batch_id}")])
        return sorted({int(m[1]) for path, *_ in files if (m := re.search(rf"/{PART_COL}=(-?\d+)/", path))})

    def _base(self, spark: SparkSession, up_to: int | None) -> int | None:
        """The latest complete base version, of batches up to ``up_to``."""
        if not path_exists(spark, self.bases):
            return None
        done = [int(m[1]) for path, *_ in file_versions(spark, [self.bases]) if (m := re.search(r"/up_to=(\d+)/_SUCCESS$", path))]
        return max((n for n in done if up_to is None or n <= up_to), default=None)

    def _latest(self, spark: SparkSession, up_to: int | None, base: int | None, parts: Sequence[int] | None = None) -> DataFrame:
        def stored(path: str) -> DataFrame:
            rows = spark.read.parquet(path)
            return rows if parts is None else rows.where(F.col(PART_COL).isin(list(parts)))

        rows = stored(self.path).select(*self.key, *self.columns, F.col(BATCH_COL).cast("long"))
        if up_to is not None:
            rows = rows.where(F.col(BATCH_COL) <= up_to)
        if base is not None:
            rows = rows.where(F.col(BATCH_COL) > base).unionByName(
                stored(f"{self.bases}/up_to={base}").select(*self.key, *self.columns, BATCH_COL))
        packed = F.struct(F.col(BATCH_COL), *[F.col(c) for c in self.columns])
        return rows.groupBy(*self.key).agg(F.max(packed).alias("_b")).select(*self.key, "_b.*")

    def read(self, spark: SparkSession, up_to: int | None = None, parts: Sequence[int] | None = None) -> DataFrame:
        """Current rows: per key, the values from the latest batch (at most ``up_to``). ``parts`` names the
        parts to read; none means all."""
        return self._latest(spark, up_to, self._base(spark, up_to), parts).select(*self.key, *self.columns)
