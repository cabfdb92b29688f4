"""CSV exports of the raw tables: reading them into the declared schemas, and writing scores.

The exports name columns with dots and mixed case (``account.id``, ``TaxReturnsFiled``), mark
missing values with spreadsheet tokens and store the account file as ISO-8859-1. Every column is
read as text first, so no value is reinterpreted by type inference (postal codes keep their
leading zeros), then the missing tokens become null and values are cast to the declared types.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.session import materialize
from encore.sources.tables import SCHEMAS, SchemaError, conform

# Text that spreadsheet and pandas exports use for a missing value (pandas' default NA tokens).
MISSING_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
                  "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

# Export header names that differ from the declared column names after lower-casing and turning
# dots into underscores.
RENAMES = {
    "zipcodes": {"zipcodetype": "zip_code_type", "locationtype": "location_type", "long": "lon",
                 "location": "zip_location", "decommisioned": "decommissioned",
                 "taxreturnsfiled": "tax_returns_filed", "estimatedpopulation": "estimated_population",
                 "totalwages": "total_wages"},
    "tickets": {"set": "set_no"},
    "concerts": {"set": "set_no"},
    "upcoming_concerts": {"set": "set_no"},
}

ENCODINGS = {"accounts": "ISO-8859-1"}


def normalize_header(name: str, table: str) -> str:
    """``account.id`` -> ``account_id``; ``TaxReturnsFiled`` -> ``tax_returns_filed`` (zipcodes)."""
    base = re.sub(r"\.", "_", name.strip().lstrip("﻿").lower())
    return RENAMES.get(table, {}).get(base, base)


def _typed(name: str, dtype: T.DataType) -> Column:
    """The text column ``name`` as ``dtype``, null if it can't be read. Whole numbers may end in ``.0``."""
    text = F.col(name)
    if isinstance(dtype, T.IntegralType):
        text = F.regexp_replace(F.trim(text), r"^([+-]?[0-9]+)\.0*$", "$1")
    return text.try_cast(dtype)


def _numbered(raw: DataFrame, column: str) -> DataFrame:
    """Add ``column``, the row's place in the export: files in name order, lines in file order.

    Only one total per file block reaches the driver.
    """
    rows = materialize(raw.withColumn("_row", F.monotonically_increasing_id()))
    blocks = rows.groupBy("_file", "_block").agg(F.min("_row").alias("first"), F.count("*").alias("rows")).collect()
    offsets, at = [], 0
    for block in sorted(blocks, key=lambda r: (r["_file"], r["_block"])):
        offsets.append((block["_file"], block["_block"], at - block["first"]))
        at += block["rows"]
    shifts = raw.sparkSession.createDataFrame(offsets, "_file string, _block long, _shift long")
    return (rows.join(F.broadcast(shifts), ["_file", "_block"])
            .withColumn(column, (F.col("_row") + F.col("_shift") + 1).cast("string")).drop("_row", "_shift"))


def parse_csv_table(spark: SparkSession, path: str, table: str, encoding: str | None = None,
                    multi_line: bool = False) -> DataFrame:
    """Read a CSV export of ``table`` into its declared columns, plus ``unreadable``.

    ``unreadable`` lists the columns whose text isn't of the declared type, or is null. ``multi_line``
    allows quoted fields spanning lines (programme texts) at the cost of reading each file in one
    task. A declared column missing from the header is an error, but ``line_no`` and ``listing_no``
    are then numbered in the order of the export.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("inferSchema", False)
           .option("encoding", encoding or ENCODINGS.get(table, "UTF-8")).option("multiLine", multi_line)
           .csv(path))
    names = [normalize_header(c, table) for c in raw.columns]
    raw = raw.select("*", "_metadata.file_path", "_metadata.file_block_start").toDF(*names, "_file", "_block")
    number = {"tickets": "line_no", "concerts": "listing_no"}.get(table)
    if number and number not in names:
        raw = _numbered(raw, number)
    fields = SCHEMAS[table].fields
    missing = [f.name for f in fields if f.name not in raw.columns]
    if missing:
        raise SchemaError(f"{table}: declared columns missing: {', '.join(missing)}")
    cleaned = raw.select(*[F.when(~F.col(f.name).isin(*MISSING_TOKENS), F.col(f.name)).alias(f.name) for f in fields])
    wrong = F.array_compact(F.array(*[F.when(F.col(f.name).isNotNull() & _typed(f.name, f.dataType).isNull(), F.lit(f.name))
                                      for f in fields]))
    return cleaned.select(*[_typed(f.name, f.dataType).alias(f.name) for f in fields],
                          F.when(F.size(wrong) > 0, F.array_join(wrong, ",")).alias("unreadable"))


def read_csv_table(spark: SparkSession, path: str, table: str, encoding: str | None = None,
                   multi_line: bool = False, quarantine: str | None = None) -> DataFrame:
    """The readable rows of a CSV export, in the declared schema of ``table``.

    Rows with a value that can't be read are written to the folder ``quarantine``; without one they
    are an error that says how many there are. No value is silently turned into null.
    """
    parsed = materialize(parse_csv_table(spark, path, table, encoding, multi_line))
    bad = parsed.where("unreadable is not null")
    if quarantine:
        bad.write.mode("overwrite").parquet(quarantine)
    elif (rows := bad.count()):
        raise ValueError(f"{path}: {rows} rows hold values that can't be read, in {bad.first()['unreadable']} for one")
    return conform(parsed.where("unreadable is null").drop("unreadable"), table)


def write_predictions_csv(scores: DataFrame, path: str, id_col: str = "id",
                          score_col: str = "predicted") -> None:
    """Write ``ID,Predicted`` CSV files with a header, replacing earlier output."""
    scores.select(F.col(id_col).alias("ID"), F.col(score_col).alias("Predicted")) \
        .write.mode("overwrite").option("header", True).csv(path)
