"""Declared schemas of the raw tables and readers that enforce them.

Every table is read with its declared schema: a missing declared column is an error rather than
a silent column of nulls, and the reader projects exactly the declared columns so Parquet scans
prune everything else.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "accounts": _schema(
        ("account_id", S), ("shipping_zip_code", S), ("billing_zip_code", S), ("shipping_city", S),
        ("billing_city", S), ("relationship", S), ("amount_donated_2013", D),
        ("amount_donated_lifetime", D), ("no_donations_lifetime", L), ("first_donated", S)),
    "zipcodes": _schema(
        ("zipcode", S), ("zip_code_type", S), ("city", S), ("state", S), ("location_type", S),
        ("lat", D), ("lon", D), ("zip_location", S), ("decommissioned", B),
        ("tax_returns_filed", D), ("estimated_population", D), ("total_wages", D)),
    "subscriptions": _schema(
        ("account_id", S), ("season", S), ("package", S), ("no_seats", L), ("location", S),
        ("section", S), ("price_level", D), ("subscription_tier", D), ("multiple_subs", S)),
    "tickets": _schema(
        ("line_no", L), ("account_id", S), ("price_level", D), ("no_seats", D),
        ("marketing_source", S), ("season", S), ("location", S), ("set_no", I),
        ("multiple_tickets", S)),
    "concerts": _schema(
        ("listing_no", L), ("season", S), ("location", S), ("set_no", I), ("concert_name", S),
        ("who", S), ("what", S)),
    "upcoming_concerts": _schema(
        ("season", S), ("concert_name", S), ("set_no", I), ("who", S), ("what", S)),
    "train_accounts": _schema(("account_id", S), ("label", I)),
    "test_accounts": _schema(("id", S)),
}

# The column naming an account in each table that has one.
ACCOUNT_KEY = {
    "accounts": "account_id", "subscriptions": "account_id", "tickets": "account_id",
    "train_accounts": "account_id", "test_accounts": "id",
}

RAW_TABLES = tuple(SCHEMAS)


class SchemaError(ValueError):
    """A table lacks a declared column or stores it with an incompatible type."""


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` below ``base_dir``: a Parquet file or folder ``<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared schema of ``name`` and project the declared columns.

    Integer widths may differ (an int column declared long is widened); any other mismatch raises.
    """
    declared = SCHEMAS[name]
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in stored]
    if missing:
        raise SchemaError(f"{name}: declared columns missing: {', '.join(missing)}")
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    cols = []
    for field in declared.fields:
        have = stored[field.name]
        if have != field.dataType:
            widen = isinstance(have, integral) and isinstance(field.dataType, integral + (T.DoubleType,))
            widen = widen or (isinstance(have, T.FloatType) and isinstance(field.dataType, T.DoubleType))
            if not widen:
                raise SchemaError(f"{name}.{field.name}: stored {have.simpleString()}, "
                                  f"declared {field.dataType.simpleString()}")
            cols.append(df[field.name].cast(field.dataType).alias(field.name))
        else:
            cols.append(df[field.name])
    return df.select(*cols)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``base_dir`` with its declared schema."""
    return conform(spark.read.parquet(table_path(base_dir, name)), name)


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name) for name in names}
