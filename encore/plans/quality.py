"""Data-quality jobs over the raw tables: validation with quarantine, null profiles, duplicates,
unmatched keys, orphans and malformed labels.

Each job reduces facts by key (map-side combined) before any join, so a key that holds a large
share of the rows, such as the box-office house account, is one row by the time it is joined.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.columns import postal_prefix, season_year, usable_season, well_formed_season
from encore.functions.text import folded_key
from encore.operators.relational import bounded_broadcast
from encore.session import output_root
from encore.sources.files import folder_tag
from encore.sources.tables import ACCOUNT_KEY, SCHEMAS, read_table, read_tables

SEASON_TABLES = ("subscriptions", "tickets")
VALIDATED_TABLES = ("accounts", "zipcodes", "subscriptions", "tickets", "concerts",
                    "train_accounts", "test_accounts")

GROUPED_LINES = 1_000_000  # ticket lines that one task compares


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def with_outcome(df: DataFrame, table: str) -> DataFrame:
    """Add ``outcome``: 'null_key' for a null account id, then 'bad_season' for an unreadable
    season (subscriptions and tickets), else 'kept'."""
    outcome = F.lit("kept")
    if table in SEASON_TABLES:
        outcome = F.when(~usable_season("season"), F.lit("bad_season")).otherwise(outcome)
    if table in ACCOUNT_KEY:
        outcome = F.when(F.col(ACCOUNT_KEY[table]).isNull(), F.lit("null_key")).otherwise(outcome)
    return df.withColumn("outcome", outcome)


def validate_tables(spark: SparkSession, base_dir: str, out_dir: str,
                    tables: Sequence[str] = VALIDATED_TABLES) -> DataFrame:
    """Read each table with its declared schema, tag every row with its outcome and write it once,
    partitioned by outcome: ``<out_dir>/<table>/outcome=kept`` is the clean table, the other
    partitions hold quarantined rows with their reason. Returns (table_name, outcome, rows)."""
    counts = []
    for name in tables:
        path = os.path.join(out_dir, name)
        with_outcome(read_table(spark, base_dir, name), name).write.mode("overwrite") \
            .partitionBy("outcome").parquet(path)
        # Declared, as a table without rows leaves no files to infer columns from.
        written = spark.read.schema(T.StructType([*SCHEMAS[name].fields, T.StructField("outcome", T.StringType())])).parquet(path)
        counts.append(written.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "outcome", "rows"))
    return _union(counts)


def validate_raw_inputs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the raw tables, write clean and quarantined rows, and count rows per outcome."""
    if out_dir is None:
        out_dir = os.path.join(output_root(spark), "validated", folder_tag(spark, base_dir))
    return validate_tables(spark, base_dir, out_dir)


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null counts and rates of every column of every raw table, one scan per table."""
    frames = []
    for name, schema in SCHEMAS.items():
        df = read_table(spark, base_dir, name)
        cols = [f.name for f in schema.fields]
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n{i}") for i, c in enumerate(cols)])
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                                    for i, c in enumerate(cols)]))
        frames.append(agg.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"),
                                 pairs.alias("p"))
                      .select("table_name", "p.column_name", "rows", "p.nulls"))
    return _union(frames).select("table_name", "column_name", "rows", "nulls",
                                 F.try_divide(F.col("nulls").cast("double"), F.col("rows")).alias("null_rate"))


def duplicate_ticket_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases exported more than once: lines equal in every column but line_no."""
    tickets = read_table(spark, base_dir, "tickets")
    keys = [c for c in tickets.columns if c != "line_no"]
    # Hardly any lines are alike, so each task has to remember nearly all that it gets: more lines need more tasks.
    return (tickets.repartition(tickets.count() // GROUPED_LINES + 1, *keys).groupBy(*keys).agg(F.min("line_no").alias("first_line_no"),
                                       F.count(F.lit(1)).alias("lines"))
            .where(F.col("lines") >= 2).select("first_line_no", "lines"))


def duplicate_subscription_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscription rows stored two or more times, identical in every column."""
    subs = read_table(spark, base_dir, "subscriptions")
    return (subs.groupBy(*subs.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def unmatched_postal_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized billing postal codes that match no known code, with their account counts."""
    t = read_tables(spark, base_dir, "accounts", "zipcodes")
    per_zip = (t["accounts"].select(postal_prefix("billing_zip_code").alias("zip"))
               .groupBy("zip").agg(F.count(F.lit(1)).alias("accounts")))
    known = bounded_broadcast(t["zipcodes"].select("zipcode").distinct())
    return per_zip.join(known, per_zip["zip"] == known["zipcode"], "left_anti")


def tickets_without_concert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Concert keys named by usable ticket lines that the programme does not list."""
    t = read_tables(spark, base_dir, "tickets", "concerts")
    keyed = (t["tickets"].withColumn("season_year", season_year("season"))
             .where(F.col("season_year").isNotNull())
             .groupBy("season_year", "location", "set_no")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("no_seats").alias("seats")))
    listed = bounded_broadcast(t["concerts"].select(
        season_year("season").alias("c_year"), F.col("location").alias("c_location"),
        F.col("set_no").alias("c_set_no")).distinct())
    cond = (keyed["season_year"].eqNullSafe(listed["c_year"])
            & keyed["location"].eqNullSafe(listed["c_location"])
            & keyed["set_no"].eqNullSafe(listed["c_set_no"]))
    return keyed.join(listed, cond, "left_anti")


def concert_key_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Concert keys listed more than once in the programme."""
    concerts = read_table(spark, base_dir, "concerts")
    return (concerts.groupBy("season", "location", "set_no")
            .agg(F.count(F.lit(1)).alias("listings"), F.countDistinct("concert_name").alias("names"))
            .where(F.col("listings") >= 2))


def orphan_account_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct ids, per table, naming an account absent from the account table."""
    accounts = read_table(spark, base_dir, "accounts").select("account_id")
    frames = []
    for name in ("subscriptions", "tickets", "train_accounts", "test_accounts"):
        key = ACCOUNT_KEY[name]
        per_id = (read_table(spark, base_dir, name).where(F.col(key).isNotNull())
                  .groupBy(F.col(key).alias("ref_id")).agg(F.count(F.lit(1)).alias("cnt")))
        orphans = per_id.join(accounts, per_id["ref_id"] == accounts["account_id"], "left_anti")
        frames.append(orphans.agg(F.coalesce(F.sum("cnt"), F.lit(0)).cast("long").alias("orphan_rows"),
                                  F.count(F.lit(1)).alias("orphan_ids"))
                      .select(F.lit(name).alias("table_name"), "orphan_rows", "orphan_ids"))
    return _union(frames)


def top_ticket_accounts(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """The accounts with most ticket lines, ranked, with their share of all lines."""
    tickets = read_table(spark, base_dir, "tickets")
    total = tickets.count()
    top_rows = (tickets.groupBy("account_id").agg(F.count(F.lit(1)).alias("lines"))
                .orderBy(F.col("lines").desc(), F.col("account_id").asc()).limit(top))
    # The window spans at most ``top`` rows, after the limit.
    w = Window.orderBy(F.col("lines").desc(), F.col("account_id").asc())
    return top_rows.select(F.row_number().over(w).cast("int").alias("rank"), "account_id", "lines",
                           (F.col("lines") / F.lit(float(total))).alias("share"))


def malformed_seasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season labels not of the form YYYY-YYYY with consecutive years, per table."""
    frames = []
    for name in ("subscriptions", "tickets", "concerts"):
        df = read_table(spark, base_dir, name)
        frames.append(df.where(~well_formed_season("season")).groupBy("season")
                      .agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "season", "rows"))
    return _union(frames)


def city_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billing cities written several ways that differ only in case, outer spaces or Unicode
    composition. The normalization runs once per distinct stored spelling."""
    accounts = read_table(spark, base_dir, "accounts")
    spellings = (accounts.where(F.col("billing_city").isNotNull()).groupBy("billing_city")
                 .agg(F.count(F.lit(1)).alias("cnt")))
    keyed = spellings.withColumn("city_key", folded_key("billing_city"))
    return (keyed.groupBy("city_key").agg(F.count(F.lit(1)).alias("spellings"),
                                          F.sum("cnt").alias("accounts"))
            .where(F.col("spellings") >= 2))


def labelled_id_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated, unknown and shared ids of the labelled and to-score lists."""
    t = read_tables(spark, base_dir, "accounts", "train_accounts", "test_accounts")
    known = t["accounts"].select(F.col("account_id").alias("known_id"), F.lit(True).alias("known"))
    train_ids = t["train_accounts"].groupBy(F.col("account_id").alias("ref_id")).agg(
        F.count(F.lit(1)).alias("cnt"))
    test_ids = t["test_accounts"].groupBy(F.col("id").alias("ref_id")).agg(F.count(F.lit(1)).alias("cnt"))
    in_both = train_ids.join(test_ids.select("ref_id"), "ref_id", "left_semi").count()
    frames = []
    for name, ids in (("train_accounts", train_ids), ("test_accounts", test_ids)):
        flagged = ids.join(known, ids["ref_id"] == known["known_id"], "left")
        frames.append(flagged.agg(
            F.coalesce(F.sum("cnt"), F.lit(0)).cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_ids"),
            F.count("known").alias("known_ids"),
            (F.count(F.lit(1)) - F.count("known")).alias("unknown_ids"))
            .select(F.lit(name).alias("table_name"), "rows", "distinct_ids", "known_ids",
                    "unknown_ids", F.lit(in_both).cast("long").alias("in_both")))
    return _union(frames)
