"""Single pipeline steps exposed as their own jobs: postal codes, seasons, flags, distances,
long-form season counts, fill statistics, encodings and concert matches.

They share their code with the feature pipeline, so each job shows one intermediate result that
the feature table depends on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.columns import haversine_km, recode_yes_no, season_prefix, season_year
from encore.operators.order_stats import exact_medians, exact_mode
from encore.operators.relational import bounded_broadcast
from encore.plans.features import (GEO_COLUMNS, NO_TICKET_TEXT, account_ticket_base,
                                   build_account_profile, build_last_ticket, build_ticket_history,
                                   mean_encoding, with_postal_geography)
from encore.sources.tables import read_table, read_tables


def season_start_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each usable ticket line's season and its first year."""
    tickets = read_table(spark, base_dir, "tickets")
    return (tickets.select("line_no", "season", season_year("season").alias("season_year"))
            .where(F.col("season_year").isNotNull()))


def multiple_subs_recode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored multiple_subs value, its 1/0 recoding and its row count."""
    subs = read_table(spark, base_dir, "subscriptions")
    return (subs.groupBy("multiple_subs").agg(F.count(F.lit(1)).alias("rows"))
            .select("multiple_subs", recode_yes_no("multiple_subs").alias("flag"), "rows"))


def orchestra_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Great-circle km from the orchestra to each account's billing postal code, no filling."""
    t = read_tables(spark, base_dir, "accounts", "zipcodes")
    geo = with_postal_geography(t["accounts"], t["zipcodes"], columns=("lat", "lon"))
    return geo.select("account_id", haversine_km("lat", "lon").alias("distance_km"))


def season_subscription_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long form of the account-by-season table: rows, and rows with a tier, per account and
    season prefix."""
    subs = read_table(spark, base_dir, "subscriptions").where(F.col("season").isNotNull())
    return subs.groupBy("account_id", season_prefix("season").alias("season_key")).agg(
        F.count("subscription_tier").alias("subscriptions"), F.count(F.lit(1)).alias("rows"))


def first_donated_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most frequent first-donation date (lowest on ties) and how many accounts hold it."""
    accounts = read_table(spark, base_dir, "accounts")
    value, count = exact_mode(accounts, "first_donated")
    return spark.createDataFrame([(value, count)], "first_donated string, accounts bigint")


def geo_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact medians over accounts of their postal code's coordinates and census figures."""
    t = read_tables(spark, base_dir, "accounts", "zipcodes")
    geo = with_postal_geography(t["accounts"], t["zipcodes"])
    medians = exact_medians(geo, GEO_COLUMNS)
    return spark.createDataFrame([tuple(medians[c] for c in GEO_COLUMNS)],
                                 ", ".join(f"{c} double" for c in GEO_COLUMNS))


def _account_ticket_base(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_tables(spark, base_dir, "accounts", "zipcodes", "subscriptions", "tickets", "concerts")
    profile = build_account_profile(t["accounts"], t["zipcodes"], t["subscriptions"])
    last = build_last_ticket(build_ticket_history(t["tickets"], t["concerts"]))
    return account_ticket_base(profile, last)


def marketing_source_mean_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per last-ticket marketing source: accounts and their mean 2013 subscription count."""
    enc = mean_encoding(_account_ticket_base(spark, base_dir), "marketing_source", "subs_2013")
    return enc.select(F.col("marketing_source").alias("source"), "accounts",
                      F.col("mean").alias("mean_subs_2013"))


def ticket_location_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of accounts whose last ticket was at each venue ('Unknown' without a ticket)."""
    t = read_tables(spark, base_dir, "accounts", "tickets", "concerts")
    last = build_last_ticket(build_ticket_history(t["tickets"], t["concerts"])).select("account_id", "location")
    accounts = t["accounts"].select("account_id")
    total = accounts.count()
    venues = accounts.join(last, "account_id", "left").select(
        F.coalesce("location", F.lit(NO_TICKET_TEXT)).alias("venue"))
    return venues.groupBy("venue").agg(F.count(F.lit(1)).alias("accounts")).withColumn(
        "share", F.col("accounts") / F.lit(float(total)))


def ticket_concert_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many listings each usable ticket line matches (0 for none)."""
    t = read_tables(spark, base_dir, "tickets", "concerts")
    lines = (t["tickets"].select("line_no", season_year("season").alias("season_year"), "location", "set_no")
             .where(F.col("season_year").isNotNull()))
    keys = (t["concerts"].select(season_year("season").alias("c_year"), F.col("location").alias("c_location"),
                                 F.col("set_no").alias("c_set_no"))
            .groupBy("c_year", "c_location", "c_set_no").agg(F.count(F.lit(1)).alias("matches")))
    cond = (lines["season_year"].eqNullSafe(keys["c_year"]) & lines["location"].eqNullSafe(keys["c_location"])
            & lines["set_no"].eqNullSafe(keys["c_set_no"]))
    return lines.join(bounded_broadcast(keys), cond, "left").select(
        "line_no", F.coalesce("matches", F.lit(0)).cast("long").alias("matches"))


def load_upcoming_concerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next season's programme as stored, plus the season's first year."""
    up = read_table(spark, base_dir, "upcoming_concerts")
    return up.select("season", season_year("season").alias("season_year"), "concert_name", "set_no",
                     "who", "what")
