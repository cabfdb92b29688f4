"""Business reports over subscriptions, tickets, accounts and labels.

All of them aggregate by a small key (season, venue, state, source, band) after a map-side
combine; per-account facts are first reduced to one row per account before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.columns import haversine_km, postal_prefix, ratio, season_year
from encore.operators.relational import bounded_broadcast
from encore.plans.features import RECENT_SEASONS, with_postal_geography
from encore.sources.tables import read_table, read_tables


def subscription_years(subscriptions: DataFrame) -> DataFrame:
    return (subscriptions.withColumn("season_year", season_year("season"))
            .where(F.col("season_year").isNotNull()))


def season_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each season's subscribers who subscribed again the next season."""
    years = subscription_years(read_table(spark, base_dir, "subscriptions")) \
        .select("account_id", "season_year").distinct()
    last_year = years.agg(F.max("season_year")).collect()[0][0]
    nxt = years.select("account_id", (F.col("season_year") - 1).alias("season_year"),
                       F.lit(1).alias("again"))
    flagged = years.join(nxt, ["account_id", "season_year"], "left")
    out = (flagged.where(F.col("season_year") != F.lit(last_year)).groupBy("season_year")
           .agg(F.count(F.lit(1)).alias("subscribers"), F.count("again").alias("renewed")))
    return out.select("season_year", "subscribers", "renewed",
                      ratio("renewed", "subscribers").alias("rate"))


def subscribers_by_season_venue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribing accounts, subscriptions and seats per season and venue."""
    subs = subscription_years(read_table(spark, base_dir, "subscriptions"))
    return subs.groupBy("season_year", "location").agg(
        F.countDistinct("account_id").alias("accounts"),
        F.count(F.lit(1)).alias("subscriptions"),
        F.sum("no_seats").alias("seats"))


def donations_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts, donors and lifetime giving per state of the billing postal code."""
    t = read_tables(spark, base_dir, "accounts", "zipcodes")
    geo = with_postal_geography(t["accounts"], t["zipcodes"], columns=("state",))
    out = geo.groupBy("state").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count(F.when(F.col("amount_donated_lifetime") > 0, 1)).alias("donors"),
        F.coalesce(F.sum("amount_donated_lifetime"), F.lit(0.0)).alias("total_lifetime"))
    return out.withColumn("mean_lifetime", ratio("total_lifetime", "donors"))


def ticket_listing_matches(tickets: DataFrame, concerts: DataFrame) -> DataFrame:
    """Usable ticket lines inner-joined to every listing they name (null matching null)."""
    lines = tickets.withColumn("season_year", season_year("season")).where(F.col("season_year").isNotNull())
    c = concerts.select("listing_no", season_year("season").alias("c_year"),
                        F.col("location").alias("c_location"), F.col("set_no").alias("c_set_no"))
    cond = (lines["season_year"].eqNullSafe(c["c_year"]) & lines["location"].eqNullSafe(c["c_location"])
            & lines["set_no"].eqNullSafe(c["c_set_no"]))
    return lines.join(bounded_broadcast(c), cond, "inner")


def ticket_sales_by_concert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket lines, seats and distinct buyers per listed concert.

    Lines are first reduced to (listing, account) pairs, so the distinct-buyer count never holds
    one listing's buyers in a single aggregation buffer.
    """
    t = read_tables(spark, base_dir, "tickets", "concerts")
    pairs = (ticket_listing_matches(t["tickets"], t["concerts"])
             .groupBy("listing_no", "account_id")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("no_seats").alias("seats")))
    per_listing = pairs.groupBy("listing_no").agg(
        F.sum("lines").alias("lines"), F.sum("seats").alias("seats"),
        F.count(F.lit(1)).alias("buyers"))
    listings = t["concerts"].select("listing_no", "season", "location", "set_no", "concert_name")
    joined = listings.join(per_listing, "listing_no", "left")
    return joined.select("listing_no", "season", "location", "set_no", "concert_name",
                         F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), "seats",
                         F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"))


def marketing_source_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyers per cleaned marketing source and the label rate among labelled buyers."""
    t = read_tables(spark, base_dir, "tickets", "train_accounts")
    buyers = (t["tickets"].select(F.lower(F.trim("marketing_source")).alias("source"), "account_id")
              .distinct())
    labels = t["train_accounts"].select("account_id", "label")
    joined = buyers.join(labels, "account_id", "left")
    out = joined.groupBy("source").agg(
        F.count(F.lit(1)).alias("buyers"), F.count("label").alias("labelled"),
        F.count(F.when(F.col("label") == 1, 1)).alias("positives"))
    return out.withColumn("rate", ratio("positives", "labelled"))


def recent_season_flags(subscriptions: DataFrame) -> DataFrame:
    """Per account, ``sum_binary``: how many of the recent seasons have a subscription row with
    that season year and a tier."""
    subs = subscriptions.withColumn("season_year", season_year("season"))
    recent = subs.where(F.col("season_year").isin(*RECENT_SEASONS) & F.col("subscription_tier").isNotNull())
    return recent.groupBy("account_id").agg(F.countDistinct("season_year").cast("int").alias("sum_binary"))


def label_rate_by_recent_seasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label rate of labelled accounts by how many of the last five seasons they subscribed to."""
    t = read_tables(spark, base_dir, "accounts", "subscriptions", "train_accounts")
    labelled = t["train_accounts"].join(t["accounts"].select("account_id"), "account_id", "inner")
    flags = recent_season_flags(t["subscriptions"])
    rows = labelled.join(flags, "account_id", "left").withColumn(
        "sum_binary", F.coalesce("sum_binary", F.lit(0)))
    out = rows.groupBy("sum_binary").agg(F.count(F.lit(1)).alias("accounts"),
                                         F.count(F.when(F.col("label") == 1, 1)).alias("positives"))
    return out.withColumn("rate", ratio("positives", "accounts"))


def buyer_subscriber_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per season year, accounts that only bought tickets, only subscribed, or did both."""
    t = read_tables(spark, base_dir, "subscriptions", "tickets")
    buyers = (t["tickets"].select("account_id", season_year("season").alias("season_year"))
              .where(F.col("season_year").isNotNull()).distinct().withColumn("bought", F.lit(1)))
    subscribers = (t["subscriptions"].select("account_id", season_year("season").alias("season_year"))
                   .where(F.col("season_year").isNotNull()).distinct().withColumn("subscribed", F.lit(1)))
    both = buyers.join(subscribers, ["account_id", "season_year"], "full_outer")
    return both.groupBy("season_year").agg(
        F.count(F.when(F.col("bought").isNotNull() & F.col("subscribed").isNull(), 1)).alias("tickets_only"),
        F.count(F.when(F.col("bought").isNull() & F.col("subscribed").isNotNull(), 1)).alias("subscriptions_only"),
        F.count(F.when(F.col("bought").isNotNull() & F.col("subscribed").isNotNull(), 1)).alias("both"))


def distance_band_subscription_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of accounts subscribed in 2013-2014 by 10 km distance band from the orchestra."""
    t = read_tables(spark, base_dir, "accounts", "zipcodes", "subscriptions")
    geo = with_postal_geography(t["accounts"], t["zipcodes"], columns=("lat", "lon"))
    subs = t["subscriptions"]
    subscribed = (subs.where((season_year("season") == 2013) & F.col("subscription_tier").isNotNull())
                  .select("account_id").distinct().withColumn("subscribed", F.lit(1)))
    rows = geo.select("account_id", haversine_km("lat", "lon").alias("distance_km")) \
        .join(subscribed, "account_id", "left")
    out = rows.groupBy((F.floor(F.col("distance_km") / 10) * 10).cast("double").alias("band_km")).agg(
        F.count(F.lit(1)).alias("accounts"), F.count("subscribed").alias("subscribed"))
    return out.withColumn("rate", ratio("subscribed", "accounts"))


def postal_code_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's billing code cut before its first dash and whether it is a known code."""
    t = read_tables(spark, base_dir, "accounts", "zipcodes")
    acc = t["accounts"].select("account_id", postal_prefix("billing_zip_code").alias("zip"))
    known = bounded_broadcast(t["zipcodes"].select(F.col("zipcode").alias("_code"),
                                                   F.lit(True).alias("_known")).distinct())
    return acc.join(known, acc["zip"] == known["_code"], "left").select(
        "account_id", "zip", F.coalesce("_known", F.lit(False)).alias("matched"))
