"""Who renews, who to invite and whom a campaign reaches: reports over whole account histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.columns import haversine_km, ratio, season_year
from encore.models.training import DEFAULT_SEED
from encore.operators.order_stats import running_total, running_total_with_totals
from encore.plans.features import feature_table, with_postal_geography
from encore.plans.modelling import fit_validated_model
from encore.plans.reports import subscription_years, ticket_listing_matches
from encore.session import materialize, output_root
from encore.sources.files import folder_tag
from encore.sources.tables import read_table, read_tables

LEGACY_GIFT_DATE = "1990-01-01"  # what the old system stored for an unknown first gift


def renewal_by_distance_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season-to-season renewal rate of subscribers per 10 km band of distance from the orchestra."""
    t = read_tables(spark, base_dir, "accounts", "zipcodes", "subscriptions")
    years = subscription_years(t["subscriptions"]).select("account_id", "season_year").distinct()
    last = years.agg(F.max("season_year")).first()[0]
    again = years.select("account_id", (F.col("season_year") - 1).alias("season_year"), F.lit(1).alias("again"))
    bands = with_postal_geography(t["accounts"], t["zipcodes"], columns=("lat", "lon")).select(
        "account_id", (F.floor(haversine_km("lat", "lon") / 10) * 10).cast("double").alias("band_km"))
    return (years.where(F.col("season_year") < F.lit(last)).join(again, ["account_id", "season_year"], "left")
            .join(bands, "account_id", "left").groupBy("season_year", "band_km")
            .agg(F.count("*").alias("subscribers"), F.count("again").alias("renewed"))
            .withColumn("rate", ratio("renewed", "subscribers")))


def subscription_tier_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each season's subscriptions per tier; a missing tier is a group of its own."""
    tier = F.when(~F.isnan("subscription_tier"), F.col("subscription_tier"))
    mix = (subscription_years(read_table(spark, base_dir, "subscriptions"))
           .groupBy("season_year", tier.alias("subscription_tier")).agg(F.count("*").alias("subscriptions")))
    totals = mix.groupBy("season_year").agg(F.sum("subscriptions").alias("all"))
    return mix.join(totals, "season_year").select(
        "season_year", "subscription_tier", "subscriptions", ratio("subscriptions", "all").alias("share"))


def account_history_features(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write and return loyalty, recency and donor features of each account's whole history."""
    t = read_tables(spark, base_dir, "accounts", "subscriptions", "tickets")
    years = F.array_sort(F.collect_set("season_year"))  # at most one entry per season
    subscribed = (subscription_years(t["subscriptions"]).groupBy("account_id").agg(years.alias("years"))
                  .withColumn("last", F.array_max("years")))
    # From the streak's first year on, a year is as far from the last one as its place in the list.
    streak = F.filter("years", lambda y, k: F.col("last") - y == F.size("years") - 1 - k)
    bought = (t["tickets"].withColumn("year", season_year("season")).where("year is not null").groupBy("account_id")
              .agg(F.count("*").alias("lines"), F.sum("no_seats").alias("seats"), F.max("year").alias("last_ticket_year")))
    legacy = F.coalesce(F.col("first_donated") == LEGACY_GIFT_DATE, F.lit(False))
    dated = F.col("first_donated").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & ~legacy
    rows = t["accounts"].join(subscribed, "account_id", "left").join(bought, "account_id", "left").select(
        "account_id", F.coalesce(F.size("years"), F.lit(0)).cast("long").alias("seasons_subscribed"),
        F.array_min("years").alias("first_sub_year"), F.col("last").alias("last_sub_year"),
        F.coalesce(F.size(streak), F.lit(0)).cast("long").alias("streak"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("ticket_lines"), F.coalesce("seats", F.lit(0.0)).alias("ticket_seats"),
        "last_ticket_year", F.when(dated, F.col("first_donated").try_cast("date")).alias("first_gift"), legacy.alias("legacy_gift"))
    out_path = out_path or f"{output_root(spark)}/account_history/{folder_tag(spark, base_dir)}"
    rows.write.mode("overwrite").parquet(out_path)
    return spark.read.schema(rows.schema).parquet(out_path)


def performers(who: Column) -> Column:
    """Names in a list of performers; single words, such as 'conductor', are roles."""
    return F.filter(F.transform(F.split(who, ","), lambda name: F.trim(name)), lambda name: F.instr(name, " ") > 0)


def concert_invitations(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each concert of next season, the buyers who have heard one of its performers."""
    t = read_tables(spark, base_dir, "upcoming_concerts", "concerts", "tickets")
    concert = ["season", "set_no", "concert_name"]
    coming = t["upcoming_concerts"].select(*concert, F.explode(performers(F.col("who"))).alias("performer")).distinct()
    played = t["concerts"].select("listing_no", F.explode(performers(F.col("who"))).alias("performer")).distinct()
    # Buyers are matched as (account, listing) pairs, so an account with many lines is no hot key.
    heard = ticket_listing_matches(t["tickets"], t["concerts"]).select("account_id", "listing_no").distinct()
    return (heard.join(coming.join(played, "performer"), "listing_no").groupBy(*concert, "account_id")
            .agg(F.count_distinct("performer").alias("shared_performers"), F.count_distinct("listing_no").alias("concerts_heard")))


def campaign_gains(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Future subscribers reached by contacting the best-scored tenths of the hold-out accounts."""
    matrix, state = fit_validated_model(spark, base_dir, seed)
    scored = state.model.predict(matrix.where("side = 'holdout'"))
    ranked = running_total(scored.select((-F.col("predicted")).alias("order"), "account_id", "label", F.lit(1).cast("long").alias("rank")),
                           ["order", "account_id"], ["rank"])
    n = ranked.count()
    rows = (ranked.groupBy(F.ceil(F.col("cum_rank") * 10 / F.lit(n)).cast("int").alias("decile"))
            .agg(F.count("*").alias("accounts"), F.sum("label").alias("positives")).orderBy("decile").collect())
    total, reached, out = sum(r["positives"] for r in rows), 0, []
    for decile, accounts, positives in rows:
        reached += positives
        rate = positives / accounts
        out.append((decile, accounts, positives, rate, rate * n / total if total else None, reached / total if total else None))
    return spark.createDataFrame(out, "decile int, accounts long, positives long, rate double, lift double, captured double")


def scoring_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare every feature of the accounts to score with that of the labelled ones."""
    t = read_tables(spark, base_dir, "train_accounts", "test_accounts")
    features = feature_table(spark, base_dir)
    # The ids say which list an account is on, so the wide table is joined once and not for each list.
    listed = (t["train_accounts"].select("account_id", F.lit(1).alias("old"), F.lit(0).alias("new"))
              .union(t["test_accounts"].select("id", F.lit(0), F.lit(1))).groupBy("account_id").agg(F.max("old").alias("old"), F.max("new").alias("new")))
    names = [f for f in features.schema.fields if f.name != "account_id"]
    cells = F.array(*[F.struct(
        F.lit(f.name).alias("feature"),
        (F.col(f.name) if isinstance(f.dataType, T.StringType) else F.lit(None).cast("string")).alias("text"),
        (F.lit(None) if isinstance(f.dataType, T.StringType) else F.col(f.name)).cast("double").alias("number")) for f in names])
    counts = materialize(features.join(listed, "account_id").select("old", "new", F.inline(cells)).groupBy("feature", "text", "number")
                         .agg(F.sum("old").alias("old"), F.sum("new").alias("new")))
    numbers = counts.where("number is not null").select("feature", "number", "old", "new")
    running, totals = running_total_with_totals(numbers, ["number"], ["old", "new"], "feature")
    totals = spark.createDataFrame([(k, int(a), int(b)) for k, (a, b) in totals.items()], "feature string, olds long, news long")
    # Shares of values up to each value, largest difference.
    apart = F.max(F.abs(F.try_divide("cum_old", "olds") - F.try_divide("cum_new", "news")))
    steps = running.join(F.broadcast(totals), "feature").groupBy("feature").agg(apart.alias("drift"))

    known = F.col("text").isNotNull() | F.col("number").isNotNull()
    sums = counts.groupBy("feature").agg(
        F.sum("old").alias("old_rows"), F.sum("new").alias("new_rows"),
        F.sum(F.when(known, F.col("old")).otherwise(0)).alias("olds"), F.sum(F.when(known, F.col("new")).otherwise(0)).alias("news"),
        F.sum(F.when(F.col("text").isNotNull() & (F.col("old") == 0), F.col("new")).otherwise(0)).alias("unseen"))
    texts = (counts.where("text is not null").join(F.broadcast(sums), "feature").groupBy("feature")
             .agg((F.sum(F.abs(F.try_divide("old", "olds") - F.try_divide("new", "news"))) / 2).alias("drift")))
    text_names = [f.name for f in names if isinstance(f.dataType, T.StringType)]
    return sums.join(steps.union(texts), "feature", "left").select(
        "feature", F.try_divide(F.col("old_rows") - F.col("olds"), "old_rows").alias("labelled_null_share"),
        F.try_divide(F.col("new_rows") - F.col("news"), "new_rows").alias("scored_null_share"),
        F.when(F.col("feature").isin(text_names), F.try_divide("unseen", "news")).alias("unseen_share"), "drift")
