"""The account feature pipeline: one row per account from the five raw tables.

Stages, each a plain DataFrame function so they can be reused and tested alone:

* ``build_account_profile`` - accounts with their postal code's geography and census figures
  (gaps filled with exact medians over accounts), donation fills and subscription counts for the
  five recent seasons;
* ``build_ticket_history`` - every usable ticket line joined to each concert listing it names,
  with gaps filled by column type;
* ``build_last_ticket`` - each buyer's last ticket_history row in export order;
* ``build_engineered_features`` / ``build_feature_table`` - derived features and the model input.

Statistics (medians, mode, encodings, shares) are always taken over the whole table at the point
where the step runs, because the fill order defines the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.columns import (haversine_km, positive_flag, postal_prefix, season_prefix,
                                      season_year)
from encore.operators.order_stats import exact_medians, exact_mode
from encore.operators.relational import bounded_broadcast, keep_last_per_key, null_safe_keys
from encore.session import checkpoint_dir, materialize, output_root
from encore.sources.csv import read_csv_table
from encore.sources.files import file_versions, folder_tag
from encore.sources.tables import read_tables, table_path

GEO_COLUMNS = ("lat", "lon", "tax_returns_filed", "estimated_population", "total_wages")
RECENT_SEASONS = (2009, 2010, 2011, 2012, 2013)
TICKET_TEXT = ("marketing_source", "location", "multiple_tickets", "concert_name")
TICKET_NUMERIC = ("price_level", "no_seats", "set_no")
# Fill values: a gap inside an existing ticket row versus an account without any ticket row.
GAP_TEXT = "unknown"
NO_TICKET_TEXT = "Unknown"

PROFILE_COLUMNS = ("account_id", "zip", "billing_city", "amount_donated_lifetime", "first_donated",
                   *GEO_COLUMNS, *[f"subs_{y}" for y in RECENT_SEASONS])
LAST_TICKET_COLUMNS = ("price_level", "no_seats", "marketing_source", "location",
                       "multiple_tickets", "concert_name")
DERIVED_COLUMNS = ("donated", "distance_from_orchestra", "avg_subscription_tier", "sum_binary",
                   "marketing_source_encoded", "location_encoded")
FEATURE_COLUMNS = (*PROFILE_COLUMNS, "amount_donated_2013", "no_donations_lifetime",
                   *LAST_TICKET_COLUMNS, *DERIVED_COLUMNS)


# --- account profile -------------------------------------------------------------------------

def with_postal_geography(accounts: DataFrame, zipcodes: DataFrame,
                          columns: Sequence[str] = GEO_COLUMNS) -> DataFrame:
    """Accounts with ``zip`` (billing code cut before its first '-') and the matching postal
    code's ``columns``; no match leaves nulls. Postal codes are unique, so rows never multiply."""
    acc = accounts.withColumn("zip", postal_prefix("billing_zip_code"))
    z = zipcodes.select(F.col("zipcode").alias("_zipcode"), *columns)
    joined = acc.join(bounded_broadcast(z), acc["zip"] == z["_zipcode"], "left")
    return joined.drop("_zipcode")


def season_counts_wide(subscriptions: DataFrame, seasons: Sequence[int] = RECENT_SEASONS) -> DataFrame:
    """Per account, ``subs_<Y>``: its subscription rows with season prefix Y and a tier, repeats
    counted. Only accounts with at least one row of known season appear, so others stay null after
    a left join. A season absent from the data gives zeros."""
    subs = subscriptions.where(F.col("season").isNotNull())
    prefix = season_prefix("season")
    has_tier = F.col("subscription_tier").isNotNull()
    return subs.groupBy("account_id").agg(*[
        F.count(F.when((prefix == str(y)) & has_tier, 1)).alias(f"subs_{y}") for y in seasons])


def build_account_profile(accounts: DataFrame, zipcodes: DataFrame,
                          subscriptions: DataFrame) -> DataFrame:
    """One row per account: postal geography with medians filled, donation fills and recent
    season counts. Columns as ``PROFILE_COLUMNS`` plus ``amount_donated_2013`` and
    ``no_donations_lifetime`` (nulls read as 0) for the feature table."""
    geo = with_postal_geography(accounts, zipcodes)
    medians = exact_medians(geo, GEO_COLUMNS)
    mode_value, _ = exact_mode(accounts, "first_donated")
    fills = {c: F.coalesce(F.col(c), F.lit(medians[c]).cast("double")) for c in GEO_COLUMNS}
    counts = season_counts_wide(subscriptions)
    profile = geo.join(counts, "account_id", "left")
    return profile.select(
        "account_id", "zip",
        F.coalesce("billing_city", F.lit(NO_TICKET_TEXT)).alias("billing_city"),
        F.coalesce("amount_donated_lifetime", F.lit(0.0)).alias("amount_donated_lifetime"),
        F.coalesce("first_donated", F.lit(mode_value).cast("string")).alias("first_donated"),
        *[fills[c].alias(c) for c in GEO_COLUMNS],
        *[F.col(f"subs_{y}").cast("long").alias(f"subs_{y}") for y in RECENT_SEASONS],
        F.coalesce("amount_donated_2013", F.lit(0.0)).alias("amount_donated_2013"),
        F.coalesce("no_donations_lifetime", F.lit(0).cast("long")).alias("no_donations_lifetime"),
    )


# --- tickets -----------------------------------------------------------------------------------

def usable_ticket_lines(tickets: DataFrame) -> DataFrame:
    """Ticket lines whose season can be read, with ``season_year``."""
    return (tickets.withColumn("season_year", season_year("season"))
            .where(F.col("season_year").isNotNull()))


def join_ticket_concerts(tickets: DataFrame, concerts: DataFrame) -> DataFrame:
    """Usable ticket lines left-joined to every concert listing with equal season year, location
    and set_no, null matching null. A line naming a repeated concert key gives one row per
    listing; an unmatched line keeps one row with null concert fields."""
    lines = usable_ticket_lines(tickets)
    c = concerts.select(season_year("season").alias("_c_season_year"),
                        F.col("location").alias("_c_location"), F.col("set_no").alias("_c_set_no"),
                        "listing_no", "concert_name")
    cond = (lines["season_year"].eqNullSafe(c["_c_season_year"])
            & lines["location"].eqNullSafe(c["_c_location"])
            & lines["set_no"].eqNullSafe(c["_c_set_no"]))
    return lines.join(bounded_broadcast(c), cond, "left").drop(
        "_c_season_year", "_c_location", "_c_set_no")


def build_ticket_history(tickets: DataFrame, concerts: DataFrame) -> DataFrame:
    """Joined ticket rows with gaps filled: text with 'unknown', numbers with their exact median
    over all joined rows (so a line matching two listings counts twice)."""
    joined = join_ticket_concerts(tickets, concerts).withColumn("set_no", F.col("set_no").cast("double"))
    medians = exact_medians(joined, TICKET_NUMERIC)
    return joined.select(
        "line_no", "listing_no", "account_id", "season_year",
        *[F.coalesce(F.col(c), F.lit(medians[c]).cast("double")).alias(c) for c in TICKET_NUMERIC[:2]],
        F.coalesce(F.col("set_no"), F.lit(medians["set_no"]).cast("double")).alias("set_no"),
        *[F.coalesce(F.col(c), F.lit(GAP_TEXT)).alias(c) for c in TICKET_TEXT],
    )


def build_last_ticket(ticket_history: DataFrame) -> DataFrame:
    """Each buyer's ticket_history row with the greatest line_no and, within that line, the
    greatest listing_no. Export order decides, not the season."""
    return keep_last_per_key(ticket_history, "account_id", ["line_no", "listing_no"],
                             LAST_TICKET_COLUMNS).drop("listing_no")


# --- engineered features ----------------------------------------------------------------------

def with_recent_summary(df: DataFrame, seasons: Sequence[int] = RECENT_SEASONS) -> DataFrame:
    """``avg_subscription_tier`` (mean of the season counts, null if any is null) and
    ``sum_binary`` (seasons with a count above 0, null counting as no)."""
    cols = [F.col(f"subs_{y}") for y in seasons]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    flags = positive_flag(cols[0])
    for c in cols[1:]:
        flags = flags + positive_flag(c)
    return df.withColumns({"avg_subscription_tier": total.cast("double") / len(cols),
                           "sum_binary": flags.cast("int")})


def mean_encoding(df: DataFrame, key: str, target: str) -> DataFrame:
    """Per ``key`` value: row count and the mean of ``target`` over its non-null values."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("accounts"),
                               F.avg(F.col(target).cast("double")).alias("mean"))


def frequency_encoding(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Per ``key`` value: row count and share of all rows; also returns the total row count."""
    total = df.count()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("accounts"))
    return counts.withColumn("share", F.col("accounts") / F.lit(float(total) if total else None)), total


def account_ticket_base(profile: DataFrame, last_ticket: DataFrame) -> DataFrame:
    """Profile left-joined to the last ticket; accounts without a ticket get 'Unknown' text and
    null price_level and no_seats."""
    joined = profile.join(last_ticket.drop("line_no"), "account_id", "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(NO_TICKET_TEXT))
                               for c in ("marketing_source", "location", "multiple_tickets",
                                         "concert_name")})


def build_engineered_features(base: DataFrame) -> DataFrame:
    """Add the six derived columns to the account/last-ticket base table."""
    df = base.withColumns({
        "donated": F.when(F.col("amount_donated_lifetime") > 0, 1).otherwise(0).cast("int"),
        "distance_from_orchestra": haversine_km("lat", "lon"),
    })
    df = with_recent_summary(df)
    source_means = mean_encoding(base, "marketing_source", "subs_2013").select(
        F.col("marketing_source"), F.col("mean").alias("marketing_source_encoded"))
    venue_shares, _ = frequency_encoding(base, "location")
    venue_shares = venue_shares.select("location", F.col("share").alias("location_encoded"))
    df = df.join(bounded_broadcast(source_means), "marketing_source", "left")
    df = df.join(bounded_broadcast(venue_shares), "location", "left")
    return df


def build_feature_table(accounts: DataFrame, zipcodes: DataFrame, subscriptions: DataFrame,
                        tickets: DataFrame, concerts: DataFrame) -> DataFrame:
    """The one-row-per-account model input (``FEATURE_COLUMNS``).

    The account and ticket sides are planned in two threads: each computes its own fill statistics
    (geographic medians and the donation-date mode; ticket medians) with Spark jobs that do not
    depend on each other, so they run side by side instead of one after the other.

    The account/last-ticket base is checkpointed once: the two encodings and the output all read
    it, and the checkpoint keeps them consistent if an executor is lost.
    """
    checkpoint_dir(accounts.sparkSession)
    with ThreadPoolExecutor(max_workers=2) as pool:
        profile_plan = pool.submit(build_account_profile, accounts, zipcodes, subscriptions)
        history_plan = pool.submit(build_ticket_history, tickets, concerts)
        profile, history = profile_plan.result(), history_plan.result()
    last = build_last_ticket(history)
    base = materialize(account_ticket_base(profile, last))
    return build_engineered_features(base).select(*FEATURE_COLUMNS)


# --- queries over a table folder ----------------------------------------------------------------

FEATURE_INPUTS = ("accounts", "zipcodes", "subscriptions", "tickets", "concerts")


def account_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts with normalized postal code, filled geography, donation fills and recent season
    subscription counts."""
    t = read_tables(spark, base_dir, "accounts", "zipcodes", "subscriptions")
    return build_account_profile(t["accounts"], t["zipcodes"], t["subscriptions"]).select(*PROFILE_COLUMNS)


def ticket_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable ticket lines joined to every listing they name, gaps filled by column type."""
    t = read_tables(spark, base_dir, "tickets", "concerts")
    return build_ticket_history(t["tickets"], t["concerts"]).select(
        "line_no", "listing_no", "account_id", "season_year", "price_level", "no_seats", "set_no",
        *TICKET_TEXT)


def last_ticket_per_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each buyer's last ticket row in export order."""
    t = read_tables(spark, base_dir, "tickets", "concerts")
    history = build_ticket_history(t["tickets"], t["concerts"])
    return keep_last_per_key(history, "account_id", ["line_no", "listing_no"],
                             LAST_TICKET_COLUMNS).select("account_id", "line_no", *LAST_TICKET_COLUMNS)


# Feature tables built in this process, by session, Spark application and the exact input files read.
_BUILT_FEATURES: dict[tuple, DataFrame] = {}


def feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The account feature table built from the raw tables in ``base_dir`` (not written).

    Training, scoring and the experiments all start from this table. It is built once per Spark
    application and state of the input files and kept as a reliable checkpoint, so later jobs read
    it instead of recomputing every fill statistic. A file that is added, removed or rewritten
    triggers a rebuild.
    """
    t = read_tables(spark, base_dir, *FEATURE_INPUTS)
    key = (spark, spark.sparkContext.applicationId,
           file_versions(spark, [table_path(base_dir, n) for n in FEATURE_INPUTS]))
    built = _BUILT_FEATURES.get(key)
    if built is None:
        built = materialize(build_feature_table(*(t[n] for n in FEATURE_INPUTS)))
        _BUILT_FEATURES[key] = built
    return built


def engineered_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account, the six derived model features."""
    return feature_table(spark, base_dir).select("account_id", *DERIVED_COLUMNS)


def write_feature_table(features: DataFrame, path: str) -> DataFrame:
    """Write the feature table to ``path``, replacing any earlier table, and read it back.

    Overwrite makes a rerun after a stop produce the same table, never appended rows.
    """
    features.write.mode("overwrite").parquet(path)
    return features.sparkSession.read.parquet(path)


def account_feature_table(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the feature table from ``base_dir`` and write it (by default below the session's
    output root), returning the written table."""
    if out_path is None:
        out_path = f"{output_root(spark)}/feature_table/{folder_tag(spark, base_dir)}"
    return write_feature_table(feature_table(spark, base_dir), out_path)


# The export file of each input table, and whether its texts may hold line breaks.
EXPORT_FILES = {"accounts": "account.csv", "zipcodes": "zipcodes.csv", "subscriptions": "subscriptions.csv",
                "tickets": "tickets_all.csv", "concerts": "concerts.csv"}


def features_from_csv_exports(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Build and write the feature table from a folder of CSV exports (``EXPORT_FILES``).

    Each may be one file or a folder of files in name order. Rows with unreadable numbers go to
    ``quarantine/<table>`` beside the feature table, and their number per table to ``quarantine_counts``.
    Rows without an account id are left out.
    """
    out_path = out_path or f"{output_root(spark)}/csv_feature_table/{folder_tag(spark, folder)}"
    tables = {name: read_csv_table(spark, f"{folder}/{file}", name, multi_line=True, quarantine=f"{out_path}/quarantine/{name}")
              for name, file in EXPORT_FILES.items()}
    counts = [(name, spark.read.parquet(f"{out_path}/quarantine/{name}").count()) for name in tables]
    spark.createDataFrame(counts, "table_name string, rows long").write.mode("overwrite").parquet(f"{out_path}/quarantine_counts")
    tables["accounts"] = tables["accounts"].where("account_id is not null")
    return write_feature_table(build_feature_table(*(tables[n] for n in FEATURE_INPUTS)), f"{out_path}/features")
