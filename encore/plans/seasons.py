"""Past seasons as examples: what was known of each account before a season, and whether it then subscribed."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.columns import haversine_km, season_year
from encore.models.symmetric_trees import TreeSettings, fit_trees
from encore.models.training import with_class_weights
from encore.operators.metrics import roc_auc_by
from encore.plans.features import with_postal_geography
from encore.plans.reports import subscription_years
from encore.session import materialize, output_root
from encore.sources.files import folder_tag
from encore.sources.tables import read_tables

BACKTEST_SEASONS = (2009, 2010, 2011, 2012, 2013)
RECENT = range(1, 6)  # seasons before the target whose subscriptions are counted one by one
COUNTS = (*(f"subs_{k}" for k in RECENT), "seasons_subscribed", "ticket_lines")
GAPS = ("years_since_sub", "years_since_ticket")
BACKTEST_FEATURES = (*COUNTS, *GAPS, "distance_km")


def season_histories(subscriptions: DataFrame, tickets: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """One row per account and season of ``seasons`` that the account has rows before: its history up to then.

    Rows are first counted per account and year, so an account with many ticket lines is no hot key, and a
    history has one entry per year. Rows without a usable season are left out.
    """
    subs = subscription_years(subscriptions).select(
        "account_id", "season_year", F.lit(1).alias("subs"), F.col("subscription_tier").isNotNull().cast("int").alias("tiers"), F.lit(0).alias("lines"))
    lines = tickets.withColumn("season_year", season_year("season")).where("season_year is not null").select(
        "account_id", "season_year", F.lit(0).alias("subs"), F.lit(0).alias("tiers"), F.lit(1).alias("lines"))
    years = (subs.unionByName(lines).where("account_id is not null").groupBy("account_id", "season_year")
             .agg(F.sum("subs").alias("subs"), F.sum("tiers").alias("tiers"), F.sum("lines").alias("lines")))
    past = years.groupBy("account_id").agg(F.collect_list(F.struct("season_year", "subs", "tiers", "lines")).alias("years"))
    target = F.col("season_year")
    rows = (past.withColumn("season_year", F.explode(F.array(*[F.lit(int(y)) for y in seasons])))
            .withColumn("before", F.filter("years", lambda y: y["season_year"] < target)).where(F.size("before") > 0))

    def total(part: F.Column, name: str) -> F.Column:
        return F.aggregate(part, F.lit(0).cast("long"), lambda n, y: n + y[name])

    def years_ago(k: int) -> F.Column:
        return F.filter("before", lambda y: y["season_year"] == target - k)

    def since(name: str) -> F.Column:
        return target - F.array_max(F.transform(F.filter("before", lambda y: y[name] > 0), lambda y: y["season_year"]))

    now = F.exists("years", lambda y: (y["season_year"] == target) & (y["subs"] > 0))
    return rows.select(
        "season_year", "account_id",
        *[total(years_ago(k), "tiers").alias(f"subs_{k}") for k in RECENT],
        F.size(F.filter("before", lambda y: y["subs"] > 0)).cast("long").alias("seasons_subscribed"), since("subs").alias("years_since_sub"),
        total(F.col("before"), "lines").alias("ticket_lines"), since("lines").alias("years_since_ticket"), now.cast("int").alias("subscribed"))


def account_season_panel(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Every account's history before each season, and whether it then subscribed; written by season.

    The season after the last one is included, with an unknown outcome.
    """
    t = read_tables(spark, base_dir, "subscriptions", "tickets")
    seasons = [r[0] for r in subscription_years(t["subscriptions"]).select("season_year").distinct().orderBy("season_year").collect()]
    coming = seasons[-1] + 1 if seasons else 0
    rows = season_histories(t["subscriptions"], t["tickets"], [*seasons, coming] if seasons else [])
    rows = rows.withColumn("subscribed", F.when(F.col("season_year") < coming, F.col("subscribed")))
    out_path = out_path or f"{output_root(spark)}/season_panel/{folder_tag(spark, base_dir)}"
    rows.write.mode("overwrite").partitionBy("season_year").parquet(out_path)
    return spark.read.schema(rows.schema).parquet(out_path).select(*rows.columns)


def season_examples(accounts: DataFrame, zipcodes: DataFrame, subscriptions: DataFrame, tickets: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """One row per account and season: ``BACKTEST_FEATURES``, which only tell of earlier seasons, and ``label``."""
    where = with_postal_geography(accounts, zipcodes, columns=("lat", "lon")).select(
        "account_id", haversine_km("lat", "lon").alias("distance_km"), F.explode(F.array(*[F.lit(int(y)) for y in seasons])).alias("season_year"))
    outcome = subscription_years(subscriptions).where(F.col("season_year").isin(list(seasons))).select(
        "account_id", "season_year", F.lit(1).alias("label")).distinct()
    past = season_histories(subscriptions, tickets, seasons).drop("subscribed")
    keys = ["account_id", "season_year"]
    return where.join(past, keys, "left").join(outcome, keys, "left").fillna(0, [*COUNTS, "label"])


def season_backtest(spark: SparkSession, base_dir: str, seasons: Sequence[int] = BACKTEST_SEASONS,
                    settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Predict each past season's subscribers as it would have been done before the season.

    A season's model learns from the season before it, with what was known before that one. The score to beat
    is having subscribed last season. Each model is fitted on its own rows, as even the borders of value
    ranges must not tell of later seasons.
    """
    t = read_tables(spark, base_dir, "accounts", "zipcodes", "subscriptions", "tickets")
    examples = materialize(season_examples(t["accounts"], t["zipcodes"], t["subscriptions"], t["tickets"],
                                           sorted({y - k for y in seasons for k in (0, 1)})))

    def predicted(season: int) -> DataFrame:
        model = fit_trees(with_class_weights(examples.where(F.col("season_year") == season - 1)), BACKTEST_FEATURES, [settings])[0]
        return model.predict(examples.where(F.col("season_year") == season))

    with ThreadPoolExecutor(len(seasons)) as pool:  # each fit is a row of short jobs
        scored = materialize(reduce(DataFrame.unionByName, pool.map(predicted, seasons)).select(
            "season_year", "label", "predicted", F.coalesce(F.col("years_since_sub") == 1, F.lit(False)).cast("int").alias("last_season")))
    auc, plain = (roc_auc_by(scored, "season_year", score_col=c) for c in ("predicted", "last_season"))
    counts = {r.season_year: r for r in scored.groupBy("season_year").agg(F.count("*").alias("n"), F.sum("label").alias("subscribers")).collect()}
    rows = [(y, counts[y].n if y in counts else 0, counts[y].subscribers if y in counts else 0, plain.get(y), auc.get(y)) for y in seasons]
    return spark.createDataFrame(rows, "season_year int, accounts long, subscribers long, last_season_auc double, auc double")
