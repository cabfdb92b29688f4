"""Structured Streaming jobs over the ticket, subscription and test-account feeds.

Every job reads its feed with the declared schema, keeps its progress in a checkpoint folder and
writes through ``foreachBatch`` into per-batch folders that a replayed batch replaces, so a stop
and restart neither loses nor repeats rows. Stateful jobs use Spark's streaming aggregation state
(update mode) and upsert the changed keys into a ``KeyedTable``.

Each ``run_*`` function takes a streaming DataFrame and output folder and processes everything
available (``availableNow``); each job function of ``(spark, base_dir)`` streams the table stored
in ``base_dir`` and returns the resulting table as a batch DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.columns import season_prefix, season_year
from encore.models.training import DEFAULT_SEED, FittedState, encode_and_scale
from encore.plans.features import FEATURE_COLUMNS, build_feature_table
from encore.plans.quality import with_outcome
from encore.session import materialize, output_root
from encore.sources.files import folder_tag, is_file, path_exists
from encore.sources.tables import SCHEMAS, read_table, table_path
from encore.streaming.keyed_table import BATCH_COL, KeyedTable


def stream_source(spark: SparkSession, path: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` at ``path`` (a folder of files, or one file)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _out_dir(spark: SparkSession, job: str, base_dir: str) -> str:
    return os.path.join(output_root(spark), "streams", job, folder_tag(spark, base_dir))


def _run(stream: DataFrame, batch_fn, checkpoint: str, output_mode: str = "append") -> None:
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(batch_fn)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batch folders below ``path``; an empty table of ``schema`` if none were written yet."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.IntegerType(), True)])
    return spark.read.schema(full).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], full)


# --- ticket validation -------------------------------------------------------------------------

def run_ticket_validation(stream: DataFrame, out_dir: str) -> None:
    """Append kept lines to ``clean`` and quarantined lines, with their reason, to ``quarantine``."""
    clean, quarantine = os.path.join(out_dir, "clean"), os.path.join(out_dir, "quarantine")

    def batch(df: DataFrame, batch_id: int) -> None:
        tagged = with_outcome(df, "tickets").persist()
        tagged.where(F.col("outcome") == "kept").drop("outcome").write.mode("overwrite") \
            .parquet(os.path.join(clean, f"{BATCH_COL}={batch_id}"))
        tagged.where(F.col("outcome") != "kept").write.mode("overwrite") \
            .parquet(os.path.join(quarantine, f"{BATCH_COL}={batch_id}"))
        tagged.unpersist()

    _run(stream, batch, os.path.join(out_dir, "_checkpoint"))


def ticket_validation_result(spark: SparkSession, out_dir: str) -> DataFrame:
    tickets = SCHEMAS["tickets"]
    clean = _read_batches(spark, os.path.join(out_dir, "clean"), tickets)
    quarantined = _read_batches(spark, os.path.join(out_dir, "quarantine"),
                                T.StructType(list(tickets.fields) + [T.StructField("outcome", T.StringType())]))
    return clean.select("line_no", F.lit("kept").alias("outcome")).unionByName(
        quarantined.select("line_no", "outcome"))


def stream_ticket_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate streamed ticket lines: pass good lines on, quarantine bad ones, exactly once."""
    out_dir = out_dir or _out_dir(spark, "ticket_validation", base_dir)
    run_ticket_validation(stream_source(spark, table_path(base_dir, "tickets"), "tickets"), out_dir)
    return ticket_validation_result(spark, out_dir)


# --- latest ticket per account -----------------------------------------------------------------

LAST_LINE_COLUMNS = ("line_no", "season", "location", "set_no", "marketing_source", "price_level")


def run_last_ticket(stream: DataFrame, out_dir: str) -> KeyedTable:
    table = KeyedTable(os.path.join(out_dir, "table"), ["account_id"], LAST_LINE_COLUMNS)
    usable = stream.where(season_year("season").isNotNull())
    latest = usable.groupBy("account_id").agg(
        F.max(F.struct(*[F.col(c) for c in LAST_LINE_COLUMNS])).alias("_b"))

    def batch(df: DataFrame, batch_id: int) -> None:
        table.upsert(df.select("account_id", "_b.*"), batch_id)

    _run(latest, batch, os.path.join(out_dir, "_checkpoint"), "update")
    return table


def stream_last_ticket_per_account(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each account's ticket line with the greatest line_no, kept current as lines stream in."""
    out_dir = out_dir or _out_dir(spark, "last_ticket", base_dir)
    table = run_last_ticket(stream_source(spark, table_path(base_dir, "tickets"), "tickets"), out_dir)
    return table.read(spark).select("account_id", *LAST_LINE_COLUMNS)


# --- per-account season counts -------------------------------------------------------------------

def run_season_counts(stream: DataFrame, out_dir: str) -> KeyedTable:
    table = KeyedTable(os.path.join(out_dir, "table"), ["account_id", "season_key"], ["subscriptions", "rows"])
    counts = (stream.where(F.col("season").isNotNull())
              .groupBy("account_id", season_prefix("season").alias("season_key"))
              .agg(F.count("subscription_tier").alias("subscriptions"), F.count(F.lit(1)).alias("rows")))

    def batch(df: DataFrame, batch_id: int) -> None:
        table.upsert(df, batch_id)

    _run(counts, batch, os.path.join(out_dir, "_checkpoint"), "update")
    return table


def stream_season_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-account, per-season subscription counts maintained from the subscription feed."""
    out_dir = out_dir or _out_dir(spark, "season_counts", base_dir)
    table = run_season_counts(stream_source(spark, table_path(base_dir, "subscriptions"), "subscriptions"), out_dir)
    return table.read(spark)


# --- running sales per concert -------------------------------------------------------------------

def run_concert_sales(stream: DataFrame, concerts: DataFrame, out_dir: str) -> KeyedTable:
    """Lines and seats per (listing, buyer) in streaming state; after each batch the
    parts of the pair table that it touched are re-totalled and upserted into the per-concert table."""
    spark = concerts.sparkSession
    pairs = KeyedTable(os.path.join(out_dir, "pairs"), ["listing_no", "account_id"], ["lines", "seats"], divided_by="listing_no")
    sales = KeyedTable(os.path.join(out_dir, "table"), ["listing_no"], ["lines", "seats", "buyers"])
    keys = F.broadcast(concerts.select("listing_no", season_year("season").alias("c_year"),
                                       F.col("location").alias("c_location"), F.col("set_no").alias("c_set_no")))
    lines = stream.withColumn("season_year", season_year("season")).where(F.col("season_year").isNotNull())
    cond = (lines["season_year"].eqNullSafe(keys["c_year"]) & lines["location"].eqNullSafe(keys["c_location"])
            & lines["set_no"].eqNullSafe(keys["c_set_no"]))
    per_pair = lines.join(keys, cond, "inner").groupBy("listing_no", "account_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("no_seats").alias("seats"))

    def batch(df: DataFrame, batch_id: int) -> None:
        pairs.upsert(df, batch_id)
        touched = pairs.parts_of(spark, batch_id)
        if not touched:
            return
        totals = pairs.read(spark, up_to=batch_id, parts=touched).groupBy("listing_no").agg(F.sum("lines").alias("lines"), F.sum("seats").alias("seats"),
                                                   F.count(F.lit(1)).alias("buyers"))
        sales.upsert(totals, batch_id)

    _run(per_pair, batch, os.path.join(out_dir, "_checkpoint"), "update")
    return sales


def stream_concert_sales(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running ticket lines, seats and distinct buyers per listed concert."""
    out_dir = out_dir or _out_dir(spark, "concert_sales", base_dir)
    concerts = read_table(spark, base_dir, "concerts")
    sales = run_concert_sales(stream_source(spark, table_path(base_dir, "tickets"), "tickets"), concerts, out_dir)
    current = sales.read(spark) if sales.exists(spark) else spark.createDataFrame(
        [], "listing_no bigint, lines bigint, seats double, buyers bigint")
    return concerts.select("listing_no").join(current, "listing_no", "left").select(
        "listing_no", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), "seats",
        F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"))


# --- scoring streamed ids ------------------------------------------------------------------------

PREDICTION_SCHEMA = T.StructType([T.StructField("ID", T.StringType()), T.StructField("Predicted", T.DoubleType())])


def run_scoring(stream: DataFrame, features: DataFrame, state: FittedState, out_dir: str) -> None:
    """Score each distinct streamed id once (streaming de-duplication state) and append
    ``ID,Predicted`` CSV files per batch. Only the features of a batch's ids are encoded."""
    predictions = os.path.join(out_dir, "predictions")
    ids = stream.select(F.col("id")).where(F.col("id").isNotNull()).dropDuplicates(["id"])

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = features.join(df.select(F.col("id").alias("account_id")), "account_id", "left_semi")
        out = state.model.predict(encode_and_scale(rows, state)).select(F.col("account_id").alias("ID"),
                                                       F.col("predicted").alias("Predicted"))
        out.write.mode("overwrite").option("header", True).csv(os.path.join(predictions, f"{BATCH_COL}={batch_id}"))

    _run(ids, batch, os.path.join(out_dir, "_checkpoint"))


def stream_score_test_accounts(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED,
                               out_dir: str | None = None) -> DataFrame:
    """Score test ids as they stream in, with the validated model's fixed fitted state."""
    from encore.plans.modelling import fit_validated_model
    from encore.plans.features import feature_table
    out_dir = out_dir or _out_dir(spark, "scoring", base_dir)
    _, state = fit_validated_model(spark, base_dir, seed)
    run_scoring(stream_source(spark, table_path(base_dir, "test_accounts"), "test_accounts"),
                feature_table(spark, base_dir), state, out_dir)
    path = os.path.join(out_dir, "predictions")
    if not path_exists(spark, path):
        return spark.createDataFrame([], "id string, predicted double")
    written = spark.read.schema(PREDICTION_SCHEMA).option("header", True).csv(path)
    return written.select(F.col("ID").alias("id"), F.col("Predicted").alias("predicted"))


# --- feature table refresh -----------------------------------------------------------------------

class FeatureRefresher:
    """Lands streamed subscription and ticket rows exactly once. ``refresh``, called once when all
    waiting rows have landed, rebuilds the feature table and upserts the accounts whose row changed.

    The medians, mode and encodings are global, so a new row can change accounts that received no
    new data; comparing the rebuilt table with the current one finds exactly those rows.
    """

    def __init__(self, spark: SparkSession, base_dir: str, out_dir: str):
        self.spark, self.out_dir = spark, out_dir
        self.static = {n: read_table(spark, base_dir, n) for n in ("accounts", "zipcodes", "concerts")}
        self.table = KeyedTable(os.path.join(out_dir, "features"), ["account_id"], FEATURE_COLUMNS)

    def landed(self, name: str) -> DataFrame:
        return _read_batches(self.spark, os.path.join(self.out_dir, "landing", name), SCHEMAS[name]).drop(BATCH_COL)

    def lander(self, name: str):
        def batch(df: DataFrame, batch_id: int) -> None:
            df.write.mode("overwrite").parquet(os.path.join(self.out_dir, "landing", name, f"{BATCH_COL}={batch_id}"))
        return batch

    def refresh(self) -> None:
        s = self.static
        rebuilt = materialize(build_feature_table(s["accounts"], s["zipcodes"], self.landed("subscriptions"),
                                                  self.landed("tickets"), s["concerts"]))
        if self.table.exists(self.spark):
            version = self.table.last_batch(self.spark) + 1
            current = self.table.read(self.spark)
            same = F.lit(True)
            for c in FEATURE_COLUMNS:
                if c != "account_id":
                    same = same & rebuilt[c].eqNullSafe(current[c])
            unchanged = rebuilt.join(current, "account_id", "inner").where(same).select("account_id")
            changed = rebuilt.join(unchanged, "account_id", "left_anti")
        else:
            version, changed = 0, rebuilt
        self.table.upsert(changed, version)


def stream_account_feature_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the account feature table current as subscription and ticket rows stream in."""
    out_dir = out_dir or _out_dir(spark, "feature_refresh", base_dir)
    refresher = FeatureRefresher(spark, base_dir, out_dir)
    for name in ("subscriptions", "tickets"):
        _run(stream_source(spark, table_path(base_dir, name), name), refresher.lander(name),
             os.path.join(out_dir, "_checkpoint", name))
    refresher.refresh()
    return refresher.table.read(spark).select(*FEATURE_COLUMNS)
