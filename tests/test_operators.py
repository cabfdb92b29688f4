"""Operator edge cases on small rows built by the tests, checked against brute force."""

import contextlib
import io
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.functions.columns import haversine_km, postal_prefix, recode_yes_no, season_year, well_formed_season
from encore.operators.encode import (apply_label_codes, apply_scaler, balanced_class_weights, entity_side, entity_split,
                                     fit_label_vocabularies, fit_scaler)
from encore.operators.metrics import constant_rate_log_loss, log_loss, roc_auc
from encore.operators.order_stats import (exact_medians, exact_mode, exact_quantiles, running_total,
                                         running_total_with_totals)
from encore.operators.relational import keep_last_per_key
from encore.plans.approx import binned_roc_auc


def test_postal_prefix(spark):
    df = spark.createDataFrame([("94110-1234",), ("94110",), ("K1A 0B1",), ("-1",), (None,), (" 94110",)], "z string")
    assert [r[0] for r in df.select(postal_prefix("z")).collect()] == ["94110", "94110", "K1A 0B1", "", None, " 94110"]


def test_season_year_and_shape(spark):
    vals = ["2013-2014", "2013-14", "x", None, " 2013-2014", "2013", "2013-2015", "20a3-2014"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    rows = df.select(season_year("s").alias("y"), well_formed_season("s").alias("ok")).collect()
    assert [r.y for r in rows] == [2013, 2013, None, None, None, 2013, 2013, None]
    assert [r.ok for r in rows] == [True, False, False, False, False, False, False, False]


def test_recode_yes_no(spark):
    df = spark.createDataFrame([("yes",), ("no",), ("No",), (None,)], "m string")
    assert [r[0] for r in df.select(recode_yes_no("m")).collect()] == [1, 0, None, None]


def test_haversine(spark):
    df = spark.createDataFrame([(37.7749, -122.4194), (-37.7749, 57.5806), (None, 1.0), (34.05, -118.24)],
                               "lat double, lon double")
    d = [r[0] for r in df.select(haversine_km("lat", "lon")).collect()]
    assert d[0] == pytest.approx(0.0, abs=1e-9)
    assert d[1] == pytest.approx(20015.086, rel=1e-4)
    assert d[2] is None
    assert d[3] == pytest.approx(559.5289, abs=1e-3)


def test_exact_medians_even_odd_and_null(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, None), (4, None), (None, None)], "a int, b double")
    assert exact_medians(df, ["a", "b"]) == {"a": 2.5, "b": None}


@pytest.mark.parametrize("parts", [1, 7])
def test_exact_quantiles_match_numpy(spark, parts):
    rng = random.Random(7)
    vals = [rng.choice([rng.randint(0, 50), 0, 0, 3.5]) for _ in range(999)]
    df = spark.createDataFrame([(float(v),) for v in vals], "x double").repartition(parts)
    got = exact_quantiles(df, ["x"], [0.1, 0.5, 0.9])
    for p in (0.1, 0.5, 0.9):
        assert got[p]["x"] == pytest.approx(float(np.quantile(vals, p)))


def test_running_total_spans_partitions(spark):
    rng = random.Random(3)
    rows = [(g, i, rng.randint(0, 9)) for g in ("a", "b") for i in range(300)]
    df = spark.createDataFrame(rows, "g string, k int, v long").repartition(11)
    out = {(r.g, r.k): r.cum_v for r in running_total(df, ["k"], ["v"], group_col="g").collect()}
    for g in ("a", "b"):
        total = 0
        for g2, k, v in rows:
            if g2 == g:
                total += v
                assert out[(g, k)] == total


def test_running_total_grand_totals(spark):
    rng = random.Random(5)
    rows = [(g, i, rng.randint(0, 9)) for g in ("a", "b", "c") for i in range(200)]
    df = spark.createDataFrame(rows, "g string, k int, v long").repartition(7)
    ranked, totals = running_total_with_totals(df, ["k"], ["v"], group_col="g")
    for g in ("a", "b", "c"):
        expected = sum(v for g2, _, v in rows if g2 == g)
        assert totals[g] == [expected]
        assert ranked.where(F.col("g") == g).agg(F.max("cum_v")).first()[0] == expected


def test_exact_mode_lowest_on_tie(spark):
    df = spark.createDataFrame([("2001-05-01",), ("1999-01-15",), (None,), (None,)], "d string")
    assert exact_mode(df, "d") == ("1999-01-15", 1)
    assert exact_mode(df.where("d is null"), "d") == (None, None)


def test_keep_last_per_key_with_hot_key(spark):
    rng = random.Random(5)
    rows = []
    for line in range(3000):
        acct = "house" if line % 3 == 0 else f"a{rng.randint(0, 200)}"
        for listing in ([None] if line % 7 else [1, 4]):
            rows.append((acct, line, listing, f"v{line}-{listing}"))
    df = spark.createDataFrame(rows, "account_id string, line_no long, listing_no long, v string").repartition(8)
    got = {r.account_id: (r.line_no, r.v) for r in keep_last_per_key(df, "account_id", ["line_no", "listing_no"], ["v"]).collect()}
    want = {}
    for acct, line, listing, v in rows:
        key = (line, -1 if listing is None else listing)
        if acct not in want or key > want[acct][0]:
            want[acct] = (key, v)
    assert got == {a: (k[0], v) for a, (k, v) in want.items()}


def test_label_codes_sorted_and_unseen(spark):
    fit = spark.createDataFrame([("unknown",), ("Unknown",), ("Web",), ("10",), ("2",), (None,)], "c string")
    vocab = fit_label_vocabularies(fit, ["c"])
    codes = {r.value: r.code for r in vocab.collect()}
    assert codes == {"10": 0, "2": 1, "Unknown": 2, "Web": 3, "nan": 4, "unknown": 5}
    apply = spark.createDataFrame([("unknown",), ("Unknown",), ("Web",), ("10",), ("2",), ("new",), (None,)], "c string")
    got = [r.c for r in apply_label_codes(apply, vocab, ["c"]).collect()]
    assert sorted(got) == sorted([5, 2, 3, 0, 1, -1, 4])


def test_scaler_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0), (4.0, 7.0), (None, 7.0)], "a double, b double")
    stats = fit_scaler(df, ["a", "b"])
    assert stats["a"]["mean"] == 2.5 and stats["a"]["scale"] == pytest.approx(1.118034, abs=1e-6)
    assert stats["b"]["scale"] == 1.0
    out = apply_scaler(df, stats).collect()
    assert out[4].a is None and all(r.b == 0.0 for r in out)


def test_entity_split_exact_size_and_stable(spark):
    ids = [f"id{i}" for i in range(11)] + ["id3", "id3", "id7"]
    df = spark.createDataFrame([(i,) for i in ids], "account_id string")
    a = {r.account_id: r.side for r in entity_split(df, "account_id", 42).collect()}
    b = {r.account_id: r.side for r in entity_split(df.repartition(5), "account_id", 42).collect()}
    assert a == b and len(a) == 11
    assert sum(1 for s in a.values() if s == "holdout") == 3
    big = spark.range(1000).select(F.col("id").cast("string").alias("account_id"))
    sides = entity_split(big, "account_id", 9).groupBy("side").count().collect()
    assert {r.side: r["count"] for r in sides} == {"holdout": 200, "train": 800}


def test_class_weights(spark):
    df = spark.createDataFrame([(0,)] * 19 + [(1,)], "label int")
    assert balanced_class_weights(df) == {0: (19, 1.0), 1: (1, 19.0)}


def test_roc_auc_small_and_one_class(spark):
    df = spark.createDataFrame([(0, .1), (0, .4), (1, .4), (1, .8)], "label int, score double")
    assert roc_auc(df) == (2, 2, 0.875)
    assert roc_auc(df.where("label = 1"))[2] is None


def test_roc_auc_matches_pairs_and_reverses(spark):
    rng = random.Random(11)
    rows = [(int(rng.random() < 0.3), float(rng.randint(0, 20))) for _ in range(400)]
    df = spark.createDataFrame(rows, "label int, score double").repartition(6)
    pos = [s for l, s in rows if l == 1]
    neg = [s for l, s in rows if l == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    auc = roc_auc(df)[2]
    assert auc == pytest.approx(brute, abs=1e-12)
    assert roc_auc(df.withColumn("score", -F.col("score")))[2] == pytest.approx(1 - brute, abs=1e-12)
    assert binned_roc_auc(df)[2] == pytest.approx(brute, abs=0.002)


def test_log_loss(spark):
    df = spark.createDataFrame([(0, 0.5), (1, 0.5)], "label int, probability double")
    assert log_loss(df) == pytest.approx(0.693147, abs=1e-6)
    n, p, loss = constant_rate_log_loss(spark.createDataFrame([(1,), (0,), (0,), (0,)], "label int"))
    assert (n, p) == (4, 0.25) and loss == pytest.approx(-(math.log(0.25) + 3 * math.log(0.75)) / 4)
    assert constant_rate_log_loss(spark.createDataFrame([(1,)], "label int"))[2] is None


def test_label_codes_of_a_vocabulary_too_large_to_broadcast(spark):
    seen = spark.createDataFrame([("Unknown",)] * 300 + [(f"city {k % 40}",) for k in range(90)] + [(None,)] * 5, "city string")
    rows = seen.unionByName(spark.createDataFrame([("new",), ("\0",)] * 3, "city string")).withColumn("n", F.monotonically_increasing_id())
    vocab = fit_label_vocabularies(seen, ["city"])
    def coded(limit):
        return sorted(map(tuple, apply_label_codes(rows, vocab, ["city"], "_code", broadcast_rows=limit).select("n", "city_code").collect()))
    assert coded(10) == coded(1000) and {code for _, code in coded(10)} == {*range(42), -1}


def test_sides_of_a_table_with_repeated_ids_need_no_join(spark):
    rows = spark.range(700).select((F.col("id") % 301).cast("string").alias("account_id"), F.col("id").alias("n"))
    sided = rows.withColumn("side", entity_side(rows, "account_id", 5))
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        sided.explain()
    assert "Join" not in plan.getvalue() and "Exchange" not in plan.getvalue()
    want = {r.account_id: r.side for r in entity_split(rows, "account_id", 5).collect()}
    assert len(want) == 301 and list(want.values()).count("holdout") == 61
    assert all(r.side == want[r.account_id] for r in sided.collect()) and sided.count() == 700


def test_more_ticket_lines_are_compared_by_more_tasks(spark, tmp_path, monkeypatch):
    from encore.plans import quality
    from encore.sources.tables import SCHEMAS
    lines = [(k, f"a{k % 90}", 1.0, None, "web", "2013-2014", "Hall", 1, None) for k in range(100)]
    spark.createDataFrame(lines, SCHEMAS["tickets"]).write.parquet(f"{tmp_path}/tickets.parquet")
    monkeypatch.setattr(quality, "GROUPED_LINES", 5)
    found = quality.duplicate_ticket_lines(spark, str(tmp_path))
    assert found.rdd.getNumPartitions() == 21
    assert sorted(map(tuple, found.collect())) == [(k, 2) for k in range(10)]
