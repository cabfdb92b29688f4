"""Audience reports over a few made-up accounts, with results worked out by hand."""

import datetime

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from encore.plans import audience, reports
from encore.sources.tables import SCHEMAS


def _write(spark, folder, **tables):
    """Write rows given as dicts; columns left out are null."""
    for name, schema in SCHEMAS.items():
        rows = [tuple(r.get(c) for c in schema.names) for r in tables.get(name, [])]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_history_and_invitations(spark, tmp_path):
    subs = [("A", y) for y in ("2008-2009", "2010-2011", "2011-12", "2011-2012", "bad")] + [("X", "2012-2013")]
    tickets = [(1, "A", "2013-2014", 1, 2.0), (2, "A", "2012-2013", 1, None), (3, "B", "2012-2013", 2, 1.0), (4, "B", "2012-2013", 2, 1.0)]
    base = _write(
        spark, tmp_path,
        accounts=[{"account_id": a, "first_donated": d} for a, d in (("A", "1990-01-01"), ("B", "2001-02-30"), ("C", "2001-02-03"))],
        subscriptions=[{"account_id": a, "season": s} for a, s in subs],
        tickets=[dict(zip(("line_no", "account_id", "season", "set_no", "no_seats"), r)) for r in tickets],
        concerts=[{"listing_no": 1, "season": "2012-2013", "set_no": 1, "who": "Ann Lee, conductor, Bo Fox"},
                  {"listing_no": 2, "season": "2012-2013", "set_no": 2, "who": "conductor, Cy Dee"},
                  {"listing_no": 3, "season": "2013-2014", "set_no": 1, "who": " Ann Lee "}],
        upcoming_concerts=[{"season": "2014-2015", "concert_name": "One", "set_no": 1, "who": "Ann Lee,Bo Fox, conductor"},
                           {"season": "2014-2015", "concert_name": "Two", "set_no": 2}])
    day = datetime.date(2001, 2, 3)
    assert {tuple(r) for r in audience.account_history_features(spark, base, f"{tmp_path}/out").collect()} == {
        ("A", 3, 2008, 2011, 2, 2, 2.0, 2013, None, True), ("B", 0, None, None, 0, 2, 2.0, 2012, None, False),
        ("C", 0, None, None, 0, 0, 0.0, None, day, False)}
    assert [tuple(r) for r in audience.concert_invitations(spark, base).collect()] == [("2014-2015", 1, "One", "A", 2, 2)]


def test_tier_mix(spark, tmp_path):
    tiers = [1.0, 1.0, None, float("nan")]
    base = _write(spark, tmp_path, subscriptions=[{"account_id": "A", "season": s, "subscription_tier": t}
                                                  for s, t in zip(("2012-2013", "2012-13", "2012-2013", "2012-2013"), tiers)])
    assert {tuple(r) for r in audience.subscription_tier_mix(spark, base).collect()} == {(2012, 1.0, 2, 0.5), (2012, None, 2, 0.5)}


def test_bands_add_up_to_retention(spark):
    base = data_dir("odd")
    bands = audience.renewal_by_distance_band(spark, base).groupBy("season_year").sum("subscribers", "renewed").collect()
    assert {tuple(r) for r in bands} == {tuple(r)[:3] for r in reports.season_retention(spark, base).collect()}


def test_drift(spark, tmp_path):
    rows = [{"account_id": k, "billing_city": c, "no_donations_lifetime": n}
            for k, c, n in (("A", "Rome", 1), ("B", "Rome", 2), ("C", "Oslo", 2), ("D", "Rome", 9))]
    base = _write(spark, tmp_path, accounts=rows, train_accounts=[{"account_id": "A", "label": 0}, {"account_id": "B", "label": 1}],
                  test_accounts=[{"id": "C"}, {"id": "D"}, {"id": "D"}])
    found = {r.feature: r for r in audience.scoring_drift(spark, base).collect()}
    city, gifts = found["billing_city"], found["no_donations_lifetime"]
    assert (city.drift, city.unseen_share, city.scored_null_share) == (0.5, 0.5, 0.0)
    assert (gifts.drift, gifts.unseen_share) == (pytest.approx(0.5), None)
    assert found["lat"].labelled_null_share == 1 and found["lat"].drift is None and len(found) == 28


def test_drift_reads_features_once(spark, tmp_path, monkeypatch):
    """The feature table is wide, so it must not be read and moved once per list of accounts."""
    base = _write(spark, tmp_path, accounts=[{"account_id": k} for k in "ABC"], train_accounts=[{"account_id": "A", "label": 0}],
                  test_accounts=[{"id": "A"}, {"id": "B"}])
    reads, features = spark.sparkContext.accumulator(0), audience.feature_table(spark, base)

    @F.udf("double")
    def counted(value):
        reads.add(1)
        return value
    monkeypatch.setattr(audience, "feature_table", lambda *_: features.withColumn("lat", counted("lat")))
    audience.scoring_drift(spark, base).collect()
    assert 0 < reads.value <= 3
