"""Six invented accounts whose feature rows are worked out by hand, one rule per account:

* C1 counts subscription rows whatever the tier; its last ticket in export order wins though older.
* C2 has a null tier (counts 0); its ticket matches two listings and the later one wins; its price
  is the median over joined rows (3), not over lines.
* C3 has no postal code, so it takes the medians over accounts; no ticket gives 'Unknown'.
* C4's null set matches a null set; its null source becomes 'unknown', a group with no known count.
* C5 has no ticket: text 'Unknown', numbers null.
* C6's ticket matches no concert; its null 2013 count stays out of the 'Mail' mean.

All rows are made up for the test.
"""

import os

import pytest

from encore.plans.features import build_feature_table, features_from_csv_exports
from encore.sources.csv import read_csv_table, write_predictions_csv
from encore.sources.tables import SchemaError

ACCOUNTS = [
    ("C1", None, "94110-1234", None, "San Francisco", None, 100.0, 500.0, 3, "2001-05-01"),
    ("C2", None, "95112", None, "San José", None, 0.0, 0.0, 0, None),
    ("C3", None, None, None, None, None, None, None, None, None),
    ("C4", None, "99999", None, "Nowhere", None, 0.0, 50.0, 1, "1999-01-15"),
    ("C5", None, "94110", None, "San Francisco", None, 0.0, 0.0, 0, None),
    ("C6", None, "90012", None, "Los Angeles", None, 0.0, 0.0, 0, None),
]
ZIPCODES = [
    ("94110", "STANDARD", "SAN FRANCISCO", "CA", "PRIMARY", 37.7749, -122.4194, "US-CA-SF", False, 100.0, 200.0, 1000.0),
    ("95112", "STANDARD", "SAN JOSE", "CA", "PRIMARY", 37.34, -121.89, "US-CA-SJ", False, 51.0, 100.0, 500.0),
    ("90012", "STANDARD", "LOS ANGELES", "CA", "PRIMARY", 34.05, -118.24, "US-CA-LA", False, 10.0, None, 100.0),
]
SUBSCRIPTIONS = [
    ("C1", "2009-2010", None, None, "Berkeley", None, None, 1.0, "no"),
    ("C1", "2010-2011", None, None, "Berkeley", None, None, 2.0, "no"),
    ("C1", "2011-2012", None, None, "Berkeley", None, None, 2.0, "no"),
    ("C1", "2012-2013", None, None, "Berkeley", None, None, 3.0, "no"),
    ("C1", "2013-2014", None, None, "Berkeley", None, None, 4.0, "yes"),
    ("C1", "2013-2014", None, None, "Berkeley", None, None, 4.0, "yes"),
    ("C1", "2013-2014", None, None, "Peninsula", None, None, 1.0, "yes"),
    ("C2", "2012-2013", None, None, "Peninsula", None, None, 2.0, "no"),
    ("C2", "2013-2014", None, None, "Peninsula", None, None, None, "no"),
    ("C5", "2013-2014", None, None, "Berkeley", None, None, 0.5, "no"),
]
CONCERTS = [
    (1, "2012-2013", "Berkeley", 1, "Alpha", None, None),
    (2, "2013-2014", "Berkeley", 2, "Beta", None, None),
    (3, "2013-2014", "Berkeley", 2, "Gamma", None, None),
    (4, "2013-2014", "Peninsula", None, "Gala", None, None),
]
TICKETS = [
    (1, "C1", 4.0, 2.0, "Web", "2013-2014", "Berkeley", 2, "no"),
    (2, "C1", 1.0, 1.0, "Mail", "2012-2013", "Berkeley", 1, "no"),
    (3, "C2", None, 4.0, "Mail", "2013-2014", "Berkeley", 2, "yes"),
    (4, "C4", 3.0, 2.0, None, "2013-2014", "Peninsula", None, "no"),
    (5, "C6", 2.0, 1.0, "Mail", "2011-2012", "Berkeley", 3, "no"),
]

EXPECTED = {
    # subs_2013, avg_tier, sum_binary, donated, tax_returns, price, concert, source, source_enc, venue_enc, km
    "C1": (3, 1.4, 5, 1, 100.0, 1.0, "Alpha", "Mail", 1.5, 0.5, 0.0),
    "C2": (0, 0.2, 1, 0, 51.0, 3.0, "Gamma", "Mail", 1.5, 0.5, 67.2030),
    "C3": (None, None, 0, 0, 75.5, None, "Unknown", "Unknown", 1.0, 1 / 3, 33.5779),
    "C4": (None, None, 0, 1, 75.5, 3.0, "Gala", "unknown", None, 1 / 6, 33.5779),
    "C5": (1, 0.2, 1, 0, 100.0, None, "Unknown", "Unknown", 1.0, 1 / 3, 0.0),
    "C6": (None, None, 0, 0, 10.0, 2.0, "unknown", "Mail", 1.5, 0.5, 559.5289),
}


def _tables(spark):
    from encore.sources.tables import SCHEMAS
    return [spark.createDataFrame(rows, SCHEMAS[name]) for rows, name in (
        (ACCOUNTS, "accounts"), (ZIPCODES, "zipcodes"), (SUBSCRIPTIONS, "subscriptions"),
        (TICKETS, "tickets"), (CONCERTS, "concerts"))]


def _check(rows):
    assert len(rows) == 6
    for r in rows:
        want = EXPECTED[r.account_id]
        got = (r.subs_2013, r.avg_subscription_tier, r.sum_binary, r.donated, r.tax_returns_filed, r.price_level,
               r.concert_name, r.marketing_source, r.marketing_source_encoded, r.location_encoded,
               r.distance_from_orchestra)
        for name, g, w in zip(("subs_2013", "avg", "sum_binary", "donated", "tax", "price", "concert", "source",
                               "source_enc", "venue_enc", "km"), got, want):
            if w is None or isinstance(w, str):
                assert g == w, (r.account_id, name, g, w)
            else:
                assert g == pytest.approx(w, abs=1e-4), (r.account_id, name, g, w)


def test_six_accounts(spark):
    rows = build_feature_table(*_tables(spark)).collect()
    _check(rows)
    c3 = [r for r in rows if r.account_id == "C3"][0]
    assert (c3.lat, c3.lon, c3.first_donated, c3.billing_city) == (
        pytest.approx(37.55745), pytest.approx(-122.1547), "1999-01-15", "Unknown")


def _export(path, header, rows, encoding="utf-8"):
    """One CSV file; whole numbers get a ``.0``, as programs write columns that have gaps."""
    lines = [header] + [",".join("" if v is None else f"{v}.0" if type(v) is int else str(v) for v in r) for r in rows]
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(lines) + "\n", encoding=encoding)


TICKET_HEADER = "account.id,price.level,no.seats,marketing.source,season,location,set,multiple.tickets"


def test_six_accounts_from_csv_exports(spark, tmp_path):
    """The same accounts read from CSV exports with the original header names and no row numbers."""
    _export(tmp_path / "account.csv", "account.id,shipping.zip.code,billing.zip.code,shipping.city,billing.city,"
            "relationship,amount.donated.2013,amount.donated.lifetime,no.donations.lifetime,first.donated",
            ACCOUNTS + [(None, None, "94110", None, None, None, None, None, None, None)], encoding="iso-8859-1")
    _export(tmp_path / "zipcodes.csv", "Zipcode,ZipCodeType,City,State,LocationType,Lat,Long,Location,Decommisioned,"
            "TaxReturnsFiled,EstimatedPopulation,TotalWages", ZIPCODES)
    _export(tmp_path / "subscriptions.csv", "account.id,season,package,no.seats,location,section,price.level,"
            "subscription_tier,multiple.subs", SUBSCRIPTIONS)
    # Spark reads the larger file first, but the order of the export is that of the names.
    tickets = [r[1:] for r in TICKETS]
    _export(tmp_path / "tickets_all.csv" / "part-1.csv", TICKET_HEADER, tickets[:1])
    _export(tmp_path / "tickets_all.csv" / "part-2.csv", TICKET_HEADER, tickets[1:] + [("C1", "four", None, None, None, None, None, None)])
    _export(tmp_path / "concerts.csv", "season,location,set,concert.name,who,what", [r[1:] for r in CONCERTS])
    out = str(tmp_path / "features")
    rows = features_from_csv_exports(spark, str(tmp_path), out).collect()
    _check(rows)
    assert {r.account_id: r.billing_city for r in rows}["C2"] == "San José"
    assert dict(spark.read.parquet(f"{out}/quarantine_counts").where("rows > 0").collect()) == {"tickets": 1}


def test_unreadable_values_are_errors(spark, tmp_path):
    _export(tmp_path / "train.csv", "account.id,label", [("A", 0), ("B", 1), ("C", None)])
    assert [r.label for r in read_csv_table(spark, str(tmp_path / "train.csv"), "train_accounts").collect()] == [0, 1, None]
    _export(tmp_path / "bad.csv", "account.id,label", [("A", "1.5"), ("B", "yes"), ("C", 1)])
    with pytest.raises(ValueError, match="2 rows"):
        read_csv_table(spark, str(tmp_path / "bad.csv"), "train_accounts")
    _export(tmp_path / "short.csv", "label", [(1,)])
    with pytest.raises(SchemaError, match="account_id"):
        read_csv_table(spark, str(tmp_path / "short.csv"), "train_accounts")


def test_written_predictions(spark, tmp_path):
    out = str(tmp_path / "predictions")
    scores = spark.createDataFrame([("C6", 0.25), ("C1", 0.75)], "id string, predicted double")
    write_predictions_csv(scores, out)
    back = spark.read.option("header", True).schema("ID string, Predicted double").csv(out)
    assert sorted(tuple(r) for r in back.collect()) == [("C1", 0.75), ("C6", 0.25)]
    parts = [p for p in os.listdir(out) if p.endswith(".csv")]
    assert all(open(os.path.join(out, p)).readline().strip() == "ID,Predicted" for p in parts)
