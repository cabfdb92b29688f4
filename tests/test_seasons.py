"""Examples of past seasons only know what came before them."""

from pyspark.sql import functions as F

from conftest import data_dir
from encore.models.symmetric_trees import TreeSettings
from encore.plans.seasons import BACKTEST_FEATURES, season_backtest, season_examples
from encore.sources.tables import read_tables


def test_later_rows_only_change_the_outcome(spark):
    t = read_tables(spark, data_dir("sf0.001"), "accounts", "zipcodes", "subscriptions", "tickets")
    subs, tickets = t["subscriptions"], t["tickets"]
    def examples(subs, tickets):
        rows = season_examples(t["accounts"], t["zipcodes"], subs, tickets, [2011]).collect()
        return {r.account_id: tuple(r[c] for c in BACKTEST_FEATURES) for r in rows}, {r.account_id: r.label for r in rows}
    late = F.col("season") >= "2011"
    # Every account subscribes in 2011 and 2012 now, and nobody buys a ticket.
    added = t["accounts"].select("account_id", F.explode(F.array(F.lit("2011-2012"), F.lit("2012-2013"))).alias("season"))
    features, outcome = examples(subs, tickets)
    changed, all_in = examples(subs.unionByName(added, allowMissingColumns=True), tickets.where(~late))
    assert changed == features and set(outcome.values()) == {0, 1} and set(all_in.values()) == {1}


def test_backtest_beats_last_season(spark):
    rows = season_backtest(spark, data_dir("sf0.01"), [2010, 2012], TreeSettings(10)).collect()
    assert [r.season_year for r in rows] == [2010, 2012] and len({r.accounts for r in rows}) == 1
    assert all(r.auc >= 0.75 and r.auc >= r.last_season_auc - 0.02 for r in rows)
