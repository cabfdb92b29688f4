"""Streaming jobs: the final tables equal the batch results, in any batching, across restarts.

A feed is simulated by writing a table's rows as several Parquet files into a fresh folder. The
job runs over the first files, "stops", more files arrive, and it runs again from its checkpoint.
"""

import os
import tempfile

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from conftest import data_dir
from encore.plans import reports_sql
from encore.plans.features import FEATURE_COLUMNS, feature_table
from encore.plans.features_sql import season_year_sql
from encore.sources.tables import read_table
from encore.streaming import jobs
from frames import assert_same_rows, duck_connection, duck_rows


def _chunks(spark, name, base, parts=4):
    df = read_table(spark, base, name)
    return df.randomSplit([1.0] * parts, seed=3)


def _feed(spark, name, base, folder, chunks, upto):
    for i, chunk in enumerate(chunks[:upto]):
        path = os.path.join(folder, f"part-{i}.parquet")
        if not os.path.exists(path):
            pq.write_table(chunk.toArrow(), path)


def _run_in_two_steps(spark, name, base, run):
    """Run ``run(stream, out)`` over half the files, then again after the rest arrive, then once
    more with nothing new."""
    feed = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    chunks = _chunks(spark, name, base)
    _feed(spark, name, base, feed, chunks, 2)
    run(jobs.stream_source(spark, feed, name, max_files_per_trigger=1), out)
    _feed(spark, name, base, feed, chunks, 4)
    run(jobs.stream_source(spark, feed, name, max_files_per_trigger=1), out)
    run(jobs.stream_source(spark, feed, name, max_files_per_trigger=1), out)
    return out


def test_ticket_validation_exactly_once(spark):
    base = data_dir("odd")
    out = _run_in_two_steps(spark, "tickets", base, jobs.run_ticket_validation)
    sql = (f"SELECT line_no, CASE WHEN account_id IS NULL THEN 'null_key' WHEN {season_year_sql('season')} IS NULL "
           "THEN 'bad_season' ELSE 'kept' END AS outcome FROM tickets")
    cols, rows = duck_rows(duck_connection(base), sql)
    assert_same_rows(jobs.ticket_validation_result(spark, out), cols, rows)


def test_season_counts_exactly_once(spark):
    base = data_dir("odd")
    out = _run_in_two_steps(spark, "subscriptions", base, jobs.run_season_counts)
    table = jobs.KeyedTable(os.path.join(out, "table"), ["account_id", "season_key"], ["subscriptions", "rows"])
    cols, rows = duck_rows(duck_connection(base), reports_sql.SEASON_SUBSCRIPTION_COUNTS_SQL)
    assert_same_rows(table.read(spark), cols, rows)


def test_last_ticket_late_lines(spark):
    base = data_dir("sf0.001")
    out = _run_in_two_steps(spark, "tickets", base, jobs.run_last_ticket)
    table = jobs.KeyedTable(os.path.join(out, "table"), ["account_id"], jobs.LAST_LINE_COLUMNS)
    sql = (f"SELECT account_id, line_no, season, location, set_no, marketing_source, price_level FROM "
           f"(SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY line_no DESC) rn FROM tickets "
           f"WHERE {season_year_sql('season')} IS NOT NULL) WHERE rn = 1")
    cols, rows = duck_rows(duck_connection(base), sql)
    assert_same_rows(table.read(spark), cols, rows)


def test_concert_sales_exactly_once(spark):
    base = data_dir("sf0.001")
    concerts = read_table(spark, base, "concerts")
    out = _run_in_two_steps(spark, "tickets", base, lambda s, o: jobs.run_concert_sales(s, concerts, o))
    sales = jobs.KeyedTable(os.path.join(out, "table"), ["listing_no"], ["lines", "seats", "buyers"]).read(spark)
    sql = "SELECT listing_no, lines, seats, buyers FROM (" + reports_sql.TICKET_SALES_BY_CONCERT_SQL + ") WHERE lines > 0"
    cols, rows = duck_rows(duck_connection(base), sql)
    assert_same_rows(sales, cols, rows)


def test_whole_table_jobs(spark):
    base = data_dir("sf0.001")
    con = duck_connection(base)
    cols, rows = duck_rows(con, reports_sql.SEASON_SUBSCRIPTION_COUNTS_SQL)
    assert_same_rows(jobs.stream_season_counts(spark, base), cols, rows)
    assert_same_rows(jobs.stream_season_counts(spark, base), cols, rows)
    assert isinstance(con, duckdb.DuckDBPyConnection)


def test_replayed_batch_and_compaction(spark, tmp_path):
    """A batch that fails halfway is run again; old batches are read from a base version."""
    table = jobs.KeyedTable(str(tmp_path / "table"), ["k"], ["v"])
    expected = {}
    for batch in range(23):
        rows = [(k, batch * 100 + k) for k in range(batch % 4, 12, 3)]
        expected.update(rows)
        frame = spark.createDataFrame(rows, "k long, v long")
        if batch in (9, 15):  # the attempt that failed wrote other rows
            frame.withColumn("v", frame.v * 0).write.parquet(f"{table.path}/batch_id={batch}")
        table.upsert(frame, batch)
    assert dict(table.read(spark).collect()) == expected
    assert sorted(os.listdir(table.bases)) == ["up_to=19", "up_to=9"]
    # Reads after the last base don't need the batches before it.
    old = spark.createDataFrame([(99, 1)], "k long, v long")
    old.write.mode("append").parquet(f"{table.path}/batch_id=3")
    assert dict(table.read(spark).collect()) == expected


def test_failure_inside_a_batch_is_replayed(spark, tmp_path):
    base = data_dir("sf0.001")
    feed, out = tmp_path / "feed", str(tmp_path / "out")
    feed.mkdir()
    _feed(spark, "subscriptions", base, str(feed), _chunks(spark, "subscriptions", base), 4)
    upsert, calls = jobs.KeyedTable.upsert, []

    def failing(self, rows, batch_id):
        upsert(self, rows, batch_id)
        calls.append(batch_id)
        if len(calls) == 2:
            raise RuntimeError("stopped after writing, before the batch was committed")

    jobs.KeyedTable.upsert = failing
    try:
        with pytest.raises(StreamingQueryException):
            jobs.run_season_counts(jobs.stream_source(spark, str(feed), "subscriptions", max_files_per_trigger=1), out)
        table = jobs.run_season_counts(jobs.stream_source(spark, str(feed), "subscriptions", max_files_per_trigger=1), out)
    finally:
        jobs.KeyedTable.upsert = upsert
    assert calls == [0, 1, 1, 2, 3]
    cols, rows = duck_rows(duck_connection(base), reports_sql.SEASON_SUBSCRIPTION_COUNTS_SQL)
    assert_same_rows(table.read(spark), cols, rows)


def test_feature_refresh_equals_the_batch_table(spark):
    base = data_dir("sf0.001")
    streamed = {r.account_id: r for r in jobs.stream_account_feature_refresh(spark, base).collect()}
    table = feature_table(spark, base)
    assert streamed == {r.account_id: r for r in table.select(*FEATURE_COLUMNS).collect()}


def test_untouched_parts_are_not_read(spark, tmp_path):
    table = jobs.KeyedTable(str(tmp_path / "table"), ["part_no", "k"], ["v"], divided_by="part_no")
    for batch in range(12):
        rows = [(part, k, batch * part + k) for part in ((1, 2, 3) if batch < 2 else (1, 3)) for k in range(4)]
        table.upsert(spark.createDataFrame(rows, "part_no long, k long, v long"), batch)
    table.upsert(spark.createDataFrame([], "part_no long, k long, v long"), 12)
    assert table.parts_of(spark, 11) == [1, 3] and table.parts_of(spark, 12) == []
    assert sorted(map(tuple, table.read(spark).collect())) == [(p, k, (1 if p == 2 else 11) * p + k) for p in (1, 2, 3) for k in range(4)]
    # Part 2 is made unreadable for the test: its data are overwritten, its schema at the end is left.
    for file in tmp_path.glob("**/part=2/*.parquet"):
        data = file.read_bytes()
        size = int.from_bytes(data[-8:-4], "little") + 8
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
        file.write_bytes(b"\xff" * (len(data) - size) + data[-size:])
    assert table.read(spark, parts=[1, 3]).count() == 8
    with pytest.raises(Exception, match="part=2"):
        table.read(spark).collect()


def test_parts_written_by_a_stream_have_few_files(spark, tmp_path):
    spark.range(4000).selectExpr("id % 700 AS part_no", "id AS k").write.parquet(str(tmp_path / "rows"))
    table = jobs.KeyedTable(str(tmp_path / "table"), ["part_no", "k"], ["v"], divided_by="part_no")
    counts = spark.readStream.schema("part_no long, k long").parquet(str(tmp_path / "rows")).groupBy("part_no", "k").count().withColumnRenamed("count", "v")
    jobs._run(counts, table.upsert, str(tmp_path / "_checkpoint"), "update")
    files = [len(list(part.glob("*.parquet"))) for part in (tmp_path / "table" / "batch_id=0").glob("part=*")]
    assert len(files) == 64 and max(files) <= 4 and table.read(spark).count() == 4000
