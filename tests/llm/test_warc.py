import hashlib
import os
import random

from pyspark.sql import functions as F

from encore.llm.storage import scratch_path
from encore.llm.warc import range_number, read_archive, write_archive

SCHEMA = "page_id long, url string, html string, part int"


def test_round_trip_and_revisits(spark):
    rng = random.Random(13)
    texts = [None, "", "short", "short", "é" * 600, "b" * 999] + ["x" * 1000] * 5 + ["".join(rng.choices("abc<>\r\n", k=5000)) for _ in range(40)]
    texts += texts[-3:]
    pages = [(10 * k - 50, f"http://example.org/{k}\r\n" if k % 3 else None, t, 1) for k, t in enumerate(texts)]
    frame = spark.createDataFrame(pages, SCHEMA)
    manifests = []
    for source in (frame, frame.repartition(7)):  # the same files whatever the input's partitions
        folder = scratch_path(spark, "archive")
        manifest = write_archive(source, folder, file_bytes=5000, range_bytes=50_000)
        manifests.append(sorted(map(tuple, manifest.collect())))
    assert manifests[0] == manifests[1] and len(manifests[0]) > 5
    last = {}
    for page_id, _, text, _ in pages:
        last[text] = page_id
    rows = {r.page_id: r for r in read_archive(manifest, folder).collect()}
    assert len(rows) == len(pages)
    for page_id, url, text, _ in pages:
        data, row = (text or "").encode(), rows[page_id]
        original = last[text] if len(data) >= 1000 and last[text] != page_id else None
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("response", None) if original is None else ("revisit", original))
        assert original is not None or bytes(row.payload) == data
        assert row.url == (url or "").replace("\r\n", " ")


def test_files_end_by_compressed_size(spark):
    rng = random.Random(14)
    pages = spark.createDataFrame([(k, "u", rng.randbytes(500_000).hex(), 0) for k in range(80)], SCHEMA)  # compresses to half
    first, last = write_archive(pages, scratch_path(spark, "archive")).orderBy("file").collect()
    assert 1 << 25 <= first.bytes < (1 << 25) + 1_000_000 and last.bytes < first.bytes


def test_empty_and_repeated_rows(spark):
    folder = scratch_path(spark, "archive")
    assert read_archive(write_archive(spark.createDataFrame([], SCHEMA), folder), folder).count() == 0
    folder = scratch_path(spark, "archive")
    twice = spark.createDataFrame([(1, "u", "y" * 2000, 0)] * 2, SCHEMA)
    assert [r.record_type for r in read_archive(write_archive(twice, folder), folder).collect()] == ["response"] * 2


def test_thousands_of_ranges(spark):
    cuts = list(range(0, 50_000, 10))
    rows = spark.range(-5, 50_000, 7).select("id", range_number(F.col("id"), cuts).alias("part")).collect()
    assert all(r.part == sum(1 for _ in range(0, max(0, min(r.id, 50_000)), 10)) for r in rows)


def test_several_tasks_read_the_archive(spark):
    pages = spark.createDataFrame([(k, "u", "z" * 3000 + str(k), 0) for k in range(200)], SCHEMA)
    folder = scratch_path(spark, "archive")
    manifest = write_archive(pages, folder, file_bytes=500)
    assert manifest.count() > 10
    tasks = read_archive(manifest, folder, payloads=False).groupBy(F.spark_partition_id()).count().count()
    assert tasks > 4


def test_a_task_that_runs_again_leaves_the_same_files(spark):
    """What an attempt that died halfway left behind is never read."""
    pages = spark.createDataFrame([(k, "u", "w" * 2000 + str(k), 0) for k in range(60)], SCHEMA)
    whole, folder = scratch_path(spark, "archive"), scratch_path(spark, "archive")
    want = sorted(map(tuple, write_archive(pages, whole, file_bytes=500).collect()))
    os.makedirs(folder.removeprefix("file:"))
    first = want[0][0]
    for name in (first, f"_{first}.17"):  # a finished file and a half-written one of the lost attempt
        with open(f"{folder.removeprefix('file:')}/{name}", "wb") as out:
            out.write(b"half a record")
    manifest = write_archive(pages, folder, file_bytes=500)
    assert sorted(map(tuple, manifest.collect())) == want
    assert read_archive(manifest, folder).select("page_id").distinct().count() == 60
