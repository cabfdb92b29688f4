import os
import random
import sys

from corpus_rows import ODD_TEXTS, prose

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from corpus_pipeline import STAGES, run


def test_decisions_take_effect(spark, tmp_path):
    rng = random.Random(31)
    item = prose(rng, 30)
    clean = [prose(rng, 120) for _ in range(20)]
    # The address and number are made up.
    texts = clean + [clean[3], clean[4] + " "] + [f"{prose(rng, 60)} {item} {prose(rng, 60)}", prose(rng, 80) + " write to jo@example.org"] + ODD_TEXTS
    schema = "doc_id long, text string, lang string, source string, n_chars long, spans string"
    docs = spark.createDataFrame([(k, t, "en" if k % 2 else None, "web", len(t or ""), "as given") for k, t in enumerate(texts)], schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    folder, left = str(tmp_path), docs
    kept = []
    for _, stage in STAGES[:-1]:
        left = stage(spark, left, folder)
        assert left.columns == docs.columns
        kept.append({r.doc_id for r in left.collect()})
    assert kept == [set(range(24)), set(range(20)) | {22, 23}, set(range(20)) | {23}, set(range(20)) | {23}]
    masked = left.where("doc_id = 23").first()
    assert masked.text.endswith("write to <email>") and masked.n_chars == len(masked.text) and masked.spans == "as given"
    assert {r.doc_id for r in run(spark, folder).collect()} == kept[-1]
