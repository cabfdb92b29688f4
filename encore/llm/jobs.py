"""Corpus jobs: each takes a session and the folder of the corpus tables and returns a full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import (clusters, decontamination, katz, languages, licenses, pieces, pii, quality, repeats, sharding, simhash,
                        warc)
from encore.llm.storage import corpus_table, scratch_path

SHARDS = 24


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in one of 24 shards of nearly equal bytes, equal texts together."""
    return (sharding.assign_shards(corpus_table(spark, folder, "documents"), SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def risk_controlled_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by quality rules that keep nearly all good ones."""
    return (quality.judge_quality(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are joined by links of two or fewer bits."""
    return simhash.near_duplicates(corpus_table(spark, folder, "documents"), width=3, radius=2)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in every document; counts and a digest cover the base kinds."""
    found = pii.find_personal_data(corpus_table(spark, folder, "documents").select("doc_id", "text"))
    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in pii.BASE_KINDS],
        F.sha2(listed(of(*pii.BASE_KINDS)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        F.array_max(F.transform("spans", lambda s: s["score"])).alias("top_score"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Find licence phrases and slightly misspelt licence notices in every document."""
    found = licenses.scan_licenses(corpus_table(spark, folder, "documents"))
    spans = F.transform("spans", lambda s: F.concat_ws(":", s["label"], s["first_word"], s["end_word"], s["edits"]))
    return found.withColumn("spans", F.array_join(spans, ","))


def sentencepiece_ids(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Encode every document and check that its ids decode to the same text.

    ``model_file`` defaults to the piece model in the folder that TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_texts(corpus_table(spark, folder, "documents"), pieces.load_vocabulary(model_file))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """List the documents that hold a benchmark item, exactly or with few edits."""
    return decontamination.find_benchmark_items(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to a web archive and report the records read back from it."""
    archive = scratch_path(spark, "web-archive")
    manifest = warc.write_archive(corpus_table(spark, folder, "pages"), archive)
    return warc.read_archive(manifest, archive, payloads=False).drop("payload", "url")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every 100-byte string that already occurs earlier in the corpus from all documents."""
    return repeats.remove_repeats(corpus_table(spark, folder, "documents"), length=100).drop("kept")


def katz_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a Katz model of word pairs that was trained on six sevenths of them."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = katz.train(docs.where(~held_out))
    return (katz.score(docs, model)
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                    "base_score", "score"))


def document_languages(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Predict every document's language by models of the languages that four fifths of them name.

    ``model_file`` defaults to the piece model in the folder that TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    trie = languages.piece_trie(pieces.load_vocabulary(model_file))
    model = languages.learn_languages(docs.where(~held_out), trie)
    return languages.identify_languages(docs, model, trie).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Divide all embeddings of 64 components into eight clusters."""
    return clusters.cluster_vectors(corpus_table(spark, folder, "embeddings"))
