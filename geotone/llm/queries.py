"""The operators applied to whole stored tables, one function per job.

Each takes a session and the folder of the tables and returns one row per
document, page or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotone.llm import (
    collocations,
    html_extraction,
    mixing,
    quality_classifier,
    quality_rules,
    secrets,
    segmentation,
    simhash,
    token_counts,
    vector_dedup,
    warc,
)
from geotone.session import new_run_dir
from geotone.sources.tables import read_table


def id_remainder(divisor: int) -> Column:
    """CRC-32 of the document id's text modulo ``divisor``: how jobs set documents aside for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the least id of the near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, tables, "documents", ["doc_id", "text"]))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the mix takes of each document, beside its source's size and target."""
    docs = read_table(spark, tables, "documents", ["doc_id", "text", "source"])
    return mixing.words_taken(mixing.mix_sources(docs)).select("doc_id", "size", "source_size", "target", "taken", "source")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets per document: counts by kind, every span, and a digest of the basic kinds' spans."""
    docs = read_table(spark, tables, "documents", ["doc_id", "text"])
    paths, _, findings = secrets.scan_blobs(docs, path_col="doc_id")
    basic = ("assign", "access", "hex")
    found = secrets.secrets_by_path(paths, findings)
    of = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    return found.select(F.col("path").alias("doc_id"),
                        *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in basic],
                        F.sha2(secrets.span_list(of(*basic)), 256).alias("base_sha256"),
                        secrets.span_list(F.col("found")).alias("spans"))


def rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Quality counts per document and whether the fixed and the adaptive rules keep it."""
    docs = read_table(spark, tables, "documents", ["doc_id", "text", "lang", "source"])
    return quality_rules.judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` from a model that never saw the held-out fifth."""
    docs = read_table(spark, tables, "documents", ["doc_id", "text"])
    labels = read_table(spark, tables, "labels", ["doc_id", "quality"])
    weights = quality_classifier.train_quality(docs, labels.where(id_remainder(5) != 0))
    return (quality_classifier.score_quality(docs, weights)
            .select("doc_id", (id_remainder(5) == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` per stored vector."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, tables, "embeddings", ["vec_id", "embedding", "label"]))


def archived_captures(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page, read the archives back, and report each capture's payload.

    A page whose payload an earlier page has is a revisit that names that page.
    """
    path = new_run_dir(spark, "captures")
    warc.write_captures(read_table(spark, tables, "pages", ["page_id", "url", "html"]), path)
    # Joined several times below: stored, so that the archives are unpacked once; as Parquet, each join reads only its columns.
    stored = new_run_dir(spark, "capture-records")
    warc.read_records(spark, path, payloads=False).write.option("compression", "zstd").parquet(stored)
    records = spark.read.parquet(stored)
    captures = warc.assemble_captures(records)
    found = captures.select(
        "capture_id", F.col("metadata")[0]["fields"]["page-id"].cast("long").alias("page_id"), "response.payload_bytes",
        "response.payload_digest", "response.record_type", F.col("response.refers_to").alias("first_id")).checkpoint()
    firsts = found.where("record_type = 'response'").select(F.col("capture_id").alias("first_id"), F.col("page_id").alias("refers_to"))
    return found.join(firsts, "first_id", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """``page_id, url, text, n_chars``: the article of every page."""
    pages = read_table(spark, tables, "pages", ["page_id", "url", "html"])
    return html_extraction.extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def sampled_segmentations(spark: SparkSession, tables: str) -> DataFrame:
    """Two distinct sampled segmentations of every document, with their chances."""
    return segmentation.sample_segmentations(read_table(spark, tables, "documents", ["doc_id", "text"]))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Size and token count of every document, and whether it exceeds 512 tokens."""
    docs = read_table(spark, tables, "documents", ["doc_id", "text"])
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.count_tokens(docs, new_run_dir(spark, "token-counts"), tokenizer)
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def frequent_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Each language's 2,000 strongest phrases of two to five words that occur 100 times or more."""
    return collocations.collocations(read_table(spark, tables, "documents", ["lang", "text"]))
