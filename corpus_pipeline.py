"""Preparing a training corpus: raw documents in, sampled token sequences out.

Each stage reads what the stage before it wrote, so a stopped run can go on from its
last whole stage, and returns the columns of ``documents`` (the last one returns pieces).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotone.llm import mixing, quality_classifier, secrets, segmentation, simhash
from geotone.llm.queries import id_remainder
from geotone.session import new_run_dir
from geotone.sinks.store import SnapshotTable
from geotone.sources.tables import read_table

LEAST_QUALITY = 0.3


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the stored labels."""
    labels = read_table(spark, sf_dir, "labels", ["doc_id", "quality"]).where(id_remainder(5) != 0)
    weights = quality_classifier.train_quality(read_table(spark, sf_dir, "documents", ["doc_id", "text"]), labels)
    return quality_classifier.score_quality(docs, weights).where(F.col("score") >= LEAST_QUALITY).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints link."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, with secrets cut out of its text and its length brought up to date."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of sources takes them."""
    return mixing.mixed_documents(docs)


def segment(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled segmentations into pieces for every document of the mix."""
    return segmentation.sample_segmentations(docs)


STAGES = [
    ("quality classifier", keep_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("secret scans", remove_secrets),
    ("source mixing", mix_sources),
    ("SentencePiece segmentation", segment),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """All stages over the stored documents; every stage's result is kept in one run folder.

    Given the ``folder`` of a run that stopped, it goes on after that run's last whole stage.
    """
    folder = folder or new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        kept = SnapshotTable(spark, f"{folder}/{number}")
        docs = kept.read() if kept.exists() else kept.write(stage(spark, docs, sf_dir))
    return docs
