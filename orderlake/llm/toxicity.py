"""Toxicity classifier: FTRL-proximal logistic regression over word n-grams and skip-grams."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import ftrl

TRAINING = ftrl.Training()
STEM_BYTES = (5, 7)


def skip_grams(hashed: np.ndarray, row: np.ndarray) -> list[np.ndarray]:
    """Single words, and pairs of words that follow each other directly or after one other word."""
    found = [hashed]
    for gap in (1, 2):
        near = row[gap:] == row[:-gap]
        found.append(np.where(near, hashed[:-gap] * np.uint64(2 * gap + 1) + hashed[gap:] * np.uint64(0x9E3779B97F4A7C15), hashed[:-gap]))
    return found


def fit_toxicity(documents: DataFrame, labels: DataFrame):
    """Weights learnt from ``labels`` (``doc_id``, ``toxic``)."""
    return ftrl.fit(documents, labels.select("doc_id", F.col("toxic").alias("label")), skip_grams, TRAINING, STEM_BYTES)


def score_toxicity(documents: DataFrame, weights) -> DataFrame:
    return ftrl.score(documents, weights, skip_grams, STEM_BYTES)


def run_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out fifth of the labels."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    weights = fit_toxicity(documents, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    scored = score_toxicity(documents.select("doc_id", "text"), weights)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
