"""Quality classifier: logistic regression over hashed word n-grams, trained by follow-the-regularised-leader."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import ftrl

TRAINING = ftrl.Training()
DITTO = np.uint64(0x5851F42D4C957F2D)


def word_grams(hashed: np.ndarray, row: np.ndarray) -> list[np.ndarray]:
    """Single words and runs of two and three; a word that repeats its predecessor is written as a ditto mark."""
    written = hashed.copy()
    if len(hashed) > 1:
        written[1:][(hashed[1:] == hashed[:-1]) & (row[1:] == row[:-1])] = DITTO
    found = [written]
    for width in (2, 3):
        near = row[width - 1 :] == row[: 1 - width]
        joined = written[: 1 - width] * np.uint64(width)
        for k in range(1, width):
            joined = joined * np.uint64(0x9E3779B97F4A7C15) + written[k : len(written) - width + 1 + k]
        found.append(np.where(near, joined, written[: 1 - width]))
    return found


def fit_quality(documents: DataFrame, labels: DataFrame):
    """Weights learnt from ``labels`` (``doc_id``, ``quality``)."""
    return ftrl.fit(documents, labels.select("doc_id", F.col("quality").alias("label")), word_grams, TRAINING)


def score_quality(documents: DataFrame, weights) -> DataFrame:
    return ftrl.score(documents, weights, word_grams)


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model that never saw the held-out third of the labels."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    weights = fit_quality(documents, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    scored = score_quality(documents.select("doc_id", "text"), weights)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
