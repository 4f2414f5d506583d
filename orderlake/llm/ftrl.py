"""Text classifiers: logistic regression over hashed word n-grams, trained by FTRL-proximal.

A text becomes the set of its hashed features: the word n-grams of a classifier and, where it
asks for them, words cut to their first bytes, so that inflected forms meet.  A score is the logistic function of the sum of
their weights, a sparse dot product.  Training visits the rows in a fixed random order and
keeps two numbers per feature: rates adapt per feature, and the L1 term holds most weights at
exactly zero, so a model is a short list of weights that can be broadcast.

A null or empty text has no features and gets the score of the bias alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.textscan import list_column, slices, span_hashes, text_bytes, tokens

BITS = 20
BIAS = 0

Features = Callable[[np.ndarray, np.ndarray], list[np.ndarray]]
# Bytes of text whose features are held at once: they take about a hundred times as much memory.
SLICE = 1 << 20


@dataclass(frozen=True)
class Training:
    """``sample`` bounds the labelled documents that are read; the rest are the rates of FTRL-proximal."""

    sample: int = 10_000
    epochs: int = 5
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.0


def slots(hashed: np.ndarray) -> np.ndarray:
    """Weight slots of hashed features; slot 0 is the bias."""
    return np.maximum(hashed >> np.uint64(64 - BITS), 1).astype(np.int32)


def _features(column: pa.Array, grams: Features, stem_bytes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all features and the row each belongs to."""
    data, offsets = text_bytes(column)
    starts, ends, first = tokens(data, offsets)
    hashed = span_hashes(data, starts, ends)
    row = np.repeat(np.arange(len(column)), np.diff(first))
    stems = [span_hashes(data, starts, np.minimum(ends, starts + size)) + np.uint64(size) for size in stem_bytes]
    found = [(f, row[: len(f)]) for f in [*grams(hashed, row), *stems]]
    return np.concatenate([slots(f) for f, _ in found]), np.concatenate([r for _, r in found])


def _labelled(grams: Features, stem_bytes: tuple[int, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", SLICE):
                slot, row = _features(rows.column("text"), grams, stem_bytes)
                pairs = np.unique(row.astype(np.int64) << 32 | slot)
                bounds = np.searchsorted(pairs, np.arange(rows.num_rows + 1) << 32)
                lists = [(pairs[a:b] & 0xFFFFFFFF).astype(np.int32) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([rows.column("turn"), rows.column("label"), list_column(lists, pa.int32())], ["turn", "label", "features"])

    return run, "turn long, label int, features array<int>"


def _train(settings: Training):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [
            (label, np.concatenate([[BIAS], features.values.to_numpy()]))
            for batch in batches
            for label, features in zip(batch.column("label").to_pylist(), batch.column("features"), strict=True)
        ]
        z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

        def weights(zs: np.ndarray, ns: np.ndarray) -> np.ndarray:
            return -np.sign(zs) * np.maximum(np.abs(zs) - settings.l1, 0) / ((settings.beta + np.sqrt(ns)) / settings.alpha + settings.l2)

        for _ in range(settings.epochs):
            for label, at in rows:
                w = weights(z[at], n[at])
                slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
                z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / settings.alpha * w
                n[at] += slope * slope
        final = weights(z, n)
        kept = np.flatnonzero(final)
        yield pa.RecordBatch.from_arrays([pa.array(kept.astype(np.int32)), pa.array(final[kept])], ["slot", "weight"])

    return run, "slot int, weight double"


def fit(documents: DataFrame, labels: DataFrame, grams: Features, settings: Training, stem_bytes: tuple[int, ...] = ()) -> pa.Table:
    """Non-zero weights learnt from ``labels`` (``doc_id``, ``label`` 0 or 1).

    At most ``settings.sample`` labelled documents are read, chosen by a hash of the id.
    Documents with two different labels, or none, teach nothing.
    """
    agreed = labels.where("label in (0, 1)").groupBy("doc_id").agg(F.min("label").cast("int").alias("label"), F.max("label").alias("high")).where("label = high")
    chosen = agreed.select("doc_id", "label", F.xxhash64("doc_id").alias("turn")).orderBy("turn").limit(settings.sample)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInArrow(*_labelled(grams, stem_bytes))
    return rows.repartition(1).sortWithinPartitions("turn").mapInArrow(*_train(settings)).toArrow()


def score(documents: DataFrame, weights: pa.Table, grams: Features, stem_bytes: tuple[int, ...] = ()) -> DataFrame:
    """``documents`` with ``score``, the probability of label 1."""
    spark = documents.sparkSession
    model = spark.sparkContext.broadcast((weights["slot"].to_numpy(), weights["weight"].to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = np.zeros(1 << BITS)
        weight[model.value[0]] = model.value[1]
        for batch in batches:
            for rows in slices(batch, "text", SLICE):
                slot, row = _features(rows.column("text"), grams, stem_bytes)
                counts = weight[slot] != 0
                pairs = np.unique(row[counts].astype(np.int64) << 32 | slot[counts])
                total = np.bincount(pairs >> 32, weights=weight[pairs & 0xFFFFFFFF], minlength=rows.num_rows) + weight[BIAS]
                scores = pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))
                yield pa.RecordBatch.from_arrays([*rows.columns, scores], [*rows.schema.names, "score"])

    columns = [c for c in documents.columns if c != "score"]
    schema = documents.select(columns).schema.add("score", "double")
    return documents.select(columns).mapInArrow(run, schema)
