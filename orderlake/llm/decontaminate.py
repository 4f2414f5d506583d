"""Benchmark decontamination: find short test items inside long documents.

A short item has a tiny Jaccard similarity with a long document, so documents are searched in
overlapping windows cut to the items' sizes.  Items are partitioned by size (powers of two of
their number of 5-word shingles); a size class with up to ``u`` shingles is searched in windows
of ``3 u`` shingles that start every ``u``.  A window and an item are compared exactly if they
agree on any of ``HASHES`` MinHash values.  An item contained at 80 % in a window has a Jaccard
similarity of at least 0.129 with it and so escapes with a chance below two in a million.

Only windows that hold a shingle some item's MinHash values come from can agree, so only those
are hashed.  An item of fewer than five words is one shingle and matches only a text that is
the same words; an item or a document without words matches nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.textscan import distinct_sets, mix, shingles, slices

WIDTH = 5
HASHES = 96
MOST_ITEMS = 50_000
_SEEDS = np.random.default_rng(7).integers(1, 2**63, HASHES, dtype=np.uint64)


def _signature(grams: np.ndarray) -> np.ndarray:
    """MinHash values of a set of shingles."""
    least = np.full(HASHES, np.iinfo(np.uint64).max)
    for start in range(0, len(grams), 4096):
        np.minimum(least, mix(grams[start : start + 4096, None] ^ _SEEDS).min(axis=0), out=least)
    return least


class ItemIndex:
    """MinHash tables of the items, one per size class."""

    def __init__(self, item_ids: list, texts: pa.Array):
        sets = distinct_sets(*shingles(texts, WIDTH))
        self.items = [(i, s) for i, s in zip(item_ids, sets, strict=True) if len(s)]
        tables: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        marks: dict[int, list[np.ndarray]] = defaultdict(list)
        for number, (_, grams) in enumerate(self.items):
            span = 1 << int(len(grams) - 1).bit_length()
            for value in set(_signature(grams).tolist()):
                tables[span][value].append(number)
            marks[span].append(grams[np.unique(mix(grams[:, None] ^ _SEEDS).argmin(axis=0))])
        self.tables = {span: dict(table) for span, table in tables.items()}
        self.marks = {span: np.unique(np.concatenate(found)) for span, found in marks.items()}
        self.maybe = np.zeros(1 << 16, bool)
        for found in self.marks.values():
            self.maybe[(found >> np.uint64(48)).astype(np.int64)] = True

    @classmethod
    def of_parts(cls, parts: dict) -> ItemIndex:
        """An index from the ``vars`` of another, which is what a broadcast can carry."""
        index = cls.__new__(cls)
        vars(index).update(parts)
        return index

    def search(self, grams: np.ndarray, percent: int) -> list[tuple[object, float]]:
        """Items contained in a document's shingles (in text order), with their best containment."""
        best: dict[int, float] = {}
        likely = np.flatnonzero(self.maybe[(grams >> np.uint64(48)).astype(np.int64)])
        for span, table in self.tables.items() if len(likely) else ():
            marks, maybe = self.marks[span], grams[likely]
            hits = likely[marks[np.searchsorted(marks, maybe).clip(max=len(marks) - 1)] == maybe]
            starts = np.unique((hits[:, None] // span - np.arange(3)).ravel())
            blocks: dict[int, np.ndarray] = {}
            for start in starts[starts >= 0].tolist():
                # Windows overlap, so each block of ``span`` shingles is hashed once and kept for the next two.
                blocks = {
                    b: blocks[b] if b in blocks else _signature(grams[b * span : (b + 1) * span])
                    for b in range(start, start + 3)
                }
                least = np.minimum.reduce(list(blocks.values()))
                candidates = {n for value in least.tolist() for n in table.get(value, ())}
                window = np.unique(grams[start * span : (start + 3) * span]) if candidates else None
                for number in candidates:
                    item = self.items[number][1]
                    shared = int(np.isin(item, window, assume_unique=True).sum())
                    if 100 * shared >= percent * len(item):
                        best[number] = max(best.get(number, 0.0), shared / len(item))
        return [(self.items[n][0], share) for n, share in sorted(best.items())]


def _search(parts, percent: int):
    matches = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex.of_parts(parts.value)
        for batch in batches:
            for rows in slices(batch, "text"):
                grams, bounds = shingles(rows.column("text"), WIDTH)
                found = [
                    earlier + [{"item_id": i, "containment": share} for i, share in index.search(grams[a:b], percent)]
                    for earlier, a, b in zip(rows.column("matches").to_pylist(), bounds[:-1], bounds[1:], strict=True)
                ]
                yield rows.set_column(rows.schema.get_field_index("matches"), "matches", pa.array(found, matches))

    return run


def find_items(documents: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """``documents`` with ``matches``: the items (``item_id``, ``text``) that each text contains.

    Items are held in memory up to ``MOST_ITEMS``; more are searched in that many more passes.
    """
    spark = documents.sparkSession
    kind = "array<struct<item_id:bigint,containment:double>>"
    found = documents.drop("matches").withColumn("matches", F.expr(f"cast(array() as {kind})"))
    items = items.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    passes = -(-items.count() // MOST_ITEMS)
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toArrow()
        index = spark.sparkContext.broadcast(vars(ItemIndex(part["item_id"].to_pylist(), part["text"].combine_chunks())))
        found = found.mapInArrow(_search(index, percent), found.schema)
    return found


def run_leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Test items found inside documents: one row per document and item."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_items(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", F.explode("matches").alias("match")).select("doc_id", "match.item_id", "match.containment")
