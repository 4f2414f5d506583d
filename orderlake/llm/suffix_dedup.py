"""Suffix-array deduplication: cut passages of ``LENGTH`` bytes or more that occur earlier in the corpus.

A full suffix array of a large corpus is many times its size, so the array is sparse.  Every
window of ``LENGTH`` bytes picks one suffix inside it, the one whose first ``LEAD`` bytes hash
lowest; equal windows pick the same one.  Neighbouring windows mostly agree, which leaves about
one suffix for every 40 bytes, together with the run of windows that picked it.

1. Suffixes are range-partitioned by sampled splitters and sorted within each bucket, first by
   a digest of their leading bytes, then by one of the run's whole text, then by position.  A
   run whose text equals its predecessor's is a copy and goes.  The first of each text is kept,
   and checked further only if its leading bytes also stand elsewhere with other text around.
2. Those runs are where copies begin or end.  Their single windows are sorted the same way, and
   a window equal to its predecessor goes.
3. Buckets split equal entries anywhere, so a passage shared by a third of all documents is
   spread evenly.  Only the first entry of a bucket needs its neighbour's last one, and these
   are compared across the boundaries.

Positions are bytes of UTF-8.  Windows never span two documents; a null text is empty.  Rows
that repeat a ``doc_id`` (or have none) count as separate documents, in a fixed order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.llm.idfilter import likely_ids
from orderlake.llm.scratch import Scratch
from orderlake.llm.textscan import mix, powers, prefix_sums, slices, text_bytes

LENGTH = 100
LEAD = 20
REACH = LENGTH - LEAD + 1
POSITION_BITS = np.uint64(32)
BLOCK = 1 << 19


def _digests(sums: np.ndarray, falling: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * falling[starts])


def _picks(data: np.ndarray, sums: np.ndarray, falling: np.ndarray) -> np.ndarray:
    """For each window of ``LENGTH`` bytes, the suffix it picks."""
    at = np.arange(len(data) - LEAD + 1)
    least = _digests(sums, falling, at, at + LEAD) >> POSITION_BITS << POSITION_BITS | at.astype(np.uint64)
    covered = 1
    while 2 * covered <= REACH:
        least = np.minimum(least[:-covered], least[covered:])
        covered *= 2
    rest = REACH - covered
    least = np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _blocks(batch: pa.RecordBatch, overlap: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, int]]:
    """Rows with about ``BLOCK`` bytes of text, where each text begins, and the position of the first byte.

    A longer text comes in several blocks, each with the first ``overlap`` bytes of the next one.
    """
    for rows in slices(batch, "text", BLOCK):
        data, offsets = text_bytes(rows.column("text"))
        if rows.num_rows > 1:
            yield rows, data, offsets, 0
        else:
            for start in range(0, max(len(data), 1), BLOCK):
                part = data[start : start + BLOCK + overlap]
                yield rows, part, np.array([0, len(part)]), start


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The picked suffixes of each text with the windows that picked them.

    A run that crosses two blocks of a text counts as two.  Its parts differ from a whole copy
    elsewhere, so their windows are compared one by one.
    """
    for batch in batches:
        for rows, data, offsets, begin in _blocks(batch, LENGTH - 1):
            if len(data) < LENGTH:
                continue
            rising, falling = powers(len(data) + 1)
            sums = prefix_sums(data, False, rising)
            picked = _picks(data, sums, falling)
            row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(picked)]
            valid = np.arange(len(picked)) + LENGTH <= offsets[1:][row]
            same = (picked[1:] == picked[:-1]) & (row[1:] == row[:-1])
            first = np.flatnonzero(valid & np.concatenate([[True], ~same]))
            last = np.flatnonzero(valid & np.concatenate([~(same & valid[1:]), [True]]))
            owner = row[first]
            lead = _digests(sums, falling, picked[first], picked[first] + LEAD)
            text = _digests(sums, falling, first, last + LENGTH) ^ mix((picked[first] - first).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(lead.view(np.int64)),
                    pa.array(text.view(np.int64)),
                    rows.column("doc_id").take(pa.array(owner)),
                    rows.column("copy").take(pa.array(owner)),
                    pa.array((first - offsets[owner] + begin).astype(np.int64)),
                    pa.array((last - first + 1).astype(np.int32)),
                ],
                ["lead", "digest", "doc_id", "copy", "start", "windows"],
            )


RUN_SCHEMA = "lead long, digest long, doc_id long, copy int, start long, windows int"


def _compare_neighbours(keep_leads: bool):
    """Mark sorted entries that equal their predecessor.

    ``state`` is 1 for a copy, 2 for the first of a text whose leading bytes also stand with
    other text, 3 for a bucket's first entry and 4 for its last one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, before = TaskContext.get().partitionId(), None, None

        def judged(rows: pa.RecordBatch, before, after) -> pa.RecordBatch:
            lead, digest = rows.column("lead").to_numpy(), rows.column("digest").to_numpy()
            leads = np.concatenate([[before[0] if before else 0], lead, [after[0] if after else 0]])
            digests = np.concatenate([[before[1] if before else 0], digest, [after[1] if after else 0]])
            same_lead, same = leads[1:] == leads[:-1], (leads[1:] == leads[:-1]) & (digests[1:] == digests[:-1])
            same_lead[0] |= before is None
            same_lead[-1] |= after is None
            copy = same[:-1].copy()
            state = np.where(copy, 1, 0)
            if keep_leads:
                group = np.cumsum(np.concatenate([[True], ~same_lead[1:-1]])) - 1
                edges = np.flatnonzero(np.concatenate([[True], ~same_lead[1:-1]]))
                mixed = np.add.reduceat((same_lead[:-1] & ~same[:-1]).astype(np.int64), edges) > 0
                mixed[0] |= same_lead[0]
                mixed[-1] |= same_lead[-1]
                state[~copy & mixed[group]] = 2
            if before is None:
                state[0] = 3
            kept = np.flatnonzero(state)
            out = rows.take(pa.array(kept))
            for name in ("lead", "digest"):  # only a bucket's ends are compared again
                values = np.where(state[kept] >= 3, out.column(name).to_numpy(), 0)
                out = out.set_column(out.schema.get_field_index(name), name, pa.array(values))
            return out.append_column("state", pa.array(state[kept].astype(np.int32))).append_column("part", pa.array(np.full(len(kept), part, np.int32)))

        for batch in batches:
            if batch.num_rows:
                if held is not None:
                    yield judged(held, before, (batch["lead"][0].as_py(), batch["digest"][0].as_py()))
                    before = held["lead"][-1].as_py(), held["digest"][-1].as_py()
                held = batch
        if held is not None:
            yield judged(held, before, None)
            end = held.slice(held.num_rows - 1)
            yield end.append_column("state", pa.array([4], pa.int32())).append_column("part", pa.array([part], pa.int32()))

    return run, RUN_SCHEMA + ", state int, part int"


def _sorted_neighbours(entries: DataFrame, keep_leads: bool, scratch: Scratch, name: str) -> DataFrame:
    """Entries that are copies (``state`` 1), and those to check further (2), over all buckets."""
    order = ["lead", "digest", "doc_id", "copy", "start"]
    marked = scratch.save(entries.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(*_compare_neighbours(keep_leads)), name)
    edges = marked.where("state >= 3")
    previous = Window.orderBy("part", "state")
    fixed = (
        edges.withColumn("last_lead", F.lag("lead").over(previous))
        .withColumn("last_digest", F.lag("digest").over(previous))
        .where("state = 3")
        .withColumn("state", F.expr("case when lead = last_lead and digest = last_digest then 1 else 2 end"))
        .select(marked.columns)
    )
    return marked.where("state < 3").unionByName(fixed)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of the single windows of each text's runs."""
    for batch in batches:
        for rows, data, offsets, begin in _blocks(batch, REACH + LENGTH):
            rising, falling = powers(len(data) + 1)
            sums = prefix_sums(data, False, rising)
            starts, counts, owner = [], [], []
            for row, runs in enumerate(rows.column("runs")):
                start, count = (field.to_numpy().astype(np.int64) for field in runs.values.flatten())
                here = slice(None) if rows.num_rows > 1 else (start >= begin) & (start < begin + BLOCK)
                starts.append(start[here] - begin + offsets[row])
                counts.append(count[here])
                owner.append(np.full(len(starts[-1]), row))
            starts, counts, owner = map(np.concatenate, (starts, counts, owner))
            at = np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)
            row = np.repeat(owner, counts)
            digest = _digests(sums, falling, at, at + LENGTH)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(digest.view(np.int64)),
                    pa.array(np.zeros(len(at), np.int64)),
                    rows.column("doc_id").take(pa.array(row)),
                    rows.column("copy").take(pa.array(row)),
                    pa.array((at - offsets[row] + begin).astype(np.int64)),
                    pa.array(np.ones(len(at), np.int32)),
                ],
                ["lead", "digest", "doc_id", "copy", "start", "windows"],
            )


def _spans(entries: DataFrame, name: str) -> DataFrame:
    """Each document's runs in one list (of at most one entry a byte)."""
    return entries.groupBy("doc_id", "copy").agg(F.collect_list(F.struct("start", "windows")).alias(name))


def _with_spans(documents: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join texts with their spans; null ids are matched too."""
    spans = spans.withColumnsRenamed({"doc_id": "_doc_id", "copy": "_copy"})
    return documents.join(spans, F.expr("doc_id <=> _doc_id and copy = _copy"), how).drop("_doc_id", "_copy")


def _removed(found: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Where the maximal removed stretches of a text begin and end."""
    if not found.is_valid or not len(found):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    start, count = (field.to_numpy().astype(np.int64) for field in found.values.flatten())
    order = np.argsort(start)
    start, end = start[order], np.maximum.accumulate((start + count - 1 + LENGTH)[order])
    first = np.concatenate([[True], start[1:] > end[:-1]])
    return start[first], end[np.append(first[1:], True)]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "text", BLOCK):
            data, offsets = text_bytes(rows.column("text"))
            kept, removed, spans = [], [], []
            for row, found in enumerate(rows.column("spans")):
                text = data[offsets[row] : offsets[row + 1]]
                start, end = _removed(found)
                left = zip([0, *end.tolist()], [*start.tolist(), len(text)], strict=True)
                kept.append(b"".join(text[a:b].data for a, b in left))
                removed.append(int((end - start).sum()))
                spans.append(len(start))
            out = rows.drop_columns(["spans", "copy"])
            for name, values in (("kept", pa.array(kept, pa.binary())), ("n_removed", pa.array(removed, pa.int64())), ("n_spans", pa.array(spans, pa.int64()))):
                out = out.append_column(name, values)
            yield out


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with ``kept`` (the bytes left of ``text``), ``n_removed`` and ``n_spans`` (runs removed).

    Input columns of these names are replaced; columns named ``copy`` and ``spans`` are left out.
    """
    scratch = Scratch(documents.sparkSession, "suffix-dedup")
    documents = documents.drop("kept", "n_removed", "n_spans", "spans", "copy").withColumn("doc_id", F.col("doc_id").cast("long"))
    if documents.groupBy("doc_id").count().where("count > 1").isEmpty():
        documents = documents.withColumn("copy", F.lit(0))
    else:
        among = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
        documents = scratch.save(documents.withColumn("copy", F.row_number().over(among)), "numbered")
    texts = documents.select("doc_id", "copy", "text")

    runs = _sorted_neighbours(texts.mapInArrow(_runs, RUN_SCHEMA), True, scratch, "suffixes")
    doubtful = _spans(runs.where("state = 2"), "runs")
    doubtful = scratch.save(doubtful, "doubtful")
    near = likely_ids(texts, doubtful.select(F.coalesce("doc_id", F.lit(-1)).alias("_id")), F.coalesce("doc_id", F.lit(-1)), "_id")
    windows = _with_spans(near, doubtful, "inner").mapInArrow(_windows, RUN_SCHEMA)
    single = _sorted_neighbours(windows, False, scratch, "windows")
    spans = scratch.save(_spans(runs.where("state = 1").unionByName(single.where("state = 1")), "spans"), "spans")
    schema = documents.drop("copy").schema.add("kept", "binary").add("n_removed", "long").add("n_spans", "long")
    return _with_spans(documents, spans, "left").mapInArrow(_cut, schema)


def run_repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that occur earlier are cut."""
    done = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return done.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
