"""SimHash near-duplicates: join fingerprints that differ in few bits by walking a binary trie against itself.

1. Every text gets a fingerprint of 64 bits.  Equal ones form one leaf; all later work is on leaves.
2. Two fingerprints with at most three differing bits agree in one of four quarters.  The trie
   is therefore built four times, each time with another quarter first, and only nodes below
   an equal first quarter are paired.  These node pairs are dealt to tasks.
3. A node pair with more than ``MOST_LEAVES`` leaves is replaced by the pairs of its children
   ``STEP`` levels further down, as long as their paths differ in few enough bits.  At the full
   depth a pair has two leaves at most, so every pair ends up small enough for one task.
4. A task walks its node pairs down together, adds up differing bits, and drops a pair as soon
   as the sum exceeds the budget.  Of the links that it finds it returns a spanning forest.

Null and empty texts have the fingerprint zero and link like any other.  Repeated rows each get
a result row.  A row without an id is compared too, but cannot name a component.  Only ``doc_id``
and ``text`` are read, so other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.components import connected_components
from orderlake.llm.hotkeys import join_per_key
from orderlake.llm.scratch import Scratch

BITS = 64
MOST_BITS = 3
QUARTER = BITS // (MOST_BITS + 1)
SEED = 42
BLOCK_WORDS = 1 << 16
MOST_LEAVES = 200_000
MOST_PAIRS = 1 << 20
STEP = 4


def fingerprint(text: bytes | None, width: int = 3) -> int:
    """Majority of the bits of all runs of ``width`` words, hashed with XXH64; words end at ASCII white space."""
    words = (text or b"").lower().split()
    ones, hashed = np.zeros(BITS, np.int64), 0
    for start in range(0, max(len(words) - width + 1, min(len(words), 1)), BLOCK_WORDS):
        block = words[start : start + BLOCK_WORDS + width - 1]
        joined, ends = b" ".join(block), np.cumsum([len(word) + 1 for word in block]) - 1
        stops = ends[min(width, len(block)) - 1 :]
        starts = np.concatenate([[0], ends + 1])[: len(stops)]
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), stops.tolist(), strict=True)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        hashed += len(hashes)
    return int(np.packbits(2 * ones > hashed, bitorder="little").view("<i8")[0])


def _fingerprints(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), width) for text in batch.column("text").cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(found, pa.int64())], ["doc_id", "leaf"])

    return run, "doc_id long, leaf long"


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the given ones connect, at most one for each leaf."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        while (root[root] != root).any():
            root = root[root]
    joined = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[joined], nodes[root[joined]]


def close_leaves(leaves: np.ndarray, pairs: np.ndarray, most_bits: int, depth: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between leaves below the given node pairs.

    ``leaves`` are sorted within each node.  A row of ``pairs`` holds the first and last leaf
    (exclusive) of both nodes, and the bits in which their paths differ; a node may be paired
    with itself.
    """
    while len(pairs):
        if len(pairs) > MOST_PAIRS:
            half = len(pairs) // 2
            yield from close_leaves(leaves, pairs[:half], most_bits, depth)
            pairs = pairs[half:]
            continue
        a, a_end, b, b_end, differing = pairs.T
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            left, right = a[single], b[single]
            near = np.bitwise_count(leaves[left] ^ leaves[right]) <= most_bits
            if near.any():
                yield _spanning(left[near], right[near])
            a, a_end, b, b_end, differing = pairs[~single].T
        if depth == BITS:
            return
        ones = np.concatenate([[0], np.cumsum(leaves >> np.uint64(BITS - 1 - depth) & np.uint64(1), dtype=np.int64)])
        a_half, b_half = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        apart = a != b
        children = [
            np.stack([a, a_half, b, b_half, differing], axis=1),
            np.stack([a_half, a_end, b_half, b_end, differing], axis=1),
            np.stack([a, a_half, b_half, b_end, differing + 1], axis=1),
            np.stack([a_half, a_end, b, b_half, differing + 1], axis=1)[apart],
        ]
        pairs = np.concatenate(children)
        a, a_end, b, b_end, differing = pairs.T
        alone = (a == b) & (a_end - a == 1)
        pairs = pairs[(a < a_end) & (b < b_end) & (differing <= most_bits) & ~alone]
        depth += 1


NODE_PAIR = ["turn", "depth", "left", "right"]


def _first_rows(rows: pa.Table | pa.RecordBatch, before: pa.RecordBatch | None = None) -> np.ndarray:
    """Where a new node pair begins, after the last row of ``before`` if given."""
    changed = np.zeros(rows.num_rows, bool)
    changed[0] = before is None
    for name in NODE_PAIR:
        values = rows.column(name).to_numpy()
        changed[1:] |= values[1:] != values[:-1]
        changed[0] |= before is not None and values[0] != before.column(name)[-1].as_py()
    return np.flatnonzero(changed)


def _links(rows: pa.Table, most_bits: int) -> pa.RecordBatch:
    """Links found below the node pairs of ``rows``."""
    first = _first_rows(rows)
    turn, depth, left, right, leaves = (rows.column(name).to_numpy() for name in [*NODE_PAIR, "leaf"])
    leaves, end, itself = leaves.view(np.uint64), np.append(first[1:], len(leaves)), (left == right)[first]
    on_left = np.add.reduceat((leaves >> (BITS - depth).astype(np.uint64)).view(np.int64) == left, first)
    middle = first + on_left
    differing = np.bitwise_count(left[first] ^ right[first]).astype(np.int64)
    pairs = np.stack([first, middle, np.where(itself, first, middle), end, differing], axis=1)
    useful = np.where(itself, on_left > 1, (first < middle) & (middle < end))
    found = [(np.zeros(0, np.int64),) * 2]
    for level in np.unique(depth):
        found += close_leaves(leaves, pairs[useful & (depth[first] == level)], most_bits, int(level))
    a, b = map(np.concatenate, zip(*found, strict=True))
    back = (QUARTER * turn[a]).astype(np.uint64)
    turned = [x >> back | x << (np.uint64(BITS) - back) % np.uint64(BITS) for x in (leaves[a], leaves[b])]
    return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in turned], ["a", "b"])


def _walk(most_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            if sum(map(len, held)) > MOST_LEAVES:
                first = _first_rows(batch, held[-1])
                if len(first):
                    yield _links(pa.Table.from_batches([*held, batch.slice(0, first[0])]), most_bits)
                    held, batch = [], batch.slice(first[0])
            held.append(batch)
        if held:
            yield _links(pa.Table.from_batches(held), most_bits)

    return run, "a long, b long"


def _node_pairs(leaves: DataFrame, most_bits: int, most_leaves: int, scratch: Scratch) -> DataFrame:
    """Every leaf with the node pairs that it takes part in, none of them with too many leaves."""
    turned = f"shiftleft(leaf, {QUARTER} * turn) | shiftrightunsigned(leaf, {BITS} - {QUARTER} * turn)"
    placed = leaves.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(BITS // QUARTER - 1)))).select("turn", F.expr(turned).alias("leaf"))
    node = F.shiftrightunsigned("leaf", BITS - QUARTER)
    placed = placed.select("turn", F.lit(QUARTER).alias("depth"), node.alias("left"), node.alias("right"), "leaf")
    done, step = None, 0
    while True:
        placed = scratch.save(placed, f"node-pairs-{step}")
        full = placed.groupBy(*NODE_PAIR).count().where(F.col("count") > most_leaves).drop("count")
        if full.isEmpty():
            return placed if done is None else done.unionByName(placed)
        fitting = placed.join(full, NODE_PAIR, "left_anti")
        done = fitting if done is None else done.unionByName(fitting)
        below = placed.join(full, NODE_PAIR, "left_semi").withColumns(
            {
                "on_left": F.expr(f"shiftrightunsigned(leaf, {BITS} - depth) = left"),
                "child": F.expr(f"shiftrightunsigned(leaf, {BITS - STEP} - depth) & {2**STEP - 1}"),
                "other": F.explode(F.sequence(F.lit(0), F.lit(2**STEP - 1))),
            }
        )
        children = below.select(
            "turn",
            (F.col("depth") + STEP).alias("depth"),
            F.expr(f"shiftleft(left, {STEP}) | if(left = right, least(child, other), if(on_left, child, other))").alias("left"),
            F.expr(f"shiftleft(right, {STEP}) | if(left = right, greatest(child, other), if(on_left, other, child))").alias("right"),
            "leaf",
        )
        placed = children.where(F.bit_count(F.col("left").bitwiseXOR(F.col("right"))) <= most_bits)
        step += 1


def simhash_components(documents: DataFrame, width: int = 3, most_bits: int = MOST_BITS, most_leaves: int = MOST_LEAVES) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Fingerprints of runs of ``width`` words link at ``most_bits`` (up to 3) or fewer differing
    bits; ``component_id`` is the smallest ``doc_id`` reachable by links.  A task gets about
    ``most_leaves`` (2 or more) fingerprints of one node pair.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must be 0 to {MOST_BITS}")
    scratch = Scratch(documents.sparkSession, "simhash")
    rows = scratch.save(documents.select("doc_id", "text").mapInArrow(*_fingerprints(width)), "fingerprints")
    leaves = scratch.save(rows.groupBy("leaf").agg(F.min("doc_id").alias("least"), F.count("*").alias("held")), "leaves")
    node_pairs = _node_pairs(leaves.select("leaf"), most_bits, most_leaves, scratch)
    dealt = node_pairs.repartition(*NODE_PAIR).sortWithinPartitions(*NODE_PAIR, "leaf")
    component = connected_components(dealt.mapInArrow(*_walk(most_bits)), scratch, "component").withColumnRenamed("node", "leaf")
    linked = component.join(leaves, "leaf")
    named = linked.join(linked.groupBy("component").agg(F.min("least").alias("component_id")), "component").select("leaf", "component_id")
    named = leaves.join(named, "leaf", "left").select("leaf", F.coalesce("component_id", "least").alias("component_id"), "held")
    found = join_per_key(rows, scratch.save(named, "named"), "leaf", "held")
    return found.select("doc_id", F.lpad(F.lower(F.hex("leaf")), 16, "0").alias("fingerprint"), "component_id")


def run_close_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in three bits or fewer."""
    return simhash_components(spark.read.parquet(f"{folder}/documents.parquet"))
