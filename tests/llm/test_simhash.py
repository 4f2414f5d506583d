"""SimHash groups against a comparison of all pairs of fingerprints."""

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from orderlake.llm import simhash
from orderlake.llm.components import connected_components
from orderlake.llm.scratch import Scratch
from orderlake.llm.simhash import BLOCK_WORDS, close_leaves, fingerprint, simhash_components


def by_counting(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(leaves, most_bits=3):
    """Least member of each leaf's group, by comparing all pairs."""
    root = list(range(len(leaves)))
    for _ in leaves:
        before = list(root)
        for i, x in enumerate(leaves):
            root[i] = min(root[j] for j, y in enumerate(leaves) if (x ^ y).bit_count() <= most_bits)
        if before == root:
            return root


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "one  Two", "a b c", "ÀB c d\x0be f ", "x y " * 500])
def test_fingerprint(text):
    assert fingerprint(None if text is None else text.encode()) % 2**64 == by_counting(text)


def test_fingerprint_of_a_long_text_in_blocks():
    text = " ".join(f"w{k % 977}" for k in range(BLOCK_WORDS + 2))
    assert fingerprint(text.encode()) % 2**64 == by_counting(text)


def test_components(spark):
    """Made-up texts: copies, near copies, empty and null texts, a repeated row and rows without an id."""
    random = np.random.default_rng(8)
    base = [f"w{k}" for k in random.integers(0, 5000, 900)]
    texts = [" ".join(base)]
    for k in range(12):
        base[70 * k] = f"changed{k}"
        texts.append(" ".join(base))
    texts += ["", None, "single", "Single", " ".join(base[::-1])]
    rows = [(k, text, "x", 1) for k, text in enumerate(texts)] + [(2, texts[2], "x", 1), (None, texts[3], "x", 1), (None, "nameless", "x", 1)]
    prints = [by_counting(row[1]) for row in rows]
    least = {}
    groups = components(prints)
    for (doc_id, *_), group in zip(rows, groups, strict=True):
        if doc_id is not None:
            least[group] = min(doc_id, least.get(group, doc_id))
    want = [(row[0], f"{p:016x}", least.get(g)) for row, p, g in zip(rows, prints, groups, strict=True)]
    table = spark.createDataFrame(rows, "doc_id long, text string, leaf string, component_id int")
    assert sorted(map(tuple, simhash_components(table).collect()), key=str) == sorted(want, key=str)


def test_crowded_node_pairs_are_split(spark):
    """Many fingerprints around few centres, all with the same first bits."""
    random = np.random.default_rng(9)
    centres = [int(random.integers(0, 2**40)) for _ in range(6)]
    leaves = sorted({centre ^ sum(1 << int(b) for b in random.integers(0, 48, random.integers(0, 5))) for centre in centres for _ in range(60)})
    table = spark.createDataFrame([(leaf,) for leaf in leaves], "leaf long")
    want = {(leaf, leaves[root]) for leaf, root in zip(leaves, components(leaves), strict=True)}
    for most_leaves in (2, 10_000):
        scratch = Scratch(spark, "test")
        dealt = simhash._node_pairs(table, 3, most_leaves, scratch).repartition(*simhash.NODE_PAIR).sortWithinPartitions(*simhash.NODE_PAIR, "leaf")
        grouped = connected_components(dealt.mapInArrow(*simhash._walk(3)), scratch, "test").withColumnRenamed("node", "leaf")
        got = table.join(grouped, "leaf", "left").select("leaf", F.coalesce("component", "leaf"))
        assert {tuple(row) for row in got.collect()} == want


def test_walk_keeps_its_pairs_few(monkeypatch):
    monkeypatch.setattr(simhash, "MOST_PAIRS", 8)
    leaves = np.unique(np.random.default_rng(10).integers(0, 2**10, 300).astype(np.uint64))
    linked = {tuple(sorted(pair)) for a, b in close_leaves(leaves, np.array([[0, len(leaves), 0, len(leaves), 0]]), 1) for pair in zip(a.tolist(), b.tolist(), strict=True)}
    root = list(range(len(leaves)))
    for _ in range(len(leaves)):
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    assert root == components([int(leaf) for leaf in leaves], 1)


def test_no_rows(spark):
    assert simhash_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0
