"""Removal of repeated passages across the borders of text blocks, and in the pipeline."""

import hashlib

import numpy as np
import pytest

from corpus_pipeline import cut_repeated_passages
from orderlake.llm import suffix_dedup
from orderlake.llm.suffix_dedup import LENGTH, remove_repeats


def by_windows(texts):
    """What is left of each text, its removed bytes and the number of removed runs, window by window."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - LENGTH + 1):
            window = data[start : start + LENGTH]
            gone[start : start + LENGTH] |= window in seen
            seen.add(window)
        begins = gone & ~np.concatenate([[False], gone[:-1]])
        out.append((np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), int(begins.sum())))
    return out


@pytest.fixture(scope="module")
def texts():
    """Invented texts that repeat passages at any distance from a block's border, some within themselves."""
    random = np.random.default_rng(6)
    passages = ["".join(random.choice(list("abcdé "), size)) for size in (100, 101, 180, 700, 2500)]
    texts = ["".join(random.choice(passages) + "".join(random.choice(list("xyz"), random.integers(0, 400))) for _ in range(20)) for _ in range(12)]
    return [*texts, "ab" * 1500, None, "", "a" * 99, "a" * 100, "a" * 101]


@pytest.mark.parametrize("block", [300, 1 << 19])
def test_blocks_do_not_change_the_result(spark, texts, monkeypatch, block):
    monkeypatch.setattr(suffix_dedup, "BLOCK", block)
    found = remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(bytes(r.kept), r.n_removed, r.n_spans) for r in found] == by_windows(texts)


def test_a_long_text_among_short_ones(spark):
    """One text of many blocks, which repeats its first half."""
    half = b"".join(hashlib.sha256(str(k).encode()).hexdigest().encode() for k in range(40_000)).decode()
    rows = spark.createDataFrame([(1, half + half), (2, half[:5000]), (3, "short")], "doc_id long, text string")
    assert {r.doc_id: (len(r.kept), r.n_spans) for r in remove_repeats(rows).collect()} == {1: (len(half), 1), 2: (0, 1), 3: (5, 0)}


def test_pipeline_stage_keeps_clashing_columns(spark):
    passage = "".join(f"é{k}" for k in range(40))
    rows = [(1, f"one {passage}", 114, "a", "b", None), (2, f"two {passage}", 114, "a", "b", 5), (None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, copy string, kept string, n_removed int")
    cut = cut_repeated_passages(spark, docs, "")
    assert cut.dtypes == docs.dtypes
    assert sorted(map(tuple, cut.collect()), key=str) == sorted([rows[0], (2, "two", 3, "a", "b", 5), rows[2]], key=str)
    assert cut_repeated_passages(spark, docs.select("doc_id", "text"), "").count() == 3
