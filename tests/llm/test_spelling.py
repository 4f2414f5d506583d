"""Spelling variants against a comparison of all pairs of words."""

import itertools
import re
from collections import Counter

import numpy as np

from orderlake.llm.scratch import Scratch
from orderlake.llm.spelling import near_words, spelling_variants

FIELDS = ["form", "root", "n", "n_near", "form_n"]


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def by_all_pairs(texts, least_length=6, least_count=5, factor=5):
    seen = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            seen["".join(c.lower() if c.isascii() else c for c in run)] += 1
    words = {w: n for w, n in seen.items() if n >= least_count and len(w) >= least_length}
    near = {w: [] for w in words}
    for a, b in itertools.combinations(words, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    best = {w: min(others, key=lambda o: (-words[o], o)) for w, others in near.items() if others}
    form = {w: b for w, b in best.items() if words[b] >= factor * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), words[form[w]] if w in form else None) for w, n in words.items()}


def found(rows):
    return {r["word"]: tuple(r[f] for f in FIELDS) for r in rows.collect()}


def test_equals_all_pairs(spark):
    """Made-up words over few letters, so that most have neighbours, with very different frequencies."""
    random = np.random.default_rng(3)
    words = {"".join(random.choice(list("abé"), random.integers(5, 10))) for _ in range(400)}
    texts = [" ".join(np.repeat(sorted(words), random.choice([1, 3, 8, 60, 400], len(words)))), None, "", "ÀBCDEF àbcdef " * 5, "aaaaaa1AAAAAA-aaaaaaa " * 9]
    rows = [(k, text, "x") for k, text in enumerate(texts)] + [(3, texts[3], "x")]
    got = found(spelling_variants(spark.createDataFrame(rows, "doc_id long, text string, word string")))
    assert got == by_all_pairs([row[1] for row in rows])
    assert any(root != form for form, root, *_ in got.values() if form)


def test_crowded_groups_are_split(spark):
    random = np.random.default_rng(4)
    words = {"stem" + "".join(random.choice(list("ab"), random.integers(4, 7))) for _ in range(200)}
    counted = spark.createDataFrame([(w, 1 + k) for k, w in enumerate(sorted(words))], "word string, n long")
    whole, split = ({tuple(r) for r in near_words(counted, 6, Scratch(spark, "test"), most).collect()} for most in (10_000, 3))
    assert whole == split
    assert {(w, n) for w, n, *_ in whole} == {(w, k) for w in words if (k := sum(one_edit(w, o) for o in words))}


def test_long_text_is_read_whole(spark):
    text = "orchard " * 300_000
    assert found(spelling_variants(spark.createDataFrame([(text,)], "text string"))) == {"orchard": (None, "orchard", 300_000, 0, None)}


def test_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
