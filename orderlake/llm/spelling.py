"""Spelling variant grouping: find words one edit apart by composing automata, and name each word's usual form.

The pairs of words at one edit are the paths of a composition: the minimised acceptor of the
vocabulary, a transducer that makes one edit, and the acceptor again.  One acceptor of a large
vocabulary fits no task, so the composition is split by the state in which the edit may begin:

1. The edit of a pair lies in the first or in the second half of its shorter word, so the pair
   shares the other half.  Words are grouped by length and by such a half.  Copying the half
   leads all words of a group to one initial state, and only what follows is composed.
2. Groups of more than ``MOST_WORDS`` words are split further: the stretch that holds the edit
   is halved, and more of the word is shared, until a group has that few words or the edit has
   one place left.
3. A task builds one acceptor for many groups.  States are shared, so what two states have in
   common is worked out once.  The transducer edits at the first difference only, so each pair
   is accepted once.

Texts are read whole.  Words are runs of Latin letters with only A-Z lower-cased; a null text
has none, and an empty table gives an empty result.  Repeated rows count each time.  Only
``text`` is read, so other columns may have any name.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.scratch import Scratch

LETTERS = "A-Za-zÀ-ÿ"
BLOCK = 1 << 20
HELD_WORDS = 200_000
MOST_WORDS = 50_000
MOST_STATES = 200_000


def _blocks(text: str) -> Iterator[str]:
    """A text in blocks that end between two words."""
    gap, start = re.compile(f"[^{LETTERS}]"), 0
    while start < len(text):
        end = gap.search(text, start + BLOCK)
        stop = end.start() if end else len(text)
        yield text[start:stop]
        start = stop


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run, seen = re.compile(f"[{LETTERS}]+"), Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column("text").cast(pa.large_binary()):
            for block in _blocks(text.as_py().lower().decode()) if text.is_valid else ():
                seen.update(run.findall(block))
                if len(seen) > HELD_WORDS:
                    yield counted()
                    seen.clear()
    yield counted()


def word_counts(documents: DataFrame) -> DataFrame:
    """``word`` and its number of occurrences ``n`` over all texts."""
    return documents.select("text").mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """Minimised acceptor of several word lists, each with its own initial state."""

    def __init__(self):
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self._known: dict[tuple, int] = {}
        self._common: dict[tuple[int, int], list[str]] = {}
        self._replaced: dict[int, list[tuple[str, str]]] = {}
        self._inserted: dict[tuple[int, int], list[tuple[str, str]]] = {}

    def add(self, words: list[str], depth: int = 0) -> int:
        """The state that accepts what follows the first ``depth`` letters of sorted, distinct words."""
        start = int(bool(words) and len(words[0]) == depth)
        final, arcs = bool(start), []
        while start < len(words):
            letter, stop = words[start][depth], start + 1
            while stop < len(words) and words[stop][depth] == letter:
                stop += 1
            arcs.append((letter, self.add(words[start:stop], depth + 1)))
            start = stop
        state = self._known.setdefault((final, *arcs), len(self.arcs))
        if state == len(self.arcs):
            self.arcs.append(dict(arcs))
            self.final.append(final)
        return state

    def common(self, p: int, q: int) -> list[str]:
        """What both states accept."""
        key = (p, q) if p < q else (q, p)
        if key not in self._common:
            here, there = self.arcs[p], self.arcs[q]
            found = [""] if self.final[p] and self.final[q] else []
            for letter in here.keys() & there.keys():
                found += [letter + rest for rest in self.common(here[letter], there[letter])]
            self._common[key] = found
        return self._common[key]

    def replaced(self, q: int) -> list[tuple[str, str]]:
        """Pairs accepted from one state that differ in one letter."""
        if q not in self._replaced:
            arcs, found = list(self.arcs[q].items()), []
            for k, (letter, after) in enumerate(arcs):
                found += [(letter + u, letter + v) for u, v in self.replaced(after)]
                for other, beyond in arcs[:k]:
                    found += [(letter + rest, other + rest) for rest in self.common(after, beyond)]
            self._replaced[q] = found
        return self._replaced[q]

    def inserted(self, p: int, q: int) -> list[tuple[str, str]]:
        """Pairs of what ``p`` and ``q`` accept, where the second has one letter more at the first difference."""
        if (p, q) not in self._inserted:
            here, found = self.arcs[p], []
            for letter, after in self.arcs[q].items():
                if letter in here:
                    found += [(letter + u, letter + v) for u, v in self.inserted(here[letter], after)]
                found += [(rest, letter + rest) for rest in self.common(p, after) if rest[:1] != letter]
            self._inserted[p, q] = found
        return self._inserted[p, q]


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word of each group: the number of words one edit away, and the most frequent of them."""
    acceptor, found = Acceptor(), []

    def listed() -> pa.RecordBatch:
        word, near, least, best = zip(*found, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(word), pa.array(near, pa.int64()), pa.array([-n for n in least], pa.int64()), pa.array(best)], ["word", "near", "best_n", "best"])

    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    for _, group in groupby(rows, key=itemgetter(0)):
        short, long, at_end = {}, {}, True
        for _, at_end, longer, core, word, n in group:
            (long if longer else short)[core] = (-n, word)
        if not short or len(short) + len(long) == 1:
            continue
        first, second = acceptor.add(sorted(short)), acceptor.add(sorted(long))
        near = defaultdict(list)
        for u, v in acceptor.replaced(first):
            near[short[u][1]].append(short[v])
            near[short[v][1]].append(short[u])
        for u, v in acceptor.inserted(first, second):
            if at_end or not v.startswith(u):  # an edit that begins after this stretch belongs to another group
                near[short[u][1]].append(long[v])
                near[long[v][1]].append(short[u])
        found += [(word, len(others), *min(others)) for word, others in near.items()]
        if len(acceptor.arcs) > MOST_STATES:
            acceptor = Acceptor()
        if len(found) > MOST_WORDS:
            yield listed()
            found = []
    if found:
        yield listed()


def _stretches(words: DataFrame, least_length: int, scratch: Scratch, most_words: int) -> DataFrame:
    """Each word with the stretches [``a``, ``b``) that may hold its edit, as the shorter (length ``m``) or longer word of a pair."""
    size = F.length("word")
    placed = words.withColumn("m", F.explode(F.array(size, size - 1))).where(F.col("m") >= least_length)
    placed = placed.selectExpr("word", "n", "m", "inline(array(struct(0 as a, cast(m div 2 as int) as b), struct(cast(m div 2 as int) as a, m as b)))")
    shared = F.expr("concat_ws('|', m, a, b, substring(word, 1, a), right(word, m - b))")
    done, step = None, 0
    while True:
        placed = scratch.save(placed.withColumn("shared", shared), f"stretches-{step}")
        full = placed.where("b - a > 1").groupBy("shared").count().where(F.col("count") > most_words).select("shared")
        if full.isEmpty():
            return placed if done is None else done.unionByName(placed)
        fitting = placed.join(full, "shared", "left_anti")
        done = fitting if done is None else done.unionByName(fitting)
        placed = placed.join(full, "shared", "left_semi").selectExpr("word", "n", "m", "a", "b", "cast((a + b) div 2 as int) as half")
        placed = placed.selectExpr("word", "n", "m", "inline(array(struct(a as a, half as b), struct(half as a, b as b)))")
        step += 1


def near_words(words: DataFrame, least_length: int, scratch: Scratch, most_words: int = MOST_WORDS) -> DataFrame:
    """Per word with any: ``near``, the number of words one edit away, and the most frequent of them (``best``, ``best_n``)."""
    entries = _stretches(words, least_length, scratch, most_words).selectExpr(
        "shared", "b = m as at_end", "length(word) > m as longer", "substring(word, a + 1, length(word) - a - m + b) as core", "word", "n"
    )
    grouped = entries.repartition("shared").sortWithinPartitions("shared")
    pairs = grouped.mapInArrow(_compose, "word string, near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word"))).alias("best")
    return pairs.groupBy("word").agg(F.sum("near").alias("near"), best).select("word", "near", (-F.col("best.n")).alias("best_n"), F.col("best.word").alias("best"))


def _roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """Follow forms to the last one; each round doubles the distance covered."""
    step = 0
    while True:
        beyond = forms.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        if forms.join(beyond, "root", "left_semi").isEmpty():
            return forms
        forms = scratch.save(forms.join(beyond, "root", "left").select("word", F.coalesce("beyond", "root").alias("root")), f"roots-{step}")
        step += 1


def spelling_variants(documents: DataFrame, least_length: int = 6, least_count: int = 5, factor: int = 5) -> DataFrame:
    """Each frequent word of ``documents`` with the word it is probably a variant of.

    Words have ``least_length`` letters and ``least_count`` occurrences (``n``) or more.  A
    word's ``form`` is the most frequent of the ``n_near`` words one inserted, deleted or
    replaced letter away (of equals, the first in code-point order), if that one is at least
    ``factor`` times as frequent.  ``root`` is the last word on the way from form to form.
    """
    scratch = Scratch(documents.sparkSession, "spelling")
    counted = word_counts(documents).where((F.col("n") >= least_count) & (F.length("word") >= least_length))
    words = scratch.save(counted, "words")
    usual = F.col("best_n") >= factor * F.col("n")
    found = words.join(near_words(words, least_length, scratch), "word", "left").select(
        "word",
        F.when(usual, F.col("best")).alias("form"),
        "n",
        F.coalesce("near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best_n")).alias("form_n"),
    )
    found = scratch.save(found, "forms")
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")), scratch)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
