"""Pack tokenized documents into training sequences of fixed length by cutting-stock patterns.

Documents are cut into pieces of at most ``SEQUENCE`` tokens.  Piece lengths, rounded up to
``UNIT`` tokens, form a histogram of at most ``SLOTS`` sizes, whatever the corpus.  A linear
program over patterns (ways to fill one sequence) is solved on it by column generation: the
dual prices value each size, and a knapsack by dynamic programming finds the pattern worth
adding.  Pattern counts are rounded down, the few pieces left over are packed first-fit, and
ranked pieces of each size take the places of the patterns.  Every token lands in exactly one
piece; padding is what rounding leaves, about ``UNIT / 2`` tokens a piece.

Null and empty texts hold the end mark alone.  Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.llm.scratch import Scratch
from orderlake.llm.textscan import list_column, slices, span_hashes, text_bytes, words

SEQUENCE = 2048
UNIT = 8
SLOTS = SEQUENCE // UNIT
END_MARK = 1
RANK_GROUP = 50_000
SLICE = 1 << 20
ENCODED_WORDS = 10_000
KEPT_WORDS = 1_000_000


_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_LETTER_PAIR = np.zeros(256, bool)
_LETTER_PAIR[0xC3:0xCB] = True
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[np.frombuffer(b"!#$%&()*+,-./:;<=>?@[]^_`{|}~", np.uint8)] = True


def _before_punctuation(data: np.ndarray) -> np.ndarray:
    """Places inside words where a Latin letter is followed by ASCII punctuation other than quotes."""
    if len(data) < 3:
        return np.zeros(0, np.int64)
    letter = _LETTER[data]
    pair = _LETTER_PAIR[data[:-1]] & (data[1:] >= 0x80) & ~((data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7)))
    letter[1:] |= pair
    return np.flatnonzero(letter[:-1] & _PUNCTUATION[data[1:]]) + 1


class WordTokens:
    """Token ids of whole texts from a tokenizer that folds case and splits letters from punctuation and white space.

    Each distinct word is encoded once; texts are put together from their words' ids.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.forget()

    def forget(self) -> None:
        """Drop all encoded words."""
        self.known = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashed: np.ndarray, spans: list[bytes]) -> None:
        texts, encoded = [s.decode("utf-8", "replace") for s in spans], []
        for start in range(0, len(texts), ENCODED_WORDS):
            encoded += [e.ids for e in self.tokenizer.encode_batch_fast(texts[start : start + ENCODED_WORDS], add_special_tokens=False)]
        count = np.array([len(e) for e in encoded], np.int64)
        first = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate([self.ids, np.array([i for e in encoded for i in e], np.uint32)])
        known = np.concatenate([self.known, hashed])
        order = np.argsort(known, kind="stable")  # merges the two sorted parts
        self.known, self.first, self.count = known[order], np.concatenate([self.first, first])[order], np.concatenate([self.count, count])[order]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts back to back, and each text's first one (plus the end)."""
        data, offsets = text_bytes(column)
        starts, ends, first = words(data, offsets)
        plain = b"<|" not in data.tobytes()  # such strings may be special tokens, which have one spelling
        if plain:
            cuts = _before_punctuation(data)
            starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
            first = np.searchsorted(starts, offsets)
        distinct, where, word = np.unique(span_hashes(data, starts, ends, lower=plain), return_index=True, return_inverse=True)
        new = np.flatnonzero(np.searchsorted(self.known, distinct) == np.searchsorted(self.known, distinct, side="right"))
        if len(new):
            self._learn(distinct[new], [data[starts[i] : ends[i]].tobytes() for i in where[new].tolist()])
        at = np.searchsorted(self.known, distinct)[word]
        count = self.count[at]
        total = np.concatenate([[0], np.cumsum(count)])
        index = np.arange(total[-1]) + np.repeat(self.first[at] - total[:-1], count)
        return self.ids[index], total[first]


@lru_cache(maxsize=1)
def _kept_tokens(tokenizer_file: str) -> WordTokens:
    """The tokenizer of this Python worker, whose later tasks meet mostly words that it has encoded."""
    return WordTokens(tokenizer_file)


def _pieces(tokenizer_file: str, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _kept_tokens(tokenizer_file)
        if len(tokens.known) > KEPT_WORDS:
            tokens.forget()
        for batch in batches:
            for rows in slices(batch, "text", SLICE):
                ids, bounds = tokens.encode(rows.column("text"))
                found: dict[str, list] = {"row": [], "start": [], "length": [], "ids_crc32": [], "doc_tokens": []}
                cut = []
                for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                    whole = np.append(ids[a:b], np.uint32(END_MARK)).astype("<u4")
                    for start in range(0, len(whole), SEQUENCE):
                        piece = whole[start : start + SEQUENCE]
                        for name, value in zip(found, (row, start, len(piece), zlib.crc32(piece.tobytes()), len(whole)), strict=True):
                            found[name].append(value)
                        if keep_ids:
                            cut.append(piece)
                out = {"doc_id": rows.column("doc_id").take(pa.array(found.pop("row"), pa.int64())).cast(pa.int64())}
                out |= {name: pa.array(values, pa.int64()) for name, values in found.items()}
                if keep_ids:
                    out["ids"] = list_column(cut, pa.int32())
                yield pa.RecordBatch.from_pydict(out)

    return run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * keep_ids


def _best_pattern(price: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable way to fill one sequence: an unbounded knapsack over piece sizes 1 to ``SLOTS``."""
    value, last = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1, np.int64)
    for room in range(1, SLOTS + 1):
        options = price[:room] + value[room - 1 :: -1][:room]
        best = int(options.argmax())
        value[room], last[room] = max(options[best], 0.0), best + 1
    pattern, room = np.zeros(SLOTS), SLOTS
    while room > 0 and value[room] > 0:
        pattern[last[room] - 1] += 1
        room -= last[room]
    return float(value[SLOTS]), pattern


def _solve(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and how often each is used, by column generation with the revised simplex method."""
    sizes = np.arange(1, SLOTS + 1)
    patterns = np.diag((SLOTS // sizes).astype(float))
    inverse = np.diag(1 / patterns.diagonal())
    used = inverse @ demand
    for _ in range(50 * SLOTS):
        worth, pattern = _best_pattern(inverse.sum(axis=0))
        if worth <= 1 + 1e-7:
            break
        step = inverse @ pattern
        ratio = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        leave = int(ratio.argmin())
        amount = ratio[leave]
        used -= amount * step
        used[leave] = amount
        patterns[:, leave] = pattern
        pivot = inverse[leave] / step[leave]
        inverse -= np.outer(step, pivot)
        inverse[leave] = pivot
    return patterns.astype(np.int64), np.maximum(used, 0)


def plan_sequences(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns and whole counts that place each piece of the histogram exactly once."""
    patterns, used = _solve(demand.astype(float))
    left, plan = demand.astype(np.int64).copy(), []
    for k in np.argsort(-used):
        held = np.flatnonzero(patterns[:, k])
        count = min(int(used[k] + 1e-6), int((left[held] // patterns[held, k]).min())) if len(held) else 0
        if count:
            plan.append((patterns[:, k], count))
            left -= count * patterns[:, k]
    while left.any():
        pattern, room = np.zeros(SLOTS, np.int64), SLOTS
        for size in range(SLOTS, 0, -1):
            take = min(int(left[size - 1]), room // size)
            pattern[size - 1] = take
            room -= take * size
        held = np.flatnonzero(pattern)
        count = int((left[held] // pattern[held]).min())
        plan.append((pattern, count))
        left -= count * pattern
    return plan


def _places(plan: list[tuple[np.ndarray, int]]) -> list[tuple[int, int, int, int, int]]:
    """For each size, which ranks go to which pattern: size, first rank, end, places a sequence, first sequence."""
    taken, sequence, places = np.zeros(SLOTS, np.int64), 0, []
    for pattern, count in plan:
        for size in np.flatnonzero(pattern).tolist():
            each = int(pattern[size])
            places.append((size + 1, int(taken[size]), int(taken[size]) + each * count, each, sequence))
            taken[size] += each * count
        sequence += count
    return places


def pack(documents: DataFrame, tokenizer_file: str, keep_ids: bool = False) -> DataFrame:
    """Pieces of all ``documents`` and where each goes; with ``keep_ids`` also the tokens themselves."""
    spark = documents.sparkSession
    scratch = Scratch(spark, "packing")
    pieces = documents.select("doc_id", "text").mapInArrow(*_pieces(tokenizer_file, keep_ids))
    columns = [*pieces.columns, "sequence_id", "offset"]
    whole = scratch.save(pieces.withColumn("piece", F.monotonically_increasing_id()) if keep_ids else pieces, "pieces")
    cut = whole.drop("ids")  # the tokens are joined last, so that they are shuffled only once
    groups = -(-cut.count() // RANK_GROUP)
    sized = cut.withColumn("size", F.ceil(F.col("length") / UNIT).cast("int")).withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(max(groups, 1))))
    counts = sized.groupBy("size", "part").count()
    before = F.sum("count").over(Window.partitionBy("size").orderBy("part")) - F.col("count")
    demand = np.zeros(SLOTS, np.int64)
    for size, count in counts.groupBy("size").agg(F.sum("count")).collect():
        demand[size - 1] = count
    places = spark.createDataFrame(_places(plan_sequences(demand)), "size int, low long, high long, each long, sequence long")
    places = places.groupBy("size").agg(F.collect_list(F.struct("low", "high", "each", "sequence")).alias("places"))
    order = ["doc_id", "start", "ids_crc32", "doc_tokens"]
    ranked = (
        sized.withColumn("rank", F.row_number().over(Window.partitionBy("size", "part").orderBy(*order)) - 1)
        .join(F.broadcast(counts.select("size", "part", before.alias("before"))) if groups * SLOTS < 100_000 else counts.select("size", "part", before.alias("before")), ["size", "part"])
        .withColumn("rank", F.col("rank") + F.col("before"))
        .join(F.broadcast(places), "size")
        .withColumn("place", F.expr("filter(places, p -> rank >= p.low and rank < p.high)[0]"))
        .withColumn("sequence_id", F.expr("place.sequence + (rank - place.low) div place.each"))
    )
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), *order, "rank").rowsBetween(Window.unboundedPreceding, 0)
    placed = ranked.withColumn("offset", F.sum("length").over(inside) - F.col("length")).select(*cut.columns, "sequence_id", "offset")
    return (placed.join(whole.select("piece", "ids"), "piece") if keep_ids else placed).select(columns)


def run_packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
