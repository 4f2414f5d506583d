"""Corpus operators against brute-force readings of small, made-up rows."""

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_near_copies, pack_sequences
from orderlake.llm.decontaminate import find_items
from orderlake.llm.licenses import NOTICES, common_licenses, find_licenses
from orderlake.llm.nearest import nearest
from orderlake.llm.packing import SEQUENCE, pack
from orderlake.llm.scratch import Scratch
from orderlake.llm.suffix_dedup import LENGTH, remove_repeats
from orderlake.llm.token_counts import GROUP, TokenTotals, count_tokens, deliveries, run_token_totals
from orderlake.llm.warc import read_archives, write_archives

RNG = np.random.default_rng(5)
VOCABULARY = ["".join(RNG.choice(list("abcdefgé"), 6)) for _ in range(3000)]


def prose(words):
    return " ".join(RNG.choice(VOCABULARY, words))


@pytest.fixture(scope="module")
def texts():
    """Invented documents: copies, near copies, a shared passage, an empty, a null and a one-word text."""
    base, passage = prose(300), prose(60)
    near = base.split()
    near[150] = "changed"
    return [base, base, " ".join(near), f"{prose(50)} {passage} {prose(50)}", f"{passage} {prose(30)}", "", None, "word", "word", prose(4000)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [*enumerate(texts), (9, texts[9]), (None, prose(20))]  # a repeated row and one without an id
    return spark.createDataFrame(rows, "doc_id long, text string")


def grams(text, width):
    words = re.findall(r"[^\x20\x09-\x0d]+", (text or "").lower())
    return {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def test_near_copies_among_repeated_ids(spark):
    first, other, third = prose(300), prose(300), prose(300)
    rows = [(1, first), (2, f"{first} more"), (2, other), (3, third), (3, third), (None, f"{third} more"), (None, None)]
    kept = keep_one_of_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, first), (2, other), (3, third), (None, None)], key=str)


def test_repeats_are_cut_exactly(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: bytes(r.kept) for r in remove_repeats(rows).collect()}
    seen = set()
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - LENGTH + 1):
            window = data[start : start + LENGTH]
            if window in seen:
                gone[start : start + LENGTH] = True
            seen.add(window)
        assert kept[doc_id] == np.frombuffer(data, np.uint8)[~gone].tobytes()


def test_repeated_rows_lose_only_later_copies(documents, texts):
    kept = [len(r.kept) for r in remove_repeats(documents).where("doc_id = 9").collect()]
    assert sorted(kept) == [0, len(texts[9].encode())]


def test_items_inside_long_documents(spark, documents, texts):
    words = texts[9].split()
    items = [(1, " ".join(words[3000:3030])), (2, prose(30)), (3, None), (4, "")]
    found = find_items(documents, spark.createDataFrame(items, "item_id long, text string"))
    hits = {(r.doc_id, m.item_id) for r in found.collect() for m in r.matches}
    assert hits == {(9, 1)}


def test_license_notices(spark):
    rows = [(1, f"{prose(40)} {NOTICES['MIT']}. {prose(40)}"), (2, prose(80)), (3, None), (4, NOTICES["Apache-2.0"].upper())]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(list(NOTICES.items()), "license string, text string"))
    assert {(r.doc_id, r.license) for r in found.collect()} == {(1, "MIT"), (4, "Apache-2.0")}


def test_common_licenses_are_told_apart(spark):
    known = common_licenses()
    rows = [(i, f"{prose(40)} {text} {prose(40)}") for i, (_, text) in enumerate(known)]
    both = "\n".join(text for name, text in known if name in ("BSD-2-Clause", "BSD-3-Clause"))
    found = find_licenses(spark.createDataFrame([*rows, (-1, both)], "doc_id long, text string"), spark.createDataFrame(known, "license string, text string"))
    names = {}
    for r in found.collect():
        names.setdefault(r.doc_id, set()).add(r.license)
    assert names.pop(-1) == {"BSD-2-Clause", "BSD-3-Clause"}
    assert names == {i: {name} for i, (name, _) in enumerate(known)}


def test_packing_places_every_token_once(documents):
    pieces = pack(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_ids=True).toPandas()
    assert len(pieces[pieces.start == 0]) == documents.count()
    assert (pieces.ids.map(len) == pieces.length).all()
    for _, held in pieces.sort_values("offset").groupby("sequence_id"):
        assert held.length.sum() <= SEQUENCE
        assert held.offset.tolist() == (held.length.cumsum() - held.length).tolist()


def test_pipeline_keeps_the_tokens(spark, documents):
    pieces = pack_sequences(spark, documents, "").toPandas()
    assert len(pieces[pieces.start == 0]) == documents.count()
    assert [zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in pieces.ids] == pieces.ids_crc32.tolist()


def test_nearest_with_unusable_vectors(spark):
    points = RNG.normal(size=(300, 16))
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(vectors, vectors.where("vec_id % 50 = 0")).toPandas()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 300, 50):
        order = [i for i in np.argsort(-(unit @ unit[query])) if i != query][:5]
        hits += len(set(order) & set(found[found.query_id == query].vec_id))
    assert hits >= 0.9 * 30


def test_archives_round_trip(spark):
    rows = [(1, "http://a", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "http://c", None), (4, "http://d", ""), (5, "http://e", "é" * 9000)]
    scratch = Scratch(spark, "test-warc")
    manifest = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch.root}/archives", scratch)
    found = {r.page_id: r for r in read_archives(manifest).collect()}
    assert [found[i].refers_to for i in range(1, 6)] == [None, 1, None, 3, None]
    assert bytes(found[5].payload).decode() == "é" * 9000


def test_totals_ignore_a_repeated_batch(spark):
    totals = TokenTotals(spark, f"{Scratch(spark, 'test-totals').root}/deltas")
    kind = "change string, source string, lang string, tokenizer string, tokens long, previous_tokens long"
    first = spark.createDataFrame([("insert", "a", "en", "t", 10, None), ("insert", "a", "en", "t", 5, None)], kind)
    totals.commit("1", first)
    totals.commit("1", first)
    totals.commit("2", spark.createDataFrame([("delete", "a", "en", "t", 5, None), ("revise", "a", "en", "t", 12, 10), ("moved", "a", "en", "t", 1, 1)], kind))
    assert [(r.documents, r.tokens) for r in totals.totals().collect()] == [(1, 12)]


def test_totals_equal_a_fresh_count(spark, sf_tiny):
    documents = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    counted = count_tokens(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).cache()
    fresh = counted.groupBy(*GROUP).agg(F.count("*").alias("documents"), F.sum("tokens").alias("tokens"))
    assert sorted(map(tuple, run_token_totals(spark, sf_tiny).collect()), key=str) == sorted(map(tuple, fresh.collect()), key=str)
    batches = deliveries(counted)
    assert len({name for name, _ in batches}) < len(batches)
    assert {r.change for _, changes in batches for r in changes.select("change").distinct().collect()} == {"insert", "revise", "delete"}


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_held_out_accuracy(spark, data_root, label):
    from orderlake.llm import quality, toxicity

    run = {"quality": quality.run_quality_scores, "toxic": toxicity.run_toxicity_scores}[label]
    folder = f"{data_root}/sf0.1"
    right = run(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    assert right.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0] > 0.97
