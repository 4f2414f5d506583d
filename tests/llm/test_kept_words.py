"""A Python worker encodes a word once, whatever the number of tasks."""

import os

import pyarrow as pa
import pytest

from orderlake.llm import packing


@pytest.fixture
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_later_tasks_know_the_words_of_earlier_ones(monkeypatch, tokenizer_file):
    learnt = []
    learn = packing.WordTokens._learn
    monkeypatch.setattr(packing.WordTokens, "_learn", lambda self, hashed, spans: (learnt.extend(spans), learn(self, hashed, spans)))
    packing._kept_tokens.cache_clear()
    texts = pa.record_batch({"doc_id": [1, 2, 3], "text": ["one two, three", "Two <|endoftext|> four", None]})
    run, _ = packing._pieces(tokenizer_file, True)
    first, second = ([b.to_pylist() for b in run(iter([texts]))] for _ in range(2))
    assert first == second and sorted(learnt) == sorted(set(learnt))
    monkeypatch.setattr(packing, "KEPT_WORDS", 2)
    assert [b.to_pylist() for b in run(iter([texts]))] == first
    assert len(learnt) == 2 * len(set(learnt))
