"""Packed sequences against whole texts encoded by the tokenizers library."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from logloom.llm import packing
from logloom.runtime import stored

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def docs(spark, texts, ids=None):
    df = spark.createDataFrame(list(zip(ids or range(len(texts)), texts)), "doc_id long, text string").repartition(5)
    return stored(df.selectExpr("*", "'x' AS piece", "'y' AS sequence"), "texts")


def ids_of(texts):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    return [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], dtype="<u4").tobytes() for t in texts]


@pytest.mark.parametrize("open_sequences", [1, 8, 256])
def test_packing(spark, open_sequences, monkeypatch):
    monkeypatch.setattr(packing, "OPEN_SEQUENCES", open_sequences)
    rng = random.Random(2)
    words = ["the", "River", "über", "1984", "日本", "\n\n", "   ", "<|endoftext|>", "it's"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([3, 20, 60, 90]))) for _ in range(400)]
    texts += [None, "", "word " * 3000, " " * 500, "a" * 70000]
    size = 128
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs(spark, texts), VOCABULARY, size).collect():
        pieces[r["doc_id"]].append((r["piece"], r["start"], bytes(r["ids"])))
        sequences[r["sequence_id"]].append((r["offset"], len(r["ids"]) // 4))
    whole = ids_of(texts)
    for i, ids in enumerate(whole):
        own = sorted(pieces[i])
        assert [p for p, *_ in own] == list(range(len(own))) and b"".join(x for *_, x in own) == ids
        assert [s for _, s, _ in own] == np.cumsum([0] + [len(x) // 4 for *_, x in own])[:-1].tolist()
        assert len(own) == -(-len(ids) // 4 // size) and all(len(x) == 4 * size for *_, x in own[1:])
    for own in sequences.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [at for at, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= size
    least = -(-sum(map(len, whole)) // 4 // size)
    assert len(sequences) <= least * (1.12 if open_sequences == 1 else 1.03)


def test_repeated_ids_and_empty_table(spark):
    texts = ["one two", "one two", "three"]
    rows = packing.pack_documents(docs(spark, texts, [1, 1, None]), VOCABULARY).collect()
    assert sorted(bytes(r["ids"]) for r in rows) == sorted(ids_of(texts)) and len({r["sequence_id"] for r in rows}) == 1
    assert packing.pack_documents(docs(spark, []), VOCABULARY).count() == 0


def test_the_tightest_sequence_takes_a_piece_and_the_fullest_closes_first():
    sequences = packing.Sequences(10, 2)
    assert sequences.add(6, "a") is None and sequences.add(7, "b") is None
    assert sequences.add(3, "c") == [(0, "b"), (7, "c")]
    assert sequences.add(9, "d") is None
    assert sequences.add(8, "e") == [(0, "d")]
    assert list(sequences.rest()) == [[(0, "e")], [(0, "a")]]
