"""Packing: exact token ids, every token placed once, sequences without gaps."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pyrolake.llm import packing, tokens, words


def made_up_texts(n):
    rng = random.Random(6)
    letters = "abcdefgÉéñÜßİΣς'st0123 ́ \x85\x1c\x01!.,|\n\t漢字🙂"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(0, 60))) for _ in range(n)]
    return texts + [None, "", "  \n", "It's THE end<|endoftext|>ok", "word " * 30_000, "x" * 50_000]


def test_ids_equal_those_of_whole_texts():
    definition = tokens.vocabulary()
    plain, by_word = Tokenizer.from_str(definition), tokens.WordTokenizer(definition)
    texts = made_up_texts(400)
    for _ in range(2):  # the second time from memory
        for block in words.blocks(pa.array(texts), 700):
            ids, bounds = by_word.encode(block, 2)
            for k, text in enumerate(texts[block.first:block.last]):
                wanted = plain.encode(text or "", add_special_tokens=False).ids + [2]
                assert ids[bounds[k]:bounds[k + 1]].tolist() == wanted, text


def test_patterns_hold_everything_with_little_waste():
    rng = np.random.default_rng(1)
    sizes = packing.length_classes(4096)
    demand = np.bincount(np.searchsorted(sizes, rng.lognormal(6.5, 1, 30_000).astype(int) % 4095 + 1),
                         minlength=len(sizes))
    patterns = packing.cutting_patterns(sizes, demand, 4096)
    assert (sum(t * p for t, p in patterns) == demand).all()
    assert all(p @ sizes <= 4096 for _, p in patterns)
    assert sum(t for t, _ in patterns) <= 1.02 * (demand @ sizes) / 4096 + 1


def test_every_token_lies_in_one_piece(spark):
    texts = made_up_texts(300) + ["many words here " * k for k in range(1, 400, 7)]
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(5)
    pieces = [r.asDict() for r in packing.pack(docs, capacity=512).collect()]
    plain = Tokenizer.from_str(tokens.vocabulary())
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    assert set(by_doc) == set(range(len(texts)))
    for i, parts in by_doc.items():
        ids = np.array(plain.encode(texts[i] or "", add_special_tokens=False).ids + [2], dtype="<u4")
        at = 0
        for p in sorted(parts, key=lambda p: p["start"]):
            assert (p["start"], p["doc_tokens"]) == (at, len(ids))
            at += p["length"]
            assert p["ids_crc32"] == zlib.crc32(ids[p["start"]:at].tobytes())
        assert at == len(ids)
    for parts in by_sequence.values():
        at = 0
        for p in sorted(parts, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 512
    assert len(by_sequence) <= 1.08 * sum(p["length"] for p in pieces) / 512 + 2


def test_no_documents(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0
