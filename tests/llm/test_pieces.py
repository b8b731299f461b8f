"""Ids and decoded texts equal those that the sentencepiece library gives for whole texts."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from pyrolake.llm import pieces
from tests.conftest import data_dir


def made_up_texts(n: int) -> list[str | None]:
    rng = random.Random(4)
    letters = "abcdeÉñÜ ▁   \t\n\x00\x01'st01 ́\x85.,|漢字🙂<s>　​"
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(0, 50))) for _ in range(n)] + [
        None, "", " ", "  ", "▁", "a ", "  a  b   ", "<s> </s> <unk>", "x" * 50_000, " " * 3_000, "word " * 30_000]


def test_round_trip_of_made_up_texts(spark):
    texts, model = made_up_texts(3000), pieces.read_model()
    library = SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame([(k, t, b"") for k, t in enumerate(texts)] * 2, "doc_id long, text string, ids binary")
    encoded = pieces.encode_documents(docs, model)
    found = pieces.decode_documents(encoded, model).collect()
    assert len(found) == 2 * len(texts)
    for row in found:
        wanted = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == wanted
        assert row.text == library.decode(wanted)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_digests_of_given_documents(spark, dataset):
    library = SentencePieceProcessor(model_proto=pieces.read_model())
    wanted = []
    for row in spark.read.parquet(f"{data_dir(dataset)}/documents.parquet").collect():
        ids = library.encode(row.text or "", add_bos=True, add_eos=True)
        wanted.append((row.doc_id, len(ids), sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest(),
                       sha256(library.decode(ids).encode()).hexdigest()))
    got = pieces.piece_round_trip(spark, data_dir(dataset))
    assert got.dtypes[1] == ("n_tokens", "bigint")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(wanted, key=str)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.encode_documents(docs, pieces.read_model()).count() == 0
