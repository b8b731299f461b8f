"""SentencePiece ids of whole documents, and the texts that ids stand for.

The model writes each space as a marker, and none of its pieces has a marker after
another character.  So no piece reaches over the beginning of a word, where a run of markers follows
something else, and a text's ids are those of its marked words one after the other.  A
batch of texts is cut into marked words, each distinct one is segmented once, and the ids
are joined back by position.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pyrolake.llm.common import documents, id_and_text

MODEL_FILE = "piece_bpe_32k.model"
# Texts are segmented in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 23

_MARK = "▁"
_WORKER: dict[bytes, MarkedWords] = {}


def read_model(path: str | None = None) -> bytes:
    """A model file's content, by default from the folder in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


class MarkedWords:
    """Encodes texts word by word under a model whose pieces never reach into the next marked word."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        if any(_MARK in p.lstrip(_MARK) for p in pieces):
            raise ValueError("this model has pieces with a marker after another character")
        if self.model.normalize("  ﬁ\tＡ ") != f"{_MARK * 3}ﬁ\tＡ{_MARK}":
            raise ValueError("this model changes more of a text than its spaces")
        self.last_space = self.model.encode("a ")[len(self.model.encode("a")):]

    def _segment(self, words: list[str]) -> list[list[int]]:
        # the model itself puts the first marker before each text that isn't empty
        found = self.model.encode([w[1:] for w in words])
        return [ids if w != " " else self.last_space for w, ids in zip(words, found)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each between begin and end id, and where each text's ids begin, with the end added."""
        texts = pc.replace_substring(texts.cast(pa.large_string()), _MARK, " ")
        space, nothing = (pa.scalar(t, pa.large_string()) for t in (" ", ""))
        texts = pc.if_else(pc.equal(texts, nothing), texts, pc.binary_join_element_wise(space, texts, nothing))
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, dtype=np.uint8)[:bounds[-1]] if data is not None else np.zeros(0, np.uint8)
        begins = raw == ord(" ")
        begins[1:] &= raw[:-1] != ord(" ")
        begins[bounds[:-1][np.diff(bounds) > 0]] = True
        begins[:bounds[0]] = False
        starts = np.flatnonzero(begins)
        cuts = np.append(starts, bounds[-1]).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(cuts), data])
        table = words.dictionary_encode()
        segments = self._segment(table.dictionary.to_pylist())
        lengths = np.array([len(s) for s in segments], dtype=np.int64)
        known = np.fromiter((i for s in segments for i in s), dtype=np.uint32, count=int(lengths.sum()))
        which = table.indices.to_numpy()
        sizes = lengths[which]
        before = np.concatenate(([0], np.cumsum(sizes)))
        source = np.repeat((np.cumsum(lengths) - lengths)[which] - before[:-1], sizes) + np.arange(before[-1])
        edges = before[np.searchsorted(starts, bounds)] + 2 * np.arange(len(bounds))
        ids = np.empty(edges[-1], dtype=np.uint32)
        inside = np.ones(len(ids), dtype=bool)
        inside[edges[:-1]] = inside[edges[1:] - 1] = False
        ids[edges[:-1]], ids[edges[1:] - 1] = self.model.bos_id(), self.model.eos_id()
        ids[inside] = known[source]
        return ids, edges


def _worker_model(model: bytes) -> MarkedWords:
    """This worker process's model, kept for later tasks."""
    if model not in _WORKER:
        _WORKER.clear()
        _WORKER[model] = MarkedWords(model)
    return _WORKER[model]


def _slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about :data:`SLICE_BYTES`."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(batch):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
        yield batch.slice(first, last - first)
        first = last


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids): each text's ids as four bytes each, lowest first, with begin and end id.

    A NULL or empty text is begin and end alone.  Repeated rows are encoded as often as they
    occur, and a table without rows gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _worker_model(shared.value)
        for batch in batches:
            for part in _slices(batch, "text"):
                ids, edges = words.encode(part.column("text"))
                packed = pa.Array.from_buffers(pa.large_binary(), len(part), [
                    None, pa.py_buffer(edges * 4), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), packed.cast(pa.binary())], ["doc_id", "ids"])

    return id_and_text(docs).mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded``, as :func:`encode_documents` returns it, with the ``text`` that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _worker_model(shared.value).model
        for batch in batches:
            for part in _slices(batch, "ids"):
                texts = [model.decode(np.frombuffer(ids.as_buffer(), dtype="<u4").tolist()) for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")


def piece_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of each document's ids, and the digest of the text decoded from them."""
    model = read_model()
    texts = decode_documents(encode_documents(documents(spark, base_dir), model), model)
    return texts.select("doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
