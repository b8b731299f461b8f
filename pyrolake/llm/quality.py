"""Document quality by Bradley-Terry ranking.

The model learns from preferences: of a good and a poor document, the good one
should score higher.  The logistic loss on the differences of their features
is the Bradley-Terry likelihood with a linear strength.  Strengths only rank
documents, so the cut between keeping and dropping is a quantile of the
strengths of the labelled documents: the share that the labels call poor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrolake.llm import words
from pyrolake.llm.common import documents, id_and_text
from pyrolake.llm.labelled import PART_DOCUMENTS, held_out, labelled_parts

PAIRS = 40_000
RIDGE = 1e-3

# Kinds of bytes whose shares describe a text; bytes beyond ASCII are kind 0.
_KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r\t\v\f",
          ".,", ";:?'\"()-", "!", "|", "#$%&*@^~+=_/\\<>[]{}`")
_KIND_OF = np.zeros(256, dtype=np.int64)
for _number, _members in enumerate(_KINDS, 1):
    _KIND_OF[np.frombuffer(_members.encode(), dtype=np.uint8)] = _number


def features(block: words.Block) -> np.ndarray:
    """A row of numbers for each text: shares of byte kinds, word shapes and repetition."""
    n = block.last - block.first
    per_text = np.maximum(np.diff(block.texts), 1)[:, None]
    width = len(_KINDS) + 1
    text_of_byte = np.repeat(np.arange(n) * width, np.diff(block.texts))
    shares = np.bincount(text_of_byte + _KIND_OF[block.data], minlength=n * width).reshape(n, width) / per_text
    n_words = np.diff(block.words)
    text = block.text_of_word()
    hashes = words.span_hashes(block.data, block.starts, block.ends)
    again = np.zeros(len(hashes))
    again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    last = _KIND_OF[block.data[block.ends - 1]] if len(hashes) else np.zeros(0)
    first = _KIND_OF[block.data[block.starts]] if len(hashes) else np.zeros(0)
    lengths = block.ends - block.starts
    each = [again, last >= 8, first >= 8, (first == 2) & (last != 1), np.log1p(lengths), lengths > 20]
    of_words = np.stack([np.bincount(text, x, minlength=n) for x in each], axis=1) / np.maximum(n_words, 1)[:, None]
    base = np.column_stack([np.sqrt(shares), np.sqrt(of_words), np.log1p(n_words) / 10])
    return np.column_stack([base, base ** 2])


@dataclass
class Ranker:
    """``strength = features @ weights``; ``cut`` and ``scale`` turn it into a score from 0 to 1."""

    weights: np.ndarray
    cut: float
    scale: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip((self.cut - rows @ self.weights) / self.scale, -500, 500)))


def fit_ranker(rows: np.ndarray, labels: np.ndarray, pairs: int = PAIRS) -> Ranker:
    """Learn strengths from pairs of a good (1) and a poor (0) row; every row is in some of them.

    Without both kinds there is no preference to learn, and every score is one half.
    """
    good, poor = rows[labels == 1], rows[labels == 0]
    if not len(good) or not len(poor):
        return Ranker(np.zeros(rows.shape[1]), 0.0, 1.0)
    rng = np.random.default_rng(0)
    spread = rows.std(axis=0) + 1e-6
    pairs = max(pairs, len(good), len(poor))
    good, poor = (kind[np.concatenate([rng.permutation(len(kind)) for _ in range(-(-pairs // len(kind)))])[:pairs]]
                  for kind in (good, poor))
    better = (good - poor) / spread
    weights = np.zeros(better.shape[1])
    for _ in range(25):  # Newton steps on the convex loss; it settles in about ten
        likely = 1 / (1 + np.exp(-np.clip(better @ weights, -30, 30)))
        slope = better.T @ (1 - likely) / pairs - RIDGE * weights
        curve = (better * (likely * (1 - likely))[:, None]).T @ better / pairs
        weights += np.linalg.solve(curve + RIDGE * np.eye(len(weights)), slope)
    weights /= spread
    strengths = rows @ weights
    cut = float(np.quantile(strengths, np.mean(labels == 0)))
    return Ranker(weights, cut, float(strengths.std() / 4) or 1.0)


def train(docs: DataFrame, labels: DataFrame, part_documents: int = PART_DOCUMENTS) -> Ranker:
    """Fit on all documents that ``labels`` (doc_id, quality) covers.

    Each part of them is ranked in its own task; the model is the mean of these
    rankers, weighted by their documents.
    """
    width = 2 * (len(_KINDS) + 8)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch.column("text")):
                rows = features(block).astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, block.last - block.first),
                     pa.array([r.tobytes() for r in rows], pa.binary())], ["doc_id", "row"])

    def fit(part: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(part["row"].to_pylist()), dtype=np.float32).reshape(-1, width).astype(np.float64)
        kinds = part["label"].to_numpy()
        order = np.lexsort((*rows.T, kinds))  # the same model however tasks deliver the rows
        model = fit_ranker(rows[order], kinds[order])
        learnt = [[*model.weights, model.cut, model.scale]] if len(set(kinds.tolist())) == 2 else []
        return pa.table({"n": pa.array([len(rows)] * len(learnt), pa.int64()),
                         "model": pa.array(learnt, pa.list_(pa.float64()))})

    described = id_and_text(docs).mapInArrow(describe, "doc_id long, row binary")
    mean = (labelled_parts(described, labels, "quality", part_documents).select("part", "row", "label")
            .groupBy("part").applyInArrow(fit, "n long, model array<double>")
            .select("n", F.posexplode("model").alias("place", "value")).groupBy("place")
            .agg((F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("value")).orderBy("place").toPandas())
    if mean.empty:
        return fit_ranker(np.zeros((0, width)), np.zeros(0))
    *weights, cut, scale = mean["value"]
    return Ranker(np.array(weights), cut, scale)


def scored(docs: DataFrame, model: Ranker) -> DataFrame:
    """(doc_id, score) for every document; a NULL text scores as an empty one."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, block.last - block.first),
                     pa.array(model.score(features(block)))], ["doc_id", "score"])

    return id_and_text(docs).mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that score at least one half."""
    model = train(docs, labels)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [model.score(features(b)) >= 0.5 for b in words.blocks(batch.column("text"))]
            if good:
                yield batch.filter(pa.array(np.concatenate(good)))

    return docs.mapInArrow(select, docs.schema)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document, learning from two thirds of the labels."""
    docs = documents(spark, base_dir)
    aside = held_out(3, 1)
    model = train(docs, spark.read.parquet(f"{base_dir}/labels.parquet").where(~aside))
    return scored(docs, model).select(
        "doc_id", aside.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
