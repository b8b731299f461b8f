"""Toxic documents by a small convolutional text classifier.

A word is hashed twice, whole and by its first letters, into a table of
embeddings; filters over one, two and three neighbouring words look for telling
phrases, and the strongest response of each filter anywhere in the text decides.
Tasks train networks in numpy, each on a part of the labelled documents, and
their mean is the classifier.  For scoring, embeddings
and filters are multiplied out once into a table of responses per hash, so a
text costs a few table lookups per word.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrolake.llm import words
from pyrolake.llm.common import documents, id_and_text
from pyrolake.llm.labelled import PART_DOCUMENTS, fit_by_part, held_out, maybe_labelled
from pyrolake.session import stored

BUCKETS = 1 << 16
PREFIX_BYTES = 5
DIMENSIONS = 6
WIDTHS = (1, 2, 3)
FILTERS = 4
EPOCHS = 6
THRESHOLD = 0.3
CUTS = np.linspace(0.05, 0.95, 19)

# Rows of a network's table that are averaged together.
PIECE_ROWS = 1024
LEARNT = pa.schema([("piece", pa.int32()), ("weights", pa.binary()), ("rows", pa.binary()),
                    ("lang", pa.string()), ("place", pa.int32()), ("n", pa.int64())])


def word_ids(block: words.Block) -> tuple[np.ndarray, np.ndarray]:
    """(words, 2) table rows of each word without punctuation, and where each text's words begin.

    Row 0 of the table stands for nothing; two such words close every text, so
    that no filter reaches into the next one.
    """
    plain = words.plain(block)
    short = np.minimum(plain.ends, plain.starts + PREFIX_BYTES)
    found = np.stack([words.span_hashes(plain.data, plain.starts, e) for e in (plain.ends, short)], axis=1)
    found[:, 1] ^= np.uint64(0x5555)
    ids = (found % np.uint64(BUCKETS - 1)).astype(np.int32) + 1
    n = block.last - block.first
    out = np.zeros((len(ids) + 2 * n, 2), dtype=np.int32)
    out[np.arange(len(ids)) + 2 * plain.text_of_word()] = ids
    return out, plain.words[:-1] + 2 * np.arange(n)


@dataclass
class Network:
    """Response tables per filter width (buckets, width, filters), biases, output weights and bias."""

    tables: list[np.ndarray]
    biases: list[np.ndarray]
    output: np.ndarray
    offset: float

    def score(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        pooled = []
        for width, table, bias in zip(WIDTHS, self.tables, self.biases):
            response = table[ids[:, 0], 0] + table[ids[:, 1], 0]
            for tap in range(1, width):
                response[:-tap] += table[ids[tap:, 0], tap] + table[ids[tap:, 1], tap]
            pooled.append(np.maximum(np.maximum.reduceat(response, starts, axis=0) + bias, 0))
        return 1 / (1 + np.exp(-np.clip(np.concatenate(pooled, axis=1) @ self.output + self.offset, -30, 30)))

    def to_rows(self) -> np.ndarray:
        """All numbers as one table: a row for each hash, then three for what all hashes share."""
        n = len(self.tables[0])
        shared = np.zeros((3, sum(WIDTHS) * FILTERS))
        shared[0, :len(self.output)], shared[1, :len(self.output)] = np.concatenate(self.biases), self.output
        shared[2, 0] = np.float32(self.offset)
        shared[2, 1] = self.offset - shared[2, 0]  # what single precision leaves out
        return np.concatenate([np.concatenate([t.reshape(n, -1) for t in self.tables], axis=1), shared])

    @staticmethod
    def from_rows(rows: np.ndarray) -> Network:
        narrow = rows.astype(np.float32)
        tables = np.split(narrow[:-3], np.cumsum(WIDTHS)[:-1] * FILTERS, axis=1)
        size = len(WIDTHS) * FILTERS
        return Network([np.ascontiguousarray(t).reshape(-1, w, FILTERS) for w, t in zip(WIDTHS, tables)],
                       np.split(narrow[-3, :size], len(WIDTHS)), narrow[-2, :size], np.float64(rows[-1, 0] + rows[-1, 1]))


def _log_odds(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """How much more often toxic documents hold each hash, smoothed and standing out from chance."""
    held = np.zeros((2, BUCKETS))
    for ids, label in zip(texts, labels):
        held[label, np.unique(ids)] += 1
    totals = np.bincount(labels, minlength=2) + 1.0
    expected = held.sum(axis=0) * totals[1] / totals.sum()
    odds = np.log((held[1] + 1) / (expected + 1))
    odds[0] = 0
    return odds


def fit_network(texts: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS) -> Network:
    """Train on word tables and labels 0 or 1.

    The first embedding dimension begins as the hash's log-odds and the first
    filter of each width as its detector; everything is then learned by
    gradient steps.  Only the words that win the pooling carry a gradient.
    """
    rng = np.random.default_rng(0)
    table = rng.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32)
    table[:, 0] = _log_odds(texts, labels) if len(texts) else 0
    table[0] = 0
    filters = [rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0, 0] = 1 / len(f)
    biases = [np.full(FILTERS, -0.5, dtype=np.float32) for _ in WIDTHS]
    output = np.full(len(WIDTHS) * FILTERS, 0.3, dtype=np.float32)
    share = (labels.sum() + 1) / (len(labels) + 2)
    offset = float(np.log(share / (1 - share))) - 1.0
    moved = {k: np.full(v.shape, 1e-2, dtype=np.float32) for k, v in
             {"table": table, "output": output, **{f"f{i}": f for i, f in enumerate(filters)},
              **{f"b{i}": b for i, b in enumerate(biases)}}.items()}
    offset_moved = 1e-2

    def step(name: str, values: np.ndarray, slope: np.ndarray, at=slice(None), rate: float = 0.05) -> None:
        moved[name][at] += slope * slope
        values[at] -= rate * slope / np.sqrt(moved[name][at])

    for _ in range(epochs if len(set(labels.tolist())) == 2 else 0):
        for k in rng.permutation(len(texts)):
            ids = texts[k]
            vectors = table[ids[:, 0]] + table[ids[:, 1]]
            wins, pooled = [], []
            for f, b in zip(filters, biases):
                response = vectors @ f[0]
                for tap in range(1, len(f)):
                    response[:-tap] += vectors[tap:] @ f[tap]
                wins.append(response.argmax(axis=0))
                pooled.append(response[wins[-1], np.arange(FILTERS)] + b)
            hidden = np.concatenate(pooled)
            active = np.maximum(hidden, 0)
            error = float(1 / (1 + np.exp(-np.clip(active @ output + offset, -30, 30))) - labels[k])
            if abs(error) < 0.01:
                continue
            back = (error * output * (hidden > 0)).reshape(len(WIDTHS), FILTERS)
            step("output", output, error * active + 1e-4 * output)
            offset_moved += error * error
            offset -= 0.05 * error / np.sqrt(offset_moved)
            for i, f in enumerate(filters):
                slope = np.zeros_like(f)
                for j in np.flatnonzero(back[i]):
                    for tap in range(len(f)):
                        at = wins[i][j] + tap
                        if at < len(ids) and ids[at, 0]:
                            slope[tap, :, j] = back[i, j] * vectors[at]
                            for bucket in ids[at]:
                                step("table", table, back[i, j] * f[tap, :, j], int(bucket))
                step(f"f{i}", f, slope, rate=0.02)
                step(f"b{i}", biases[i], back[i], rate=0.02)
    return Network([np.einsum("bd,wdf->bwf", table, f) for f in filters], biases, output, offset)


def counts_by_cut(scores: np.ndarray, labels: np.ndarray, languages: np.ndarray) -> dict[str, np.ndarray]:
    """Per language a row for each label: how many texts reach each cut, and how many there are."""
    counts = {}
    for language in {x for x in languages.tolist() if isinstance(x, str)}:
        of = languages == language
        counts[language] = np.array([[*(scores[of & (labels == y), None] >= CUTS).sum(axis=0), (of & (labels == y)).sum()]
                                     for y in (0, 1)])
    return counts


def best_cuts(counts: dict[str, np.ndarray]) -> dict[str, float]:
    """Per language the cut with the best F1; languages with few toxic texts keep the common one."""
    cuts = {}
    for language, reached in counts.items():
        toxic = reached[1, -1]
        if toxic >= 20:
            f1 = 2 * reached[1, :-1] / (reached[:, :-1].sum(axis=0) + toxic)
            best = np.flatnonzero(np.isclose(f1, max(f1)))
            cuts[language] = float(CUTS[best[np.argmin(np.abs(CUTS[best] - THRESHOLD))]])
    return cuts


def language_thresholds(scores: np.ndarray, labels: np.ndarray, languages: np.ndarray) -> dict[str, float]:
    """The best cut of each language for texts with these scores."""
    return best_cuts(counts_by_cut(scores, labels, languages))


def scores_unseen(texts: list[np.ndarray], labels: np.ndarray, half: np.ndarray) -> np.ndarray:
    """Scores of each half of the texts by a network that learnt from the other half only."""
    scores = np.zeros(len(texts))
    for part in (half, ~half):
        network = fit_network([texts[i] for i in np.flatnonzero(~part)], labels[~part])
        for i in np.flatnonzero(part):
            scores[i] = network.score(texts[i], np.zeros(1, dtype=np.int64))[0]
    return scores


def fit_part(part: pa.Table) -> pa.Table:
    """What one part of the labelled documents teaches: pieces of a network, and counts by language and cut.

    A hash weighs as much as the documents of the part that hold it, so that
    parts without a rare word do not water it down.
    """
    if not part.num_rows:
        return LEARNT.empty_table()
    found = sorted((np.frombuffer(x, dtype=np.uint16).astype(np.int32).tobytes(), y, lang or "")
                   for x, y, lang in zip(*(part[c].to_pylist() for c in ("ids", "label", "lang"))))
    texts = [np.frombuffer(x, dtype=np.int32).reshape(-1, 2) for x, _, _ in found]
    labels = np.array([y for _, y, _ in found], dtype=np.int64)
    half = np.array([zlib.crc32(x) & 1 for x, _, _ in found], dtype=bool)
    rows = fit_network(texts, labels).to_rows()
    weights = np.ones(len(rows))
    for ids in texts:
        weights[np.unique(ids)] += 1000
    weights[BUCKETS:] = len(texts)
    out = [{"piece": k // PIECE_ROWS, "weights": weights[k:k + PIECE_ROWS].tobytes(),
            "rows": rows[k:k + PIECE_ROWS].astype(np.float32).tobytes()} for k in range(0, len(rows), PIECE_ROWS)]
    languages = np.array([lang or None for _, _, lang in found], dtype=object)
    for lang, counts in counts_by_cut(scores_unseen(texts, labels, half), labels, languages).items():
        out += [{"lang": lang, "place": k, "n": int(n)} for k, n in enumerate(counts.ravel())]
    return pa.Table.from_pylist(out, LEARNT)


def _mean_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The weighted mean of each piece over all parts."""
    sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for piece, weights, rows in zip(*(c.to_pylist() for c in batch.columns)):
            w = np.frombuffer(weights)
            total = np.frombuffer(rows, dtype=np.float32).reshape(len(w), -1) * w[:, None]
            before = sums.get(piece, (0, 0))
            sums[piece] = before[0] + total, before[1] + w
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.int32()), pa.array([(t / w[:, None]).tobytes() for t, w in sums.values()], pa.binary())],
        ["piece", "rows"])


def train(docs: DataFrame, labels: DataFrame,
          part_documents: int = PART_DOCUMENTS) -> tuple[Network, dict[str, float]]:
    """Fit on all documents that ``labels`` (doc_id, toxic) covers, part by part.

    Thresholds by language come from scores of texts that the scoring network had not seen;
    copies of a text in a part are always in the same half.
    """
    labelled = maybe_labelled(labels, "toxic")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(labelled, batches):
            for block in words.blocks(batch.column("text")):
                ids, starts = word_ids(block)
                part = slice(block.first, block.last)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[part],
                     pa.array([x.tobytes() for x in np.split(ids.astype(np.uint16), starts[1:])], pa.binary()),
                     batch.column("lang")[part]], ["doc_id", "ids", "lang"])

    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    described = (id_and_text(docs.withColumn("lang", lang), "lang")
                 .mapInArrow(describe, "doc_id long, ids binary, lang string"))
    learnt = stored(fit_by_part(described, labels, "toxic", fit_part,
                                "piece int, weights binary, rows binary, lang string, place int, n long",
                                part_documents), "toxicity-parts")
    pieces = (learnt.where("piece is not null").select("piece", "weights", "rows").repartition("piece")
              .sortWithinPartitions("piece", "weights", "rows")
              .mapInArrow(_mean_pieces, "piece int, rows binary").toPandas().sort_values("piece"))
    if pieces.empty:
        return fit_network([], np.zeros(0, dtype=np.int64)), {}
    counts: dict[str, np.ndarray] = {}
    for r in learnt.where("lang is not null").groupBy("lang", "place").agg(F.sum("n").alias("n")).collect():
        counts.setdefault(r.lang, np.zeros((2, len(CUTS) + 1), dtype=np.int64)).flat[r.place] = r.n
    rows = np.frombuffer(b"".join(pieces["rows"])).reshape(-1, sum(WIDTHS) * FILTERS)
    return Network.from_rows(rows), best_cuts(counts)


def scored(docs: DataFrame, network: Network) -> DataFrame:
    """(doc_id, score) for every document; a NULL text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch.column("text"), words.BLOCK_BYTES // 2):
                scores = shared.value.score(*word_ids(block))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c)[block.first:block.last] for c in ("doc_id", "lang")),
                     pa.array(scores.astype(np.float64))], ["doc_id", "lang", "score"])

    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    return id_and_text(docs.withColumn("lang", lang), "lang").mapInArrow(
        score, "doc_id long, lang string, score double")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document, learning from three quarters of the labels.

    ``flagged`` applies the threshold of the document's language, ``predicted``
    the common one.
    """
    docs = documents(spark, base_dir)
    aside = held_out(4, 2)
    network, cuts = train(docs, spark.read.parquet(f"{base_dir}/labels.parquet").where(~aside))
    cut = F.coalesce(*(F.when(F.col("lang") == k, F.lit(v)) for k, v in sorted(cuts.items())), F.lit(THRESHOLD))
    return scored(docs, network).select(
        "doc_id", aside.alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), (F.col("score") >= cut).alias("flagged"))
