"""Packing tokenized documents into training sequences with little padding.

A document longer than a sequence is cut into full sequences and a rest.  Rests
and short documents are cut no further; fitting them into sequences is the
cutting-stock problem.  Their lengths go into classes three
percent apart, and column generation finds how often to use which pattern of classes:
a linear program over the patterns so far yields a price for each class, a
knapsack with those prices yields the best new pattern, until none improves.
Rounding down leaves a few documents per pattern, which are packed greedily.

Only the histogram of classes reaches Spark's driver.  Documents are ranked
within their class by counts per task, and a document's rank tells its
sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyrolake.llm import words
from pyrolake.llm.common import documents, id_and_text
from pyrolake.llm.tokens import vocabulary, worker_tokenizer
from pyrolake.session import stored

SEQUENCE_TOKENS = 4096
END_ID = 2
CLASS_STEP = 1.03
# Column generation ends when it needs at most this share more sequences than the least possible.
# It also ends after this many rounds; any patterns hold all documents, better ones only save padding.
MAX_GAP = 5e-3
MAX_ROUNDS = 80


def length_classes(capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """The largest length of each class, ascending: exact while short, then in steps of three percent."""
    sizes = [1]
    while sizes[-1] < capacity:
        sizes.append(min(capacity, max(sizes[-1] + 1, int(sizes[-1] * CLASS_STEP))))
    return np.array(sizes)


def _best_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Columns of how many of each size to put into one sequence for the highest total price.

    An unbounded knapsack by dynamic programming.  The first column is the best
    pattern, the others are the best with at least one piece of each size.
    """
    worth = np.zeros(capacity + 1)
    taken = []
    for k in np.flatnonzero(prices > 1e-12):
        copies = 1
        while copies * sizes[k] <= capacity:  # 1, 2, 4, ... copies at once make up any number
            room = copies * sizes[k]
            offer = worth[:-room] + copies * prices[k]
            better = offer > worth[room:] + 1e-12
            taken.append((k, copies, room, better))
            worth[room:] = np.where(better, offer, worth[room:])
            copies *= 2
    patterns = np.eye(len(sizes), len(sizes) + 1, k=1, dtype=np.int64)
    at = capacity - np.concatenate(([0], sizes))
    for k, copies, room, better in reversed(taken):
        hit = np.flatnonzero(at >= room)
        hit = hit[better[at[hit] - room]]
        patterns[k, hit] += copies
        at[hit] -= room
    return patterns


def _random_patterns(size: np.ndarray, want: np.ndarray, capacity: int, each: int) -> np.ndarray:
    """Nearly full columns to begin with: sizes drawn as often as they occur, then the largest that fits."""
    rng = np.random.default_rng(0)
    chance = np.cumsum(want)
    columns = np.zeros((len(size), len(size) * each), dtype=np.int64)
    for c in range(columns.shape[1]):
        k, room = c % len(size), capacity
        while True:
            columns[k, c] += 1
            room -= size[k]
            fits = int(np.searchsorted(size, room, side="right"))
            if not fits:
                break
            k = int(np.searchsorted(chance, rng.random() * chance[fits - 1], side="right"))
            if size[k] + size[0] * 8 > room or room < capacity // 4:
                k = fits - 1
    return columns


def _improve(patterns: np.ndarray, inverse: np.ndarray, want: np.ndarray, new: np.ndarray,
             steps: int) -> np.ndarray:
    """Simplex steps that bring columns of ``new`` into ``patterns`` while any saves sequences."""
    for _ in range(steps):
        gains = inverse.sum(axis=0) @ new
        enter = int(gains.argmax())
        if gains[enter] <= 1 + 1e-7:
            break
        change, amounts = inverse @ new[:, enter], np.maximum(inverse @ want, 0)
        ratios = np.where(change > 1e-9, amounts / np.maximum(change, 1e-9), np.inf)
        out = int(ratios.argmin())
        patterns[:, out] = new[:, enter]
        row = inverse[out] / change[out]
        inverse = inverse - np.outer(change, row)
        inverse[out] = row
    return np.linalg.inv(patterns.astype(float))


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """(times, pieces of each size) that together hold every piece, by column generation."""
    used = np.flatnonzero(demand)
    if not len(used):
        return []
    size, want = sizes[used], demand[used].astype(float)
    patterns = np.diag(capacity // size)
    inverse = np.diag(1 / (capacity // size))
    # Prices of the linear program swing widely at first.  A mix with the best prices so far,
    # at first each size's share of a sequence, leads to useful patterns much sooner.
    best, bound = size / capacity, float(size @ want) / capacity
    inverse = _improve(patterns, inverse, want, _random_patterns(size, want, capacity, 20),
                       40 * len(size))
    trust = 0.1
    for _ in range(MAX_ROUNDS):
        if inverse.sum(axis=0) @ want <= bound * (1 + MAX_GAP):
            break
        prices = inverse.sum(axis=0)
        mixed = np.maximum(trust * prices + (1 - trust) * best, 0)
        new = _best_patterns(size, mixed, capacity)
        safe = mixed / max(1.0, new[:, 0] @ mixed)
        if safe @ want > bound:
            best, bound = safe, float(safe @ want)
        if trust == 1.0 and new[:, 0] @ prices <= 1 + 1e-7:
            break  # no pattern at all improves the program
        inverse = _improve(patterns, inverse, want, new, len(size))
        stalled = (prices - inverse.sum(axis=0)) @ want <= 1e-3 * bound
        trust = min(1.0, trust * 1.5) if stalled else 0.1
    times = np.floor(np.maximum(np.linalg.solve(patterns.astype(float), want), 0) + 1e-9).astype(np.int64)
    rest = demand[used].astype(np.int64) - patterns @ times
    while rest.min() < 0:  # rounding noise
        times[np.flatnonzero((patterns[rest.argmin()] > 0) & (times > 0))[0]] -= 1
        rest = demand[used].astype(np.int64) - patterns @ times
    found = [(int(t), p) for t, p in zip(times, patterns.T) if t]
    while rest.any():
        room, pattern = capacity, np.zeros_like(rest)
        for k in np.flatnonzero(rest)[::-1]:
            pattern[k] = min(rest[k], room // size[k])
            room -= pattern[k] * size[k]
        repeats = int((rest[pattern > 0] // pattern[pattern > 0]).min())
        found.append((repeats, pattern))
        rest = rest - repeats * pattern
    full = []
    for repeats, pattern in found:
        wide = np.zeros(len(sizes), dtype=np.int64)
        wide[used] = pattern
        full.append((repeats, wide))
    return full


def _seats(patterns: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Rows (class, first rank, first sequence, pieces a sequence, first slot) in order of class and rank."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for times, pattern in patterns:
        slot = 0
        for k in np.flatnonzero(pattern)[::-1].tolist():
            each = int(pattern[k])
            rows.append((k, taken.get(k, 0), sequence, each, slot))
            taken[k] = taken.get(k, 0) + times * each
            slot += each
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document, with its length class, its task and its rank among them."""
    classes = length_classes(capacity)
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(shared.value)
        task = TaskContext.get().partitionId()
        seen = np.zeros(len(classes), dtype=np.int64)
        for batch in batches:
            doc_ids = batch.column("doc_id")
            for block in words.blocks(batch.column("text")):
                ids, bounds = tokenizer.encode(block, END_ID)
                raw = memoryview(ids.astype("<u4").tobytes())
                totals = np.diff(bounds)
                pieces = -(-totals // capacity)
                doc = np.repeat(np.arange(len(totals)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
                length = np.minimum(capacity, totals[doc] - start)
                begin = ((bounds[doc] + start) * 4).tolist()
                sums = [zlib.crc32(raw[a:a + 4 * n]) for a, n in zip(begin, length.tolist())]
                kind = np.searchsorted(classes, length)
                order = np.argsort(kind, kind="stable")
                counts = np.bincount(kind, minlength=len(classes))
                rank = np.empty(len(kind), dtype=np.int64)
                rank[order] = np.arange(len(kind)) - np.repeat(np.cumsum(counts) - counts, counts)
                rank += seen[kind]
                seen += counts
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(doc + block.first)), pa.array(start), pa.array(length),
                     pa.array(sums, pa.int64()), pa.array(totals[doc]), pa.array(kind),
                     pa.array(np.full(len(doc), task)), pa.array(rank)],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "kind", "task", "rank"])

    return id_and_text(docs).mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, kind long, task long, rank long")


def pack(docs: DataFrame, definition: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset): every token in one piece.

    ``definition`` is a tokenizer's JSON; see :func:`pyrolake.llm.tokens.vocabulary`.
    A NULL or empty text is the end token alone.  Repeated rows are packed as
    often as they occur.
    """
    pieces = stored(token_pieces(docs, definition or vocabulary(), capacity), "token-pieces")
    earlier = Window.partitionBy("kind").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(pieces.groupBy("kind", "task").agg(F.count(F.lit(1)).alias("n"))
                    .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-counts")
    classes = length_classes(capacity)
    demand = np.zeros(len(classes), dtype=np.int64)
    for row in counts.groupBy("kind").agg(F.sum("n").alias("n")).collect():
        demand[row.kind] = row.n
    seats = _seats(cutting_patterns(classes, demand, capacity))

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = seats[:, 0] << 44 | seats[:, 1]
        for batch in batches:
            kind, rank = (batch.column(c).to_numpy() for c in ("kind", "rank"))
            at = seats[np.searchsorted(first, kind << 44 | rank, side="right") - 1]
            along = rank - at[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(at[:, 2] + along // at[:, 3]), pa.array(at[:, 4] + along % at[:, 3])],
                [*batch.schema.names[:5], "sequence_id", "slot"])

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    placed = (pieces.join(counts.select("kind", "task", "before"), ["kind", "task"])
              .select(*columns, "kind", (F.col("rank") + F.col("before")).alias("rank"))
              .mapInArrow(seat, ", ".join(f"{c} long" for c in [*columns, "sequence_id", "slot"])))
    left = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(*columns, "sequence_id", F.coalesce(F.sum("length").over(left), F.lit(0)).alias("offset"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack(documents(spark, base_dir))
