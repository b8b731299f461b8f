"""Removing long passages that occur more than once anywhere in the documents.

A window is a fixed number of consecutive words.  Every word goes that lies in
a window whose words also start at another place, in the same document or
another.  Comparing all windows would shuffle as many rows as there are words,
so it happens in two passes over the texts:

1. Each window is represented by the smallest hash among the short phrases
   inside it.  Equal windows share it, and neighbouring windows mostly do too,
   so only about one row in fourteen words is counted.  The phrases found more
   than once become a bitmap of fixed size that all tasks get.
2. Windows whose phrase is in the bitmap are counted by a hash of all their
   words, which decides.  It has 128 bits, so that no two different windows
   share it even among many trillions.  A crowded bitmap lets more windows
   through to this step, but changes no result.

Windows that a task has itself seen twice are settled there, and a single row
stands for them in the shuffle, so a passage that a third of all documents hold
sends one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyrolake.llm import words
from pyrolake.llm.common import documents, id_and_text

WINDOW_WORDS = 35
PHRASE_WORDS = 8
BITMAP_BITS = 27
# Windows a task gathers before it settles those seen twice; bounds its memory.
BLOCK_WINDOWS = 1_000_000


def _sliding(best: np.ufunc, values: np.ndarray, reach: int) -> np.ndarray:
    """``best`` (minimum or maximum) of each value and those after it, ``reach`` in all."""
    span = 1
    while span < reach and len(values):  # twice as many each time
        step = min(span, reach - span)
        values = best(values[:-step], values[step:])
        span += step
    return values


def _windows(block: words.Block, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of words and of phrases, and the first word of each window."""
    hashes = words.span_hashes(block.data, block.starts, block.ends)
    phrase = min(PHRASE_WORDS, size)
    at = np.arange(max(0, len(hashes) - phrase + 1))
    left = np.repeat(block.words[1:], np.diff(block.words)) - np.arange(len(hashes))
    return hashes, words.span_hashes(hashes, at, at + phrase), np.flatnonzero(left >= size)


def _window_keys(hashes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of the words of each window."""
    other = words.mix(hashes ^ np.uint64(words.SECOND_SEED))
    return words.span_hashes(hashes, starts, starts + size), words.span_hashes(other, starts, starts + size)


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First row and length of each run of rows with the same values."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(new)))


def repeated_phrases(docs: DataFrame, size: int) -> np.ndarray:
    """A bitmap of the phrases that stand for windows in more than one place."""
    reach = size - min(PHRASE_WORDS, size) + 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch.column("text")):
                _, phrases, starts = _windows(block, size)
                if not len(starts):
                    continue
                # a phrase stands for a window if none of the window's phrases is smaller
                least = np.zeros(len(phrases) + reach - 1, dtype=np.uint64)
                least[starts + reach - 1] = _sliding(np.minimum, phrases, reach)[starts]
                chosen, n = np.unique(phrases[phrases == _sliding(np.maximum, least, reach)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(chosen.view(np.int64)), pa.array(n)], ["phrase", "n"])

    cell = F.shiftrightunsigned("phrase", 64 - BITMAP_BITS)
    found = (id_and_text(docs).select("text").mapInArrow(read, "phrase long, n long")
             .groupBy("phrase").agg(F.sum("n").alias("n")).where("n > 1")
             .groupBy(F.shiftright(cell, 6).alias("at"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(phrase, {64 - BITMAP_BITS}) & 63 as int))"))
                  .alias("bits")).toPandas())
    bitmap = np.zeros(1 << BITMAP_BITS - 6, dtype=np.uint64)
    bitmap[found["at"]] = found["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    return bitmap


def _settle(doc: np.ndarray, start: np.ndarray, key: np.ndarray, more: np.ndarray, size: int) -> pa.RecordBatch:
    """Rows (key, more, seen, doc_id, start, length): seen is 0 for words that are settled to go.

    Settled rows have keys of their own, which spread them evenly.
    """
    order = np.argsort(key, kind="stable")
    first, times = _runs(key[order], more[order])
    twice = np.zeros(len(key), dtype=bool)
    twice[order] = np.repeat(times > 1, times)
    gone_doc, gone_start = doc[twice], start[twice]
    run, length = _runs(gone_doc, gone_start - np.arange(len(gone_start)))
    open_rows = order[first]
    n = len(run)
    spread = words.mix(gone_doc[run].astype(np.uint64) + gone_start[run].astype(np.uint64))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate((spread, key[open_rows])).view(np.int64)),
         pa.array(np.concatenate((np.zeros(n, np.int64), more[open_rows].view(np.int64)))),
         pa.array(np.concatenate((np.zeros(n, np.int32), np.minimum(times, 2).astype(np.int32)))),
         pa.array(np.concatenate((gone_doc[run], doc[open_rows]))),
         pa.array(np.concatenate((gone_start[run], start[open_rows])).astype(np.int32)),
         pa.array(np.concatenate((length + size - 1, np.full(len(open_rows), size))).astype(np.int32))],
        ["key", "more", "seen", "doc_id", "start", "length"])


def repeated_spans(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, start, length) in words: spans that cover every repeated window; they may overlap.

    Rows without doc_id take no part.  A row that repeats another is a copy like any other.
    """
    named = id_and_text(docs).where("doc_id is not null")
    shared = docs.sparkSession.sparkContext.broadcast(repeated_phrases(named, size))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[tuple[np.ndarray, ...]] = []
        waiting = 0
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for block in words.blocks(batch.column("text")):
                hashes, phrases, starts = _windows(block, size)
                if not len(starts):
                    continue
                cell = _sliding(np.minimum, phrases, size - min(PHRASE_WORDS, size) + 1)[starts] >> np.uint64(64 - BITMAP_BITS)
                known = shared.value[cell >> np.uint64(6)] >> (cell & np.uint64(63)) & np.uint64(1)
                starts = starts[known.astype(bool)]
                text = np.searchsorted(block.words, starts, side="right") - 1
                gathered.append((ids[block.first + text], starts - block.words[text],
                                 *_window_keys(hashes, starts, size)))
                waiting += len(starts)
                if waiting >= BLOCK_WINDOWS:
                    yield _settle(*map(np.concatenate, zip(*gathered)), size)
                    gathered, waiting = [], 0
        if waiting:
            yield _settle(*map(np.concatenate, zip(*gathered)), size)

    rows = named.mapInArrow(read, "key long, more long, seen int, doc_id long, start int, length int")
    everywhere = F.sum("seen").over(Window.partitionBy("key", "more"))
    return (rows.withColumn("everywhere", everywhere).where("seen = 0 or everywhere > 1")
            .select("doc_id", "start", "length"))


def without_repeats(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, text) with the kept words joined by single spaces.

    A NULL or empty text has no words and an empty result.
    """
    spans = (repeated_spans(docs, size)
             .groupBy("doc_id").agg(F.collect_list(F.shiftleft(F.col("start").cast("long"), 32)
                                                   + F.col("length")).alias("spans")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, gone in zip(batch.column("text"), batch.column("spans")):
                found = text.as_py().encode().split()
                edges = np.zeros(len(found) + 1, dtype=np.int64)
                if gone.is_valid:
                    packed = gone.values.to_numpy()
                    np.add.at(edges, packed >> 32, 1)
                    np.add.at(edges, (packed >> 32) + (packed & 0xFFFFFFFF), -1)
                kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
                counts.append(len(found))
                removed.append(len(found) - len(kept))
                texts.append(b" ".join(found if len(kept) == len(found) else [found[i] for i in kept.tolist()]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return id_and_text(docs).join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, text string")


def substring_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words each document has and loses, and the hash of what it keeps."""
    return without_repeats(documents(spark, base_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
