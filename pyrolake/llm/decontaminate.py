"""Documents that contain benchmark items, word for word or paraphrased.

A benchmark passage is looked for in overlapping windows of a document by the
longest common subsequence of words.  If most of the passage is there in order,
it is a leak.  If only about half is, it is a paraphrase, and counts as a leak
when the passage's ending, where a benchmark item has its answer, is there too.

Few windows need that comparison.  A window with half of a passage's words also
holds some of the passage's rarer words, however the others are chosen.  Only
windows with enough of these, and with enough of the passage's words in any order,
are compared, and no leak is among the rest.
Which words are rare is counted over all documents; it decides how much is
compared, not what is found.

Benchmarks are a query set of a few hundred or thousand items.  They are
searched in groups of bounded size, each against all documents.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrolake.llm import words
from pyrolake.llm.common import documents, id_and_text

GROUP_PASSAGES = 512
PASSAGE_WORDS = 48
MIN_WORDS = 5
WINDOWS = {16: 24, 32: 48, 48: 96}  # words of a passage at most, words of its windows
COPIED = 0.8
PARAPHRASED = 0.5
ANSWER_SHARE = 0.25

_TABLE_BITS = 20


@dataclass
class Passages:
    """Benchmark passages: the item and word hashes of each, and the sorted vocabulary of all."""

    items: list[int]
    hashes: list[np.ndarray]
    vocabulary: np.ndarray
    places: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The vocabulary's row of each word, or its size for other words."""
        at = self.places[hashes >> np.uint64(64 - _TABLE_BITS)]
        maybe = np.flatnonzero(at >= 0)  # some vocabulary word shares the leading bits
        rows = np.full(len(hashes), len(self.vocabulary))
        near = np.searchsorted(self.vocabulary, hashes[maybe])
        near[near == len(self.vocabulary)] = 0
        hit = self.vocabulary[near] == hashes[maybe]
        rows[maybe[hit]] = near[hit]
        return rows


def read_passages(benchmark: DataFrame) -> list[Passages]:
    """Items cut into passages of up to 48 words, in groups for one search each.

    Items without id or with fewer than five words say too little to be found.
    """
    items, hashes = [], []
    rows = (benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
            .where("item_id is not null and text is not null").distinct().orderBy("item_id", "text"))
    for row in rows.toLocalIterator():
        block = words.plain(next(words.blocks(pa.array([row.text]))))
        every = words.span_hashes(block.data, block.starts, block.ends)
        parts = max(1, -(-len(every) // PASSAGE_WORDS))
        for part in np.array_split(every, parts) if len(every) >= MIN_WORDS else []:
            items.append(row.item_id)
            hashes.append(part)
    groups = []
    for k in range(0, len(items), GROUP_PASSAGES):
        part = hashes[k:k + GROUP_PASSAGES]
        vocabulary = np.unique(np.concatenate(part))
        places = np.full(1 << _TABLE_BITS, -1, dtype=np.int8)
        places[vocabulary >> np.uint64(64 - _TABLE_BITS)] = 0
        groups.append(Passages(items[k:k + GROUP_PASSAGES], part, vocabulary, places))
    return groups


def document_frequencies(docs: DataFrame, groups: list[Passages]) -> list[np.ndarray]:
    """How many documents hold each vocabulary word of each group, from one pass over the documents."""
    bounds = np.cumsum([0] + [len(g.vocabulary) for g in groups])
    shared = docs.sparkSession.sparkContext.broadcast(groups)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(bounds[-1], dtype=np.int64)
        for batch in batches:
            for block in map(words.plain, words.blocks(batch.column("text"))):
                hashes, text = words.span_hashes(block.data, block.starts, block.ends), block.text_of_word()
                for group, first in zip(shared.value, bounds):
                    rows, size = group.find(hashes), len(group.vocabulary)
                    known = np.flatnonzero(rows < size)
                    pairs = np.unique(text[known] * size + rows[known])
                    held[first:first + size] += np.bincount(pairs % size, minlength=size)
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], ["word", "n"])

    found = (id_and_text(docs).select("text").mapInArrow(count, "word long, n long")
             .groupBy("word").agg(F.sum("n").alias("n")).toPandas())
    held = np.zeros(bounds[-1], dtype=np.int64)
    held[found["word"]] = found["n"]
    return np.split(held, bounds[1:-1])


def least_common(n_words: int) -> int:
    """The fewest words in common with a passage of ``n_words`` that can make a leak."""
    return min(math.ceil(COPIED * n_words), max(MIN_WORDS, math.ceil(PARAPHRASED * n_words)))


@dataclass
class PassageIndex:
    """What a task needs to search texts for one group of passages.

    ``marks`` are the rarer words of each passage: those of vocabulary row r
    lie from ``first[r]`` to ``first[r + 1]``, as the passage's number in
    ``marks`` and how often it has the word in ``times``.  A window with a leak
    holds at least ``needed`` of a passage's marks.
    """

    passages: Passages
    first: np.ndarray
    marks: np.ndarray
    times: np.ndarray
    needed: np.ndarray

    @cached_property
    def members(self) -> np.ndarray:
        """Whether each passage has each vocabulary word; the last column stands for all other words."""
        found = np.zeros((len(self.passages.hashes), len(self.passages.vocabulary) + 1), dtype=bool)
        for k, part in enumerate(self.passages.hashes):
            found[k, np.searchsorted(self.passages.vocabulary, part)] = True
        return found

    def leaks(self, block: words.Block) -> dict[tuple[int, int], tuple[float, bool]]:
        """(text, item) to the share of words in common and whether the answer is there."""
        hashes = words.span_hashes(block.data, block.starts, block.ends)
        found: dict[tuple[int, int], tuple[float, bool]] = {}
        bits: dict[int, dict[int, int]] = {}
        for k, text, start, end in self._windows(hashes, block):
            key = (text, self.passages.items[k])
            if found.get(key, (0.0, False)) == (1.0, True):
                continue
            passage, window = self.passages.hashes[k], hashes[start:end]
            if k not in bits:
                bits[k] = word_bits(passage)
            common = common_words(passage, window, bits[k])
            if common < least_common(len(passage)):
                continue
            share = common / len(passage)
            tail = passage[-max(2, round(len(passage) * ANSWER_SHARE)):]
            answer = common_words(tail, window) >= COPIED * len(tail)
            if share >= COPIED or answer:
                found[key] = max(found.get(key, (0.0, False)), (share, answer))
        return found

    def _windows(self, hashes: np.ndarray, block: words.Block) -> Iterator[tuple[int, int, int, int]]:
        """(passage, text, first word, end) of every window with enough marks and words of a passage."""
        rows = self.passages.find(hashes)
        at = np.flatnonzero(rows < len(self.passages.vocabulary))
        each = self.first[rows[at] + 1] - self.first[rows[at]]
        place = np.repeat(at, each)
        mark = np.arange(len(place)) + np.repeat(self.first[rows[at]] - (np.cumsum(each) - each), each)
        passage, times = self.marks[mark], self.times[mark]
        text = np.searchsorted(block.words, place, side="right") - 1
        kind = np.searchsorted(list(WINDOWS), [len(h) for h in self.passages.hashes])
        least = np.array([least_common(len(h)) for h in self.passages.hashes])
        for number, width in enumerate(WINDOWS.values()):
            own, step = np.flatnonzero(kind[passage] == number), width // 6
            # windows begin every ``step`` words, the first one a step before the text
            slot = (place[own] - block.words[text[own]]) // step + 1
            slots = len(hashes) // step + width // step + 2
            key = (passage[own] * (block.last - block.first) + text[own]) * slots + slot
            key, back = np.unique(key, return_inverse=True)
            held = np.concatenate(([0], np.cumsum(np.bincount(back, weights=times[own], minlength=len(key)))))
            # the windows that reach a word begin up to ``width // step`` slots before it
            gap = np.minimum(np.diff(key, prepend=-width), width // step)
            begins = np.repeat(key - gap + 1 - (np.cumsum(gap) - gap), gap) + np.arange(gap.sum())
            begins = begins[begins >= 0]
            total = held[np.searchsorted(key, begins + width // step)] - held[np.searchsorted(key, begins)]
            k, t = np.divmod(begins // slots, block.last - block.first)
            enough = np.flatnonzero(total >= self.needed[np.minimum(k, len(self.needed) - 1)])
            k, t = k[enough], t[enough]
            start = block.words[t] + (begins[enough] % slots - 1) * step
            start, end = np.maximum(block.words[t], start), np.minimum(block.words[t + 1], start + width)
            enough = np.flatnonzero(self._shared_words(rows, k, start, end) >= least[k])
            yield from zip(*(x[enough].tolist() for x in (k, t, start, end)))

    def _shared_words(self, rows: np.ndarray, passage: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How many words of each window its passage has too, in any order."""
        size = np.maximum(end - start, 0)
        before = np.concatenate(([0], np.cumsum(size)))
        at = np.repeat(start - before[:-1], size) + np.arange(before[-1])
        shared = np.concatenate(([0], np.cumsum(self.members[np.repeat(passage, size), rows[at]])))
        return shared[before[1:]] - shared[before[:-1]]


def word_bits(a: np.ndarray) -> dict[int, int]:
    """Where each word of ``a`` stands, as bits."""
    masks: defaultdict[int, int] = defaultdict(int)
    for i, x in enumerate(a.tolist()):
        masks[x] |= 1 << i
    return masks


def common_words(a: np.ndarray, b: np.ndarray, masks: dict[int, int] | None = None) -> int:
    """Length of the longest common subsequence, with one bit for each word of ``a``."""
    masks = word_bits(a) if masks is None else masks
    every = (1 << len(a)) - 1
    row = every
    for x in b.tolist():
        if x in masks:
            hit = row & masks[x]
            row = (row + hit | row - hit) & every
    return len(a) - row.bit_count()


def build_index(passages: Passages, held: np.ndarray) -> PassageIndex:
    """The index of a group whose vocabulary words are in ``held`` documents each."""
    rows, owners, needed = [], [], []
    for k, part in enumerate(passages.hashes):
        words_of = np.searchsorted(passages.vocabulary, part)
        common = least_common(len(part))
        needed.append(-(-common // 4))
        # all but ``common - needed`` words: a leak lacks at most the others
        rarest = words_of[np.lexsort((words_of, held[words_of]))][:len(part) - common + needed[-1]]
        rows.append(rarest)
        owners.append(np.full(len(rarest), k))
    pairs, times = np.unique(np.stack([np.concatenate(rows), np.concatenate(owners)]), axis=1, return_counts=True)
    first = np.searchsorted(pairs[0], np.arange(len(passages.vocabulary) + 1))
    return PassageIndex(passages, first, pairs[1], times, np.array(needed))


def _indexes(docs: DataFrame, benchmark: DataFrame):
    groups = read_passages(benchmark)
    held = document_frequencies(docs, groups) if groups else []
    return [docs.sparkSession.sparkContext.broadcast(build_index(*group)) for group in zip(groups, held)]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, common_share, has_answer): each benchmark item found in each document."""
    indexes = _indexes(docs, benchmark)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for block in map(words.plain, words.blocks(batch.column("text"))):
                rows: dict[tuple[int, int], tuple[float, bool]] = {}
                for index in indexes:
                    for key, value in index.value.leaks(block).items():
                        rows[key] = max(rows.get(key, value), value)
                if rows:
                    yield pa.RecordBatch.from_pylist(
                        [{"doc_id": ids[block.first + text], "item_id": item, "common_share": share,
                          "has_answer": answer} for (text, item), (share, answer) in sorted(rows.items())],
                        schema=pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()),
                                          ("common_share", pa.float64()), ("has_answer", pa.bool_())]))

    return id_and_text(docs).mapInArrow(
        search, "doc_id long, item_id long, common_share double, has_answer boolean")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that hold no benchmark item."""
    indexes = _indexes(docs, benchmark)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = np.ones(batch.num_rows, dtype=bool)
            for block in map(words.plain, words.blocks(batch.column("text"))):
                for index in indexes:
                    clean[[block.first + text for text, _ in index.value.leaks(block)]] = False
            yield batch.filter(pa.array(clean))

    return docs.mapInArrow(select, docs.schema)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_leaks(documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
