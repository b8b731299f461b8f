"""Removing lines that many documents repeat, as keep bitmaps.

A line's key is the line without ASCII white space at its ends, A-Z
lower-cased.  Long keys that several documents hold stay in one of them, the
one with the largest doc_id, and go from all others.

Key hashes are range-partitioned and sorted by document and position, so one
streaming pass sees each key's lines together, the keeper's first.  A line
that a third of all documents hold would swamp one range; so each task first
settles what it can alone: among several documents that it has read, all but
the largest lose the line whatever the others hold, and only the largest goes
on with the note that the key is frequent.  A key thus sends a few lines per
task into the shuffle, however common it is.  Texts are not shuffled for the
decision, and the result is a compressed bitmap per document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pyrolake.llm.common import documents, id_and_text
from pyrolake.session import stored

MIN_CHARS = 20
MIN_DOCUMENTS = 3
# Lines a task gathers before it settles what it can; bounds its memory.
BLOCK_LINES = 500_000

WHITE_SPACE = " \t\n\v\f\r"
_LINE = "settled boolean, high long, low long, doc_id long, line int, seen int"
_NAMES = ["settled", "high", "low", "doc_id", "line", "seen"]


def _group_starts(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins in sorted columns."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _settle(keys: list[bytes], docs: list[int], lines: list[int], min_documents: int) -> pa.RecordBatch:
    """The lines of some documents; settled where these documents alone decide that they go."""
    halves = np.frombuffer(b"".join(keys), dtype=">i8").reshape(-1, 2)
    high, low = halves[:, 0].astype(np.int64), halves[:, 1].astype(np.int64)
    doc, line = np.array(docs, dtype=np.int64), np.array(lines, dtype=np.int32)
    order = np.lexsort((doc, low, high))
    high, low, doc, line = high[order], low[order], doc[order], line[order]
    first_of_doc = np.zeros(len(doc), dtype=np.int64)
    first_of_doc[_group_starts(high, low, doc)] = 1
    starts = _group_starts(high, low)
    sizes = np.diff(np.append(starts, len(doc)))
    n_docs = np.repeat(np.add.reduceat(first_of_doc, starts), sizes)
    largest = np.repeat(doc[starts + sizes - 1], sizes)
    frequent = n_docs >= min_documents
    seen = np.where(frequent, min_documents, 1).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (frequent & (doc != largest), high, low, doc, line, seen)], _NAMES)


def _long_lines(docs: DataFrame, min_chars: int, min_documents: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[bytes] = []
        ids: list[int] = []
        places: list[int] = []
        digest = xxhash.xxh3_128_digest
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                for place, line in enumerate(text.as_py().split("\n")):
                    key = line.strip(WHITE_SPACE)
                    if len(key) >= min_chars:
                        keys.append(digest(key.encode().lower()))
                        ids.append(doc_id)
                        places.append(place)
                if len(keys) >= BLOCK_LINES:
                    yield _settle(keys, ids, places, min_documents)
                    keys, ids, places = [], [], []
        if keys:
            yield _settle(keys, ids, places, min_documents)

    return id_and_text(docs).where("doc_id is not null").mapInArrow(read, _LINE)


def _stream(min_documents: int):
    """Lines to drop, from lines sorted by key, then document from the largest, then position."""
    def decide(rows: pa.Table) -> pa.RecordBatch:
        high, low, doc, line, seen = (rows.column(c).to_numpy() for c in _NAMES[1:])
        starts = _group_starts(high, low)
        sizes = np.diff(np.append(starts, len(doc)))
        once = np.zeros(len(doc), dtype=np.int64)
        at = _group_starts(high, low, doc)
        once[at] = seen[at]
        goes = (np.repeat(np.add.reduceat(once, starts), sizes) >= min_documents) \
            & (doc != np.repeat(doc[starts], sizes))
        return pa.RecordBatch.from_arrays([pa.array(doc[goes]), pa.array(line[goes])], ["doc_id", "line"])

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the last key's lines, until the key ends
        for batch in batches:
            if not batch.num_rows:
                continue
            high, low = batch.column("high").to_numpy(), batch.column("low").to_numpy()
            last = int(_group_starts(high, low)[-1])
            key = (high[0], low[0])
            if held and (held[-1].column("high")[-1].as_py(), held[-1].column("low")[-1].as_py()) != key:
                yield decide(pa.Table.from_batches(held))
                held = []
            if last:
                yield decide(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield decide(pa.Table.from_batches(held))

    return stream


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS,
                 min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(doc_id, n_dropped, keep) for each document that loses lines.

    ``keep`` is a zlib-compressed bitmap with a bit per line, set where the
    line stays.  A doc_id names one text: rows that repeat it count once.
    Documents without doc_id lose nothing and count for nothing.
    """
    lines = stored(_long_lines(docs, min_chars, min_documents), "long-lines")
    sorted_lines = (lines.where("not settled").repartitionByRange("high", "low")
                    .sortWithinPartitions("high", "low", F.desc("doc_id"), "line"))
    dropped = (sorted_lines.mapInArrow(_stream(min_documents), "doc_id long, line int")
               .unionByName(lines.where("settled").select("doc_id", "line")))

    @F.pandas_udf("binary")
    def pack(gone: pd.Series) -> pd.Series:
        def one(places: np.ndarray) -> bytes:
            keep = np.ones(int(places.max()) // 8 * 8 + 8, dtype=np.uint8)
            keep[places] = 0
            return zlib.compress(np.packbits(keep).tobytes())
        return gone.map(one)

    return (dropped.groupBy("doc_id").agg(F.collect_set("line").alias("gone"))
            .select("doc_id", F.size("gone").cast("long").alias("n_dropped"), pack("gone").alias("keep")))


@F.pandas_udf(StringType())
def kept_text(texts: pd.Series, bitmaps: pd.Series) -> pd.Series:
    """Texts without the lines whose bit is unset; lines beyond the bitmap stay."""
    def one(text: str | None, bitmap: bytes | None) -> str | None:
        if bitmap is None or text is None:
            return text
        keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), dtype=np.uint8))
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i >= len(keep) or keep[i])
    return pd.Series([one(t, b) for t, b in zip(texts, bitmaps)], dtype=object)


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS,
                        min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; every row and column stays."""
    marks = keep_bitmaps(docs, min_chars, min_documents).select(
        F.col("doc_id").alias("__id"), F.col("keep").alias("__keep"))
    joined = docs.join(marks, docs["doc_id"] == marks["__id"], "left")
    return joined.withColumn("text", kept_text(docs["text"], F.col("__keep"))).select(*docs.columns)


def line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines each document has and loses, and the hash of what it keeps."""
    docs = id_and_text(documents(spark, base_dir))
    joined = docs.join(keep_bitmaps(docs), "doc_id", "left")
    n_lines = F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1
    return joined.select("doc_id", n_lines.cast("long").alias("n_lines"),
                         F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
                         F.sha2(kept_text("text", "keep"), 256).alias("kept_sha256"))
