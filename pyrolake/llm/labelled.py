"""Labelled documents, dealt into parts that classifiers learn from."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyrolake.llm import words

# Labelled documents that one task learns from, about.
PART_DOCUMENTS = 12_000
_BITMAP_BITS = 24


def held_out(parts: int, part: int) -> Column:
    """True for documents whose labels are kept for measuring: one of ``parts`` by checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def _known(labels: DataFrame, label: str) -> DataFrame:
    return (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
            .where("doc_id is not null and label in (0, 1)"))


def _cells(ids: pa.Array) -> np.ndarray:
    """The bit of each id in the bitmap; a NULL counts as 0."""
    return words.mix(ids.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64)) >> np.uint64(64 - _BITMAP_BITS)


def maybe_labelled(labels: DataFrame, label: str) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """A filter for batches with a doc_id: it keeps all documents with that ``label``, and few others.

    It spares tasks the work on texts that nothing is learnt from.  The bitmap behind it has a fixed size,
    so among very many labels it lets more of the others through.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.unique(_cells(batch.column("doc_id")))
            yield pa.RecordBatch.from_arrays([pa.array((cells >> np.uint64(6)).astype(np.int32)),
                                              pa.array((np.uint64(1) << (cells & np.uint64(63))).view(np.int64))], ["at", "bits"])

    found = (_known(labels, label).select("doc_id").mapInArrow(mark, "at int, bits long")
             .groupBy("at").agg(F.bit_or("bits").alias("bits")).toPandas())
    bitmap = np.zeros(1 << _BITMAP_BITS - 6, dtype=np.uint64)
    bitmap[found["at"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    shared = labels.sparkSession.sparkContext.broadcast(bitmap)

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        cells = _cells(batch.column("doc_id"))
        return batch.filter(pa.array((shared.value[cells >> np.uint64(6)] >> (cells & np.uint64(63)) & np.uint64(1)).astype(bool)))

    return keep


def _part(known: DataFrame, part_documents: int) -> Column:
    parts = max(1, -(-known.count() // part_documents))
    return F.pmod(F.xxhash64("doc_id"), F.lit(parts))


def labelled_parts(described: DataFrame, labels: DataFrame, label: str,
                   part_documents: int = PART_DOCUMENTS) -> DataFrame:
    """All rows of ``described`` whose doc_id has a label, with that ``label`` and their ``part``.

    A hash of the id deals the documents into as many parts of about
    ``part_documents`` as they need, the same on every run.  Rows without id or
    label are left out.
    """
    known = _known(labels, label)
    return described.join(known, "doc_id").withColumn("part", _part(known, part_documents))


def fit_by_part(described: DataFrame, labels: DataFrame, label: str, fit: Callable[[pa.Table], pa.Table],
                schema: str, part_documents: int = PART_DOCUMENTS) -> DataFrame:
    """What ``fit`` makes of each part of :func:`labelled_parts`, for rows as large as the texts.

    Rows meet their labels in the task that learns from them, so they are shuffled only once.
    ``fit`` may also get a part without rows.
    """
    known = _known(labels, label)
    part = _part(known, part_documents).alias("part")

    def learn(texts: pa.Table, found: pa.Table) -> pa.Table:
        return fit(texts.join(found, "doc_id", join_type="inner"))

    return described.groupBy(part).cogroup(known.groupBy(part)).applyInArrow(learn, schema)
