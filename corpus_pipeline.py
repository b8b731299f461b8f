"""From crawled documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, as Parquet, and the
folder of reference tables (``labels``, ``benchmark``).  All but the last return
documents again, with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrolake.llm import decontaminate, linededup, packing, quality, simhash
from pyrolake.llm.common import documents
from pyrolake.session import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that score at least one half for quality."""
    return quality.keep_good(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without lines that others hold too; ``n_chars`` follows the text."""
    kept = linededup.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id; those without id stay."""
    copies = simhash.near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder and read again."""
    docs = documents(spark, base_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name)
    return docs
