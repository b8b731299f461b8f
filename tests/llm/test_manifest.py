"""The Merkle tree against one built node by node, and changed rows that no longer fit it."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pyrolake.llm import manifest
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def joined(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text) -> str:
    values = (row.doc_id, row.source, row.lang, row.n_chars, text)
    return joined(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([joined(*found[-1][i:i + 3]) for i in range(0, len(found[-1]), 3)])
    return found


def siblings(tree, place):
    for nodes in tree[:-1]:
        run = place - place % 3
        yield nodes[run:place], nodes[place + 1:run + 3]
        place //= 3


def node_by_node(rows) -> list[tuple]:
    """(doc_id, leaf, subroot, root, proof, folded root, verified) of each row, by the definition."""
    sources = sorted({r.source for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted((r for r in rows if r.source == s),
                         key=lambda r: (r.doc_id is not None, r.doc_id, leaf(r, r.text))) for s in sources}
    trees = {s: levels([leaf(r, r.text) for r in members[s]]) for s in sources}
    top = levels([trees[s][-1][0] for s in sources])
    out = []
    for at, source in enumerate(sources):
        for place, row in enumerate(members[source]):
            way = [*siblings(trees[source], place), *siblings(top, at)]
            altered = row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 2 == 0
            digest = leaf(row, row.text.replace("\n", "") if altered and row.text else row.text)
            for left, right in way:
                digest = joined(*left, digest, *right)
            proof = joined(*(s for left, right in way for s in left + right))
            out.append((row.doc_id, trees[source][0][place], trees[source][-1][0], top[-1][0], proof, digest,
                        digest == top[-1][0]))
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_given_documents(spark, dataset):
    rows = spark.read.parquet(f"{data_dir(dataset)}/documents.parquet").collect()
    got = [tuple(r) for r in manifest.dataset_manifest(spark, data_dir(dataset)).collect()]
    assert sorted(got, key=str) == sorted(node_by_node(rows), key=str)


def test_odd_rows_and_many_sources(spark, tmp_dir):
    rows = [(k, f"line {k}\nend", "en", f"site-{k % 900:04}", k) for k in range(1200)]
    rows += [(7, "line 7\nend", "en", "site-0007", 7), (None, None, None, None, None), (None, "x", None, None, 1),
             (5000, "", "de", "", 0), (5001, "é\n" * 50_000, "fr", "größe", 2), (5002, "\n", None, None, 3)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("place", F.lit("a column of the user's"))
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    got = manifest.dataset_manifest(spark, tmp_dir)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(node_by_node(docs.collect()), key=str)


@pytest.mark.parametrize("rows", [[], [(3, "one\nrow", "en", "web", 7)]])
def test_smallest_tables(spark, tmp_dir, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_dir}/documents.parquet")
    got = [tuple(r) for r in manifest.dataset_manifest(spark, tmp_dir).collect()]
    assert got == node_by_node(spark.createDataFrame(rows, SCHEMA).collect())
