"""Line removal against a plain dictionary of keys."""

from __future__ import annotations

import random

from pyrolake.llm import linededup


def expected(rows):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))

    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)
    return {doc_id: "\n".join(x for x in (text or "").split("\n")
                              if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc_id)
            for doc_id, text in rows}


def sample():
    rng = random.Random(8)
    common = [f"Common line number {i} of the Site ü" for i in range(12)] + ["short", "", "x" * 19, "é" * 20]
    rows = [(0, None), (1, ""), (2, "\n\n"), (3, "Common line number 1 of the site ü\n" * 500)]
    for i in range(4, 300):
        lines = [rng.choice(common) if rng.random() < 0.4 else f"own line {i} {rng.random()}"
                 for _ in range(rng.randrange(1, 9))]
        rows.append((i, "\n".join(rng.choice(["", " ", "\t"]) + x + rng.choice(["", "\r"]) for x in lines)))
    return rows


def test_kept_text(spark):
    rows = sample()
    docs = spark.createDataFrame([(i, t, b"clash") for i, t in rows], "doc_id long, text string, keep binary")
    for parts in (1, 7):
        got = {r.doc_id: r.text for r in linededup.drop_repeated_lines(docs.repartition(parts)).collect()}
        assert {i: t or "" for i, t in got.items()} == expected(rows)


def test_keys_across_batches(spark):
    rows = sample()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(40)
        got = {r.doc_id: r.text for r in linededup.drop_repeated_lines(docs).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {i: t or "" for i, t in got.items()} == expected(rows)


def test_no_documents_and_no_ids(spark):
    assert linededup.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(None, "a line that is long enough")] * 4
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [tuple(r) for r in linededup.drop_repeated_lines(docs).collect()] == rows
