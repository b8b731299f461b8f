"""Repeated passages against a plain count of all windows."""

from __future__ import annotations

import random
from collections import Counter

from pyrolake.llm import substrings


def expected(rows, size):
    texts = {i: (t or "").encode().split() for i, t in rows}
    seen = Counter(tuple(w[k:k + size]) for w in texts.values() for k in range(len(w) - size + 1))
    kept = {}
    for i, w in texts.items():
        gone = {k + j for k in range(len(w) - size + 1) if seen[tuple(w[k:k + size])] > 1 for j in range(size)}
        kept[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    return kept


def test_every_repeated_window_goes(spark):
    rng = random.Random(9)
    passages = [[f"p{k}-{rng.randrange(50)}" for _ in range(rng.choice([34, 35, 36, 60, 200]))] for k in range(25)]
    rows = [(0, None), (1, ""), (2, "same " * 34), (3, "other " * 36), (4, "a b c " * 30), (5, "Größe\x85x\n" * 40)]
    for i in range(6, 260):
        words = []
        for _ in range(rng.randrange(1, 6)):
            words += [f"own{rng.randrange(10**6)}" for _ in range(rng.randrange(0, 80))]
            if rng.random() < 0.3:
                words += rng.choice(passages)
        rows.append((i, rng.choice([" ", "\n", "\t "]).join(words)))
    rows += [(1000 + k, rows[100][1]) for k in range(40)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, length int")
    for size, parts in ((35, 1), (35, 9), (5, 3)):
        got = {r.doc_id: (r.n_words, r.n_removed, r.text)
               for r in substrings.without_repeats(docs.repartition(parts), size).collect()}
        assert got == expected(rows, size)


def test_no_documents(spark):
    assert substrings.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
