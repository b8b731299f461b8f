"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random

import numpy as np
import xxhash

from pyrolake.llm import simhash as s


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
             .translate(dict.fromkeys(map(ord, "\t\n\v\f\r"), " ")).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(ids_and_bits):
    root = {i: i for i, _ in ids_and_bits}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for (i, a), (j, b) in itertools.combinations(ids_and_bits, 2):
        if (a ^ b).bit_count() <= 4:
            lo, hi = sorted((find(i), find(j)))
            root[hi] = lo
    return {i: find(i) for i in root}


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    words = ["Alpha", "beta", "Ünder", "x\x85y", "gamma,", "42", "delta e", "ZETA"]
    texts = [None, "", " \t\n", "one", "ONE", "two words", "a b c d", "a  b\nc\td"]
    for _ in range(40):
        base = [rng.choice(words) + str(rng.randrange(300)) for _ in range(rng.randrange(60, 400))]
        for _ in range(rng.randrange(1, 5)):
            texts.append(" ".join(base))
            base[rng.randrange(len(base))] = "changed"
    texts.append("long " * 200_000)
    rows = [(i + 5, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in s.near_duplicates(docs).collect()}
    assert {i: f for i, (f, _) in got.items()} == {i: plain_fingerprint(t or "") for i, t, _ in rows}
    assert {i: c for i, (_, c) in got.items()} == groups([(i, f) for i, (f, _) in sorted(got.items())])


def test_every_link_is_found_once(spark):
    rng = random.Random(4)
    bits = {rng.getrandbits(64) for _ in range(300)}
    for b in list(bits):
        for _ in range(3):
            flips = rng.sample(range(64), rng.randrange(1, 6))
            bits.add(b ^ sum(1 << f for f in flips))
    signed = [b - (1 << 64) if b >> 63 else b for b in bits]
    links = s.linked_fingerprints(spark.createDataFrame([(b,) for b in signed], "bits long")).collect()
    wanted = {(a, b) for a, b in itertools.combinations(sorted(signed), 2)
              if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 4}
    assert len(links) == len(wanted) and {tuple(x) for x in links} == wanted


def test_anchors_are_not_broadcast(spark, tmp_dir):
    spark.range(1000).selectExpr("xxhash64(id) AS bits").write.parquet(f"{tmp_dir}/bits")
    links = s.linked_fingerprints(spark.read.parquet(f"{tmp_dir}/bits"))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_windows_catch_any_four_bits():
    masks = s.window_masks()
    spread = np.array([[m >> p & 1 for p in range(64)] for m in masks])
    rng = np.random.default_rng(1)
    for _ in range(20_000):
        assert spread[:, rng.choice(64, 4, replace=False)].sum(axis=1).min() <= 1


def test_no_documents(spark):
    assert s.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
