"""Word arrays against plain splitting; both classifiers on made-up texts, by held-out accuracy."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from pyrolake.llm import labelled, quality, toxicity, words


def prose(rng, n):
    return [rng.choice(["the", "and", "of"]) if rng.random() < 0.4 else f"word{rng.randrange(3000)}" for _ in range(n)]


def samples(n):
    """(doc_id, text, lang, quality, toxic): shouting is poor, two made-up insults are toxic."""
    rng = random.Random(1)
    rows = []
    for i in range(n):
        text = prose(rng, rng.randrange(20, 200))
        poor, toxic = rng.random() < 0.2, rng.random() < 0.3
        if toxic:
            for _ in range(4):
                text.insert(rng.randrange(len(text)), rng.choice(["Blorpface", "zingnoodle,"]))
        rows.append((i, " ".join(w.upper() + "!!" if poor else w for w in text), "en", int(not poor), int(toxic)))
    return rows


def test_words_match_plain_splitting():
    texts = ["", None, "a", " a  b\n", "end", "Größe\x85x y z", "\t", "last one "] * 3
    for size in (1, 9, 1 << 20):
        got = []
        for block in words.blocks(pa.array(texts).slice(1), size):
            hashes = words.span_hashes(block.data, block.starts, block.ends)
            for k in range(block.last - block.first):
                span = range(block.words[k], block.words[k + 1])
                got.append([block.word(i) for i in span])
                assert len({hashes[i] for i in span}) == len(set(got[-1]))
        assert got == [(t or "").encode().split() for t in texts[1:]]
    plain = words.plain(next(words.blocks(pa.array(["It's ÉTÉ, -- ok!", "?", "A1"]))))
    assert [plain.word(i).decode() for i in range(len(plain.starts))] == ["its", "été", "ok", "a1"]


def check(spark, module, label, cut):
    rows = samples(900)
    docs = spark.createDataFrame([r[:3] for r in rows] + [(9001, None, None), (9002, "", "xx")],
                                 "doc_id long, text string, lang string").repartition(4)
    labels = spark.createDataFrame([(r[0], r[3], r[4]) for r in rows[:600]] + [(None, 1, 1), (5, None, None)],
                                   "doc_id long, quality int, toxic int")
    model = module.train(docs, labels)
    model = model[0] if isinstance(model, tuple) else model
    got = {r.doc_id: r.score for r in module.scored(docs, model).collect()}
    assert len(got) == 902 and all(0 <= s <= 1 for s in got.values())
    right = [(got[r[0]] >= cut) == bool(r[label]) for r in rows[600:]]
    assert np.mean(right) > 0.95
    untrained = module.train(docs, labels.limit(0))
    untrained = untrained[0] if isinstance(untrained, tuple) else untrained
    assert module.scored(docs.limit(0), untrained).count() == 0
    assert module.scored(docs, untrained).count() == 902


def test_quality(spark):
    check(spark, quality, 3, 0.5)


def test_toxicity(spark):
    check(spark, toxicity, 4, 0.3)


def test_every_labelled_document_is_learnt_from(spark):
    """Many parts: a made-up insult that only one of them holds is still known afterwards."""
    rows = samples(800)
    rows[300] = (300, "qwertyface " * 5 + "and of the rest", "en", 1, 1)
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], r[3], r[4]) for r in rows[:600]], "doc_id long, quality int, toxic int")
    seen = labelled.labelled_parts(docs, labels, "toxic", 100).groupBy("part").count().collect()
    assert len(seen) == 6 and sum(r["count"] for r in seen) == 600
    network, cuts = toxicity.train(docs, labels, part_documents=100)
    assert set(cuts) == {"en"}
    ranker = quality.train(docs, labels, part_documents=100)
    for scored, label, cut in ((toxicity.scored(docs, network), 4, 0.3), (quality.scored(docs, ranker), 3, 0.5)):
        got = {r.doc_id: r.score for r in scored.collect()}
        assert np.mean([(got[r[0]] >= cut) == bool(r[label]) for r in rows[600:]]) > 0.95
        assert label == 3 or got[300] >= cut


def test_labelled_texts_are_shuffled_once(spark):
    docs = spark.createDataFrame([(i % 500, f"text {i}") for i in range(1000)] + [(None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 500, 5)] + [(7, None), (None, 1)], "doc_id long, toxic int")

    def fit(part):
        return part.select(["doc_id", "text", "label"])

    schema = "doc_id long, text string, label int"
    got = labelled.fit_by_part(docs, labels, "toxic", fit, schema, 30)
    wanted = labelled.labelled_parts(docs, labels, "toxic", 30).select("doc_id", "text", "label")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, wanted.collect()))
    plan = got._jdf.queryExecution().sparkPlan().toString(), got._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan[0] and plan[1].split("Initial Plan")[-1].count("Exchange") == 2  # the texts, and the labels

    keep = labelled.maybe_labelled(labels, "toxic")
    left = keep(pa.record_batch({"doc_id": pa.array([*range(100_000), None], pa.int64())}))["doc_id"].to_pylist()
    assert set(range(0, 500, 5)) <= set(left) and len(left) < 110


def test_networks_survive_as_rows():
    rng = np.random.default_rng(5)
    texts = [np.pad(rng.integers(1, toxicity.BUCKETS, (9, 2), dtype=np.int32), ((0, 2), (0, 0))) for _ in range(20)]
    network = toxicity.fit_network(texts, np.arange(20) % 2)
    again = toxicity.Network.from_rows(network.to_rows())
    start = np.zeros(1, dtype=np.int64)
    assert np.allclose([again.score(t, start) for t in texts], [network.score(t, start) for t in texts], atol=1e-6)


def test_each_language_gets_its_own_threshold():
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 800)
    languages = np.array(["aa", "bb"] * 400, dtype=object)
    # made-up scores: toxic texts lie above 0.75 in one language and above 0.15 in the other
    level = np.where(languages == "aa", 0.75, 0.15)
    scores = np.where(labels == 1, level + 0.05, level - 0.1) + rng.uniform(0, 0.04, 800)
    cuts = toxicity.language_thresholds(scores, labels, languages)
    assert 0.69 < cuts["aa"] <= 0.8 and 0.09 < cuts["bb"] <= 0.2
    few = np.where(np.arange(800) < 790, "aa", "cc").astype(object)
    assert set(toxicity.language_thresholds(scores, labels, few)) == {"aa"}


def test_thresholds_rest_on_unseen_texts():
    rng = np.random.default_rng(4)
    texts = [np.pad(rng.integers(1, toxicity.BUCKETS, (30, 2), dtype=np.int32), ((0, 2), (0, 0))) for _ in range(300)]
    labels = rng.integers(0, 2, 300)  # nothing to learn, only to remember
    network = toxicity.fit_network(texts, labels)
    known = np.array([network.score(t, np.zeros(1, dtype=np.int64))[0] for t in texts])
    unseen = toxicity.scores_unseen(texts, labels, np.arange(300) % 2 == 0)
    assert ((known > 0.5) == labels).mean() > 0.9
    assert ((unseen > 0.5) == labels).mean() < 0.65
