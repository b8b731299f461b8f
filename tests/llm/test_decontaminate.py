"""Benchmark items planted in made-up texts are found, and nothing else is."""

from __future__ import annotations

import random

import numpy as np

from pyrolake.llm import decontaminate as d

RNG = random.Random(2)
COMMON = [f"common{i}" for i in range(40)]


def prose(n):
    return [RNG.choice(COMMON) if RNG.random() < 0.5 else f"w{RNG.randrange(10**6)}" for _ in range(n)]


def test_common_words_against_plain_table():
    for _ in range(50):
        a = np.array([RNG.randrange(6) for _ in range(RNG.randrange(1, 30))])
        b = np.array([RNG.randrange(6) for _ in range(RNG.randrange(0, 30))])
        best = np.zeros((len(a) + 1, len(b) + 1), dtype=int)
        for i, x in enumerate(a, 1):
            for j, y in enumerate(b, 1):
                best[i, j] = best[i - 1, j - 1] + 1 if x == y else max(best[i - 1, j], best[i, j - 1])
        assert d.common_words(a, b) == best[-1, -1]


def test_planted_items(spark):
    items = {i: prose(RNG.choice([8, 20, 45, 130])) for i in range(30)}
    benchmark = spark.createDataFrame(
        [(i, " ".join(w)) for i, w in items.items()] + [(None, "a b c d e f"), (90, None), (91, ""), (92, "too short")],
        "item_id long, text string")
    rows, wanted = [(1000, None), (1001, ""), (1002, "common1 " * 50_000)], set()
    for k in range(300):
        words = prose(RNG.randrange(20, 900))
        if k % 3 == 0:
            item = RNG.randrange(30)
            planted = list(items[item])
            if k % 2 and len(planted) >= 20:  # a paraphrase: a quarter of the words changed, the ending kept
                for at in RNG.sample(range(len(planted) - 12), (len(planted) - 12) // 4):
                    planted[at] = f"new{k}"
            at = RNG.randrange(len(words))
            words[at:at] = [w.upper() + RNG.choice(["", ",", "!!"]) for w in planted]
            wanted.add((k, item))
        rows.append((k, " ".join(words)))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, item_id int").repartition(5)
    assert {(r.doc_id, r.item_id) for r in d.find_leaks(docs, benchmark).collect()} == wanted
    kept = {r.doc_id for r in d.drop_leaks(docs, benchmark).collect()}
    assert kept == {i for i, _ in rows} - {i for i, _ in wanted}


def test_items_of_common_words_among_rare_ones(spark):
    """What surrounds an item, and how many documents there are, does not hide it."""
    item = COMMON[:8]
    long_item = COMMON[8:32]
    changed = [f"other{i}" if i % 4 == 0 and i < 18 else w for i, w in enumerate(long_item)]
    rare = [f"rare{i}" for i in range(200)]
    rows = [(1, rare[:90] + item + rare[90:]), (2, rare[:70] + changed + rare[70:]), (3, rare)]
    rows += [(i, COMMON[::-1]) for i in range(10, 3_000)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(long_item))], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in d.find_leaks(docs, benchmark).collect()} == {(1, 1), (2, 2)}


def test_rare_words_are_counted_in_all_documents(spark):
    item = [f"part{i}" for i in range(12)]
    # each word of the item is in a different number of documents, the last one in most
    rows = [(k, " ".join(w for i, w in enumerate(item) if k % 12 <= i)) for k in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    group, = d.read_passages(benchmark)
    held, = d.document_frequencies(docs, [group])
    assert held[np.searchsorted(group.vocabulary, group.hashes[0])].tolist() == list(range(10, 130, 10))
    index, = (shared.value for shared in d._indexes(docs, benchmark))
    marked = group.vocabulary[np.flatnonzero(np.diff(index.first))]
    assert set(marked) == set(group.hashes[0][:len(marked)]) and len(marked) < 12


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text of a document")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert d.find_leaks(docs, none).count() == 0
    assert d.drop_leaks(docs, none).count() == 1
    assert d.drop_leaks(docs.limit(0), spark.createDataFrame([(1, "one two three four five six")],
                                                            "item_id long, text string")).count() == 0


def leaks_in_every_window(text: list[str], item: list[str]) -> tuple[float, bool] | None:
    """The best (share, answer) over all windows of a short item, each compared in full."""
    numbers = {w: i for i, w in enumerate(dict.fromkeys(text + item))}
    passage, best = np.array([numbers[w] for w in item]), None
    width = next(w for longest, w in d.WINDOWS.items() if len(item) <= longest)
    tail = passage[-max(2, round(len(passage) * d.ANSWER_SHARE)):]
    for start in range(-(width // 6), len(text), width // 6):
        window = np.array([numbers[w] for w in text[max(0, start):max(0, start + width)]], dtype=int)
        common = d.common_words(passage, window)
        answer = d.common_words(tail, window) >= d.COPIED * len(tail)
        if common >= d.least_common(len(passage)) and (common >= d.COPIED * len(passage) or answer):
            best = max(best or (0.0, False), (common / len(passage), answer))
    return best


def test_search_against_every_window(spark):
    few = [f"w{i}" for i in range(60)]  # so few words that texts share many by chance
    items = {i: RNG.choices(few, k=RNG.choice([5, 9, 16, 17, 30, 48])) for i in range(25)}
    texts = {i: RNG.choices(few, k=RNG.randrange(0, 300)) for i in range(60)}
    for i in range(0, 60, 3):
        part = [w for w in items[i % 25] if RNG.random() < 0.8]
        texts[i][5:5] = part
    wanted = {(t, i): found for t, text in texts.items() for i, item in items.items()
              if (found := leaks_in_every_window(text, item))}
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()] * 2, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    found = d.find_leaks(docs, benchmark).collect()
    assert len(found) == 2 * len(wanted) > 40
    assert {(r.doc_id, r.item_id): (r.common_share, r.has_answer) for r in found} == wanted
