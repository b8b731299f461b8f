"""The jobs over whole tables give, column by column, what a plain computation gives."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from pyrolake.llm import linededup, personal, quality, simhash, substrings, toxicity, urls, vectors
from tests.conftest import data_dir

BASE = "sf0.01"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module")
def texts(spark) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir(BASE)}/documents.parquet").collect()}


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def smallest_reachable(linked: np.ndarray, ids: np.ndarray) -> list[int]:
    """For each row the smallest id that it reaches over a symmetric matrix of links."""
    found = ids.copy()
    while True:
        new = np.array([min(found[i], found[row].min(initial=found[i])) for i, row in enumerate(linked)])
        if (new == found).all():
            return found.tolist()
        found = new


def test_simhash_groups(spark, texts):
    def fingerprint(text):
        words = WORD.findall(text.translate(CAPITALS))
        parts = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(p.encode(), seed=42) for p in parts], dtype=np.uint64)
        set_in = [(hashes >> np.uint64(b) & np.uint64(1)).sum() * 2 > len(hashes) for b in range(64)]
        return sum(1 << b for b, one in enumerate(set_in) if one)

    ids = np.array(sorted(texts))
    prints = np.array([fingerprint(texts[i]) for i in ids.tolist()], dtype=np.uint64)
    components = smallest_reachable(np.bitwise_count(prints[:, None] ^ prints) <= 4, ids)
    wanted = {i: (f"{p:016x}", c) for i, p, c in zip(ids.tolist(), prints.tolist(), components)}
    assert {r.doc_id: (r.fingerprint, r.component_id)
            for r in simhash.simhash_groups(spark, data_dir(BASE)).collect()} == wanted


def test_line_dedup(spark, texts):
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[line.strip(SPACE).translate(CAPITALS)].add(i)
    wanted = {}
    for i, text in texts.items():
        lines = text.split("\n")
        kept = [line for line in lines if len(key := line.strip(SPACE).translate(CAPITALS)) < 20
                or len(holders[key]) < 3 or max(holders[key]) == i]
        wanted[i] = (len(lines), len(lines) - len(kept), digest("\n".join(kept)))
    assert sum(n for _, n, _ in wanted.values()) > 100
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256)
            for r in linededup.line_dedup(spark, data_dir(BASE)).collect()} == wanted


def test_substring_dedup(spark, texts):
    words = {i: WORD.findall(text) for i, text in texts.items()}
    windows = Counter(" ".join(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    wanted = {}
    for i, own in words.items():
        gone = np.zeros(len(own), dtype=bool)
        for k in range(len(own) - 34):
            if windows[" ".join(own[k:k + 35])] > 1:
                gone[k:k + 35] = True
        wanted[i] = (len(own), int(gone.sum()), digest(" ".join(w for w, g in zip(own, gone) if not g)))
    assert sum(n for _, n, _ in wanted.values()) > 1000
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256)
            for r in substrings.substring_dedup(spark, data_dir(BASE)).collect()} == wanted


def test_personal_data(spark, texts):
    def luhn(digits):
        pairs = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(p - 9 * (p > 9) for p in pairs) % 10 == 0

    digits = lambda t: re.sub("[^0-9]", "", t)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 12 <= len(digits(t)) <= 19 and luhn(digits(t))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15)}
    totals = Counter()
    for row in personal.personal_data_spans(spark, data_dir(BASE)).collect():
        spans = [(m.start(), place, f"{kind}:{m.start()}:{m.end()}") for place, (kind, (pattern, good)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, texts[row.doc_id]) if good(m.group())]
        counts = Counter(text.split(":")[0] for _, _, text in spans)
        base = [text for _, _, text in sorted(spans)]
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(counts[k] for k in kinds)
        assert row.base_sha256 == digest(",".join(base)) and set(base) <= set(row.spans.split(","))
        totals += counts
    assert min(totals[k] for k in kinds) > 0


def test_vector_groups(spark):
    rows = spark.read.parquet(f"{data_dir(BASE)}/embeddings.parquet").orderBy("vec_id").collect()
    ids, matrix = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], dtype=float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    linked = matrix @ matrix.T >= 0.9
    np.fill_diagonal(linked, False)
    components = smallest_reachable(linked, ids)
    wanted = {i: (n, c, i == c) for i, n, c in zip(ids.tolist(), linked.sum(axis=1).tolist(), components)}
    assert {r.vec_id: (r.n_links, r.component_id, r.kept)
            for r in vectors.vector_groups(spark, data_dir(BASE)).collect()} == wanted


def test_given_address_rules(spark):
    given = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{data_dir(BASE)}/pages.parquet").collect()}
    found = urls.url_verdicts(spark, data_dir(BASE)).collect()
    assert {r.page_id for r in found} == set(pages) and len(found) == len(pages)
    for row in found:
        match = re.search(r"://([^/?#]*)([^?#]*)", pages[row.page_id] or "")
        host, path = (match[1].translate(CAPITALS), match[2]) if match else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in given if (host == h or host.endswith(f".{h}")) and path.startswith(p)]
        assert (row.host, row.path, row.rule) == (host, path, max(fits)[1] if fits else None)
        assert row.verdict == max(fits)[2] if fits else row.verdict in ("allow", "block")


@pytest.mark.parametrize("job,parts,part,cut", [(toxicity.toxicity_scores, 4, 2, 0.3), (quality.quality_scores, 3, 1, 0.5)])
def test_scores(spark, texts, job, parts, part, cut):
    found = job(spark, data_dir(BASE)).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    for row in found:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % parts == part)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= cut)


def test_pipeline(spark, texts):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in corpus_pipeline.run(spark, data_dir("sf0.001")).collect():
        pieces[row.doc_id].append((row.start, row.length, row.doc_tokens))
        sequences[row.sequence_id].append((row.offset, row.length))
    assert len(pieces) > 100
    for parts in pieces.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(q[1] for q in parts[:k]) for k in range(len(parts))]
        assert sum(p[1] for p in parts) == parts[0][2]
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(q[1] for q in parts[:k]) for k in range(len(parts))]
        assert sum(p[1] for p in parts) <= 4096
