"""Spans against regular expressions run over whole texts.  All data is made up."""

from __future__ import annotations

import random
import re

from pyrolake.llm import personal


def plain(text):
    def digits(x):
        return re.sub("[^0-9]", "", x)

    def check(number):
        total = 0
        for i, d in enumerate(reversed(number)):
            d = int(d) * (1 + i % 2)
            total += d - 9 if d > 9 else d
        return total % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda x: 12 <= len(digits(x)) <= 19 and check(digits(x))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (_, rule, valid) in enumerate(rules)
                  for m in re.finditer(rule, text) if valid(m[0]))


def test_base_kinds_match_the_rules():
    rng = random.Random(7)
    parts = ["a", "Z9", "@", "@@", ".", "..", "-", " ", "+", "+1", "(", ")", "4111111111111111", "10.0.0.255",
             "256.1.1.1", "mail.example.com", "me@b.example", "0", "12", "555-0100", "é", "٣", "\n", "İ", "_%"]
    for _ in range(6_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 25)))
        assert [s for s in personal.find_spans(text) if s[1] < 4] == plain(text), text


def test_further_kinds():
    text = "see ftp://me:pw1@host.example/x Password: abc12345 and token = \"00ff00ff\" or account holder"
    found = {(personal.KINDS[k], text[a:b]) for a, k, b in personal.find_spans(text)}
    assert found == {("login", "me:pw1"), ("account", "abc12345"), ("account", "00ff00ff"), ("email", "pw1@host.example")}


def test_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "1 " * 100_000, "y"), (3, "+1 (555) 555-0100", "z")],
                                 "doc_id long, text string, spans string")
    got = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone, r.spans) for r in personal.personal_data(docs).collect()}
    assert got == {1: (0, 0, 0, 0, ""), 2: (0, 0, 0, 0, ""), 3: (0, 0, 0, 1, "phone:0:17")}
    assert personal.personal_data(docs.limit(0)).count() == 0
