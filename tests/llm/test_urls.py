"""Address rules on hand-written addresses, and mined ones on made-up labels."""

from __future__ import annotations

from pyrolake.llm import urls


def test_given_rules(spark):
    cases = {
        None: ("", "", None, "allow"), "": ("", "", None, "allow"), "no-scheme.org/x": ("", "", None, "allow"),
        "http://A.Example.ORG/es/1?q=1#f": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
        "https://example.org/EN/17": ("example.org", "/EN/17", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://b.com/de/": ("b.com", "/de/", "com/de/", "block"), "x://com/fr/?/": ("com", "/fr/", "com/fr/", "allow"),
        "x://b.org?x=/": ("b.org", "", None, "allow"), "x://b.net#/a://c.com/de/": ("b.net", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(pages, []).collect()}
    assert got == dict(enumerate(cases.values()))


def test_mined_rules_block_what_the_labels_call_bad(spark):
    pages = [(i, f"http://{'spam' if i % 5 == 0 else 'fine'}{i % 2}.example.net/{'buy' if i % 3 else 'read'}/{i}?ref=x")
             for i in range(600)]
    frame = spark.createDataFrame(pages, "page_id long, url string")
    labels = spark.createDataFrame([(i, int(not (i % 5 == 0 and i % 3)), 0) for i in range(0, 600, 2)],
                                   "doc_id long, quality int, toxic int")
    rules = urls.mine_rules(urls.labelled_addresses(frame, labels), 0.02, 0.9)
    assert [sorted(tokens) for tokens, _ in rules] == [["host spam0", "path buy"]]
    blocked = {r.page_id for r in urls.judge(frame, rules).where("verdict = 'block'").collect()}
    assert blocked == {i for i in range(600) if i % 10 == 0 and i % 3}


def test_no_labels_and_no_pages(spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    pages = spark.createDataFrame([], "page_id long, url string")
    assert urls.mine_rules(urls.labelled_addresses(pages, none)) == []
    assert urls.judge(pages, []).count() == 0
