"""Which pages to keep by their address: given host and path rules, then mined ones.

Where no given rule fits, association rules decide.  FP-growth finds the
combinations of address tokens (host parts, path parts, query names) that
pages with poor or toxic documents share.  Combinations that are frequent enough
and nearly always mean a bad page block an address; they are looked up in an
inverted index from token to rules.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# (verdict, host, start of the path); the longest that fits decides.
GIVEN_RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
               ("allow", "com", "/fr/"), ("block", "com", "/de/"))
# Share of labelled pages that must have a combination, and share of those that must be bad.
# The support also bounds how many rules there can be.
MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.6
# Bad pages that must have a combination at least; with fewer it may be chance.
MIN_PAGES = 20

_BAD = "bad page"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_parts(url: Column) -> tuple[Column, Column, Column]:
    """Host (A-Z lower-cased), path and query; all empty for NULL or where ``://`` is missing."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _CAPITALS, _CAPITALS.lower()),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.regexp_extract(rest, r"^[^?#]*\?([^#]*)", 1))


def given_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; NULL if none does.

    A rule fits its host and all subdomains of it, if the path begins as the rule's.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for what, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        name, verdict = F.when(fits, F.lit(domain + start)).otherwise(name), F.when(fits, F.lit(what)).otherwise(verdict)
    return name, verdict


def url_tokens(host: Column, path: Column, query: Column) -> Column:
    """The distinct tokens of an address; numbers tell single pages apart and are left out."""
    def named(prefix: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda x: ~x.rlike("^[0-9]*$")), lambda x: F.concat(F.lit(prefix), x))

    keys = F.transform(F.split(query, "&"), lambda x: F.substring_index(x, "=", 1))
    return F.array_distinct(F.concat(named("host ", F.split(host, r"\.")), named("path ", F.split(path, "/")),
                                     named("query ", keys)))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> list[tuple[frozenset[str], float]]:
    """Token combinations that mean a bad page, with their confidence.

    ``labelled`` has ``tokens`` and a boolean ``bad``.  A combination that
    contains a shorter one at least as sure is left out.
    """
    baskets = labelled.select(F.when(F.col("bad"), F.array_append("tokens", F.lit(_BAD)))
                              .otherwise(F.col("tokens")).alias("items"))
    n_pages = baskets.count()
    if n_pages < MIN_PAGES:
        return []
    support = max(min_support, MIN_PAGES / n_pages)
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    found = (model.associationRules.where(F.array_contains("consequent", _BAD))
             .select("antecedent", "confidence").collect())
    rules: list[tuple[frozenset[str], float]] = []
    for row in sorted(found, key=lambda r: (len(r.antecedent), sorted(r.antecedent))):
        tokens = frozenset(row.antecedent)
        if not any(short <= tokens and sure >= row.confidence for short, sure in rules):
            rules.append((tokens, row.confidence))
    return rules


def judge(pages: DataFrame, mined: list[tuple[frozenset[str], float]],
          given: Sequence[tuple[str, str, str]] = GIVEN_RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, confidence) for every page.

    ``confidence`` is that of the surest mined rule whose tokens the address
    has.  It blocks where no given rule fits; all else is allowed.
    """
    index: dict[str, list[int]] = defaultdict(list)
    for number, (tokens, _) in enumerate(mined):
        for token in tokens:
            index[token].append(number)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            surest = []
            for tokens in batch.column("tokens").to_pylist():
                hits: dict[int, int] = defaultdict(int)
                for token in tokens:
                    for number in index.get(token, ()):
                        hits[number] += 1
                surest.append(max((mined[k][1] for k, n in hits.items() if n == len(mined[k][0])), default=None))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(surest, pa.float64())],
                                             [*batch.schema.names[:-1], "confidence"])

    host, path, query = url_parts(F.col("url"))
    rule, verdict = given_rule(F.col("host"), F.col("path"), given)
    return (pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), path.alias("path"),
                         query.alias("query"))
            .select("page_id", "host", "path", rule.alias("rule"), verdict.alias("given"),
                    url_tokens(F.col("host"), F.col("path"), F.col("query")).alias("tokens"))
            .mapInArrow(match, "page_id long, host string, path string, rule string, given string, confidence double")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("given", F.when(F.col("confidence").isNotNull(), F.lit("block")), F.lit("allow"))
                    .alias("verdict"), "confidence"))


def labelled_addresses(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """(tokens, bad) of pages with a labelled document; an address ends in its document's number."""
    host, path, query = url_parts(F.col("url"))
    number = F.regexp_extract(path, r"([0-9]+)[^0-9/]*/?$", 1)
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"),
                          ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")).where("bad is not null")
    return (pages.select(url_tokens(host, path, query).alias("tokens"), number.try_cast("long").alias("doc_id"))
            .join(known, "doc_id").select("tokens", "bad"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether to keep each page, judged by its address."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url")
    return judge(pages, mine_rules(labelled_addresses(pages, spark.read.parquet(f"{base_dir}/labels.parquet"))))
