"""Personal data in texts: e-mail and network addresses, card, phone and account numbers.

One pass of an Aho-Corasick automaton finds the places where something personal
may be: at-signs, plus signs, digits, URL schemes and words such as "password".
From there small parsers go left and right as far as the rules of each kind
allow, and check what they find: ranges of address parts, check digits of cards,
lengths of phone numbers.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pyrolake.llm.common import documents, id_and_text

# In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "login", "account")
BASE_KINDS = KINDS[:4]
# Words that announce an account number, password or key.
IDENTIFIERS = ("account", "api_key", "iban", "passport", "passwd", "password", "secret", "ssn", "token")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGITS = frozenset("0123456789")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+@")
_ACCOUNT = re.compile(r"""(?:[ ]?(?:no\.?|number|is))?[ ]?[:=#]?[ ]?["']?([A-Za-z0-9][A-Za-z0-9_-]{5,})""", re.IGNORECASE)


@cache
def _cues() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for cue in ("@", "+", "://", *_DIGITS):
        automaton.add_word(cue, (cue if cue not in _DIGITS else "0", len(cue)))
    for word in IDENTIFIERS:
        for cue in (word, word.upper(), word.capitalize()):
            automaton.add_word(cue, ("word", len(cue)))
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """True if the last digit is the right check digit."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _small(part: str) -> bool:
    return len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) in characters, in order.

    Within a kind spans don't overlap, the leftmost wins, and what fails its
    check is passed over as a whole.
    """
    spans = []
    done = dict.fromkeys(KINDS, 0)

    def keep(kind: str, start: int, end: int, valid: bool = True) -> None:
        done[kind] = end
        if valid:
            spans.append((start, KINDS.index(kind), end))

    for last, (cue, length) in _cues().iter(text):
        at = last - length + 1
        if cue == "0":
            if at and text[at - 1] in _DIGITS:
                continue  # inside a number that was tried from its first digit
            if at >= done["card"] and (found := _CARD.match(text, at)):
                digits = found[0].replace(" ", "").replace("-", "")
                keep("card", at, found.end(), 12 <= len(digits) <= 19 and luhn(digits))
            if at >= done["ip"] and (found := _IP.match(text, at)):
                keep("ip", at, found.end(), all(map(_small, found[0].split("."))))
        elif cue == "@":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (found := _DOMAIN.match(text, at + 1)):
                keep("email", start, found.end())
        elif cue == "+":
            if at >= done["phone"] and (found := _PHONE.match(text, at)):
                keep("phone", at, found.end(), 9 <= sum(c in _DIGITS for c in found[0]) <= 15)
        elif cue == "://":
            if at >= done["login"] and (found := _LOGIN.match(text, at + 3)):
                keep("login", at + 3, found.end() - 1)
        elif at >= done["account"] and (found := _ACCOUNT.match(text, last + 1)):
            if any(c in _DIGITS for c in found[1]):
                keep("account", found.start(1), found.end(1))
    return sorted(spans)


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def personal_data(docs: DataFrame) -> DataFrame:
    """A row per document: how many spans of each base kind, their hash, and all spans as text."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", *(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans"]
        for batch in batches:
            found = [find_spans(t.as_py()) for t in batch.column("text")]
            base = [[s for s in spans if s[1] < len(BASE_KINDS)] for spans in found]
            counts = [pa.array([sum(s[1] == k for s in spans) for spans in base], pa.int64())
                      for k in range(len(BASE_KINDS))]
            hashes = pa.array([hashlib.sha256(_joined(spans).encode()).hexdigest() for spans in base], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, hashes, pa.array(map(_joined, found), pa.string())], names)

    return id_and_text(docs).mapInArrow(
        search, f"doc_id long, {', '.join(f'n_{k} long' for k in BASE_KINDS)}, base_sha256 string, spans string")


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(documents(spark, base_dir))
