"""Near-duplicate documents by SimHash, with anchor points from a covering code.

A document's fingerprint has a bit set where over half of its word shingles'
hashes have it set.  Two fingerprints link when few bits differ.  To find the
links without comparing all pairs, the 64 bits are cut into six blocks, and
six windows of three blocks each are laid so that any four differing bits
leave some window with at most one.  Inside a window the anchors are the
codewords of the Hamming [31, 26] code: every value is within one bit of
exactly one of them.  A fingerprint is at home with that anchor and visits
all anchors within two bits (covering radius plus the bit a partner may
differ in), so linked fingerprints meet at the home of either one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrolake.llm.common import documents, id_and_text
from pyrolake.operators.components import component_stars
from pyrolake.session import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

# (first bit, length) of the six blocks, and the blocks of each window.
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
WINDOWS = ((0, 1, 2), (0, 1, 3), (0, 4, 5), (1, 4, 5), (2, 3, 4), (2, 3, 5))
CODE_BITS = 31


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text; 0 when it has no words.

    Words are runs of non-white-space (ASCII white space only), lower-cased
    from A-Z.  A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[min(shingle_words, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED)
                       for a, b in zip(starts[:len(last)].tolist(), last.tolist())], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits): one row per document, the fingerprint as a signed long."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([simhash(t.as_py(), shingle_words) for t in batch.column("text")],
                            dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return id_and_text(docs).mapInArrow(score, "doc_id long, bits long")


def window_masks() -> list[int]:
    """The bits of each window: three blocks, the lowest 31 bits of them."""
    masks = []
    for blocks in WINDOWS:
        places = [p for b in blocks for p in range(BLOCKS[b][0], sum(BLOCKS[b]))][:CODE_BITS]
        masks.append(sum(1 << p for p in places))
    return masks


def _window_values(bits: np.ndarray, window: int) -> np.ndarray:
    """The 31 bits of a window side by side."""
    value, at = np.zeros(len(bits), dtype=np.uint64), 0
    for b in WINDOWS[window]:
        first, length = BLOCKS[b]
        value |= (bits >> np.uint64(first) & np.uint64((1 << length) - 1)) << np.uint64(at)
        at += length
    return value & np.uint64((1 << CODE_BITS) - 1)


def _syndromes(values: np.ndarray) -> np.ndarray:
    """XOR of the numbers (from 1) of the set bits: 0 for a codeword, else the bit to flip."""
    out = np.zeros(len(values), dtype=np.int64)
    for k in range(5):
        mask = sum(1 << (p - 1) for p in range(1, CODE_BITS + 1) if p >> k & 1)
        out |= (np.bitwise_count(values & np.uint64(mask)).astype(np.int64) & 1) << k
    return out


def anchors(bits: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Home anchors of all fingerprints, then the other anchors within two bits.

    The second and third array hold, for each further anchor, the row of its
    fingerprint and the anchor.
    """
    flip = np.array([0, *(1 << p for p in range(CODE_BITS))], dtype=np.uint64)
    values = _window_values(bits, window)
    off = _syndromes(values)
    rows, found = [], []
    for a in range(1, CODE_BITS + 1):
        b = off ^ a
        at = np.flatnonzero(b > a)
        rows.append(at)
        found.append(values[at] ^ flip[a] ^ flip[b[at]])
    return values ^ flip[off], np.concatenate(rows), np.concatenate(found)


def _places(distinct: DataFrame, visit: bool) -> DataFrame:
    """(place, bits): the home anchor of each fingerprint and window, or all anchors it visits."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = batch.column("bits").to_numpy(zero_copy_only=False).view(np.uint64)
            for lo in range(0, len(every), 4096):
                bits = every[lo:lo + 4096]
                for window in range(len(WINDOWS)):
                    home, guests, others = anchors(bits, window)
                    if visit:
                        home = np.concatenate((home, others))
                        at = np.concatenate((bits, bits[guests]))
                    else:
                        at = bits
                    place = home | np.uint64(window << CODE_BITS)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(place.view(np.int64)), pa.array(at.view(np.int64))], ["place", "bits"])

    return distinct.select("bits").mapInArrow(rows, "place long, bits long")


def _first_window(differing: Column) -> Column:
    """The first window with at most one differing bit; a link counts in that one only."""
    masks = [F.lit(m - (1 << 64) if m >> 63 else m) for m in window_masks()]
    return F.coalesce(*(F.when(F.bit_count(differing.bitwiseAND(mask)) <= 1, F.lit(k))
                        for k, mask in enumerate(masks)))


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(src, dst): each pair of different fingerprints at most ``max_bits`` apart, once."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the windows find links of up to {MAX_BITS} bits, not {max_bits}")
    home = _places(distinct, visit=False).select(F.col("place").alias("home"), F.col("bits").alias("src"))
    guest = _places(distinct, visit=True).select("place", F.col("bits").alias("dst"))
    differing = F.col("src").bitwiseXOR(F.col("dst"))
    met = ((F.col("home") == F.col("place")) & (F.col("src") < F.col("dst"))
           & (F.bit_count(differing) <= max_bits)
           & (F.shiftright("home", CODE_BITS) == _first_window(differing)))
    # A fingerprint visits about ninety anchors, which its table's size doesn't tell: without the hint
    # Spark may take the guests for a small table and gather them all to broadcast them.
    return home.join(guest.hint("merge"), met).select("src", "dst")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    ``component_id`` is the smallest doc_id that chains of links reach, the
    document itself included.  Texts without words share fingerprint zero and
    are linked like any others.  Rows that repeat a doc_id keep their rows; a
    NULL doc_id is never a component's id.  An empty table gives an empty result.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    stars = component_stars(linked_fingerprints(distinct, max_bits))
    rooted = (distinct.join(stars, F.col("bits") == F.col("id"), "left")
              .select("bits", "first_id", F.coalesce("component", "bits").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("bits", "component_id")
    return marked.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(documents(spark, base_dir))
