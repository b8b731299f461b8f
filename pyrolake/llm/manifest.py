"""A Merkle tree over documents: one digest for the whole set, and a proof for each row.

Leaves are digests of rows.  Within a source they stand in order of doc_id, and every
three consecutive nodes are hashed into a parent until one is left, the source's subroot.
The subroots, in order of source, are joined in the same way into the root.

To tell whether a row still belongs to the set, its present digest is folded up to the
root.  Parents keep a copy of their hash state before each child's slot, so folding takes
up the state that has already seen the siblings on the left and adds only the new digest
and the siblings on the right.

The tree is built in blocks of 729 nodes, each a subtree of six levels that one task holds
at a time.  The blocks' tops are the nodes of the next floor, and so on to the root.  On the
way back each block is told the siblings above it.  A large source is thus many blocks, and
the number of floors grows with the logarithm of the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyrolake.llm.common import documents
from pyrolake.session import stored

RUN = 3
BLOCK = RUN ** 6

ROW_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "of_key string, of_block long, left array<string>, right array<string>, subroot string"
_PROOF = ("doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string")


@dataclass
class Tree:
    """All floors of nodes, leaves first, and the root (``None`` without rows)."""

    floors: list[DataFrame]
    root: str | None


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as its number of bytes, a colon and itself, NULL as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _levels(size: int) -> int:
    """How many times nodes are joined until one is left, within a block at most."""
    levels, width = 0, min(size, BLOCK)
    while width > 1:
        levels, width = levels + 1, -(-width // RUN)
    return levels


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their place within their key, from 0, and how many nodes the key has.

    Rows are sorted over all tasks, so that a key may span many; each task's rows of a key
    are then numbered on from those of the tasks before.
    """
    rows = stored(nodes.repartitionByRange("key", *order).sortWithinPartitions("key", *order)
                  .withColumn("row", F.monotonically_increasing_id())
                  .withColumn("task", F.shiftright("row", 33)), "tree-order")
    of_key = Window.partitionBy("key")
    before = of_key.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = (rows.groupBy("key", "task").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
              .select("key", "task", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                      F.sum("rows").over(of_key).alias("size")))
    return (rows.join(counts, ["key", "task"])
            .withColumn("place", F.col("row") + F.col("shift")).drop("row", "task", "shift"))


def _top_of_block(key: tuple[pa.Scalar, ...], nodes: pa.Table) -> pa.Table:
    digests = [d.encode() for d in nodes.sort_by("place").column("digest").to_pylist()]
    size = nodes.column("size")[0].as_py()
    for _ in range(_levels(size)):
        digests = [sha256(b"".join(digests[i:i + RUN])).hexdigest().encode() for i in range(0, len(digests), RUN)]
    return pa.table({"key": [key[0].as_py()], "place": [key[1].as_py()], "size": [-(-size // BLOCK)],
                     "digest": [digests[0].decode()]})


def _raise_floors(nodes: DataFrame, floors: list[DataFrame]) -> DataFrame:
    """Add ``nodes`` and all floors above them to ``floors``; return one top for each key."""
    while True:
        floors.append(nodes.withColumn("block", F.floor(F.col("place") / BLOCK)))
        tops = stored(floors[-1].select("key", "block", "place", "size", "digest").groupBy("key", "block")
                      .applyInArrow(_top_of_block, "key string, place long, size long, digest string"), "tree-floor")
        if not tops.where("size > 1").take(1):
            return tops
        nodes = tops.select("*", F.col("key").alias("of_key"), F.col("place").alias("of_block"),
                            F.lit(None).cast("string").alias("subroot"))


def build_tree(leaves: DataFrame) -> Tree:
    """The tree over rows (doc_id, source, digest, current).

    ``current`` is the digest of the row as it is now, which :func:`fold_rows` checks.  Rows
    without source come first, and so do those without doc_id within a source.  Rows that
    repeat a doc_id are leaves of their own, in order of digest.
    """
    keyed = stored(leaves.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"),
                                 F.col("doc_id").cast("long").alias("doc_id"), "digest", "current"), "tree-leaves")
    floors: list[DataFrame] = []
    subroots = _raise_floors(stored(_placed(keyed, "doc_id", "digest", "current"), "tree-floor"), floors)
    sources = _placed(subroots.select(F.lit("").alias("key"), F.col("key").alias("of_key"), "digest"), "of_key")
    top = _raise_floors(stored(sources.select("*", F.lit(0).cast("long").alias("of_block"),
                                              F.col("digest").alias("subroot")), "tree-floor"), floors).first()
    return Tree(floors, top and top.digest)


def _kept_states(digests: list[bytes], levels: int) -> list[list[tuple]]:
    """For each level and child: its parent's state before its slot, and the siblings left and right."""
    floors = []
    for _ in range(levels):
        slots, parents = [], []
        for first in range(0, len(digests), RUN):
            run, state = digests[first:first + RUN], sha256()
            for i, child in enumerate(run):
                slots.append((state.copy(), b"".join(run[:i]), b"".join(run[i + 1:])))
                state.update(child)
            parents.append(state.hexdigest().encode())
        floors.append(slots)
        digests = parents
    return floors


def _slots_to_top(nodes: pa.Table) -> list[list[tuple]]:
    """For each node, in order of place, its slots in all parents of the block."""
    digests = [d.encode() for d in nodes.column("digest").to_pylist()]
    floors = _kept_states(digests, _levels(nodes.column("size")[0].as_py()))
    return [[slots[i // RUN ** level] for level, slots in enumerate(floors)] for i in range(len(digests))]


def _hand_down(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """The siblings on the way from each node to the root, for the block below that node."""
    nodes = nodes.sort_by("place")
    left, right, subroot = (above.column(c)[0].as_py() for c in ("left", "right", "subroot"))
    slots, texts = _slots_to_top(nodes), pa.list_(pa.string())
    return pa.table({
        "of_key": nodes.column("of_key"), "of_block": nodes.column("of_block"),
        "left": pa.array([[s[1].decode() for s in own] + left for own in slots], texts),
        "right": pa.array([[s[2].decode() for s in own] + right for own in slots], texts),
        "subroot": pa.array([own or subroot for own in nodes.column("subroot").to_pylist()], pa.string())})


def _fold_block(nodes: pa.Table, above: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("place")
    left, right = ([s.encode() for s in above.column(c)[0].as_py()] for c in ("left", "right"))
    higher = [(sha256(a), a, b) for a, b in zip(left, right)]
    siblings_above = b"".join(a + b for a, b in zip(left, right))
    proofs, roots = [], []
    for digest, slots in zip(nodes.column("current").to_pylist(), _slots_to_top(nodes)):
        proofs.append(sha256(b"".join(a + b for _, a, b in slots) + siblings_above).hexdigest())
        digest = digest.encode()
        for kept, _, after in slots + higher:
            state = kept.copy()
            state.update(digest + after)
            digest = state.hexdigest().encode()
        roots.append(digest.decode())
    return pa.table({"doc_id": nodes.column("doc_id"), "leaf": nodes.column("digest"),
                     "subroot": pa.array([above.column("subroot")[0].as_py()] * len(nodes), pa.string()),
                     "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(roots, pa.string())})


def fold_rows(tree: Tree) -> DataFrame:
    """Each row's proof, and the root that its ``current`` digest leads to.

    (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified): ``proof_sha256`` is the
    digest of all siblings on the way to the root, ``verified`` whether the row is unchanged.
    """
    spark = tree.floors[0].sparkSession
    above = spark.createDataFrame([("", 0, [], [], None)] if tree.root else [], _PATH)
    for level in range(len(tree.floors) - 1, -1, -1):
        work, schema = (_hand_down, _PATH) if level else (_fold_block, _PROOF)
        above = (tree.floors[level].groupBy("key", "block").cogroup(above.groupBy("of_key", "of_block"))
                 .applyInArrow(work, schema))
        above = stored(above, "tree-paths") if level else above
    root = F.lit(tree.root).cast("string")
    return above.select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
                        (F.col("folded_root") == root).alias("verified"))


def dataset_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Proofs of all documents, checked against copies of which every second lost its line ends.

    The altered copies show that a changed row is found: they fold to another root, unless
    their text had no line end to lose.
    """
    docs = documents(spark, base_dir)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit("")))
    columns = [F.col(c) for c in ROW_COLUMNS]
    altered = row_digest([*columns[:-1], changed.otherwise(F.col("text"))])
    return fold_rows(build_tree(docs.select("doc_id", "source", row_digest(columns).alias("digest"),
                                            altered.alias("current"))))
