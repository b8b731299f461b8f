"""Near-duplicate embedding vectors by random cells.

Vectors are dealt into cells of about a thousand, each around a vector drawn
from the table, and compared with all others of their cell.  Dense regions get
as many more cells as they hold vectors, and are told apart by what is left
after subtracting their mean.  A pair that one deal separates meets in another.
How many deals that takes depends on the number of vectors and how dense they
lie, so it is measured: deals are added until they bring together all but one
in a thousand of made-up pairs that are just similar enough and lie in the
densest direction.  A table of one cell is compared whole.

The number of cells is bounded, and with it what the driver draws and all tasks
share.  Beyond it cells grow with the table, and the task that holds a large
cell deals its vectors again, by the same rule.

The number of links is counted afterwards: inside each group, in blocks of
bounded size, by exact cosines.  Vectors that are equal byte for byte are
compared once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrolake.operators.components import component_stars
from pyrolake.session import stored

MIN_COSINE = 0.9
CELL_VECTORS = 1_024
# Cells a deal may have, and vectors a cell may hold before its task deals them again.
MAX_CELLS = 8_192
WHOLE_CELL_VECTORS = 16_384
BRANCHES = 64
PROBES = 4_096
DEALS_AT_ONCE = 4
MISSED = 0.001
BLOCK_VECTORS = 2_048


def _unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _by_size(column: pa.Array) -> Iterator[np.ndarray]:
    """Rows whose vectors have the same number of components; others have no cosine."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        yield np.flatnonzero(sizes == size)


def _marked(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector, same): ``same`` is a digest of a usable vector, NULL for one that links with nothing."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = []
            for vector in batch.column("vector").to_pylist():
                row = np.array([np.nan] if vector is None or None in vector else vector, dtype=np.float64)
                usable = np.isfinite(row).all() and row.any()
                same.append(xxhash.xxh3_128_digest(row.tobytes()) if usable else None)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(same, pa.binary())],
                                             ["vec_id", "vector", "same"])

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("vector")).mapInArrow(
        read, "vec_id long, vector array<double>, same binary")


@dataclass
class Branch:
    """Splits vectors among directions from a centre; ``below`` has the branch or the cell's number for each."""

    centre: np.ndarray
    directions: np.ndarray
    below: list[Branch | int]

    def nearest(self, rows: np.ndarray) -> np.ndarray:
        return ((rows - self.centre) @ self.directions.T).argmax(axis=1)

    def cells(self, rows: np.ndarray) -> np.ndarray:
        side = self.nearest(rows)
        found = np.empty(len(rows), dtype=np.int64)
        order = np.argsort(side, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(side[order])) + 1) if len(rows) else []:
            below = self.below[side[at[0]]]
            found[at] = below if isinstance(below, int) else below.cells(rows[at])
        return found


def grow(pivots: np.ndarray, first: int = 0) -> tuple[Branch | int, int]:
    """Branches with about one cell for each pivot, numbered from ``first``, and the next free number."""
    away = pivots - pivots.mean(axis=0)
    away = away[np.linalg.norm(away, axis=1) > 1e-6][:BRANCHES]
    if len(away) < 2:
        return first, first + 1
    branch = Branch(pivots.mean(axis=0), away / np.linalg.norm(away, axis=1, keepdims=True), [])
    side = branch.nearest(pivots)
    for k in range(len(away)):
        inside = pivots[side == k]
        below, first = grow(inside, first) if 1 < len(inside) < len(pivots) else (first, first + 1)
        branch.below.append(below)
    return branch, first


def plan_deals(pool: np.ndarray, n_cells: int, min_cosine: float) -> list[Branch]:
    """As many deals into ``n_cells`` cells as similar pairs need to meet; ``pool`` is a random part of the vectors."""
    rng = np.random.default_rng(len(pool))
    ones = pool[:PROBES]
    cosines = ones @ ones.T
    cosines[cosines >= min_cosine] = -1
    others = ones[cosines.argmax(axis=1)]
    others = others - (others * ones).sum(axis=1, keepdims=True) * ones + rng.normal(size=ones.shape) * 1e-6
    others *= np.sqrt(1 - min_cosine ** 2) / np.linalg.norm(others, axis=1, keepdims=True)
    others += min_cosine * ones
    apart, deals = np.ones(len(ones), dtype=bool), []
    while apart.mean() > MISSED:
        deal, _ = grow(pool[rng.choice(len(pool), min(n_cells, len(pool)), replace=False)])
        if isinstance(deal, int):  # all pivots point the same way
            return []
        deals.append(deal)
        apart &= deal.cells(ones) != deal.cells(others)
    return deals


def linked(unit: np.ndarray, min_cosine: float) -> np.ndarray:
    """For each row the first row that it is linked with, directly or through others."""
    group = np.arange(len(unit))
    for a in range(0, len(unit), CELL_VECTORS):
        near = unit[a:a + CELL_VECTORS] @ unit[a:].T >= min_cosine
        for i in np.flatnonzero(near.sum(axis=1) > 1):
            groups = group[a:][near[i]]
            if (groups != groups[0]).any():
                groups = np.unique(np.append(groups, group[a + i]))
                group[np.isin(group, groups)] = groups[0]
    return group


def linked_pairs(unit: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that join all linked rows of a cell; a large cell is dealt into smaller ones."""
    deals = []
    if len(unit) > WHOLE_CELL_VECTORS:
        n_cells = -(-len(unit) // CELL_VECTORS)
        deals = plan_deals(np.random.default_rng(len(unit)).permutation(unit), n_cells, min_cosine)
    if not deals:
        first = linked(unit, min_cosine)
        joined = np.flatnonzero(first != np.arange(len(unit)))
        return joined, first[joined]
    src, dst = [], []
    for deal in deals:
        cells = deal.cells(unit)
        order = np.argsort(cells, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(cells[order])) + 1):
            first = at[linked(unit[at], min_cosine)]
            src.append(at[first != at])
            dst.append(first[first != at])
    pairs = np.unique(np.stack([np.concatenate(src), np.concatenate(dst)]), axis=1)
    return pairs[0], pairs[1]


def similar_pairs(distinct: DataFrame, min_cosine: float) -> DataFrame:
    """(src, dst) ids that join all vectors linked by at least ``min_cosine``, directly or through others."""
    deals: dict[int, list[Branch]] = {}
    size = F.size("vector")
    for width, n in distinct.groupBy(size).count().where(F.col("count") > 2 * CELL_VECTORS).collect():
        n_cells = min(-(-n // CELL_VECTORS), MAX_CELLS)
        share = min(1.0, 1.2 * (PROBES + 4 * n_cells) / n)
        pool = distinct.where(size == width).sample(share, seed=1).select("vector").toArrow().column(0)
        pool = _unit_rows(pool.combine_chunks())
        if planned := plan_deals(np.random.default_rng(width).permutation(pool), n_cells, min_cosine):
            deals[width] = planned
    found = [stored(_pairs_of_deals(distinct, min_cosine, {width: d[k:k + DEALS_AT_ONCE] for width, d in deals.items()},
                                    whole=k == 0), "vector-pairs")
             for k in range(0, max([1, *map(len, deals.values())]), DEALS_AT_ONCE)]
    return reduce(DataFrame.unionByName, found).distinct()


def _pairs_of_deals(distinct: DataFrame, min_cosine: float, deals: dict[int, list[Branch]], whole: bool) -> DataFrame:
    """Pairs that some deals bring together; with ``whole``, vectors of lengths without deals are one cell."""
    shared = distinct.sparkSession.sparkContext.broadcast(deals)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in _by_size(batch.column("vector")):
                part = batch.take(pa.array(at))
                rows = _unit_rows(part.column("vector"))
                width = rows.shape[1]
                for turn, branch in enumerate(shared.value.get(width, [None] * whole)):
                    cells = branch.cells(rows) if branch else np.zeros(len(at), dtype=np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), width)), pa.array(cells << 16 | turn), *part.columns],
                        ["width", "key", "vec_id", "vector"])

    def compare(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        ids, vectors = rows.column("vec_id").to_numpy(), rows.column("vector").chunk(0)
        src, dst = [], []
        for at in _by_size(vectors):
            one, other = linked_pairs(_unit_rows(vectors.take(pa.array(at))), min_cosine)
            src.append(ids[at[one]])
            dst.append(ids[at[other]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(src)), pa.array(np.concatenate(dst))], ["src", "dst"])

    dealt = distinct.select("vec_id", "vector").mapInArrow(
        deal, "width long, key long, vec_id long, vector array<double>")
    return (dealt.repartition("width", "key").sortWithinPartitions("key", "width")
            .mapInArrow(_each_key(compare), "src long, dst long"))


def _each_key(decide: Callable[[pa.Table], pa.RecordBatch]):
    """Apply ``decide`` to all rows of a key at a time; rows come sorted by ``key``."""
    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                if held and held[-1].column("key")[0].as_py() != keys[a]:
                    yield decide(pa.Table.from_batches(held))
                    held = []
                if b > a:
                    held.append(batch.slice(a, b - a))
        if held:
            yield decide(pa.Table.from_batches(held))

    return stream


def count_links(grouped: DataFrame, min_cosine: float) -> DataFrame:
    """(vec_id, partners) from rows (vec_id, vector, copies, component): copies of other linked vectors."""
    def decide(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        asks, answers = (rows.column(c).to_numpy() for c in ("asks", "answers"))
        ids, copies = rows.column("vec_id").to_numpy(), rows.column("copies").to_numpy()
        vectors, links = rows.column("vector").chunk(0), np.zeros(len(ids), dtype=np.int64)
        for at in _by_size(vectors):
            unit = _unit_rows(vectors.take(pa.array(at)))
            ask, answer = at[asks[at]], at[answers[at]]
            near = unit[asks[at]] @ unit[answers[at]].T >= min_cosine
            near &= ids[ask][:, None] != ids[answer][None]
            links[ask] = near @ copies[answer]
        return pa.RecordBatch.from_arrays([pa.array(ids[asks]), pa.array(links[asks])], ["vec_id", "partners"])

    sizes = grouped.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    # block a asks and block b answers, for all a and b; a vector belongs to its own row and column of these
    places = F.array_distinct(F.concat(F.transform(every, lambda b: F.struct(own.alias("a"), b.alias("b"))),
                                       F.transform(every, lambda a: F.struct(a.alias("a"), own.alias("b")))))
    spread = (grouped.join(sizes, "component").withColumn("own", own).withColumn("place", F.explode(places))
              .select(F.format_string("%d %d %d", "component", "place.a", "place.b").alias("key"),
                      (F.col("place.a") == F.col("own")).alias("asks"),
                      (F.col("place.b") == F.col("own")).alias("answers"), "vec_id", "copies", "vector"))
    return (spread.repartition("key").sortWithinPartitions("key")
            .mapInArrow(_each_key(decide), "vec_id long, partners long")
            .groupBy("vec_id").agg(F.sum("partners").alias("partners")))


def similar_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    Vectors that are NULL, zero or hold NULL, infinite or NaN components, and
    those without vec_id, have no links and stay.
    """
    marked = stored(_marked(vectors), "vectors")
    usable = marked.where("same is not null and vec_id is not null")
    distinct = stored(usable.groupBy("same").agg(
        F.min(F.struct("vec_id", "vector")).alias("first"), F.count(F.lit(1)).alias("copies"))
        .select("same", "first.*", "copies"), "distinct-vectors")
    stars = component_stars(similar_pairs(distinct, min_cosine))
    grouped = stored(distinct.join(stars, F.col("vec_id") == F.col("id"), "left")
                     .withColumn("component", F.coalesce("component", "vec_id")).drop("id"), "vector-groups")
    counted = count_links(grouped.select("vec_id", "vector", "copies", "component"), min_cosine)
    known = (grouped.select("same", "vec_id", "copies", F.col("component").alias("component_id"))
             .join(counted, "vec_id").select("same", "component_id", (F.col("partners") + F.col("copies") - 1).alias("n")))
    return (marked.select("vec_id", F.when(F.col("vec_id").isNotNull(), F.col("same")).alias("same"))
            .join(known, "same", "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def vector_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group and number of links of every embedding."""
    return similar_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
