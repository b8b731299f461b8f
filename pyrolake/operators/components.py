"""Connected components of a graph held as an edge DataFrame.

Alternating large-star and small-star rounds: in a large-star round every
vertex points its larger neighbours at the smallest vertex it knows, in a
small-star round it points its smaller neighbours and itself there.  Both keep
components intact, and together they turn every component into a star around
its smallest id within a number of rounds that grows with the logarithm of
the graph's size, not with the length of its chains.

Each round is written to the shared folder as Parquet and read back.  That
cuts lineage, so a lost executor costs one round, and gives the next round
true sizes to plan with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyrolake.session import work_dir

# Edges that one task joins at a time; bounds its memory.
BLOCK_EDGES = 1_000_000


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("root"))
    return (both.join(smallest, "src").where(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.col("root").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from the larger to the smaller vertex, and so does the result."""
    smallest = edges.groupBy("src").agg(F.min("dst").alias("root"))
    moved = (edges.join(smallest, "src").where(F.col("dst") != F.col("root"))
             .select(F.col("dst").alias("src"), F.col("root").alias("dst")))
    return moved.unionByName(smallest.select("src", F.col("root").alias("dst"))).distinct()


def component_stars(edges: DataFrame) -> DataFrame:
    """(id, component) for every vertex with a smaller vertex in its component.

    ``edges`` has ``src`` and ``dst`` (undirected; self-loops, repeats and NULLs
    are harmless).  A vertex that is missing from the result is the smallest of
    its component, or has no edge.
    """
    spark = edges.sparkSession

    def stored(df: DataFrame) -> tuple[DataFrame, tuple]:
        path = work_dir(spark, "components")
        df.write.parquet(path)
        back = spark.read.schema("src long, dst long").parquet(path)
        mark = back.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
        return back, tuple(mark)

    stars, mark = stored(edges.select(F.greatest("src", "dst").cast("long").alias("src"),
                                      F.least("src", "dst").cast("long").alias("dst"))
                         .where(F.col("src") > F.col("dst")).distinct())
    while mark[0]:
        stars, now = stored(_small_star(_large_star(stars)))
        if now == mark:
            break
        mark = now
    return stars.select(F.col("src").alias("id"), F.col("dst").alias("component"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component) for every vertex; component is the smallest id in it.

    ``vertices`` has a long column ``id``; ``edges`` has ``src`` and ``dst``
    and may only name ids of ``vertices``.
    """
    return (vertices.select("id").distinct().join(component_stars(edges), "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def _joined(src: np.ndarray, dst: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
    """Each vertex of these edges with the smallest it is connected to by them, if that is another."""
    ids, first, at = np.unique(np.concatenate((src, dst)), return_index=True, return_inverse=True)
    a, b = at[:len(src)], at[len(src):]
    root = np.arange(len(ids))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    moved = root != np.arange(len(ids))
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[moved]), pa.array(ids[root[moved]]), pa.array(near[first[moved] % len(src)])],
        ["src", "dst", "near"])


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[list[np.ndarray]] = []
    waiting = 0
    for batch in batches:
        held.append([column.to_numpy() for column in batch.columns])
        waiting += batch.num_rows
        if waiting >= BLOCK_EDGES:
            yield _joined(*map(np.concatenate, zip(*held)))
            held, waiting = [], 0
    if waiting:
        yield _joined(*map(np.concatenate, zip(*held)))


def shortcut_edges(edges: DataFrame, *near: Column) -> DataFrame:
    """Fewer edges (src, dst) with the same components, for graphs whose edges are mostly local.

    Edges with equal ``near`` (a region, say) meet in one task, which replaces
    long chains among them by stars.  :func:`component_stars` then needs rounds
    only for what crosses regions.  Tasks join the edges they hold before the
    shuffle too, so a crowded region sends its vertices, not its edges.  A
    region with very many is joined in blocks, which meet in those rounds.
    """
    columns = "src long, dst long, near long"
    return (edges.where("src is not null and dst is not null")
            .select(F.col("src").cast("long"), F.col("dst").cast("long"), F.xxhash64(*near).alias("near"))
            .mapInArrow(_join_blocks, columns).repartition("near").mapInArrow(_join_blocks, columns)
            .select("src", "dst"))
