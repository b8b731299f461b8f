"""Attributing detections to named areas given as bounding boxes.

Spark has no range join, so boxes are cut into fixed-size tiles and the join
becomes an equi-join on the tile key followed by the exact box test.  The
tiled area table grows with the number and size of boxes, not with the data.
Spark picks the join from its own size statistics, and adaptive execution
splits tiles that hold a hot spot.

A detection is counted once per area *group*: a group may hold several boxes
(a region and all regions below it in the hierarchy), and a detection inside
two boxes of one group still matches that group once, because the group's
boxes are gathered per tile before the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyrolake.functions.geo import in_box
from pyrolake.session import stored


def _tile(coordinate: Column, tile_deg: float) -> Column:
    """The tile of a coordinate; those beyond the globe's range share the outermost tiles."""
    inside = F.greatest(F.lit(-180.0), F.least(F.lit(180.0), coordinate))
    return F.floor(inside / F.lit(tile_deg)).cast("int")


def box_tiles(boxes: DataFrame, group_col: str, tile_deg: float = 1.0) -> DataFrame:
    """One row per (group, tile) with the group's boxes that overlap the tile.

    ``boxes`` has ``group_col`` and min_lat, max_lat, min_lon, max_lon.  A box
    with ``min_lon > max_lon`` crosses the antimeridian and covers both ends;
    a box with ``min_lat > max_lat`` covers nothing.
    """
    lat_tiles = F.sequence(_tile(F.col("min_lat"), tile_deg), _tile(F.col("max_lat"), tile_deg))
    east = F.sequence(_tile(F.col("min_lon"), tile_deg), _tile(F.lit(180.0), tile_deg))
    west = F.sequence(_tile(F.lit(-180.0), tile_deg), _tile(F.col("max_lon"), tile_deg))
    lon_tiles = F.when(F.col("min_lon") <= F.col("max_lon"),
                       F.sequence(_tile(F.col("min_lon"), tile_deg),
                                  _tile(F.col("max_lon"), tile_deg))) \
        .otherwise(F.array_distinct(F.concat(east, west)))
    box = F.struct("min_lat", "max_lat", "min_lon", "max_lon")
    return (boxes.where(F.col("min_lat") <= F.col("max_lat"))
            .select(group_col, box.alias("box"), F.explode(lat_tiles).alias("tile_lat"),
                    lon_tiles.alias("lon_tiles"))
            .select(group_col, "box", "tile_lat", F.explode("lon_tiles").alias("tile_lon"))
            .groupBy(group_col, "tile_lat", "tile_lon")
            .agg(F.collect_list("box").alias("boxes")))


def attribute_to_areas(df: DataFrame, boxes: DataFrame, group_col: str = "region_id",
                       tile_deg: float = 1.0) -> DataFrame:
    """Rows of ``df`` paired with every area group holding them.

    ``df`` needs latitude and longitude; rows with NULL coordinates match
    nothing.  Output: the columns of ``df`` plus ``group_col``, once per
    (row, group) containing the row.
    """
    tiles = box_tiles(boxes, group_col, tile_deg)
    keyed = (df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
             .withColumns({"tile_lat": _tile(F.col("latitude"), tile_deg),
                           "tile_lon": _tile(F.col("longitude"), tile_deg)}))
    inside = F.exists("boxes", lambda b: in_box(F.col("latitude"), F.col("longitude"),
                                                b["min_lat"], b["max_lat"],
                                                b["min_lon"], b["max_lon"]))
    return (keyed.join(tiles, ["tile_lat", "tile_lon"])
            .where(inside)
            .drop("tile_lat", "tile_lon", "boxes"))


def attribute_to_regions(df: DataFrame, regions: DataFrame, tile_deg: float = 1.0) -> DataFrame:
    """Rows of ``df`` with ``region_id``, once per region whose box holds them."""
    boxes = regions.select("region_id", "min_lat", "max_lat", "min_lon", "max_lon")
    return attribute_to_areas(df, boxes, "region_id", tile_deg)


def region_roots(regions: DataFrame) -> DataFrame:
    """(region_id, root_id): the region reached by following parent_id upward.

    The walk stops at a NULL parent or a parent id that is not a region.
    Pointer jumping doubles the distance covered per round, until no region
    moves.  Regions whose parents form a circle have no root and raise.
    """
    ids = regions.select(F.col("region_id").alias("up"), F.lit(True).alias("known"))
    first = (regions.select("region_id", F.col("parent_id").alias("up")).join(ids, "up", "left")
             .select("region_id", F.when(F.col("known"), F.col("up")).alias("up")))
    parents = stored(first, "region-parents")
    tops = parents.where("up is null").select(F.col("region_id").alias("up"))
    walk = parents.select("region_id", F.coalesce("up", "region_id").alias("up"))
    steps, n_regions = 1, parents.count()
    while not walk.join(tops, "up", "left_anti").isEmpty():
        if steps > n_regions:
            raise ValueError("the parents of some regions form a circle")
        hop = walk.select(F.col("region_id").alias("up"), F.col("up").alias("next"))
        walk = stored(walk.join(hop, "up").select("region_id", F.col("next").alias("up")), "region-roots")
        steps *= 2
    return walk.select("region_id", F.col("up").alias("root_id"))
