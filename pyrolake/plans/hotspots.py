"""Where fires gather: significance of hot spots on a grid, and zones by k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrolake.functions.geo import valid_coordinates
from pyrolake.plans import sql
from pyrolake.session import stored
from pyrolake.tables import detections

ZONES = 50
# Zones have settled when no centre moves by more than this many degrees.
SETTLED = 1e-9
MAX_ROUNDS = 1000
# Places that one task holds in memory at most, about.
TASK_PLACES = 250_000


def fire_hotspot_significance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Getis-Ord Gi* of fire days on half-degree cells: high where they cluster more than by chance."""
    return hotspot_scores(detections(spark, base_dir))


def hotspot_scores(rows: DataFrame) -> DataFrame:
    """(cell_lat, cell_lon, n_days, area_days, z_score) of each cell with a valid detection.

    ``n_days`` are the cell's days with detections, ``area_days`` those of the cell and of all
    that touch it, also across the antimeridian.  ``z_score`` compares their sum with what as
    many cells would have on average; it is NULL where all cells are alike.
    """
    half = F.floor(F.col("longitude") * 2)
    cells = stored(rows.where(valid_coordinates()).groupBy(
        F.floor(F.col("latitude") * 2).cast("int").alias("cell_lat"),
        F.when(half == 360, -360).otherwise(half).cast("int").alias("cell_lon"),
    ).agg(F.count_distinct("acq_date").alias("n_days")), "fire-cells")
    n, mean, spread = cells.agg(F.count(F.lit(1)), F.avg("n_days"), F.stddev_pop("n_days")).first()
    # every cell adds its days to itself and the eight around it
    around = F.array(*[F.struct((F.col("cell_lat") + a).alias("cell_lat"),
                                (F.pmod(F.col("cell_lon") + b + 360, F.lit(720)) - 360).alias("cell_lon"),
                                (F.col("n_days") if a == b == 0 else F.lit(None).cast("long")).alias("own"), "n_days")
                       for a in (-1, 0, 1) for b in (-1, 0, 1)])
    areas = (cells.select(F.inline(around)).groupBy("cell_lat", "cell_lon")
             .agg(F.max("own").alias("own"), F.sum("n_days").alias("area_days"), F.count(F.lit(1)).alias("k"))
             .where("own is not null"))
    k = F.col("k").cast("double")
    divisor = F.lit(spread) * F.sqrt((n * k - k * k) / F.lit(float(max(n - 1, 1))))
    return areas.select("cell_lat", "cell_lon", F.col("own").alias("n_days"), "area_days",
                        F.when(divisor > 0, (F.col("area_days") - k * F.lit(mean)) / divisor).alias("z_score"))


FIRE_HOTSPOT_SIGNIFICANCE_SQL = f"""
WITH c AS (SELECT CAST(floor(2 * latitude) AS INTEGER) AS cell_lat,
    CAST(floor(2 * CASE WHEN longitude = 180 THEN -180 ELSE longitude END) AS INTEGER) AS cell_lon,
    count(DISTINCT acq_date) AS n_days
  FROM ({sql.DETECTIONS}) d WHERE {sql.VALID_COORDS} GROUP BY 1, 2),
s AS (SELECT count(*) AS n, avg(n_days) AS m, stddev_pop(n_days) AS d FROM c),
a AS (SELECT c.cell_lat, c.cell_lon, c.n_days, CAST(sum(o.n_days) AS BIGINT) AS area_days, count(*) AS k
  FROM c JOIN c o ON abs(o.cell_lat - c.cell_lat) <= 1
    AND (abs(o.cell_lon - c.cell_lon) <= 1 OR abs(o.cell_lon - c.cell_lon) = 719)
  GROUP BY ALL)
SELECT cell_lat, cell_lon, n_days, area_days,
  CASE WHEN n > 1 AND d > 0 AND n > k
    THEN (area_days - k * m) / (d * sqrt((n * k - k * k) / CAST(n - 1 AS DOUBLE))) END AS z_score
FROM a, s
"""


def kmeans_fire_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fifty fire zones: k-means on the plain degrees of all detections with a valid position."""
    return fire_zones(detections(spark, base_dir))


def fire_zones(rows: DataFrame, zones: int = ZONES) -> DataFrame:
    """(zone_id, center_lat, center_lon, n_points) after k-means has converged.

    Every detection lies in the zone of its nearest centre (the smaller id if two are as near),
    and each centre is the mean of its detections.  Repeats count.  Equal positions are gathered
    first, so each round works on distinct places.  With fewer places than zones, each
    place is a zone.
    """
    spark = rows.sparkSession
    places = stored(rows.where(valid_coordinates()).groupBy("latitude", "longitude")
                    .agg(F.count(F.lit(1)).alias("n")), "fire-places")
    centres = [tuple(r) for r in places.select("latitude", "longitude").limit(zones + 1).collect()]
    if len(centres) > zones:
        vectors = place_vectors(places).cache()
        model = KMeans(k=zones, seed=1, maxIter=300, tol=1e-6, weightCol="n").fit(vectors)
        vectors.unpersist()
        centres = [tuple(map(float, c)) for c in model.clusterCenters()]
        # there may be fewer centres than asked for; the others start as empty zones
        centres += [(1e6, 1e6)] * (zones - len(centres))
    for _ in range(MAX_ROUNDS):
        centres.sort()
        found = _assigned(places, centres)
        moved = max((max(abs(f.lat - centres[z][0]), abs(f.lon - centres[z][1])) for z, f in found.items()), default=0)
        if moved <= SETTLED and len(found) == len(centres):
            return spark.createDataFrame([(z, *centres[z], found[z].n) for z in sorted(found)],
                                         "zone_id int, center_lat double, center_lon double, n_points long")
        # a zone without detections moves to the place that is farthest from its centre
        far = sorted(((f.farthest.d, f.farthest.latitude, f.farthest.longitude) for f in found.values()), reverse=True)
        spare = iter(far)
        centres = [(found[z].lat, found[z].lon) if z in found else next(spare, (0, *centres[z]))[1:]
                   for z in range(len(centres))]
    raise ArithmeticError(f"the zones still move after {MAX_ROUNDS} rounds")


def place_vectors(places: DataFrame, task_places: int = TASK_PLACES) -> DataFrame:
    """(features, n) of all places, dealt evenly to tasks if there are many.

    A few megabytes of a Parquet file hold millions of places, which take many times that in memory.
    """
    parts = -(-places.count() // task_places)
    dealt = places.repartition(parts) if parts > 1 else places
    return (VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(dealt)
            .select("features", "n"))


def _assigned(places: DataFrame, centres: list[tuple[float, float]]) -> dict:
    """For each zone with detections their number, mean position and farthest place."""
    if not centres:
        return {}
    near = F.array_min(F.transform(
        F.array(*[F.struct(F.lit(z).alias("z"), F.lit(a).alias("a"), F.lit(b).alias("b")) for z, (a, b) in enumerate(centres)]),
        lambda c: F.struct(((F.col("latitude") - c.a) * (F.col("latitude") - c.a)
                            + (F.col("longitude") - c.b) * (F.col("longitude") - c.b)).alias("d"), c.z.alias("z"))))
    rows = (places.withColumn("near", near).groupBy(F.col("near.z").alias("z"))
            .agg(F.sum("n").alias("n"), (F.sum(F.col("latitude") * F.col("n")) / F.sum("n")).alias("lat"),
                 (F.sum(F.col("longitude") * F.col("n")) / F.sum("n")).alias("lon"),
                 F.max(F.struct("near.d", "latitude", "longitude")).alias("farthest")))
    return {r.z: r for r in rows.collect()}
