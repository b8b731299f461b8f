"""Proximity analyses: static heat sources, cross-sensor coincidences, fire events.

All distances are great-circle kilometres on a 6371.0 km sphere.  Joins go
through :func:`pyrolake.operators.proximity.proximity_join`, so no job
compares all pairs of points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyrolake.functions.confidence import canonical_viirs_label, modis_confidence_level
from pyrolake.functions.geo import KM_PER_DEGREE
from pyrolake.functions.time import acquisition_datetime, date_to_epoch
from pyrolake.operators.components import connected_components, shortcut_edges
from pyrolake.operators.normalize import normalize
from pyrolake.operators.proximity import cell_degrees, proximity_join
from pyrolake.plans import sql
from pyrolake.schemas import LAKE_COLUMNS, MODIS, VIIRS
from pyrolake.session import stored, work_dir
from pyrolake.tables import detections, read_feed, read_table

SEARCH_KM = 10.0


def _sources(spark: SparkSession, base_dir: str, radius=None) -> DataFrame:
    src = read_table(spark, base_dir, "static_sources")
    return src.select("source_id", "kind", F.col("latitude").alias("p_lat"),
                      F.col("longitude").alias("p_lon"),
                      (F.col("radius_km") if radius is None else F.lit(float(radius))).alias("p_r"),
                      "first_seen", "last_seen")


def _max_radius(sources: DataFrame) -> float:
    value = sources.agg(F.max("p_r")).first()[0]
    return float(value or 0.0)


def harmonized_with_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Harmonized rows in lake order plus the raw acquisition date ``_acq_date``."""
    v = normalize(read_feed(spark, base_dir, VIIRS), VIIRS, keep=["acq_date"])
    m = normalize(read_feed(spark, base_dir, MODIS), MODIS, keep=["acq_date"])
    cols = [*LAKE_COLUMNS, "_acq_date"]
    return v.select(*cols).unionByName(m.select(*cols))


def mask_static_sources(rows: DataFrame, sources: DataFrame, masked_path: str) -> DataFrame:
    """The rows away from every source active on their day; the others are written to ``masked_path``.

    ``rows`` carries latitude, longitude and ``_acq_date``; ``sources`` the
    columns of :func:`_sources`.  Rows with NULL coordinates are kept.  A masked row
    is written once, with the ``source_id`` of the nearest source that explains it and its distance.
    """
    build = rows.withColumns({"b_lat": F.col("latitude"), "b_lon": F.col("longitude"),
                              "_row": F.monotonically_increasing_id()})
    active = (F.col("first_seen") <= F.col("_acq_date")) & (
        F.col("last_seen").isNull() | (F.col("last_seen") >= F.col("_acq_date")))
    flagged = stored(proximity_join(sources, build, F.col("p_r"), max_radius_km=_max_radius(sources), how="left",
                                    condition=active, reference=True)
                     .select(*rows.columns, "_row", "source_id", "distance_km"), "flagged-detections")
    (flagged.where("source_id is not null").groupBy("_row")
     .agg(F.min_by(F.struct(*rows.columns, "source_id", "distance_km"), F.struct("distance_km", "source_id")).alias("r"))
     .select("r.*").write.parquet(masked_path))
    return flagged.where("source_id is null").select(*rows.columns)


def static_source_mask(spark: SparkSession, base_dir: str, masked_path: str | None = None) -> DataFrame:
    """Harmonized rows that are not explained by a known static heat source.

    The masked rows, with the source that explains them, are written to ``masked_path``, by
    default a new folder ``masked-detections-...`` below the session's checkpoint folder.
    """
    kept = mask_static_sources(harmonized_with_day(spark, base_dir), _sources(spark, base_dir),
                               masked_path or work_dir(spark, "masked-detections"))
    return kept.select(*LAKE_COLUMNS)


STATIC_SOURCE_MASK_SQL = f"""
WITH h AS (
  SELECT latitude, longitude, bright_ti4, scan, track, satellite, confidence AS confidence_level,
    version, bright_ti5, frp, daynight, {sql.ACQ_DATETIME} AS acq_datetime,
    CAST(NULL AS DOUBLE) AS brightness, CAST(NULL AS DOUBLE) AS bright_t31, acq_date
  FROM viirs_detections
  UNION ALL
  SELECT latitude, longitude, CAST(NULL AS DOUBLE), scan, track, satellite, {sql.MODIS_LEVEL},
    version, CAST(NULL AS DOUBLE), frp, daynight, {sql.ACQ_DATETIME}, brightness, bright_t31, acq_date
  FROM modis_detections)
SELECT {', '.join(LAKE_COLUMNS)} FROM h
WHERE NOT EXISTS (
  SELECT 1 FROM static_sources s
  WHERE s.first_seen <= h.acq_date AND (s.last_seen IS NULL OR s.last_seen >= h.acq_date)
    AND abs(s.latitude - h.latitude) <= s.radius_km / 100.0
    AND {sql.haversine('h.latitude', 'h.longitude', 's.latitude', 's.longitude')} <= s.radius_km)
"""


def _det_build(spark: SparkSession, base_dir: str) -> DataFrame:
    return (detections(spark, base_dir)
            .withColumns({"b_lat": F.col("latitude"), "b_lon": F.col("longitude")}))


def static_source_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per static source: detections within its radius (any date), their days and peak frp."""
    sources = _sources(spark, base_dir)
    hits = proximity_join(sources, _det_build(spark, base_dir), F.col("p_r"),
                          max_radius_km=_max_radius(sources), reference=True)
    per_source = (hits.groupBy("source_id")
                  .agg(F.count(F.lit(1)).alias("n_hits"),
                       F.count_distinct("acq_date").alias("n_days"), F.max("frp").alias("max_frp")))
    return (read_table(spark, base_dir, "static_sources").select("source_id", "kind")
            .join(per_source, "source_id", "left")
            .select("source_id", "kind", F.coalesce("n_hits", F.lit(0)).alias("n_hits"),
                    F.coalesce("n_days", F.lit(0)).alias("n_days"), "max_frp"))


STATIC_SOURCE_HITS_SQL = f"""
WITH d AS ({sql.DETECTIONS}),
hits AS (SELECT s.source_id, d.acq_date, d.frp FROM static_sources s JOIN d
  ON abs(s.latitude - d.latitude) <= s.radius_km / 100.0
  AND {sql.haversine('d.latitude', 'd.longitude', 's.latitude', 's.longitude')} <= s.radius_km)
SELECT s.source_id, s.kind, count(h.source_id) AS n_hits, count(DISTINCT h.acq_date) AS n_days,
  max(h.frp) AS max_frp
FROM static_sources s LEFT JOIN hits h ON h.source_id = s.source_id
GROUP BY s.source_id, s.kind
"""


def nearest_static_source(spark: SparkSession, base_dir: str,
                          search_km: float = SEARCH_KM) -> DataFrame:
    """Each detection within ``search_km`` of a static source, tagged with the nearest one.

    Ties go to the smaller source_id.  Rows get a scan-time id so repeated
    detections stay separate rows; only rows with a candidate are shuffled
    to pick the nearest.
    """
    sources = _sources(spark, base_dir, radius=search_km)
    build = _det_build(spark, base_dir).withColumn("_rid", F.monotonically_increasing_id())
    pairs = proximity_join(sources, build, search_km, reference=True)
    out = ["feed", "latitude", "longitude", "acq_date", "acq_time", "satellite", "frp"]
    best = F.min_by(F.struct(*out, "source_id", "distance_km"),
                    F.struct("distance_km", "source_id"))
    return pairs.groupBy("_rid").agg(best.alias("r")).select("r.*")


NEAREST_STATIC_SOURCE_SQL = f"""
WITH d AS (SELECT row_number() OVER () AS rid, * FROM ({sql.DETECTIONS}) x
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
c AS (SELECT d.*, s.source_id,
        {sql.haversine('d.latitude', 'd.longitude', 's.latitude', 's.longitude')} AS distance_km
      FROM d JOIN static_sources s ON abs(s.latitude - d.latitude) <= 0.1)
SELECT feed, latitude, longitude, acq_date, acq_time, satellite, frp,
  arg_min(source_id, (distance_km, source_id)) AS source_id, min(distance_km) AS distance_km
FROM c WHERE distance_km <= {SEARCH_KM}
GROUP BY rid, feed, latitude, longitude, acq_date, acq_time, satellite, frp
"""


def _epoch_minutes(ts) -> F.Column:
    return F.floor(date_to_epoch(ts) / F.lit(60)).cast("long")


def coincident_pairs(spark: SparkSession, base_dir: str, max_km: float = 1.0,
                     max_minutes: int = 30) -> DataFrame:
    """VIIRS/MODIS detection pairs close in space and time, with both levels."""
    v = read_feed(spark, base_dir, VIIRS)
    m = read_feed(spark, base_dir, MODIS)
    v_ts = acquisition_datetime("acq_date", "acq_time")
    build = v.select(F.col("latitude").alias("b_lat"), F.col("longitude").alias("b_lon"),
                     v_ts.alias("v_acq_datetime"), F.col("satellite").alias("v_satellite"),
                     canonical_viirs_label("confidence").alias("viirs_level")) \
        .withColumn("b_t", _epoch_minutes(F.col("v_acq_datetime")))
    probe = m.select(F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"),
                     acquisition_datetime("acq_date", "acq_time").alias("m_acq_datetime"),
                     F.col("satellite").alias("m_satellite"),
                     modis_confidence_level("confidence").alias("modis_level")) \
        .withColumn("p_t", _epoch_minutes(F.col("m_acq_datetime")))
    # a search touches 27 cells and times as large as its reach, but only about three of four times that size
    return proximity_join(probe, build, max_km, cell=cell_degrees(4 * max_km), time_tolerance=float(max_minutes),
                          time_bucket=4.0 * max_minutes) \
        .withColumn("minutes_apart", F.abs(F.col("b_t") - F.col("p_t")).cast("long"))


def sensor_coincidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of VIIRS and MODIS detections within 1 km and 30 minutes."""
    return coincident_pairs(spark, base_dir).select(
        F.col("b_lat").alias("v_latitude"), F.col("b_lon").alias("v_longitude"),
        "v_acq_datetime", "v_satellite",
        F.col("p_lat").alias("m_latitude"), F.col("p_lon").alias("m_longitude"),
        "m_acq_datetime", "m_satellite", "distance_km", "minutes_apart")


_PAIRS_SQL = f"""
WITH v AS (SELECT latitude, longitude, {sql.ACQ_DATETIME} AS ts, satellite,
             {sql.VIIRS_LEVEL} AS viirs_level FROM viirs_detections
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND acq_time IS NOT NULL),
m AS (SELECT latitude, longitude, {sql.ACQ_DATETIME} AS ts, satellite,
        {sql.MODIS_LEVEL} AS modis_level FROM modis_detections
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND acq_time IS NOT NULL),
p AS (SELECT v.latitude AS v_latitude, v.longitude AS v_longitude, v.ts AS v_acq_datetime,
        v.satellite AS v_satellite, m.latitude AS m_latitude, m.longitude AS m_longitude,
        m.ts AS m_acq_datetime, m.satellite AS m_satellite,
        {sql.haversine('v.latitude', 'v.longitude', 'm.latitude', 'm.longitude')} AS distance_km,
        CAST(abs(date_diff('minute', v.ts, m.ts)) AS BIGINT) AS minutes_apart,
        v.viirs_level, m.modis_level
      FROM v JOIN m ON m.latitude BETWEEN v.latitude - 0.01 AND v.latitude + 0.01
        AND m.ts BETWEEN v.ts - INTERVAL 30 MINUTE AND v.ts + INTERVAL 30 MINUTE)
"""

SENSOR_COINCIDENCE_SQL = _PAIRS_SQL + """
SELECT v_latitude, v_longitude, v_acq_datetime, v_satellite, m_latitude, m_longitude,
  m_acq_datetime, m_satellite, distance_km, minutes_apart FROM p WHERE distance_km <= 1.0
"""


def cross_sensor_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joint distribution of the two instruments' levels on coincident detections."""
    counts = (coincident_pairs(spark, base_dir).groupBy("viirs_level", "modis_level")
              .agg(F.count(F.lit(1)).alias("n_pairs")))
    return counts.withColumn("share", F.col("n_pairs") / F.sum("n_pairs").over(Window.partitionBy()))


CROSS_SENSOR_AGREEMENT_SQL = _PAIRS_SQL + """
SELECT viirs_level, modis_level, count(*) AS n_pairs,
  count(*) / sum(count(*)) OVER () AS share
FROM p WHERE distance_km <= 1.0 GROUP BY viirs_level, modis_level
"""

# Fire events -----------------------------------------------------------------

LINK_KM = 1.5
# Cells of 1 km on a side: any two points in one cell are at most 1.42 km apart,
# so nodes sharing a cell and a day (or adjacent days) are always linked.
_CELL_KM = 1.0
_CELL_DEG = _CELL_KM / KM_PER_DEGREE
_OFFSET = 1 << 16
# Regions whose blocks are joined in one task; few fires reach across their borders.
_REGION_DEG = 1.0


def event_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (latitude, longitude, acq_date) nodes with their row count, frp and block.

    A block is a 1 km cell on consecutive days with nodes, all linked by construction.  It is
    named by a number for its cell and first day.
    """
    nodes = (detections(spark, base_dir)
             .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
             .groupBy("latitude", "longitude", "acq_date")
             .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("frp").alias("frp")))
    cl = F.floor(F.col("latitude") / F.lit(_CELL_DEG)).cast("long")
    co = F.floor(F.col("longitude") / F.lit(_CELL_DEG)).cast("long")
    day = F.unix_date("acq_date").cast("long")
    nodes = nodes.withColumns({"cell": (cl + _OFFSET) * (2 * _OFFSET) + co + _OFFSET, "day": day})
    in_order = Window.partitionBy("cell").orderBy("day")
    follows = F.col("day") - F.lag("day").over(in_order) <= 1
    nodes = nodes.withColumn("begins", F.when(follows, None).otherwise(F.col("day")))
    # the frame holds all nodes of the same day, so each of them finds where their run of days begins
    begins = F.last("begins", ignorenulls=True).over(in_order.rangeBetween(Window.unboundedPreceding, 0))
    block = (begins + _OFFSET) * (4 * _OFFSET * _OFFSET) + F.col("cell")
    return stored(nodes.withColumn("block", block).drop("cell", "begins"), "event-blocks")


def event_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nodes with the connected component (a block id) of their fire event.

    Only node pairs from different blocks are tested by the distance join, and
    each region joins the blocks inside it before components are found on the
    block graph.
    """
    nodes = event_nodes(spark, base_dir)
    probe = nodes.select(F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"),
                         F.col("day").alias("p_t"), F.col("block").alias("p_block"))
    build = nodes.select(F.col("latitude").alias("b_lat"), F.col("longitude").alias("b_lon"),
                         F.col("day").alias("b_t"), F.col("block").alias("b_block"))
    once = (F.col("b_t") > F.col("p_t")) | (F.col("b_block") > F.col("p_block"))
    pairs = proximity_join(probe, build, LINK_KM, cell=cell_degrees(3 * LINK_KM), time_tolerance=1.0, later=True,
                           condition=(F.col("p_block") != F.col("b_block")) & once)
    edges = shortcut_edges(pairs.select(F.col("p_block").alias("src"), F.col("b_block").alias("dst"), "p_lat", "p_lon"),
                           F.floor(F.col("p_lat") / _REGION_DEG), F.floor(F.col("p_lon") / _REGION_DEG))
    blocks = nodes.select(F.col("block").alias("id")).distinct()
    labels = connected_components(blocks, edges)
    return nodes.join(labels.withColumnRenamed("id", "block"), "block")


def fire_event_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fire events: chains of detections within 1.5 km on the same or adjacent days."""
    nodes = event_components(spark, base_dir)
    first = F.min(F.struct("acq_date", "latitude", "longitude"))
    return (nodes.groupBy("component")
            .agg(first.alias("id"), F.count(F.lit(1)).alias("n_nodes"),
                 F.sum("n_rows").alias("n_rows"), F.min("acq_date").alias("first_day"),
                 F.max("acq_date").alias("last_day"), F.sum("frp").alias("total_frp"))
            .select(F.col("id.acq_date").alias("event_date"), F.col("id.latitude").alias("event_lat"),
                    F.col("id.longitude").alias("event_lon"), "n_nodes", "n_rows",
                    "first_day", "last_day", "total_frp"))


def event_daily_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fire event and day: new nodes, cumulative nodes and the day's centroid."""
    nodes = event_components(spark, base_dir)
    ids = (nodes.groupBy("component")
           .agg(F.min(F.struct("acq_date", "latitude", "longitude")).alias("id")))
    per_day = (nodes.groupBy("component", F.col("acq_date").alias("day"))
               .agg(F.count(F.lit(1)).alias("n_nodes"), F.avg("latitude").alias("centroid_lat"),
                    F.avg("longitude").alias("centroid_lon")))
    cum = F.sum("n_nodes").over(Window.partitionBy("component").orderBy("day")
                                .rowsBetween(Window.unboundedPreceding, 0))
    return (per_day.join(ids, "component").withColumn("cum_nodes", cum)
            .select(F.col("id.acq_date").alias("event_date"), F.col("id.latitude").alias("event_lat"),
                    F.col("id.longitude").alias("event_lon"), "day", "n_nodes", "cum_nodes",
                    "centroid_lat", "centroid_lon"))
