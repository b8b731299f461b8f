"""SQL fragments shared by the statements that restate jobs over the raw tables.

They are written for a generic SQL engine reading the tables as views of the
same names, and serve as independent statements of what a job returns.
"""

# acq_date at 00:00 plus HHMM as minutes (division truncates toward zero).
ACQ_DATETIME = ("CAST(acq_date AS TIMESTAMP) + "
                "to_minutes(CAST(acq_time // 100 * 60 + acq_time % 100 AS BIGINT))")

# MODIS percentage on the three-level scale (NULL is high).
MODIS_LEVEL = ("CASE WHEN confidence <= 40 THEN 'low' WHEN confidence < 100 THEN 'nominal' "
               "ELSE 'high' END")

# VIIRS label trimmed of Unicode white space, lower-cased, short forms read.
_TRIMMED = (r"lower(regexp_replace(confidence, '^[\x{09}-\x{0D}\x{85}\p{Z}]+|"
            r"[\x{09}-\x{0D}\x{85}\p{Z}]+$', '', 'g'))")
VIIRS_LEVEL = (f"CASE WHEN {_TRIMMED} IN ('l', 'low') THEN 'low' "
               f"WHEN {_TRIMMED} IN ('n', 'nominal') THEN 'nominal' "
               f"WHEN {_TRIMMED} IN ('h', 'high') THEN 'high' END")

# Both feeds in one long layout.
DETECTIONS = f"""
SELECT 'VIIRS' AS feed, latitude, longitude, bright_ti4 AS brightness_main,
  bright_ti5 AS brightness_second, scan, track, acq_date, acq_time, satellite,
  confidence, {VIIRS_LEVEL} AS level, version, frp, daynight, source_file
FROM viirs_detections
UNION ALL
SELECT 'MODIS', latitude, longitude, brightness, bright_t31, scan, track, acq_date, acq_time,
  satellite, CAST(confidence AS VARCHAR), {MODIS_LEVEL}, version, frp, daynight, source_file
FROM modis_detections
"""

# Both feeds normalized, in lake order.
HARMONIZED = f"""
SELECT latitude, longitude, bright_ti4, scan, track, satellite, confidence AS confidence_level,
  version, bright_ti5, frp, daynight, {ACQ_DATETIME} AS acq_datetime,
  CAST(NULL AS DOUBLE) AS brightness, CAST(NULL AS DOUBLE) AS bright_t31
FROM viirs_detections
UNION ALL
SELECT latitude, longitude, CAST(NULL AS DOUBLE), scan, track, satellite, {MODIS_LEVEL},
  version, CAST(NULL AS DOUBLE), frp, daynight, {ACQ_DATETIME}, brightness, bright_t31
FROM modis_detections
"""

# 0.1-degree cell index of a coordinate fixed to 1e-5 degree units.
def cell(expr: str) -> str:
    return f"CAST(floor(CAST(round({expr} * 100000) AS BIGINT) / 10000) AS INTEGER)"


VALID_COORDS = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"

# Inclusive region box, antimeridian-aware; d is the detection, r the region.
IN_BOX = ("(d.latitude BETWEEN r.min_lat AND r.max_lat AND "
          "(CASE WHEN r.min_lon <= r.max_lon THEN d.longitude BETWEEN r.min_lon AND r.max_lon "
          "ELSE d.longitude >= r.min_lon OR d.longitude <= r.max_lon END))")

# Lake rows with the brightness text read as double.
TYPED_LAKE = """
SELECT latitude, longitude, TRY_CAST(bright_ti4 AS DOUBLE) AS bright_ti4, scan, track, satellite,
  confidence_level, version, TRY_CAST(bright_ti5 AS DOUBLE) AS bright_ti5, frp, daynight,
  acq_datetime, TRY_CAST(brightness AS DOUBLE) AS brightness,
  TRY_CAST(bright_t31 AS DOUBLE) AS bright_t31
FROM lake_detections
"""


def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Great-circle distance in km on a sphere of radius 6371.0."""
    return (f"(2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
            f"cos(radians({lat1})) * cos(radians({lat2})) * "
            f"pow(sin(radians({lon2} - {lon1}) / 2), 2)))))")
