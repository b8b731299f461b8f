"""Column-level building blocks (JVM-side expressions, no Python UDFs)."""

from pyrolake.functions.confidence import (
    canonical_viirs_label, common_level, modis_confidence_level, threshold_bucket,
    unicode_trim,
)
from pyrolake.functions.geo import grid_cell, haversine_km, in_box, valid_coordinates
from pyrolake.functions.time import (
    acquisition_datetime, date_to_epoch, epoch_to_string, hhmm_minutes, hhmm_split,
    time_offset, timestamp_text,
)

__all__ = [
    "acquisition_datetime", "canonical_viirs_label", "common_level", "date_to_epoch",
    "epoch_to_string", "grid_cell", "haversine_km", "hhmm_minutes",
    "hhmm_split", "in_box", "modis_confidence_level", "threshold_bucket",
    "time_offset", "timestamp_text", "unicode_trim", "valid_coordinates",
]
