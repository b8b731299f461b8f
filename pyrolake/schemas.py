"""Declared schemas of the two fire-detection feeds and of the analysis lake.

Both instruments deliver 13 columns that differ only in the two brightness
bands and in the type of ``confidence``.  A :class:`FeedSpec` captures those
differences as data so that one normalizer serves both feeds, in batch and in
streaming jobs alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Lake column order: the VIIRS layout followed by the two MODIS bands.
LAKE_COLUMNS = (
    "latitude", "longitude", "bright_ti4", "scan", "track", "satellite",
    "confidence_level", "version", "bright_ti5", "frp", "daynight",
    "acq_datetime", "brightness", "bright_t31",
)

# The four brightness bands; an older writer stored them as text.
BRIGHTNESS_COLUMNS = ("bright_ti4", "bright_ti5", "brightness", "bright_t31")

_D = T.DoubleType()
_S = T.StringType()

LAKE_SCHEMA = T.StructType([
    T.StructField(name, {
        "satellite": _S, "confidence_level": _S, "version": _S, "daynight": _S,
        "acq_datetime": T.TimestampNTZType(),
    }.get(name, _D), True)
    for name in LAKE_COLUMNS
])


def _raw_schema(main_band: str, second_band: str, confidence_type: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField("latitude", _D), T.StructField("longitude", _D),
        T.StructField(main_band, _D), T.StructField("scan", _D),
        T.StructField("track", _D), T.StructField("acq_date", T.DateType()),
        T.StructField("acq_time", T.IntegerType()), T.StructField("satellite", _S),
        T.StructField("confidence", confidence_type), T.StructField("version", _S),
        T.StructField(second_band, _D), T.StructField("frp", _D),
        T.StructField("daynight", _S),
    ])


@dataclass(frozen=True)
class FeedSpec:
    """What distinguishes one instrument's feed from the other.

    ``main_band``/``second_band`` are the feed's own brightness columns and
    ``other_bands`` the other instrument's, which the normalizer appends as
    NULLs.  ``confidence_is_percent`` selects how confidence becomes
    ``confidence_level``: MODIS reports a percentage, VIIRS a label.
    """

    name: str
    main_band: str
    second_band: str
    other_bands: tuple[str, str]
    confidence_is_percent: bool
    raw_schema: T.StructType

    @property
    def raw_columns(self) -> tuple[str, ...]:
        return tuple(self.raw_schema.fieldNames())

    @property
    def normalized_columns(self) -> tuple[str, ...]:
        """Column order of the feed's own clean zone."""
        if self.confidence_is_percent:
            # timestamp, then the level, then the padding columns are appended
            kept = [c for c in self.raw_columns if c not in ("acq_date", "acq_time", "confidence")]
            return tuple(kept + ["acq_datetime", "confidence_level", *self.other_bands])
        kept = [("confidence_level" if c == "confidence" else c)
                for c in self.raw_columns if c not in ("acq_date", "acq_time")]
        return tuple(kept + ["acq_datetime", *self.other_bands])


VIIRS = FeedSpec(
    name="VIIRS", main_band="bright_ti4", second_band="bright_ti5",
    other_bands=("brightness", "bright_t31"), confidence_is_percent=False,
    raw_schema=_raw_schema("bright_ti4", "bright_ti5", T.StringType()),
)

MODIS = FeedSpec(
    name="MODIS", main_band="brightness", second_band="bright_t31",
    other_bands=("bright_ti4", "bright_ti5"), confidence_is_percent=True,
    raw_schema=_raw_schema("brightness", "bright_t31", T.IntegerType()),
)

FEEDS = {spec.name: spec for spec in (VIIRS, MODIS)}


def type_name(data_type: T.DataType) -> str:
    """Short SQL name of a Spark type (``double``, ``timestamp_ntz`` ...)."""
    return data_type.simpleString()
