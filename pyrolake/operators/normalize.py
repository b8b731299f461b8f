"""Normalization of the two raw feeds into the lake layout.

Every step is a DataFrame-to-DataFrame function built from Catalyst
expressions; a chain of them collapses into a single ``Project`` so a feed
is normalized in the same pass that scans it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyrolake.functions.confidence import modis_confidence_level
from pyrolake.functions.time import acquisition_datetime, timestamp_text
from pyrolake.schemas import LAKE_COLUMNS, MODIS, VIIRS, FeedSpec


def derive_and_drop(df: DataFrame, exprs: Mapping[str, Column],
                    drop: Iterable[str] = ()) -> DataFrame:
    """Append computed columns, then remove consumed ones; the rest keep their order."""
    return df.withColumns(dict(exprs)).drop(*drop)


def add_acquisition_datetime(df: DataFrame, typed: bool = True) -> DataFrame:
    """Append ``acq_datetime`` built from ``acq_date`` and ``acq_time``; drop both.

    ``typed=False`` renders the instant as ``yyyy-MM-dd HH:mm:ss`` text.
    """
    ts = acquisition_datetime("acq_date", "acq_time")
    return derive_and_drop(df, {"acq_datetime": ts if typed else timestamp_text(ts)},
                           ["acq_date", "acq_time"])


def add_confidence_level(df: DataFrame, low_max: int = 40, high_min: int = 100,
                         null_label: str = "high") -> DataFrame:
    """Append ``confidence_level`` for a percentage ``confidence``; drop it."""
    level = modis_confidence_level("confidence", low_max, high_min, null_label)
    return derive_and_drop(df, {"confidence_level": level}, ["confidence"])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in place."""
    return df.withColumnsRenamed(dict(mapping))


def pad_null_columns(df: DataFrame, names: Iterable[str],
                     data_type: T.DataType | str = T.DoubleType()) -> DataFrame:
    """Append typed NULL columns (the other feed's bands)."""
    return df.withColumns({n: F.lit(None).cast(data_type) for n in names})


def normalize(df: DataFrame, spec: FeedSpec, typed: bool = True, keep: Iterable[str] = (),
              **level_options) -> DataFrame:
    """Raw feed rows to the feed's clean layout (13 columns in, 14 out).

    One output row per input row; nothing is filtered or deduplicated.  Extra
    input columns (such as ``source_file``) are dropped.  ``typed=False``
    gives text timestamps and text padding columns, the layout of the older
    clean zone.  ``keep`` names extra columns to carry along, prefixed ``_``.
    """
    carried = [F.col(c).alias(f"_{c}") for c in keep]
    out = df.select(*spec.raw_columns, *carried).transform(add_acquisition_datetime, typed)
    if spec.confidence_is_percent:
        out = out.transform(add_confidence_level, **level_options)
    else:
        out = out.transform(rename_columns, {"confidence": "confidence_level"})
    pad_type = T.DoubleType() if typed else T.StringType()
    return out.transform(pad_null_columns, spec.other_bands, pad_type)


def normalize_viirs(df: DataFrame, typed: bool = True) -> DataFrame:
    return normalize(df, VIIRS, typed)


def normalize_modis(df: DataFrame, typed: bool = True, **level_options) -> DataFrame:
    return normalize(df, MODIS, typed, **level_options)


def union_by_name(*frames: DataFrame) -> DataFrame:
    """UNION ALL matched by column name, in the first frame's column order.

    Duplicates are kept; a column missing on either side is an error.
    """
    if not frames:
        raise ValueError("union_by_name needs at least one DataFrame")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=False), frames)


def to_lake_layout(df: DataFrame) -> DataFrame:
    """Select the lake columns in lake order."""
    return df.select(*LAKE_COLUMNS)


def harmonize(viirs_raw: DataFrame, modis_raw: DataFrame) -> DataFrame:
    """Both raw feeds as one table in the lake layout, VIIRS rows first."""
    return union_by_name(to_lake_layout(normalize_viirs(viirs_raw)), normalize_modis(modis_raw))
