"""Confidence on the common three-level scale.

MODIS reports confidence as a percentage, VIIRS as a label.  The lake keeps
the VIIRS label as received; analyses put both on one scale with
:func:`common_level`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pyrolake.functions._util import as_col

LEVELS = ("low", "nominal", "high")

# Accepted spellings of each VIIRS level after trimming and lower-casing.
LABEL_SPELLINGS = {"l": "low", "low": "low", "n": "nominal", "nominal": "nominal",
                   "h": "high", "high": "high"}


def threshold_bucket(value, low_max: int = 40, high_min: int = 100,
                     null_label: str = "high") -> Column:
    """First-match bucketing of a percentage.

    ``low`` up to and including ``low_max``, ``nominal`` below ``high_min``,
    ``high`` otherwise; NULL gets ``null_label``.  There is no range check, so
    -1 is ``low`` and 255 is ``high``.
    """
    v = as_col(value)
    return (F.when(v <= F.lit(low_max), F.lit("low"))
            .when(v < F.lit(high_min), F.lit("nominal"))
            .when(v.isNull(), F.lit(null_label))
            .otherwise(F.lit("high")))


def modis_confidence_level(confidence="confidence", low_max: int = 40, high_min: int = 100,
                           null_label: str = "high") -> Column:
    """MODIS percentage to ``low``/``nominal``/``high``; never NULL by default."""
    return threshold_bucket(confidence, low_max, high_min, null_label)


def unicode_trim(text) -> Column:
    """Remove Unicode white space at both ends of a string."""
    return F.regexp_replace(as_col(text), r"(?U)^\s+|\s+$", "")


def canonical_viirs_label(label="confidence") -> Column:
    """A VIIRS confidence spelling mapped to ``low``/``nominal``/``high``.

    Case and surrounding white space never matter; ``l``/``n``/``h`` are the
    short forms.  Anything else, NULL included, gives NULL.
    """
    key = F.lower(unicode_trim(label))
    mapping = F.create_map(*[F.lit(x) for kv in LABEL_SPELLINGS.items() for x in kv])
    return F.element_at(mapping, key)


def common_level(feed, confidence) -> Column:
    """Level on the common scale for a row of either feed.

    ``confidence`` holds the raw value as text for VIIRS rows or the
    percentage for MODIS rows.
    """
    f = as_col(feed)
    c = as_col(confidence)
    return (F.when(f == F.lit("MODIS"), modis_confidence_level(c.cast("int")))
            .otherwise(canonical_viirs_label(c.cast("string"))))
