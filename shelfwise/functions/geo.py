"""Longitude bands.

Purchases are grouped into five fixed longitude bands of 72 degrees, plus a
sixth label for anything that is not a usable longitude. The edges are compared
directly as doubles; a bucketing function would move the closed upper edge 180
and values just below an edge into the wrong band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Area labels with their half-open longitude ranges [low, high), in degrees.
# The last band also includes its upper edge, 180. Everything else is Area6.
AREA_BANDS = [
    ("Area1", -180.0, -108.0),
    ("Area2", -108.0, -36.0),
    ("Area3", -36.0, 36.0),
    ("Area4", 36.0, 108.0),
    ("Area5", 108.0, 180.0),
]
OTHER_AREA = "Area6"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lon_is_valid(lon: str | Column = "location.lon") -> Column:
    """True when the longitude is a number within [-180, 180]; never NULL."""
    x = _col(lon)
    return F.coalesce(~F.isnan(x) & (x >= -180.0) & (x <= 180.0), F.lit(False))


def area_of(lon: str | Column = "location.lon") -> Column:
    """Area1 to Area5 by longitude band, Area6 for NULL, NaN or out-of-range values."""
    x = _col(lon)
    *half_open, (last_label, last_low, last_high) = AREA_BANDS
    expr = F.when(x.isNull() | F.isnan(x), F.lit(OTHER_AREA))
    for label, low, high in half_open:
        expr = expr.when((x >= low) & (x < high), F.lit(label))
    expr = expr.when((x >= last_low) & (x <= last_high), F.lit(last_label))
    return expr.otherwise(F.lit(OTHER_AREA))
