"""Column expressions shared by the analyses: money, percentages, areas, time, text."""

from shelfwise.functions.geo import AREA_BANDS, area_of, lon_is_valid
from shelfwise.functions.money import exact_ratio, money, percent, revenue, unit_price
from shelfwise.functions.text import standardize_code
from shelfwise.functions.time import utc_date, utc_hour, week_start

__all__ = [
    "AREA_BANDS",
    "area_of",
    "lon_is_valid",
    "exact_ratio",
    "money",
    "percent",
    "revenue",
    "unit_price",
    "standardize_code",
    "utc_date",
    "utc_hour",
    "week_start",
]
