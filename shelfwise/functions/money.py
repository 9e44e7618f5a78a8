"""Exact money and percentage arithmetic.

Prices arrive as doubles with binary noise (17.991000000000003) and NaN. Every
analysis first turns a price into an exact decimal rounded half-up to six
places, sums decimals (so the total does not depend on partitioning or on the
order rows are added in) and rounds only the final figure. Percentages are
computed with integer division and an explicit remainder test, which rounds
half away from zero without an intermediate rounding step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places kept for a unit price, and the type of one price and of sums
# of prices: 32 integer digits.
PRICE_SCALE = 6
PRICE_TYPE = "decimal(38,6)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unit_price(price: str | Column = "price") -> Column:
    """The price rounded half-up to six decimals as an exact decimal.

    NaN and NULL become NULL. A price that the decimal type cannot hold, such as
    infinity, fails the job: leaving it out would falsify sums without notice.
    """
    p = _col(price)
    return F.when(~F.isnan(p), F.round(p, PRICE_SCALE).cast(PRICE_TYPE))


def money(amount: str | Column, places: int = 2) -> Column:
    """Round an exact decimal amount half-up and return it as a double."""
    return F.round(_col(amount), places).cast("double")


def revenue(price: str | Column = "price") -> Column:
    """Aggregate: exact sum of unit prices, NULL when the group has no price."""
    return F.sum(unit_price(price))


def _div(a: Column, b: Column) -> Column:
    """Integral division truncating toward zero (SQL ``div``); works on decimals."""
    return F.call_function("div", a, b)


def exact_ratio(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double.

    Exact for integers and decimals: the quotient is truncated with integral
    division and the remainder decides the last digit, so no value is rounded
    twice. NULL when ``den`` is zero or NULL.
    """
    scale = 10**places
    num = _col(num) * F.lit(scale)
    den = _col(den)
    q = _div(num, den)
    r = num - q * den
    bump = F.when(F.abs(r) * 2 >= F.abs(den), F.signum(num) * F.signum(den)).otherwise(0)
    return F.when(den != 0, ((q + bump.cast("long")) / F.lit(float(scale))).cast("double"))


def percent(part: str | Column, whole: str | Column, places: int = 2) -> Column:
    """``part * 100 / whole``, exact and rounded half-up (23 of 160 gives 14.38)."""
    return exact_ratio(_col(part) * F.lit(100), whole, places)
