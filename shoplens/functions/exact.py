"""Exact decimal arithmetic for money and percentages.

Spark's decimal division keeps only six fractional digits before a later
``round`` sees the value, and ``avg`` of a decimal does the same, so a
quotient rounded in two steps can be a cent off.  The functions here divide
unscaled integers and round once, half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _int_div(x: Column, y: Column) -> Column:
    """Floor division of non-negative whole decimals, computed exactly."""
    return ((x - x % y) / y).cast(_INT)


def _scaled(c: Column, power: int) -> Column:
    """c * 10^power as a whole decimal(38,0); power >= 0."""
    if power == 0:
        return c.cast(_INT)
    return (c * F.lit(10**power).cast(_INT)).cast(_INT)


def exact_quotient(num: Column | str, den: Column | str, scale: int = 2, *,
                   num_scale: int = 0, den_scale: int = 0, multiplier: int = 1) -> Column:
    """multiplier * num / den rounded half away from zero to ``scale`` places.

    ``num_scale`` and ``den_scale`` are the decimal scales of the inputs
    (0 for counts, 2 for money).  The result is ``decimal(38, scale)`` and is
    null when the denominator is 0 or null.
    """
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    n = _scaled(num, num_scale)
    d = _scaled(den, den_scale)
    if multiplier != 1:
        n = (n * F.lit(multiplier).cast(_INT)).cast(_INT)
    shift = scale + den_scale - num_scale
    top = _scaled(n, shift) if shift > 0 else n
    bottom = _scaled(d, -shift) if shift < 0 else d
    a, b = F.abs(top), F.abs(bottom)
    magnitude = _int_div(a * 2 + b, b * 2)
    negative = (top < 0) != (bottom < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    unit = F.lit(Decimal(1).scaleb(-scale)) if scale > 0 else F.lit(1).cast(_INT)
    result = (signed * unit).cast(f"decimal(38,{scale})")
    return F.when((bottom.isNull()) | (bottom == 0), F.lit(None).cast(f"decimal(38,{scale})")) \
        .otherwise(result)


def pct(num: Column | str, den: Column | str, scale: int = 2, *,
        num_scale: int = 0, den_scale: int = 0) -> Column:
    """100 * num / den, rounded half away from zero; null when den is 0."""
    return exact_quotient(num, den, scale, num_scale=num_scale, den_scale=den_scale,
                          multiplier=100)


def round_half_up(c: Column | str, scale: int = 2) -> Column:
    """Decimal rounding half away from zero (Spark's decimal ``round``)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, scale)


def clamp(c: Column, lo: Column, hi: Column) -> Column:
    """Hold c between lo and hi."""
    return F.greatest(lo, F.least(hi, c))


def money(c: Column | str) -> Column:
    """A sum or difference of money as ``decimal(38,2)``."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("decimal(38,2)")
