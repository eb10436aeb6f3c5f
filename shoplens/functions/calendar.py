"""Calendar expressions.  Timestamps are instants; the shop's calendar is UTC.

Callers run with the session time zone set to UTC
(:func:`shoplens.session.use_shop_calendar`), so ``to_date`` yields the UTC day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar day of an instant."""
    return F.to_date(_col(ts))


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of an instant or a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def month_offset(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from ``earlier`` to ``later``: 12 x year gap + month gap."""
    later, earlier = _col(later), _col(earlier)
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
