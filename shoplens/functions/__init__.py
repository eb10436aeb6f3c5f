"""Column expressions shared by the reports: exact rounding, calendar, hashing."""

from shoplens.functions.calendar import month_offset, month_start, utc_date
from shoplens.functions.exact import clamp, exact_quotient, pct, round_half_up
from shoplens.functions.hashing import uniform_hash

__all__ = [
    "clamp",
    "exact_quotient",
    "month_offset",
    "month_start",
    "pct",
    "round_half_up",
    "uniform_hash",
    "utc_date",
]
