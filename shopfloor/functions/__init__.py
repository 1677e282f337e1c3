"""Column expressions shared by the operators."""

from shopfloor.functions.expressions import (
    BIG_BANG_DATE,
    OPEN_END_DATE,
    as_day,
    date_key,
    day_name,
    days_between,
    fill_none,
    month_name,
    month_start,
    ref_number,
    sort_struct,
)

__all__ = [
    "BIG_BANG_DATE",
    "OPEN_END_DATE",
    "as_day",
    "date_key",
    "day_name",
    "days_between",
    "fill_none",
    "month_name",
    "month_start",
    "ref_number",
    "sort_struct",
]
