"""Scalar column expressions of the warehouse load.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinels of the product dimension: a version with no recorded start begins
# on 1900-01-01; an open version ends on 9999-01-01.
BIG_BANG_DATE = dt.date(1900, 1, 1)
OPEN_END_DATE = dt.date(9999, 1, 1)
# Text stored for a missing subcategory or category name.
MISSING_NAME = "None"
# Prefix of a work order's business key in the fact.
WORK_ORDER_PREFIX = "WO-"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_day(c) -> Column:
    """The calendar day of a timestamp (time of day dropped)."""
    return _col(c).cast("date")


def date_key(c) -> Column:
    """``yyyyMMdd`` as an integer, e.g. 2012-02-29 -> 20120229."""
    d = as_day(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_name(c) -> Column:
    """Full English weekday name (``Friday``)."""
    return F.date_format(as_day(c), "EEEE")


def month_name(c) -> Column:
    """Full English month name (``February``)."""
    return F.date_format(as_day(c), "MMMM")


def days_between(start, end) -> Column:
    """Whole days from ``start`` to ``end``: 0 on the same day, negative if reversed."""
    return F.datediff(as_day(end), as_day(start))


def fill_none(c) -> Column:
    """A missing name becomes the text ``None``."""
    return F.coalesce(_col(c), F.lit(MISSING_NAME))


def month_start(c) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(as_day(c), "month")


def ref_number(work_order_id) -> Column:
    """Business key of a work order in the fact: ``WO-`` and the id's digits.

    ``concat`` keeps a NULL id NULL rather than producing a bare prefix.
    """
    return F.concat(F.lit(WORK_ORDER_PREFIX), _col(work_order_id).cast("string"))


def sort_struct(*cols) -> Column:
    """A struct whose natural ordering is the lexicographic order of ``cols``.

    ``max(sort_struct(k1, k2, ..., payload))`` picks the row that is greatest
    by ``k1, k2, ...`` in one partial (map-side combined) aggregation; NULL
    fields compare lowest.
    """
    return F.struct(*[_col(c) for c in cols])
