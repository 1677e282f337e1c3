"""Calendar operators: the date spine, the date dimension and date-key lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.expressions import date_key, day_name, month_name

# Default calendar of the warehouse: 2010-01-01 to 2021-01-01, both included.
CALENDAR_START = dt.date(2010, 1, 1)
CALENDAR_END = dt.date(2021, 1, 1)


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "date_value") -> DataFrame:
    """One row per day from ``start`` to ``end``, both ends included.

    ``sequence`` replaces the recursive CTE; the rows are generated inside one
    expression, so no recursion limit applies.
    """
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias(name)
    )


def date_dimension(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """The calendar dimension: key, date, day, weekday name, month, month name, year.

    Regenerating it gives the same rows, so building it twice is harmless.
    """
    d = F.col("date_value")
    return date_spine(spark, start, end).select(
        date_key(d).alias("date_id"),
        d,
        F.dayofmonth(d).cast("short").alias("day"),
        day_name(d).alias("day_name"),
        F.month(d).cast("short").alias("month"),
        month_name(d).alias("month_name"),
        F.year(d).alias("year"),
    )


def month_ends(spark: SparkSession, first: dt.date, last: dt.date, name: str = "month_end") -> DataFrame:
    """Last day of every month from the month of ``first`` to that of ``last``."""
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(first.replace(day=1)), F.lit(last.replace(day=1)), F.expr("INTERVAL 1 MONTH"))
        ).alias("_m")
    ).select(F.last_day("_m").alias(name))
