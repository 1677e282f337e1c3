"""Clean-up of the routing feed: exact repeats, superseded versions, invalid rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.dates import CALENDAR_END, CALENDAR_START
from shopfloor.operators.relational import broadcast_if_bounded, join_per_key
from shopfloor.schemas import ROUTING_COLUMNS

STEP_KEY = ["work_order_id", "operation_sequence"]

# Validation rules of routing rows, by name.
ROUTING_RULES = ["unknown_work_order", "unknown_location", "negative_cost", "end_before_start", "date_outside_calendar"]


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns; NULLs compare equal.

    ``distinct`` is a hash aggregation with a map-side partial step, so
    repeats are removed before the shuffle.
    """
    return df.distinct()


def latest_step_versions(routing: DataFrame, columns=None, ties=()) -> DataFrame:
    """The latest delivered version of each step (work order, operation sequence).

    The winner has the greatest ``modified_at``, then the greatest actual cost,
    then the greatest actual end (NULL lowest), then the greatest location;
    the remaining columns only break complete ties, so exact repeats collapse
    to one row. It is one ``max(struct(...))`` aggregation: partial
    aggregation runs before the shuffle, so a work order with a huge number
    of rows costs no more than its number of distinct steps.

    ``columns`` limits the payload to the columns a caller needs (the key and
    ranking columns always come along), so the scan reads only those; ties on
    all ranking columns are then broken by ``ties``, which come along, too, in
    their order, and then by the requested columns.
    """
    rank_cols = ["modified_at", "actual_cost", "actual_end_date", "location_id"]
    keep = set(ROUTING_COLUMNS) if columns is None else set(columns) | set(STEP_KEY) | set(rank_cols) | set(ties)
    wanted = [c for c in ROUTING_COLUMNS if c in keep]
    rest = [c for c in wanted if c not in rank_cols and c not in STEP_KEY and c not in ties]
    best = routing.groupBy(*STEP_KEY).agg(F.max(F.struct(*rank_cols, *ties, *rest)).alias("_v"))
    return best.select(*[F.col(c) if c in STEP_KEY else F.col(f"_v.{c}").alias(c) for c in wanted])


def _day(c: str) -> Column:
    return F.col(c).cast("date")


def routing_rule_flags(
    routing: DataFrame,
    work_order: DataFrame,
    work_center: DataFrame,
    calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
) -> DataFrame:
    """Routing rows with one boolean column per validation rule.

    Reference checks are left joins against the distinct parent keys (the
    work centers, a fixed small table, are broadcast after a size check); the
    value rules are plain column expressions.
    """
    lo, hi = calendar
    orders = work_order.select("work_order_id").distinct().withColumn("_order_known", F.lit(True))
    centers = broadcast_if_bounded(work_center.select("location_id").distinct().withColumn("_center_known", F.lit(True)))
    flagged = join_per_key(routing, orders, "work_order_id", "left").join(centers, "location_id", "left")

    def outside(c: str) -> Column:
        return F.col(c).isNotNull() & ~_day(c).between(F.lit(lo), F.lit(hi))

    return flagged.withColumns(
        {
            "unknown_work_order": F.col("_order_known").isNull(),
            "unknown_location": F.col("_center_known").isNull(),
            "negative_cost": (F.col("planned_cost") < 0) | F.coalesce(F.col("actual_cost") < 0, F.lit(False)),
            "end_before_start": F.coalesce(F.col("actual_end_date") < F.col("actual_start_date"), F.lit(False)),
            "date_outside_calendar": outside("actual_start_date") | outside("actual_end_date"),
        }
    ).drop("_order_known", "_center_known")


def any_rule(cols=ROUTING_RULES) -> Column:
    """True when a flagged routing row breaks at least one rule."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c)
    return cond


def quarantined_routing(flagged: DataFrame) -> DataFrame:
    """Distinct routing rows breaking a rule, with the sorted names of the rules broken."""
    reasons = F.array_sort(F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in ROUTING_RULES]), lambda x: x.isNotNull()))
    return flagged.filter(any_rule()).select(*ROUTING_COLUMNS, reasons.alias("reasons")).distinct()
