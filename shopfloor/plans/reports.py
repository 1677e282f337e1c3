"""Plant reports over the raw sources: routing clean-up, durations, costs, KPIs.

Each job takes ``(spark, source_dir)``. Reports about step durations and costs
first reduce routing to the latest delivered version of each step, so
corrections and repeats count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from shopfloor.functions.expressions import as_day, days_between, fill_none, month_start
from shopfloor.operators.aggregates import histogram_percentiles, top_k_per_group
from shopfloor.operators.dates import CALENDAR_END, CALENDAR_START, month_ends
from shopfloor.operators.relational import broadcast_if_bounded, flatten_hierarchy
from shopfloor.operators.routing import (
    ROUTING_RULES,
    dedupe_rows,
    latest_step_versions,
    quarantined_routing,
    routing_rule_flags,
)
from shopfloor.operators.scd import version_as_of
from shopfloor.schemas import ROUTING_COLUMNS, SOURCE_SCHEMAS
from shopfloor.session import scratch_path, sized_shuffles
from shopfloor.sources.files import read_source, read_sources

# Month ends covered by the monthly snapshots: January 2011 to December 2020.
FIRST_MONTH = dt.date(2011, 1, 1)
LAST_MONTH = dt.date(2020, 12, 1)


def _latest(spark: SparkSession, source_dir: str, columns=None) -> DataFrame:
    return latest_step_versions(read_source(spark, source_dir, "routing"), columns)


DATES = ["actual_start_date", "actual_end_date"]
COSTS = ["planned_cost", "actual_cost"]


def _both_dates():
    return F.col("actual_start_date").isNotNull() & F.col("actual_end_date").isNotNull()


# --- routing clean-up ----------------------------------------------------------


def dedupe_routing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routing without exact repeated deliveries."""
    return dedupe_rows(read_source(spark, source_dir, "routing"))


def latest_step_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest delivered version of every routing step."""
    return _latest(spark, source_dir)


def _flagged(spark, source_dir):
    src = read_sources(spark, source_dir, ["routing", "work_order", "work_center"])
    return routing_rule_flags(src["routing"], src["work_order"], src["work_center"])


def run_routing_ingest(spark: SparkSession, source_dir: str, target: str) -> tuple[str, str]:
    """Validate routing once and write the clean and the quarantine table.

    Rows are flagged and de-duplicated in one pass and written partitioned by
    validity, so ``<target>/routing/valid=true`` is the clean table (all
    routing columns unchanged) and ``valid=false`` the quarantine, each row
    with the sorted names of the rules it breaks. Returns both folders.
    """
    flagged = _flagged(spark, source_dir)
    reasons = F.array_sort(F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in ROUTING_RULES]), lambda x: x.isNotNull()))
    rows = flagged.select(*ROUTING_COLUMNS, reasons.alias("reasons")).distinct().withColumn("valid", F.size("reasons") == 0)
    with sized_shuffles(read_source(spark, source_dir, "routing")):
        rows.write.partitionBy("valid").parquet(f"{target}/routing")
    return f"{target}/routing/valid=true", f"{target}/routing/valid=false"


def ingest_routing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct routing rows that pass validation, read back from the written clean table."""
    target = scratch_path(spark, "ingest")
    run_routing_ingest(spark, source_dir, target)
    # Read by the parent folder: a run without valid rows writes no folder for them.
    schema = StructType([*SOURCE_SCHEMAS["routing"].fields, StructField("valid", BooleanType())])
    return spark.read.schema(schema).parquet(f"{target}/routing").filter("valid").select(*ROUTING_COLUMNS)


def routing_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct invalid routing rows with every rule they break."""
    q = quarantined_routing(_flagged(spark, source_dir))
    return q.select(
        "work_order_id", "operation_sequence", "location_id", "actual_start_date", "actual_end_date", "modified_at", "reasons"
    )


def duplicate_delivery_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated deliveries per month of delivery.

    Rows are first counted per distinct row (partial aggregation removes the
    repeats before the shuffle); the monthly figures come from those counts.
    """
    routing = read_source(spark, source_dir, "routing")
    copies = routing.groupBy(*ROUTING_COLUMNS).agg(F.count(F.lit(1)).alias("_copies")).withColumn(
        "month", month_start("modified_at")
    )
    per_step = copies.groupBy("month", "work_order_id", "operation_sequence").agg(
        F.sum("_copies").alias("_delivered"), F.count(F.lit(1)).alias("_distinct")
    )
    out = per_step.groupBy("month").agg(
        F.sum("_delivered").cast("bigint").alias("delivered_rows"),
        F.sum("_distinct").cast("bigint").alias("distinct_rows"),
        F.count(F.when(F.col("_distinct") > 1, 1)).cast("bigint").alias("resent_steps"),
    )
    return out.select(
        "month", "delivered_rows", "distinct_rows", (F.col("delivered_rows") - F.col("distinct_rows")).alias("repeated_rows"), "resent_steps"
    )


def late_arrivals_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct deliveries that arrived more than 30 days after the step finished."""
    routing = dedupe_rows(read_source(spark, source_dir, "routing"))
    return late_deliveries(routing)


def late_deliveries(routing: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Deliveries stamped more than ``threshold_days`` after their step finished."""
    delay = days_between("actual_end_date", "modified_at")
    return routing.filter(F.col("actual_end_date").isNotNull() & (delay > threshold_days)).select(
        "work_order_id", "operation_sequence", "actual_end_date", "modified_at", delay.cast("int").alias("delay_days")
    )


# --- durations and schedule -------------------------------------------------------


def work_order_cycle_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per work order: done and open steps, first start, last end, busy and elapsed days."""
    src = read_sources(spark, source_dir, ["routing", "work_order"])
    rows = dedupe_rows(src["routing"])
    done = _both_dates()
    start, end = as_day("actual_start_date"), as_day("actual_end_date")
    out = rows.groupBy("work_order_id").agg(
        F.count(F.when(done, 1)).alias("done_steps"),
        F.count(F.when(F.col("actual_end_date").isNull(), 1)).alias("open_steps"),
        F.min(F.when(done, start)).alias("first_start"),
        F.max(F.when(done, end)).alias("last_end"),
        F.sum(F.when(done, F.datediff(end, start))).cast("bigint").alias("busy_days"),
    )
    # Joined after the aggregation, which leaves one row per order, however many steps it has.
    known = out.join(src["work_order"].select("work_order_id"), "work_order_id", "left_semi")
    return known.withColumn("elapsed_days", F.datediff("last_end", "first_start"))


def step_durations_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Steps, total, mean and longest duration (days) per work center."""
    centers = broadcast_if_bounded(read_source(spark, source_dir, "work_center").select("location_id", "name"))
    steps = _latest(spark, source_dir, DATES).filter(_both_dates())
    d = days_between("actual_start_date", "actual_end_date")
    per = steps.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("steps"), F.sum(d).cast("bigint").alias("total_days"), F.max(d).alias("max_days")
    )
    return per.join(centers, "location_id", "inner").select(
        "location_id", "name", "steps", "total_days", (F.col("total_days") / F.col("steps")).alias("mean_days"), "max_days"
    )


def schedule_adherence_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late steps start against their schedule, per work center."""
    steps = _latest(spark, source_dir, ["actual_start_date", "scheduled_start_date"]).filter(F.col("actual_start_date").isNotNull())
    delay = days_between("scheduled_start_date", "actual_start_date")
    return steps.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("steps"),
        F.avg(delay).alias("mean_delay"),
        F.avg(F.when(delay > 0, 1.0).otherwise(0.0)).alias("late_share"),
        F.avg(F.when(delay < 0, 1.0).otherwise(0.0)).alias("early_share"),
    )


def step_lag_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of step duration per work center."""
    steps = _latest(spark, source_dir, DATES).filter(_both_dates()).select(
        "location_id", days_between("actual_start_date", "actual_end_date").alias("d")
    )
    out = histogram_percentiles(steps, ["location_id"], "d", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return out.select("location_id", F.col("steps").cast("bigint"), "p50", "p90", "p99")


def waiting_time_by_work_center(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long orders wait before each work center after all their earlier steps have ended.

    Of an order's steps that start on one day only the first can have waited:
    a step ends no earlier than it starts. So the ordered scan runs over the days
    of an order, and all other steps are counted as waits of 0 days.
    """
    routing = read_source(spark, source_dir, "routing")
    steps = latest_step_versions(routing, columns=[], ties=["actual_start_date"]).select(
        "work_order_id", "operation_sequence", "location_id", as_day("actual_start_date").alias("s"), as_day("actual_end_date").alias("e")
    ).filter((F.col("s") >= F.lit(CALENDAR_START)) & (F.col("e") <= F.lit(CALENDAR_END)) & (F.col("s") <= F.col("e")))
    days = steps.groupBy("work_order_id", "s").agg(F.min(F.struct("operation_sequence", "location_id")).alias("first"), F.max("e").alias("e"))
    earlier = Window.partitionBy("work_order_id").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    firsts = days.select(F.col("first.location_id").alias("location_id"), F.greatest(F.datediff("s", F.max("e").over(earlier)), F.lit(0)).alias("wait"), F.max("e").over(earlier).isNotNull().alias("waits"))
    counted = firsts.groupBy("location_id", "wait", "waits").agg(F.count(F.lit(1)).alias("n"))
    waits = counted.filter("waits").select("location_id", "wait", "n")
    others = steps.groupBy("location_id").agg(F.count(F.lit(1)).alias("n")).unionByName(counted.select("location_id", (-F.col("n")).alias("n")))
    zeros = others.groupBy("location_id").agg(F.sum("n").alias("n")).select("location_id", F.lit(0).alias("wait"), "n")
    hist = waits.unionByName(zeros).groupBy("location_id", "wait").agg(F.sum("n").alias("n")).filter("n > 0")
    place = Window.partitionBy("location_id")
    upto = place.orderBy("wait").rowsBetween(Window.unboundedPreceding, 0)
    ranked = hist.withColumns({"upto": F.sum("n").over(upto), "steps": F.sum("n").over(place)})
    shares = [F.min(F.when(F.col("upto") * 10 >= F.col("steps") * tenths, F.col("wait"))).alias(name) for name, tenths in (("p50", 5), ("p90", 9))]
    return ranked.groupBy("location_id").agg(
        F.max("steps").alias("steps"), F.coalesce(F.sum(F.when(F.col("wait") > 0, F.col("n"))), F.lit(0)).alias("waited_steps"),
        F.sum(F.col("wait") * F.col("n")).alias("wait_days"), *shares, F.max("wait").alias("longest_wait"),
    )


def location_busy_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each work center's step intervals merged into continuous busy periods.

    Intervals are first reduced per (center, start day) to the furthest end,
    so the ordered scan runs over at most one row per center and day.
    """
    steps = _latest(spark, source_dir, DATES).filter(_both_dates()).select(
        "location_id", as_day("actual_start_date").alias("s"), as_day("actual_end_date").alias("e")
    ).filter(F.col("e") >= F.col("s"))
    per_day = steps.groupBy("location_id", "s").agg(F.max("e").alias("e"), F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("location_id").orderBy("s")
    running = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = per_day.withColumn("_new", F.when(running.isNull() | (F.col("s") > F.date_add(running, 1)), 1).otherwise(0))
    periods = starts.withColumn("_period", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return periods.groupBy("location_id", "_period").agg(
        F.min("s").alias("period_start"), F.max("e").alias("period_end"), F.sum("n").cast("bigint").alias("steps")
    ).drop("_period")


def location_daily_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Steps and distinct work orders in progress at each work center on each day."""
    steps = _latest(spark, source_dir, DATES).filter(_both_dates()).select(
        "location_id", "work_order_id", as_day("actual_start_date").alias("s"), as_day("actual_end_date").alias("e")
    ).filter(F.col("e") >= F.col("s"))
    days = steps.select("location_id", "work_order_id", F.explode(F.sequence("s", "e")).alias("day"))
    return days.groupBy("location_id", "day").agg(
        F.count(F.lit(1)).alias("active_steps"), F.countDistinct("work_order_id").alias("active_orders")
    )


def work_center_usage_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last use of every work center and the distinct orders it served."""
    src = read_sources(spark, source_dir, ["routing", "work_center"])
    used = src["routing"].filter(F.col("actual_start_date").isNotNull()).groupBy("location_id").agg(
        F.min("actual_start_date").alias("first_use"),
        F.max("actual_start_date").alias("last_use"),
        F.countDistinct("work_order_id").alias("orders"),
    )
    return src["work_center"].select("location_id", "name").join(used, "location_id", "left").select(
        "location_id", "name", "first_use", "last_use", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")
    )


def rework_loops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Work orders visiting one work center more than once."""
    steps = _latest(spark, source_dir, ["actual_start_date"])
    return steps.groupBy("work_order_id", "location_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.min("actual_start_date").alias("first_visit"),
        F.max("actual_start_date").alias("last_visit"),
    ).filter(F.col("visits") > 1)


# --- costs ------------------------------------------------------------------------


def cost_variance_by_location_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Planned against actual cost per work center and month of completion."""
    steps = _latest(spark, source_dir, COSTS).filter(F.col("actual_cost").isNotNull() & F.col("actual_end_date").isNotNull())
    out = steps.groupBy("location_id", month_start("actual_end_date").alias("month")).agg(
        F.count(F.lit(1)).alias("steps"),
        F.sum("planned_cost").alias("planned_total"),
        F.sum("actual_cost").alias("actual_total"),
    )
    variance = F.col("actual_total") - F.col("planned_total")
    return out.select(
        "location_id", "month", "steps", "planned_total", "actual_total", variance.alias("variance"),
        F.when(F.col("planned_total") != 0, variance.cast("double") / F.col("planned_total").cast("double")).alias("variance_pct"),
    )


def _with_categories(orders: DataFrame, src) -> DataFrame:
    """``orders`` with the category names of their products; orders of unknown products are left out."""
    flat = flatten_hierarchy(src["product"], src["subcategory"], src["category"])
    names = flat.select("product_id", fill_none("subcategory_name").alias("subcategory_name"), fill_none("category_name").alias("category_name"))
    return orders.join(names, "product_id", "inner")


def cost_variance_by_category_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Planned against actual cost of completed steps per product category and year.

    Steps are first summed per work order and year, so the join to the order
    header meets one row per order instead of every step of a large order.
    """
    src = read_sources(spark, source_dir, ["routing", "work_order", "product", "subcategory", "category"])
    steps = latest_step_versions(src["routing"], COSTS).filter(F.col("actual_cost").isNotNull() & F.col("actual_end_date").isNotNull())
    per_order = steps.groupBy("work_order_id", F.year("actual_end_date").alias("year")).agg(
        F.count(F.lit(1)).alias("_steps"), F.sum("planned_cost").alias("_planned"), F.sum("actual_cost").alias("_actual")
    )
    joined = per_order.join(_with_categories(src["work_order"].select("work_order_id", "product_id"), src), "work_order_id", "inner")
    return joined.groupBy("category_name", "year").agg(
        F.countDistinct("work_order_id").alias("orders"),
        F.sum("_steps").cast("bigint").alias("steps"),
        F.sum("_planned").cast("decimal(29,4)").alias("planned_total"),
        F.sum("_actual").cast("decimal(29,4)").alias("actual_total"),
    )


def top_cost_overrun_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 work orders whose actual step cost exceeds planned cost by the most.

    ``orderBy().limit()`` runs as a distributed top-k (each partition keeps its
    best 100, then one merge), never a full sort.
    """
    steps = _latest(spark, source_dir, COSTS).filter(F.col("actual_cost").isNotNull())
    per = steps.groupBy("work_order_id").agg(
        F.sum("planned_cost").alias("planned_total"), F.sum("actual_cost").alias("actual_total")
    ).withColumn("overrun", F.col("actual_total") - F.col("planned_total"))
    top = per.orderBy(F.col("overrun").desc(), F.col("work_order_id").asc()).limit(100)
    rank = F.row_number().over(Window.orderBy(F.col("overrun").desc(), F.col("work_order_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "work_order_id", "planned_total", "actual_total", "overrun")


def rolling_28_day_cost_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost of steps finished at each work center in the 28 days ending on each day with finished steps."""
    steps = _latest(spark, source_dir, COSTS).filter(F.col("actual_cost").isNotNull() & F.col("actual_end_date").isNotNull())
    daily = steps.groupBy("location_id", as_day("actual_end_date").alias("day")).agg(
        F.sum("actual_cost").alias("day_cost"), F.count(F.lit(1)).alias("_n")
    )
    day_no = F.datediff("day", F.lit(dt.date(1970, 1, 1)))
    w = Window.partitionBy("location_id").orderBy(day_no).rangeBetween(-27, 0)
    return daily.select(
        "location_id", "day", "day_cost",
        F.sum("day_cost").over(w).cast("decimal(29,4)").alias("cost_28d"),
        F.sum("_n").over(w).cast("bigint").alias("steps_28d"),
    )


def location_utilization_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booked resource hours against available hours per work center and month."""
    src = read_sources(spark, source_dir, ["routing", "work_center"])
    steps = latest_step_versions(src["routing"], ["actual_resource_hours"]).filter(
        F.col("actual_resource_hours").isNotNull() & F.col("actual_end_date").isNotNull()
    )
    booked = steps.groupBy("location_id", month_start("actual_end_date").alias("month")).agg(
        F.sum("actual_resource_hours").alias("booked_hours")
    )
    centers = broadcast_if_bounded(src["work_center"].select("location_id", "availability"))
    joined = booked.join(centers, "location_id", "inner")
    available = (F.col("availability") * F.dayofmonth(F.last_day("month"))).cast("decimal(19,2)")
    return joined.select(
        "location_id", "month", F.col("booked_hours").cast("decimal(19,4)").alias("booked_hours"), available.alias("available_hours"),
    ).withColumn(
        "utilization",
        F.when(F.col("available_hours") != 0, F.col("booked_hours").cast("double") / F.col("available_hours").cast("double")),
    )


def order_cost_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's routing cost against its quantity at the standard cost valid when it started."""
    from shopfloor.plans.warehouse import dimension_versions

    src = read_sources(spark, source_dir, ["work_order", "routing", "product", "cost_history", "subcategory", "category"])
    per_order = latest_step_versions(src["routing"], COSTS).groupBy("work_order_id").agg(
        F.sum("planned_cost").alias("planned_total"), F.sum("actual_cost").alias("actual_total")
    )
    dim = dimension_versions(spark, source_dir, src=src)
    orders = src["work_order"].join(src["product"].select("product_id", "product_number"), "product_id", "left").select(
        "work_order_id", "order_qty", "product_number", as_day("start_date").alias("start_day")
    )
    priced = version_as_of(orders, dim, ["work_order_id"], "start_day", take=("standard_cost",))
    joined = priced.join(per_order, "work_order_id", "left")
    zero = F.lit(0).cast("decimal(29,4)")
    standard_total = F.col("standard_cost") * F.col("order_qty")
    return joined.select(
        "work_order_id", "order_qty",
        F.coalesce("planned_total", zero).alias("planned_total"),
        F.coalesce("actual_total", zero).alias("actual_total"),
        F.col("standard_cost").alias("unit_standard_cost"),
        standard_total.alias("standard_total"),
    ).withColumn("gap", F.col("actual_total") - F.col("standard_total"))


def product_cost_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each cost version beside the product's previous cost and the change in percent."""
    history = dedupe_rows(read_source(spark, source_dir, "cost_history")).filter(F.col("standard_cost").isNotNull())
    w = Window.partitionBy("product_id").orderBy("start_date", "modified_at", "standard_cost")
    prev = F.lag("standard_cost").over(w)
    out = history.select("product_id", "start_date", "standard_cost", prev.alias("previous_cost"))
    pct = (F.col("standard_cost") - F.col("previous_cost")).cast("double") / F.col("previous_cost").cast("double") * 100
    return out.withColumn("change_pct", F.when(F.col("previous_cost") != 0, pct))


# --- work orders ---------------------------------------------------------------------


def wip_month_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """Work orders in progress, and their quantity, at each month end of 2011-2020.

    Each order adds +1 at the month end of its start and -1 at the month end
    of its end; a running sum over the 120 month ends gives the counts. No
    order is paired with every month.
    """
    orders = read_source(spark, source_dir, "work_order").select(
        as_day("start_date").alias("s"), as_day("end_date").alias("e"), F.col("order_qty").cast("bigint").alias("q")
    )
    first_end = F.last_day(F.lit(FIRST_MONTH))
    open_at = F.greatest(F.last_day("s"), first_end)
    close_at = F.greatest(F.last_day("e"), first_end)
    # An order is open on month end d when s <= d < e; no month end qualifies
    # unless the end's month end lies after the start's.
    spans = orders.filter(F.col("e").isNull() | (F.last_day("e") > F.last_day("s")))
    events = spans.select(open_at.alias("month_end"), F.lit(1).alias("dn"), F.col("q").alias("dq")).unionByName(
        spans.filter(F.col("e").isNotNull()).select(close_at.alias("month_end"), F.lit(-1).alias("dn"), (-F.col("q")).alias("dq"))
    )
    deltas = events.groupBy("month_end").agg(F.sum("dn").alias("dn"), F.sum("dq").alias("dq"))
    months = month_ends(spark, FIRST_MONTH, LAST_MONTH)
    w = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    joined = months.join(deltas, "month_end", "left")
    return joined.select(
        "month_end",
        F.coalesce(F.sum("dn").over(w), F.lit(0)).cast("bigint").alias("open_orders"),
        F.coalesce(F.sum("dq").over(w), F.lit(0)).cast("bigint").alias("open_qty"),
    )


def on_time_rate_by_subcategory_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of closed work orders finished by their due date, per subcategory and year."""
    src = read_sources(spark, source_dir, ["work_order", "product", "subcategory", "category"])
    closed = src["work_order"].filter(F.col("end_date").isNotNull())
    joined = _with_categories(closed, src)
    on_time = as_day("end_date") <= as_day("due_date")
    out = joined.groupBy("subcategory_name", F.year("end_date").alias("year")).agg(
        F.count(F.lit(1)).alias("closed_orders"), F.count(F.when(on_time, 1)).alias("on_time_orders")
    )
    return out.withColumn("on_time_rate", F.col("on_time_orders") / F.col("closed_orders"))


def monthly_kpi_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed orders and scrap by year, month and category, with subtotals and a grand total."""
    src = read_sources(spark, source_dir, ["work_order", "product", "subcategory", "category"])
    closed = src["work_order"].filter(F.col("end_date").isNotNull())
    joined = _with_categories(closed, src)
    rolled = joined.rollup(F.year("end_date").alias("year"), F.month("end_date").alias("month"), "category_name").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_qty").cast("bigint").alias("ordered_qty"),
        F.sum("scrapped_qty").cast("bigint").alias("scrapped_qty"),
        F.grouping_id().alias("_g"),
    )
    grain = F.when(F.col("_g") == 0, "category").when(F.col("_g") == 1, "month").when(F.col("_g") == 3, "year").otherwise("all")
    return rolled.select(grain.alias("grain"), "year", "month", "category_name", "orders", "ordered_qty", "scrapped_qty")


def scrap_reason_pareto(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scrap reasons ranked by scrapped quantity, with share and cumulative share.

    The ranking window runs over one row per reason (a short code list).
    """
    orders = read_source(spark, source_dir, "work_order").filter(F.col("scrap_reason_id").isNotNull())
    per = orders.groupBy("scrap_reason_id").agg(F.sum("scrapped_qty").cast("bigint").alias("scrapped_qty"))
    order = [F.col("scrapped_qty").desc(), F.col("scrap_reason_id").asc()]
    w = Window.orderBy(*order)
    total = F.sum("scrapped_qty").over(Window.partitionBy())
    return per.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "scrap_reason_id",
        "scrapped_qty",
        (F.col("scrapped_qty") / total).alias("share"),
        (F.sum("scrapped_qty").over(w.rowsBetween(Window.unboundedPreceding, 0)) / total).alias("cumulative_share"),
    )


def scrap_rate_by_product_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scrap rate of work orders per product and month of order start."""
    orders = read_source(spark, source_dir, "work_order")
    out = orders.groupBy("product_id", month_start("start_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_qty").cast("bigint").alias("ordered_qty"),
        F.sum("scrapped_qty").cast("bigint").alias("scrapped_qty"),
    )
    return out.withColumn("scrap_rate", F.when(F.col("ordered_qty") != 0, F.col("scrapped_qty") / F.col("ordered_qty")))


def top_products_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products with the most work orders started in each year."""
    orders = read_source(spark, source_dir, "work_order")
    per = orders.groupBy(F.year("start_date").alias("year"), "product_id").agg(F.count(F.lit(1)).alias("orders"))
    top = top_k_per_group(per, ["year"], [F.col("orders").desc(), F.col("product_id").asc()], 10)
    return top.select("year", "rank", "product_id", "orders")


def orders_outside_sell_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Work orders started before their product's sell start or after its sell end."""
    src = read_sources(spark, source_dir, ["work_order", "product"])
    joined = src["work_order"].select("work_order_id", "product_id", as_day("start_date").alias("start_day")).join(
        src["product"].select("product_id", as_day("sell_start_date").alias("_ss"), as_day("sell_end_date").alias("_se")),
        "product_id",
        "inner",
    )
    reason = F.when(F.col("start_day") < F.col("_ss"), "before_sell_start").when(F.col("start_day") > F.col("_se"), "after_sell_end")
    return joined.select("work_order_id", "product_id", "start_day", reason.alias("reason")).filter(F.col("reason").isNotNull())


# --- reference SQL ------------------------------------------------------------------
# Plain SQL statements of what the reports return, over the source tables under
# their own names; the tests run them on DuckDB and compare.

LATEST_STEPS_CTE = """
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY work_order_id, operation_sequence
            ORDER BY modified_at DESC, actual_cost DESC NULLS LAST, actual_end_date DESC NULLS LAST,
                     location_id DESC, product_id DESC, scheduled_start_date DESC, scheduled_end_date DESC,
                     actual_start_date DESC NULLS LAST, actual_resource_hours DESC NULLS LAST,
                     planned_cost DESC) AS rn
        FROM routing)
    WHERE rn = 1
)"""

ORDER_CATEGORY_CTE = """
order_cat AS (
    SELECT w.work_order_id, COALESCE(s.name, 'None') AS subcategory_name, COALESCE(c.name, 'None') AS category_name
    FROM work_order w
    JOIN product p ON p.product_id = w.product_id
    LEFT JOIN subcategory s ON s.subcategory_id = p.subcategory_id
    LEFT JOIN category c ON c.category_id = s.category_id
)"""

DEDUPE_ROUTING_SQL = "SELECT DISTINCT * FROM routing"

LATEST_STEP_VERSIONS_SQL = "WITH " + LATEST_STEPS_CTE + "\nSELECT * FROM latest"

_ROUTING_FLAGS_CTE = """
flags AS (
    SELECT r.*,
           r.work_order_id NOT IN (SELECT work_order_id FROM work_order) AS unknown_work_order,
           r.location_id NOT IN (SELECT location_id FROM work_center) AS unknown_location,
           (r.planned_cost < 0 OR COALESCE(r.actual_cost < 0, FALSE)) AS negative_cost,
           COALESCE(r.actual_end_date < r.actual_start_date, FALSE) AS end_before_start,
           (COALESCE(CAST(r.actual_start_date AS DATE) NOT BETWEEN DATE '2010-01-01' AND DATE '2021-01-01', FALSE)
            OR COALESCE(CAST(r.actual_end_date AS DATE) NOT BETWEEN DATE '2010-01-01' AND DATE '2021-01-01', FALSE))
             AS date_outside_calendar
    FROM routing r
)"""

INGEST_ROUTING_SQL = "WITH " + _ROUTING_FLAGS_CTE + """
SELECT DISTINCT work_order_id, product_id, operation_sequence, location_id, scheduled_start_date, scheduled_end_date,
       actual_start_date, actual_end_date, actual_resource_hours, planned_cost, actual_cost, modified_at
FROM flags
WHERE NOT (unknown_work_order OR unknown_location OR negative_cost OR end_before_start OR date_outside_calendar)
"""

ROUTING_QUARANTINE_SQL = "WITH " + _ROUTING_FLAGS_CTE + """
SELECT work_order_id, operation_sequence, location_id, actual_start_date, actual_end_date, modified_at,
       list_sort(list_filter([
           CASE WHEN unknown_work_order THEN 'unknown_work_order' END,
           CASE WHEN unknown_location THEN 'unknown_location' END,
           CASE WHEN negative_cost THEN 'negative_cost' END,
           CASE WHEN end_before_start THEN 'end_before_start' END,
           CASE WHEN date_outside_calendar THEN 'date_outside_calendar' END], lambda x: x IS NOT NULL)) AS reasons
FROM (SELECT DISTINCT * FROM flags)
WHERE unknown_work_order OR unknown_location OR negative_cost OR end_before_start OR date_outside_calendar
"""

DUPLICATE_DELIVERY_RATE_SQL = """
WITH d AS (SELECT DISTINCT * FROM routing),
m AS (
    SELECT date_trunc('month', modified_at)::DATE AS month, count(*) AS delivered_rows FROM routing GROUP BY 1
),
dm AS (SELECT date_trunc('month', modified_at)::DATE AS month, count(*) AS distinct_rows FROM d GROUP BY 1),
rs AS (
    SELECT month, count(*) AS resent_steps FROM (
        SELECT date_trunc('month', modified_at)::DATE AS month, work_order_id, operation_sequence
        FROM d GROUP BY 1, 2, 3 HAVING count(*) > 1) GROUP BY month
)
SELECT m.month, m.delivered_rows, dm.distinct_rows, m.delivered_rows - dm.distinct_rows AS repeated_rows,
       COALESCE(rs.resent_steps, 0) AS resent_steps
FROM m JOIN dm USING (month) LEFT JOIN rs USING (month)
"""

LATE_ARRIVALS_REPORT_SQL = """
SELECT work_order_id, operation_sequence, actual_end_date, modified_at,
       CAST(date_diff('day', CAST(actual_end_date AS DATE), CAST(modified_at AS DATE)) AS INT) AS delay_days
FROM (SELECT DISTINCT * FROM routing)
WHERE actual_end_date IS NOT NULL
  AND date_diff('day', CAST(actual_end_date AS DATE), CAST(modified_at AS DATE)) > 30
"""

WORK_ORDER_CYCLE_TIME_SQL = """
WITH r AS (SELECT DISTINCT * FROM routing WHERE work_order_id IN (SELECT work_order_id FROM work_order)),
t AS (
    SELECT work_order_id,
           count(*) FILTER (WHERE actual_start_date IS NOT NULL AND actual_end_date IS NOT NULL) AS done_steps,
           count(*) FILTER (WHERE actual_end_date IS NULL) AS open_steps,
           min(CAST(actual_start_date AS DATE)) FILTER (WHERE actual_start_date IS NOT NULL AND actual_end_date IS NOT NULL) AS first_start,
           max(CAST(actual_end_date AS DATE)) FILTER (WHERE actual_start_date IS NOT NULL AND actual_end_date IS NOT NULL) AS last_end,
           sum(date_diff('day', CAST(actual_start_date AS DATE), CAST(actual_end_date AS DATE)))
               FILTER (WHERE actual_start_date IS NOT NULL AND actual_end_date IS NOT NULL) AS busy_days
    FROM r GROUP BY work_order_id
)
SELECT work_order_id, done_steps, open_steps, first_start, last_end, CAST(busy_days AS BIGINT) AS busy_days,
       CAST(date_diff('day', first_start, last_end) AS INT) AS elapsed_days
FROM t
"""

STEP_DURATIONS_BY_LOCATION_SQL = "WITH " + LATEST_STEPS_CTE + """
, d AS (
    SELECT location_id, date_diff('day', CAST(actual_start_date AS DATE), CAST(actual_end_date AS DATE)) AS days
    FROM latest WHERE actual_start_date IS NOT NULL AND actual_end_date IS NOT NULL
)
SELECT d.location_id, wc.name, count(*) AS steps, CAST(sum(days) AS BIGINT) AS total_days,
       sum(days) / count(*) AS mean_days, CAST(max(days) AS INT) AS max_days
FROM d JOIN work_center wc ON wc.location_id = d.location_id
GROUP BY d.location_id, wc.name
"""

SCHEDULE_ADHERENCE_BY_LOCATION_SQL = "WITH " + LATEST_STEPS_CTE + """
, d AS (
    SELECT location_id, date_diff('day', CAST(scheduled_start_date AS DATE), CAST(actual_start_date AS DATE)) AS delay
    FROM latest WHERE actual_start_date IS NOT NULL
)
SELECT location_id, count(*) AS steps, avg(delay) AS mean_delay,
       avg(CASE WHEN delay > 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS late_share,
       avg(CASE WHEN delay < 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS early_share
FROM d GROUP BY location_id
"""

STEP_LAG_PERCENTILES_SQL = "WITH " + LATEST_STEPS_CTE + """
, d AS (
    SELECT location_id, date_diff('day', CAST(actual_start_date AS DATE), CAST(actual_end_date AS DATE)) AS days
    FROM latest WHERE actual_start_date IS NOT NULL AND actual_end_date IS NOT NULL
),
r AS (
    SELECT location_id, days, row_number() OVER (PARTITION BY location_id ORDER BY days) AS pos,
           count(*) OVER (PARTITION BY location_id) AS n
    FROM d
)
SELECT location_id, max(n) AS steps,
       CAST(min(days) FILTER (WHERE pos >= 0.5 * n) AS INT) AS p50,
       CAST(min(days) FILTER (WHERE pos >= 0.9 * n) AS INT) AS p90,
       CAST(min(days) FILTER (WHERE pos >= 0.99 * n) AS INT) AS p99
FROM r GROUP BY location_id
"""

WAITING_TIME_BY_WORK_CENTER_SQL = """
WITH latest AS (
    SELECT * FROM routing QUALIFY row_number() OVER (
        PARTITION BY work_order_id, operation_sequence
        ORDER BY modified_at DESC NULLS LAST, actual_cost DESC NULLS LAST, actual_end_date DESC NULLS LAST, location_id DESC NULLS LAST, actual_start_date DESC NULLS LAST) = 1
),
steps AS (
    SELECT *, CAST(actual_start_date AS DATE) AS s, CAST(actual_end_date AS DATE) AS e FROM latest
    WHERE CAST(actual_start_date AS DATE) >= DATE '2010-01-01' AND CAST(actual_end_date AS DATE) <= DATE '2021-01-01'
      AND CAST(actual_start_date AS DATE) <= CAST(actual_end_date AS DATE)
),
waits AS (
    SELECT location_id, greatest(date_diff('day', max(e) OVER (
        PARTITION BY work_order_id ORDER BY s, operation_sequence ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), s), 0) AS wait,
        row_number() OVER (PARTITION BY work_order_id ORDER BY s, operation_sequence) AS place
    FROM steps
)
SELECT location_id, count(*) AS steps, count(*) FILTER (WHERE wait > 0) AS waited_steps, CAST(sum(wait) AS BIGINT) AS wait_days,
       CAST(quantile_disc(wait, 0.5) AS INT) AS p50, CAST(quantile_disc(wait, 0.9) AS INT) AS p90, CAST(max(wait) AS INT) AS longest_wait
FROM waits WHERE place > 1 GROUP BY location_id
"""

LOCATION_BUSY_PERIODS_SQL = "WITH " + LATEST_STEPS_CTE + """
, iv AS (
    SELECT location_id, CAST(actual_start_date AS DATE) AS s, CAST(actual_end_date AS DATE) AS e
    FROM latest
    WHERE actual_start_date IS NOT NULL AND actual_end_date IS NOT NULL
      AND CAST(actual_end_date AS DATE) >= CAST(actual_start_date AS DATE)
),
o AS (
    SELECT *, max(e) OVER (PARTITION BY location_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
    FROM iv
),
g AS (
    SELECT *, sum(CASE WHEN prev_end IS NULL OR s > prev_end + 1 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY location_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
    FROM o
)
SELECT location_id, min(s) AS period_start, max(e) AS period_end, count(*) AS steps
FROM g GROUP BY location_id, period
"""

LOCATION_DAILY_LOAD_SQL = "WITH " + LATEST_STEPS_CTE + """
, iv AS (
    SELECT location_id, work_order_id, CAST(actual_start_date AS DATE) AS s, CAST(actual_end_date AS DATE) AS e
    FROM latest
    WHERE actual_start_date IS NOT NULL AND actual_end_date IS NOT NULL
      AND CAST(actual_end_date AS DATE) >= CAST(actual_start_date AS DATE)
),
days AS (
    SELECT location_id, work_order_id, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day FROM iv
)
SELECT location_id, day, count(*) AS active_steps, count(DISTINCT work_order_id) AS active_orders
FROM days GROUP BY location_id, day
"""

WORK_CENTER_USAGE_SPAN_SQL = """
SELECT wc.location_id, wc.name, min(r.actual_start_date) AS first_use, max(r.actual_start_date) AS last_use,
       count(DISTINCT r.work_order_id) AS orders
FROM work_center wc LEFT JOIN routing r ON r.location_id = wc.location_id AND r.actual_start_date IS NOT NULL
GROUP BY wc.location_id, wc.name
"""

REWORK_LOOPS_SQL = "WITH " + LATEST_STEPS_CTE + """
SELECT work_order_id, location_id, count(*) AS visits, min(actual_start_date) AS first_visit, max(actual_start_date) AS last_visit
FROM latest GROUP BY work_order_id, location_id HAVING count(*) > 1
"""

COST_VARIANCE_BY_LOCATION_MONTH_SQL = "WITH " + LATEST_STEPS_CTE + """
, t AS (
    SELECT location_id, date_trunc('month', actual_end_date)::DATE AS month, count(*) AS steps,
           CAST(sum(planned_cost) AS DECIMAL(29,4)) AS planned_total, CAST(sum(actual_cost) AS DECIMAL(29,4)) AS actual_total
    FROM latest WHERE actual_cost IS NOT NULL AND actual_end_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, CAST(actual_total - planned_total AS DECIMAL(30,4)) AS variance,
       CASE WHEN planned_total <> 0 THEN CAST(actual_total - planned_total AS DOUBLE) / CAST(planned_total AS DOUBLE) END AS variance_pct
FROM t
"""

COST_VARIANCE_BY_CATEGORY_YEAR_SQL = "WITH " + LATEST_STEPS_CTE + "," + ORDER_CATEGORY_CTE + """
SELECT oc.category_name, CAST(year(l.actual_end_date) AS INT) AS year, count(DISTINCT l.work_order_id) AS orders,
       count(*) AS steps, CAST(sum(l.planned_cost) AS DECIMAL(29,4)) AS planned_total,
       CAST(sum(l.actual_cost) AS DECIMAL(29,4)) AS actual_total
FROM latest l JOIN order_cat oc ON oc.work_order_id = l.work_order_id
WHERE l.actual_cost IS NOT NULL AND l.actual_end_date IS NOT NULL
GROUP BY 1, 2
"""

TOP_COST_OVERRUN_ORDERS_SQL = "WITH " + LATEST_STEPS_CTE + """
, t AS (
    SELECT work_order_id, CAST(sum(planned_cost) AS DECIMAL(29,4)) AS planned_total,
           CAST(sum(actual_cost) AS DECIMAL(29,4)) AS actual_total
    FROM latest WHERE actual_cost IS NOT NULL GROUP BY work_order_id
)
SELECT CAST(row_number() OVER (ORDER BY actual_total - planned_total DESC, work_order_id) AS INT) AS rank,
       work_order_id, planned_total, actual_total, CAST(actual_total - planned_total AS DECIMAL(30,4)) AS overrun
FROM t ORDER BY rank LIMIT 100
"""

ROLLING_28_DAY_COST_BY_LOCATION_SQL = "WITH " + LATEST_STEPS_CTE + """
, d AS (
    SELECT location_id, CAST(actual_end_date AS DATE) AS day, CAST(sum(actual_cost) AS DECIMAL(29,4)) AS day_cost, count(*) AS n
    FROM latest WHERE actual_cost IS NOT NULL AND actual_end_date IS NOT NULL GROUP BY 1, 2
)
SELECT a.location_id, a.day, a.day_cost, CAST(sum(b.day_cost) AS DECIMAL(29,4)) AS cost_28d, sum(b.n) AS steps_28d
FROM d a JOIN d b ON a.location_id = b.location_id AND b.day BETWEEN a.day - 27 AND a.day
GROUP BY a.location_id, a.day, a.day_cost
"""

LOCATION_UTILIZATION_MONTH_SQL = "WITH " + LATEST_STEPS_CTE + """
, b AS (
    SELECT location_id, date_trunc('month', actual_end_date)::DATE AS month,
           CAST(sum(actual_resource_hours) AS DECIMAL(19,4)) AS booked_hours
    FROM latest WHERE actual_resource_hours IS NOT NULL AND actual_end_date IS NOT NULL GROUP BY 1, 2
)
SELECT b.location_id, b.month, b.booked_hours,
       CAST(wc.availability * day(last_day(b.month)) AS DECIMAL(19,2)) AS available_hours,
       CASE WHEN wc.availability * day(last_day(b.month)) <> 0
            THEN CAST(b.booked_hours AS DOUBLE) / CAST(wc.availability * day(last_day(b.month)) AS DOUBLE) END AS utilization
FROM b JOIN work_center wc ON wc.location_id = b.location_id
"""

PRODUCT_COST_TREND_SQL = """
WITH h AS (SELECT DISTINCT * FROM cost_history WHERE standard_cost IS NOT NULL),
t AS (
    SELECT product_id, start_date, standard_cost,
           lag(standard_cost) OVER (PARTITION BY product_id ORDER BY start_date, modified_at, standard_cost) AS previous_cost
    FROM h
)
SELECT *, CASE WHEN previous_cost <> 0
               THEN CAST(standard_cost - previous_cost AS DOUBLE) / CAST(previous_cost AS DOUBLE) * 100 END AS change_pct
FROM t
"""

WIP_MONTH_END_SQL = """
WITH months AS (
    SELECT CAST(last_day(m) AS DATE) AS month_end
    FROM generate_series(DATE '2011-01-01', DATE '2020-12-01', INTERVAL 1 MONTH) t(m)
)
SELECT m.month_end,
       count(w.work_order_id) AS open_orders,
       CAST(COALESCE(sum(w.order_qty), 0) AS BIGINT) AS open_qty
FROM months m LEFT JOIN work_order w
  ON CAST(w.start_date AS DATE) <= m.month_end
 AND (w.end_date IS NULL OR CAST(w.end_date AS DATE) > m.month_end)
GROUP BY m.month_end
"""

ON_TIME_RATE_BY_SUBCATEGORY_YEAR_SQL = "WITH " + ORDER_CATEGORY_CTE + """
SELECT oc.subcategory_name, CAST(year(w.end_date) AS INT) AS year, count(*) AS closed_orders,
       count(*) FILTER (WHERE CAST(w.end_date AS DATE) <= CAST(w.due_date AS DATE)) AS on_time_orders,
       count(*) FILTER (WHERE CAST(w.end_date AS DATE) <= CAST(w.due_date AS DATE)) / count(*) AS on_time_rate
FROM work_order w JOIN order_cat oc ON oc.work_order_id = w.work_order_id
WHERE w.end_date IS NOT NULL
GROUP BY 1, 2
"""

MONTHLY_KPI_ROLLUP_SQL = "WITH " + ORDER_CATEGORY_CTE + """
SELECT CASE grouping(year(w.end_date), month(w.end_date), oc.category_name)
           WHEN 0 THEN 'category' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS grain,
       CAST(year(w.end_date) AS INT) AS year, CAST(month(w.end_date) AS INT) AS month, oc.category_name,
       count(*) AS orders, CAST(sum(w.order_qty) AS BIGINT) AS ordered_qty, CAST(sum(w.scrapped_qty) AS BIGINT) AS scrapped_qty
FROM work_order w JOIN order_cat oc ON oc.work_order_id = w.work_order_id
WHERE w.end_date IS NOT NULL
GROUP BY ROLLUP (year(w.end_date), month(w.end_date), oc.category_name)
"""

SCRAP_REASON_PARETO_SQL = """
WITH t AS (
    SELECT scrap_reason_id, CAST(sum(scrapped_qty) AS BIGINT) AS scrapped_qty
    FROM work_order WHERE scrap_reason_id IS NOT NULL GROUP BY scrap_reason_id
)
SELECT CAST(row_number() OVER (ORDER BY scrapped_qty DESC, scrap_reason_id) AS INT) AS rank, scrap_reason_id, scrapped_qty,
       scrapped_qty / sum(scrapped_qty) OVER () AS share,
       sum(scrapped_qty) OVER (ORDER BY scrapped_qty DESC, scrap_reason_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           / sum(scrapped_qty) OVER () AS cumulative_share
FROM t
"""

SCRAP_RATE_BY_PRODUCT_MONTH_SQL = """
SELECT product_id, date_trunc('month', start_date)::DATE AS month, count(*) AS orders,
       CAST(sum(order_qty) AS BIGINT) AS ordered_qty, CAST(sum(scrapped_qty) AS BIGINT) AS scrapped_qty,
       CASE WHEN sum(order_qty) <> 0 THEN sum(scrapped_qty) / sum(order_qty) END AS scrap_rate
FROM work_order GROUP BY 1, 2
"""

TOP_PRODUCTS_PER_YEAR_SQL = """
WITH t AS (
    SELECT CAST(year(start_date) AS INT) AS year, product_id, count(*) AS orders FROM work_order GROUP BY 1, 2
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY orders DESC, product_id) AS INT) AS rank FROM t)
SELECT year, rank, product_id, orders FROM r WHERE rank <= 10
"""

ORDERS_OUTSIDE_SELL_PERIOD_SQL = """
SELECT w.work_order_id, w.product_id, CAST(w.start_date AS DATE) AS start_day,
       CASE WHEN CAST(w.start_date AS DATE) < CAST(p.sell_start_date AS DATE) THEN 'before_sell_start'
            ELSE 'after_sell_end' END AS reason
FROM work_order w JOIN product p ON p.product_id = w.product_id
WHERE CAST(w.start_date AS DATE) < CAST(p.sell_start_date AS DATE)
   OR CAST(w.start_date AS DATE) > CAST(p.sell_end_date AS DATE)
"""



def _order_cost_rollup_sql() -> str:
    from shopfloor.plans.warehouse import _FULL_DIM_CTE, _product_stage

    return (
        "WITH "
        + ",".join([_product_stage("1900-01-01", "2021-01-01"), _FULL_DIM_CTE, LATEST_STEPS_CTE])
        + """
, per AS (
    SELECT work_order_id, CAST(sum(planned_cost) AS DECIMAL(29,4)) AS planned_total,
           CAST(sum(actual_cost) AS DECIMAL(29,4)) AS actual_total
    FROM latest GROUP BY work_order_id
),
unit AS (
    SELECT w.work_order_id, arg_max(d.standard_cost, d.cost_start_date) AS unit_standard_cost
    FROM work_order w JOIN product p ON p.product_id = w.product_id
    JOIN full_dim d ON d.product_number = p.product_number
     AND CAST(w.start_date AS DATE) BETWEEN d.cost_start_date AND d.cost_end_date
    GROUP BY w.work_order_id
)
SELECT w.work_order_id, w.order_qty,
       COALESCE(per.planned_total, 0) AS planned_total, COALESCE(per.actual_total, 0) AS actual_total,
       unit.unit_standard_cost,
       CAST(unit.unit_standard_cost * w.order_qty AS DECIMAL(30,4)) AS standard_total,
       CAST(COALESCE(per.actual_total, 0) - unit.unit_standard_cost * w.order_qty AS DECIMAL(31,4)) AS gap
FROM work_order w LEFT JOIN per USING (work_order_id) LEFT JOIN unit USING (work_order_id)
"""
    )


ORDER_COST_ROLLUP_SQL = _order_cost_rollup_sql()
