"""Predictive jobs: step durations, late orders, workload forecast, route families.

Training sets are built with DataFrame aggregations over all routing and
work orders; the learners are Spark ML estimators or distributed group-by
statistics, so training scales with the cluster like the rest of the load.
Inputs are limited to what is known when the work is planned: no actual
dates, hours or costs and no modification stamps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.expressions import as_day, days_between
from shopfloor.operators.dates import CALENDAR_END, CALENDAR_START
from shopfloor.operators.routing import latest_step_versions
from shopfloor.sources.files import read_source, read_sources

# Training and test split: steps and orders before 2019 train, later ones test.
SPLIT_DATE = dt.datetime(2019, 1, 1)
FORECAST_YEAR = 2020
MEDIAN_ACCURACY = 10_000
ROUTE_FAMILIES = 8
SEED = 7


def _labelled_steps(spark: SparkSession, source_dir: str) -> DataFrame:
    steps = latest_step_versions(
        read_source(spark, source_dir, "routing"), ["actual_start_date", "scheduled_start_date", "scheduled_end_date"]
    )
    lo, hi = F.lit(CALENDAR_START), F.lit(CALENDAR_END)
    s, e = as_day("actual_start_date"), as_day("actual_end_date")
    ok = (
        F.col("actual_start_date").isNotNull()
        & F.col("actual_end_date").isNotNull()
        & (e >= s)
        & s.between(lo, hi)
        & e.between(lo, hi)
    )
    return steps.filter(ok).select(
        "work_order_id",
        "operation_sequence",
        "location_id",
        days_between("scheduled_start_date", "scheduled_end_date").alias("planned_days"),
        days_between("actual_start_date", "actual_end_date").cast("double").alias("label"),
        (F.col("actual_end_date") < F.lit(SPLIT_DATE)).alias("is_train"),
    )


def predict_step_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted duration (days) of the last two years' steps from planned information.

    The model is the conditional median of the training durations given the
    work center and the scheduled duration in days, the estimate that
    minimises absolute error within each group; groups unseen in training fall
    back to the center's median and then to the scheduled duration. The medians
    come from mergeable quantile sketches, one aggregation over the training
    steps.
    """
    steps = _labelled_steps(spark, source_dir)
    train = steps.filter("is_train")
    test = steps.filter(~F.col("is_train"))
    by_plan = train.groupBy("location_id", "planned_days").agg(
        F.percentile_approx("label", 0.5, MEDIAN_ACCURACY).alias("_by_plan")
    )
    by_center = train.groupBy("location_id").agg(F.percentile_approx("label", 0.5, MEDIAN_ACCURACY).alias("_by_center"))
    scored = test.join(by_plan, ["location_id", "planned_days"], "left").join(by_center, "location_id", "left")
    pred = F.coalesce(F.col("_by_plan"), F.col("_by_center"), F.greatest(F.col("planned_days"), F.lit(0))).cast("double")
    return scored.select("work_order_id", "operation_sequence", pred.alias("predicted_days"))


def _order_features(spark: SparkSession, source_dir: str) -> DataFrame:
    src = read_sources(spark, source_dir, ["work_order", "routing", "product"])
    plan = src["routing"].groupBy("work_order_id").agg(
        F.count(F.lit(1)).alias("planned_steps"),
        F.max("scheduled_end_date").alias("_last_scheduled_end"),
        F.min("scheduled_start_date").alias("_first_scheduled_start"),
        F.sum("planned_cost").cast("double").alias("planned_cost"),
    )
    orders = src["work_order"].join(src["product"].select("product_id", F.col("standard_cost").cast("double").alias("unit_cost")), "product_id", "left")
    feats = orders.join(plan, "work_order_id", "left").select(
        "work_order_id",
        "start_date",
        "end_date",
        "due_date",
        F.datediff(as_day("due_date"), as_day("start_date")).cast("double").alias("lead_days"),
        F.coalesce(F.datediff(as_day("due_date"), as_day("_last_scheduled_end")), F.lit(0)).cast("double").alias("slack_days"),
        F.coalesce(F.datediff(as_day("_last_scheduled_end"), as_day("_first_scheduled_start")), F.lit(0)).cast("double").alias("planned_span"),
        F.coalesce("planned_steps", F.lit(0)).cast("double").alias("planned_steps"),
        F.log1p(F.coalesce("planned_cost", F.lit(0.0))).alias("log_planned_cost"),
        F.log1p(F.col("order_qty").cast("double")).alias("log_qty"),
        F.log1p(F.coalesce("unit_cost", F.lit(0.0))).alias("log_unit_cost"),
        F.col("_last_scheduled_end").isNull().cast("double").alias("no_plan"),
    )
    return feats


LATE_FEATURES = ["lead_days", "slack_days", "planned_span", "planned_steps", "log_planned_cost", "log_qty", "log_unit_cost", "no_plan"]


def predict_late_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each closed order of the last two years finishes after its due date.

    Logistic regression (Spark ML) on the order header and its planned
    routing: lead time, slack between the last scheduled step and the due
    date, planned span, step count, planned cost and quantity.
    """
    feats = _order_features(spark, source_dir).filter(F.col("end_date").isNotNull())
    labelled = feats.withColumn("label", (as_day("end_date") > as_day("due_date")).cast("double"))
    train = labelled.filter(F.col("start_date") < F.lit(SPLIT_DATE))
    test = labelled.filter(F.col("start_date") >= F.lit(SPLIT_DATE))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=LATE_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=1e-3),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select("work_order_id", vector_to_array("probability")[1].alias("late_probability"))


def forecast_location_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly finished steps per work center for 2020, from the months before.

    Each center's level is its mean monthly count over the last fitted year;
    it is scaled by the plant-wide growth from the year before to that year,
    the trend the counts show. Every center with a step in the last fitted
    year gets all twelve months.
    """
    steps = latest_step_versions(read_source(spark, source_dir, "routing"), []).filter(F.col("actual_end_date").isNotNull())
    last, before = FORECAST_YEAR - 1, FORECAST_YEAR - 2
    per_year = steps.filter(F.year("actual_end_date").isin(last, before)).groupBy(
        "location_id", F.year("actual_end_date").alias("year")
    ).agg(F.count(F.lit(1)).alias("n"))
    totals = {r.year: r.n for r in per_year.groupBy("year").agg(F.sum("n").alias("n")).collect()}
    growth = (totals.get(last, 0) / totals[before]) if totals.get(before) else 1.0
    level = per_year.filter(F.col("year") == last).select("location_id", (F.col("n") / 12.0 * growth).alias("forecast_steps"))
    months = F.array(*[F.lit(dt.date(FORECAST_YEAR, m, 1)) for m in range(1, 13)])
    return level.select(
        "location_id", F.explode(months).alias("month"), F.greatest(F.col("forecast_steps"), F.lit(0.0)).alias("forecast_steps")
    )


def cluster_work_orders_by_route(spark: SparkSession, source_dir: str, k: int = ROUTE_FAMILIES) -> DataFrame:
    """Route families: k-means over each order's work-center mix and step durations.

    Features per work order are the share of its steps at each work center
    (the centers are a fixed, short list), its step count and its mean and
    longest step duration (steps with dates inside the calendar only, so a
    typing error in a year does not form a family of its own), standardised. Returns each order with its family
    and the features' headline values.
    """
    src = read_sources(spark, source_dir, ["routing", "work_order", "work_center"])
    steps = latest_step_versions(src["routing"], ["actual_start_date"])
    centers = sorted(r.location_id for r in src["work_center"].select("location_id").distinct().collect())
    s, e = as_day("actual_start_date"), as_day("actual_end_date")
    plausible = (e >= s) & s.between(F.lit(CALENDAR_START), F.lit(CALENDAR_END)) & e.between(F.lit(CALENDAR_START), F.lit(CALENDAR_END))
    d = F.when(plausible, days_between("actual_start_date", "actual_end_date"))
    aggs = [
        F.count(F.lit(1)).cast("double").alias("steps"),
        F.coalesce(F.avg(d), F.lit(0.0)).alias("mean_days"),
        F.coalesce(F.max(d), F.lit(0)).cast("double").alias("max_days"),
    ] + [F.avg((F.col("location_id") == c).cast("double")).alias(f"share_{c}") for c in centers]
    per_order = steps.groupBy("work_order_id").agg(*aggs).join(src["work_order"].select("work_order_id"), "work_order_id", "left_semi")
    cols = ["steps", "mean_days", "max_days"] + [f"share_{c}" for c in centers]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="family", k=k, seed=SEED, maxIter=50),
        ]
    )
    model = pipeline.fit(per_order)
    return model.transform(per_order).select(
        "work_order_id", F.col("family").cast("int").alias("family"), F.col("steps").cast("bigint").alias("steps"), "mean_days", "max_days"
    )
