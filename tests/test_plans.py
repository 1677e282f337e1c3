"""Physical plans of the main jobs: no Python evaluation, no all-pairs joins, pushed filters."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopfloor.operators.relational import join_per_key
from shopfloor.plans import flow, reports, warehouse

BANNED = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        warehouse.staged_products,
        warehouse.staged_steps,
        warehouse.full_dimension,
        warehouse.fact_load_rejects,
        warehouse.number_steps_job,
        warehouse.monthly_product_cost,
        reports.latest_step_versions_job,
        reports.step_durations_by_location,
        reports.location_busy_periods,
        reports.wip_month_end,
        reports.top_products_per_year,
        flow.step_transition_counts,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_evaluation_or_all_pairs_join(spark, sf_small, job):
    plan = physical(job(spark, sf_small))
    assert not [b for b in BANNED if b in plan]


def test_watermark_window_reaches_the_scan(spark, sf_small):
    plan = physical(warehouse.changed_since_job(spark, sf_small))
    assert "GreaterThan(modified_at" in plan and "LessThanOrEqual(modified_at" in plan


def test_reports_read_only_the_columns_they_need(spark, sf_small):
    plan = physical(reports.step_durations_by_location(spark, sf_small))
    routing_scans = [line for line in plan.splitlines() if "routing.parquet" in line]
    assert routing_scans and all("actual_resource_hours" not in line and "scheduled_end_date" not in line for line in routing_scans)


def test_a_frequent_key_can_be_split_when_rows_meet_their_aggregate(spark):
    rows = spark.range(100).selectExpr("if(id < 60, 0, id) k", "id v").unionAll(spark.sql("select cast(null as long), 100L"))
    least = rows.groupBy("k").agg(F.min("v").alias("least"))
    out = join_per_key(rows.hint("merge"), least, "k", "left")
    # Only a join of two exchanges of its own can be split: two for the join, one for the aggregate.
    assert physical(out).count("Exchange hashpartitioning") == 3
    assert {tuple(r) for r in out.collect()} == {(0 if v < 60 else v, v, 0 if v < 60 else v) for v in range(100)} | {(None, 100, None)}
