"""Incremental and streamed loads equal loads applied one batch at a time in plain Python."""

from __future__ import annotations

from oracle import duckdb_rows
from shopfloor.plans import warehouse
from simulate import apply_batches, fact_rows, load_dimension, spark_fact_rows


def _rows(source_dir, sql):
    cols, rows = duckdb_rows(source_dir, sql)
    return [dict(zip(cols, r)) for r in rows]


def _product_stage(source_dir, mark, run_ts):
    return _rows(source_dir, warehouse._with(warehouse._product_stage(mark, run_ts)) + "\nSELECT * FROM product_stage")


def _step_stage(source_dir, mark, run_ts):
    return _rows(source_dir, warehouse._with(warehouse._STEP_STAGE_CTE.format(mark=mark, run_ts=run_ts)) + "\nSELECT * FROM step_stage")


def _dim_tuples(rows):
    return sorted(
        (r["product_key"], r["product_number"], r["cost_start_date"], r["cost_end_date"], float(r["standard_cost"]), r["subcategory_name"])
        for r in rows
    )


def test_two_runs_equal_two_sequential_loads(spark, sf_small):
    dim1 = load_dimension([], _product_stage(sf_small, "1900-01-01", "2016-07-01"))
    dim2 = load_dimension(dim1, _product_stage(sf_small, "2016-07-01", "2021-01-01"))
    batches = [_step_stage(sf_small, "1900-01-01", "2016-07-01"), _step_stage(sf_small, "2016-07-01", "2021-01-01")]
    expected = fact_rows(apply_batches(batches, [dim1, dim2]))
    assert spark_fact_rows(warehouse.incremental_warehouse_load(spark, sf_small)) == expected
