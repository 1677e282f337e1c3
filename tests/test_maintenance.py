"""Corrections and previews of a published warehouse, against loads applied one batch at a time in plain Python."""

from __future__ import annotations

import copy

import pytest
from pyspark.sql import functions as F
from shopfloor.plans import warehouse
from simulate import  load_dimension
from test_sequential_loads import _product_stage

FIRST, LAST = "2016-07-01", "2021-01-01"


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_a_part_missing_from_a_whole_table_is_gone(spark, tmp_path):
    store = warehouse.WarehouseStore(spark, str(tmp_path / "with blank"))
    rows = spark.range(6).withColumn("part", (F.col("id") % 3).cast("int"))
    for k, (kept, whole) in enumerate((("true", False), ("part = 1", False), ("part = 2", True), ("part = 0", False))):
        attempt = store.begin_named(f"run-{k}")
        attempt.write_parts("t", rows.filter(kept).withColumn("id", F.col("id") + 10 * k), "part", whole=whole)
        attempt.commit(spark.range(1))
    assert sorted(r.id for r in store.read_latest_parts("t", "id long", "part").collect()) == [22, 25, 30, 33]
