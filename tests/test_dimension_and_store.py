"""Calendar, type-2 dimension, watermarks, source schemas and atomic publishing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopfloor.operators import incremental as inc
from shopfloor.operators.dates import date_dimension
from shopfloor.operators.quality import ConstraintViolation, check_foreign_key, check_primary_key
from shopfloor.operators.scd import (
    assign_surrogate_keys,
    load_dimension,
    record_cost_change,
    scd2_close_versions,
    version_as_of,
)
from shopfloor.plans import warehouse
from shopfloor.plans.warehouse import empty_dimension, extract_products_rows
from shopfloor.schemas import SOURCE_SCHEMAS
from shopfloor.sources.files import SourceSchemaError, read_source
from shopfloor.sources.store import WarehouseStore

D, T = dt.date, dt.datetime


def test_calendar_has_every_day_with_english_names(spark):
    cal = date_dimension(spark)
    assert cal.count() == 4019
    rows = {r.date_id: r for r in cal.filter(F.col("date_id").isin(20100101, 20120229, 20210101)).collect()}
    assert (rows[20100101].day_name, rows[20100101].month_name, rows[20100101].year) == ("Friday", "January", 2010)
    assert (rows[20120229].day, rows[20120229].day_name, rows[20120229].month) == (29, "Wednesday", 2)
    assert rows[20210101].date_value == D(2021, 1, 1)
    assert date_dimension(spark).exceptAll(cal).count() == 0


def _sources(spark, history_rows):
    """Made-up plant rows: product 707 with history, 811 without history or subcategory."""
    product = spark.createDataFrame(
        [
            (707, "HL-U509-R", "Headlights", True, None, None, None, Decimal("10"), Decimal("20"), 1, T(2010, 1, 1), None, None, T(2010, 1, 1)),
            (811, "P-811", "Plain part", True, None, None, None, Decimal("5"), Decimal("9"), None, T(2010, 1, 1), None, None, T(2010, 1, 1)),
        ],
        SOURCE_SCHEMAS["product"],
    )
    sub = spark.createDataFrame([(1, 1, "Lights", T(2010, 1, 1))], SOURCE_SCHEMAS["subcategory"])
    cat = spark.createDataFrame([(1, "Accessories", T(2010, 1, 1))], SOURCE_SCHEMAS["category"])
    history = spark.createDataFrame(history_rows, SOURCE_SCHEMAS["cost_history"])
    return product, history, sub, cat


def _stage(spark, history_rows, mark, run_ts):
    product, history, sub, cat = _sources(spark, history_rows)
    return extract_products_rows(product, history, sub, cat, mark, run_ts)


def test_cost_change_closes_old_version_and_adds_new_key(spark):
    first = [(707, T(2013, 1, 1), None, Decimal("10"), T(2013, 1, 1))]
    dim1, _, _ = load_dimension(empty_dimension(spark), _stage(spark, first, T(1900, 1, 1), T(2020, 1, 1)))
    changed = [
        (707, T(2013, 1, 1), T(2020, 1, 2), Decimal("10"), T(2020, 1, 2)),
        (707, T(2020, 1, 2), None, Decimal("666.666"), T(2020, 1, 2)),
    ]
    dim2, inserted, closed = load_dimension(dim1, _stage(spark, changed, T(2020, 1, 1), T(2020, 1, 3)))
    got = sorted((r.product_key, r.product_number, r.cost_start_date, r.cost_end_date, r.standard_cost, r.subcategory_name) for r in dim2.collect())
    assert got == [
        (1, "HL-U509-R", D(2013, 1, 1), D(2020, 1, 2), Decimal("10.0000"), "Lights"),
        (2, "P-811", D(1900, 1, 1), D(9999, 1, 1), Decimal("5.0000"), "None"),
        (3, "HL-U509-R", D(2020, 1, 2), D(9999, 1, 1), Decimal("666.6660"), "Lights"),
    ]
    # The boundary day matches both versions; the later start wins.
    orders = spark.createDataFrame([(1, "HL-U509-R", D(2020, 1, 2))], "id int, product_number string, at date")
    assert version_as_of(orders, dim2, ["id"], "at").collect()[0].product_key == 3


def test_reloading_the_same_stage_changes_nothing(spark):
    hist = [(707, T(2013, 1, 1), None, Decimal("10"), T(2013, 1, 1))]
    stage = _stage(spark, hist, T(1900, 1, 1), T(2020, 1, 1))
    dim1, _, _ = load_dimension(empty_dimension(spark), stage)
    dim2, inserted, closed = load_dimension(dim1, stage)
    assert inserted.count() == 0 and closed.count() == 0
    assert sorted(map(tuple, dim2.collect())) == sorted(map(tuple, dim1.collect()))


def test_two_changes_between_loads_insert_both_versions(spark):
    dim1, _, _ = load_dimension(empty_dimension(spark), _stage(spark, [(707, T(2013, 1, 1), None, Decimal("10"), T(2013, 1, 1))], T(1900, 1, 1), T(2014, 1, 1)))
    later = [
        (707, T(2013, 1, 1), T(2015, 1, 1), Decimal("10"), T(2015, 1, 2)),
        (707, T(2015, 1, 2), T(2016, 1, 1), Decimal("11"), T(2016, 1, 2)),
        (707, T(2016, 1, 2), None, Decimal("12"), T(2016, 1, 2)),
    ]
    dim2, inserted, _ = load_dimension(dim1, _stage(spark, later, T(2014, 1, 1), T(2017, 1, 1)))
    assert sorted((r.cost_start_date, r.cost_end_date) for r in inserted.collect()) == [
        (D(2015, 1, 2), D(2016, 1, 1)),
        (D(2016, 1, 2), D(9999, 1, 1)),
    ]


def test_null_staged_end_never_reopens_a_version(spark):
    dim1, _, _ = load_dimension(
        empty_dimension(spark), _stage(spark, [(707, T(2013, 1, 1), T(2014, 1, 1), Decimal("10"), T(2014, 1, 1))], T(1900, 1, 1), T(2015, 1, 1))
    )
    restaged = _stage(spark, [(707, T(2013, 1, 1), None, Decimal("99"), T(2016, 1, 1))], T(2015, 1, 1), T(2017, 1, 1))
    assert scd2_close_versions(dim1, restaged).count() == 0
    dim2, _, _ = load_dimension(dim1, restaged)
    row = dim2.filter(F.col("product_number") == "HL-U509-R").collect()[0]
    assert (row.cost_end_date, row.standard_cost) == (D(2014, 1, 1), Decimal("10.0000"))


def test_surrogate_keys_continue_and_do_not_depend_on_partitioning(spark):
    rows = spark.createDataFrame([(f"P{i:04d}", D(2015, 1, 1 + i % 28)) for i in range(500)], "product_number string, cost_start_date date")
    for parts in (1, 4, 16):
        keyed = assign_surrogate_keys(rows.repartition(parts), 41, partitions=parts)
        got = sorted((r.product_number, r.product_key) for r in keyed.collect())
        assert [k for _, k in got] == list(range(42, 542))


def test_same_day_versions_are_a_primary_key_violation(spark):
    dim = spark.createDataFrame(
        [(1, "A", D(2015, 1, 1)), (2, "A", D(2015, 1, 1)), (3, "B", D(2015, 1, 1))], "product_key long, product_number string, cost_start_date date"
    )
    assert check_primary_key(dim, ["product_number", "cost_start_date"]).count() == 1
    calendar = date_dimension(spark)
    fact = spark.createDataFrame([(20150101, None), (20310101, 20150102)], "a int, b int")
    assert [r.value for r in check_foreign_key(fact, ["a", "b"], calendar, "date_id").collect()] == [20310101]


def test_record_cost_change_chains_requests(spark):
    # Made-up history and requests: a repeated open row, a repeated request,
    # a NULL and a negative cost, and a request for an unknown product.
    history = spark.createDataFrame(
        [(1, T(2015, 1, 1), None, Decimal("5"), T(2015, 1, 1)), (1, T(2015, 1, 1), None, Decimal("5"), T(2015, 1, 1))], SOURCE_SCHEMAS["cost_history"]
    )
    product = spark.createDataFrame([(1,), (2,)], "product_id long")
    changes = spark.createDataFrame(
        [
            (10, 1, T(2021, 2, 1), Decimal("7"), T(2021, 1, 1)),
            (11, 1, T(2021, 3, 1), Decimal("8"), T(2021, 1, 1)),
            (12, 1, T(2021, 3, 1), Decimal("8"), T(2021, 1, 2)),
            (13, 1, T(2021, 4, 1), None, T(2021, 1, 1)),
            (14, 1, T(2021, 5, 1), Decimal("-1"), T(2021, 1, 1)),
            (15, 9, T(2021, 5, 1), Decimal("1"), T(2021, 1, 1)),
        ],
        SOURCE_SCHEMAS["cost_change"],
    )
    got = sorted(tuple(r) for r in record_cost_change(history, changes, product).collect())
    assert got == [
        (1, T(2015, 1, 1), T(2021, 2, 1), Decimal("5.0000"), T(2021, 2, 1)),
        (1, T(2015, 1, 1), T(2021, 2, 1), Decimal("5.0000"), T(2021, 2, 1)),
        (1, T(2021, 2, 1), T(2021, 3, 1), Decimal("7.0000"), T(2021, 3, 1)),
        (1, T(2021, 3, 1), None, Decimal("8.0000"), T(2021, 3, 1)),
    ]


def test_watermark_window_bounds_and_unknown_feed(spark):
    rows = spark.createDataFrame([(T(2016, 7, 1),), (T(2016, 7, 1, 0, 0, 1),), (T(2018, 1, 1),), (T(2018, 1, 1, 0, 0, 1),)], "modified_at timestamp_ntz")
    kept = [r[0] for r in inc.changed_since(rows, "modified_at", T(2016, 7, 1), T(2018, 1, 1)).collect()]
    assert sorted(kept) == [T(2016, 7, 1, 0, 0, 1), T(2018, 1, 1)]
    marks = inc.seed_watermarks(spark)
    with pytest.raises(inc.UnknownFeedError):
        inc.advance_watermarks(marks, ["product cost"], T(2021, 1, 1))
    with pytest.raises(inc.UnknownFeedError):
        inc.read_mark(marks, "nope")


def test_schema_mismatch_is_refused_naming_the_table(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="run-")
    read_source(spark, sf_small, "category").withColumn("category_id", F.col("category_id").cast("string")).write.parquet(
        os.path.join(folder, "category.parquet")
    )
    with pytest.raises(SourceSchemaError, match="category"):
        read_source(spark, folder, "category")


def test_interrupted_run_is_invisible_and_retry_publishes(spark, sf_small):
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "warehouse")

    def stop(table):
        if table == "fact_work_order":
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        warehouse.run_load(spark, sf_small, root, warehouse.FINAL_RUN_TS, on_table_written=stop)
    store = WarehouseStore(spark, root)
    assert store.published_folder() is None and store.read("watermarks") is None
    warehouse.run_load(spark, sf_small, root, warehouse.FINAL_RUN_TS)
    fact = warehouse.published(spark, root, "fact_work_order")
    reference = warehouse.load_work_order_fact(spark, sf_small)
    assert fact.exceptAll(reference).count() == 0 and reference.exceptAll(fact).count() == 0
    marks = {r.feed: r.last_load_at for r in store.read("watermarks").collect()}
    assert marks == {"work_order": T(2021, 1, 1), "product_cost": T(2021, 1, 1), "date": T(2021, 1, 1)}
    # A rerun over an empty window (same run time) adds nothing.
    warehouse.run_load(spark, sf_small, root, warehouse.FINAL_RUN_TS)
    again = warehouse.published(spark, root, "fact_work_order")
    assert again.exceptAll(fact).count() == 0 and fact.exceptAll(again).count() == 0


def test_failed_check_publishes_nothing(spark):
    with pytest.raises(ConstraintViolation):
        from shopfloor.operators.quality import assert_clean

        assert_clean({"duplicate": spark.createDataFrame([(1,)], "x int")})


def test_fact_totals_agree_with_its_slots(spark, sf_small):
    fact = warehouse.load_work_order_fact(spark, sf_small)
    lags = sum(F.coalesce(F.col(f"step{n}_lag").cast("int"), F.lit(0)) for n in range(1, 7))
    highest = F.greatest(*[F.when(F.col(f"step{n}_name").isNotNull(), F.lit(n)) for n in range(1, 7)])
    bad = fact.filter((F.col("total_lag") != lags) | (F.col("max_sequence_number") != highest) | F.col("step1_name").isNull())
    assert bad.count() == 0


def test_only_orders_with_a_changed_lag_are_inconsistent(spark, sf_small):
    fact = warehouse.warehouse_load(spark, sf_small)
    assert warehouse.inconsistent_lags(fact).isEmpty()
    one = fact.agg(F.min("ref_number")).first()[0]
    for column in ("total_lag", "step1_lag"):
        changed = F.when(F.col("ref_number") == one, F.col(column) + 1).otherwise(F.col(column))
        assert [r.ref_number for r in warehouse.inconsistent_lags(fact.withColumn(column, changed)).collect()] == [one]


def test_interrupted_second_run_leaves_the_first_published(spark, sf_small):
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "warehouse")
    first_folder = warehouse.run_load(spark, sf_small, root, warehouse.FIRST_RUN_TS)

    def stop(table):
        if table == "numbered_steps":
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        warehouse.run_load(spark, sf_small, root, warehouse.FINAL_RUN_TS, on_table_written=stop)
    store = WarehouseStore(spark, root)
    assert store.published_folder().endswith(first_folder)
    marks = {r.feed: r.last_load_at for r in store.read("watermarks").collect()}
    assert set(marks.values()) == {warehouse.FIRST_RUN_TS}
    warehouse.run_load(spark, sf_small, root, warehouse.FINAL_RUN_TS)
    retried = warehouse.published(spark, root, "fact_work_order")
    straight = warehouse.incremental_warehouse_load(spark, sf_small)
    assert retried.exceptAll(straight).count() == 0 and straight.exceptAll(retried).count() == 0


def test_single_loads_write_and_publish_their_tables(spark, sf_small, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse, "scratch_path", lambda _, label: str(tmp_path / label))
    warehouse.extract_products(spark, sf_small)
    warehouse.extract_steps(spark, sf_small)
    staged = WarehouseStore(spark, str(tmp_path / "stage"))
    assert staged.published_folder() is None
    assert {p.name for p in (tmp_path / "stage").glob("*/attempt-*/*")} == {"stage_product", "stage_steps"}
    dim = warehouse.load_product_dimension(spark, sf_small)
    assert dim.count() == WarehouseStore(spark, str(tmp_path / "dimension")).read("dim_product").count() > 0
    warehouse.load_work_order_fact(spark, sf_small)
    store = WarehouseStore(spark, str(tmp_path / "fact"))
    assert store.read("step_rejects").exceptAll(warehouse.fact_load_rejects(spark, sf_small)).count() == 0
    marks = inc.read_marks(store.read("watermarks"))
    assert marks["work_order"] == marks["product_cost"] == warehouse.FINAL_RUN_TS != marks["date"]


def test_a_dimension_with_repeated_keys_is_not_published(spark, sf_small, tmp_path, monkeypatch):
    store = WarehouseStore(spark, str(tmp_path))
    staged = warehouse.staged_products(spark, sf_small)
    loaded = warehouse.load_dimension

    def doubled(stored, stage):
        dim, *rest = loaded(stored, stage)
        return dim.unionAll(dim), *rest

    monkeypatch.setattr(warehouse, "load_dimension", doubled)
    with pytest.raises(ConstraintViolation, match="dim_product primary key"):
        warehouse.publish_dimension(spark, sf_small, store, warehouse.FINAL_RUN_TS)
    assert staged.count() > 0 and store.read("dim_product") is None
