"""The accumulating fact: golden cases, edge cases and a sequential brute force."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopfloor.operators.snapshot import continue_numbering, merge_steps, number_steps, place_steps
from shopfloor.operators.windows import sequence_number
from shopfloor.schemas import DIM_PRODUCT, STAGE_STEPS
from simulate import apply_batches, fact_rows, spark_fact_rows

D = dt.date


def steps_df(spark, rows, batch=False):
    """Staged steps: (order, product, seq, name, start, end, planned, actual[, modified])."""
    data = []
    for r in rows:
        wo, pn, seq, name, s, e, pc, ac = r[:8]
        modified = r[8] if len(r) > 8 else D(2020, 1, 1)
        data.append((str(wo), pn, seq, name, s, e, Decimal(pc) if pc is not None else None, Decimal(ac) if ac is not None else None, modified))
    return spark.createDataFrame(data, STAGE_STEPS)


def dim_df(spark, rows):
    return spark.createDataFrame(
        [(k, pn, "n", "None", "None", s, e, Decimal("1.0000")) for k, pn, s, e in rows], DIM_PRODUCT
    )


@pytest.fixture
def dim(spark):
    # Made-up dimension for the tests: product P-811 has one open placeholder
    # version (key 2), HL-U509-R two versions.
    return dim_df(
        spark,
        [
            (1, "HL-U509-R", D(2013, 1, 1), D(2020, 1, 2)),
            (2, "P-811", D(1900, 1, 1), D(9999, 1, 1)),
            (3, "HL-U509-R", D(2020, 1, 2), D(9999, 1, 1)),
        ],
    )


def test_new_order_opens_with_two_steps(spark, dim):
    # Made-up steps of one order at one work center.
    steps = steps_df(
        spark,
        [
            (16000, "P-811", 10, "Forming", D(2014, 5, 1), D(2014, 5, 5), "100", "150"),
            (16000, "P-811", 12, "Forming", D(2014, 6, 8), D(2014, 6, 10), "100", "150"),
        ],
    )
    fact, rejects = merge_steps(None, steps, dim)
    row = fact.collect()[0]
    assert row.ref_number == "WO-16000" and row.product_key == 2
    assert (row.step1_lag, row.step2_lag, row.total_lag, row.max_sequence_number) == (4, 2, 6, 2)
    assert row.step1_start_date_id == 20140501 and row.step2_end_date_id == 20140610
    assert row.step1_start_date == dt.datetime(2014, 5, 1)
    assert row.step3_name is None
    assert rejects.count() == 0


def test_stored_order_continues_after_its_last_slot(spark, dim):
    first = steps_df(spark, [(16000, "P-811", 5, "Forming", D(2014, 4, 1), D(2014, 4, 4), "1", "1")])
    prior, _ = merge_steps(None, first, dim)
    later = steps_df(
        spark,
        [
            (16000, "P-811", 10, "Forming", D(2014, 5, 1), D(2014, 5, 5), "100", "150"),
            (16000, "P-811", 12, "Forming", D(2014, 6, 8), D(2014, 6, 10), "100", "150"),
        ],
    )
    fact, _ = merge_steps(prior, later, dim)
    row = fact.collect()[0]
    assert (row.step1_lag, row.step2_lag, row.step3_lag) == (3, 4, 2)
    assert (row.total_lag, row.max_sequence_number) == (9, 3)


def test_ties_on_start_date_break_by_operation_sequence(spark, dim):
    steps = steps_df(
        spark,
        [
            (1, "P-811", 20, "B", D(2015, 1, 1), D(2015, 1, 1), "1", "1"),
            (1, "P-811", 10, "A", D(2015, 1, 1), D(2015, 1, 2), "1", "1"),
        ],
    )
    for parts in (1, 3, 8):
        ranked = number_steps(steps.repartition(parts)).filter("rank = 1").collect()
        assert ranked[0].operation_sequence == 10


def test_steps_beyond_six_are_rejected(spark, dim):
    rows = [(7, "P-811", 10 * i, "S", D(2015, 1, i), D(2015, 1, i + 1), "1", "1") for i in range(1, 9)]
    fact, rejects = merge_steps(None, steps_df(spark, rows), dim)
    row = fact.collect()[0]
    assert (row.total_lag, row.max_sequence_number) == (6, 6)
    assert sorted((r.slot, r.reason) for r in rejects.collect()) == [(7, "slot_overflow"), (8, "slot_overflow")]


def test_step_outside_calendar_leaves_its_slot_empty(spark, dim):
    rows = [
        (8, "P-811", 10, "S", D(2015, 1, 1), D(2015, 1, 2), "1", "1"),
        (8, "P-811", 20, "S", D(2015, 1, 2), D(2031, 1, 2), "1", "1"),
        (8, "P-811", 30, "S", D(2015, 1, 3), D(2015, 1, 4), "1", "1"),
    ]
    fact, rejects = merge_steps(None, steps_df(spark, rows), dim)
    row = fact.collect()[0]
    assert row.step2_name is None and row.step3_name == "S" and row.max_sequence_number == 3
    assert [(r.slot, r.reason) for r in rejects.collect()] == [(2, "date_not_in_calendar")]


def test_first_step_without_product_version_opens_nothing(spark, dim):
    rows = [
        (9, "HL-U509-R", 10, "S", D(2012, 1, 1), D(2012, 1, 2), "1", "1"),
        (9, "HL-U509-R", 20, "S", D(2014, 1, 1), D(2014, 1, 2), "1", "1"),
    ]
    fact, rejects = merge_steps(None, steps_df(spark, rows), dim)
    assert fact.count() == 0
    assert sorted((r.slot, r.reason) for r in rejects.collect()) == [(1, "no_product_version"), (2, "no_fact_row")]


def test_version_starting_on_the_boundary_day_wins(spark, dim):
    rows = [(10, "HL-U509-R", 10, "S", D(2020, 1, 2), D(2020, 1, 2), "1", "1")]
    fact, _ = merge_steps(None, steps_df(spark, rows), dim)
    assert [r.product_key for r in fact.collect()] == [3]


def test_zero_and_negative_durations(spark, dim):
    rows = [
        (11, "P-811", 10, "S", D(2015, 1, 1), D(2015, 1, 1), "1", "1"),
        (11, "P-811", 20, "S", D(2015, 1, 3), D(2015, 1, 2), "1", "1"),
    ]
    row = merge_steps(None, steps_df(spark, rows), dim)[0].collect()[0]
    assert (row.step1_lag, row.step2_lag, row.total_lag) == (0, -1, -1)


def test_missing_values_are_rejected_not_numbered(spark, dim):
    rows = [
        (12, "P-811", 10, "S", D(2015, 1, 1), None, "1", "1"),
        (12, "P-811", 20, "S", D(2015, 1, 3), D(2015, 1, 4), "1", None),
        (12, "P-811", 30, "S", D(2015, 1, 5), D(2015, 1, 6), "1", "1"),
    ]
    fact, rejects = merge_steps(None, steps_df(spark, rows), dim)
    assert fact.collect()[0].step1_start_date == dt.datetime(2015, 1, 5)
    assert sorted(r.reason for r in rejects.collect()) == ["missing_value", "missing_value"]


def test_continue_numbering_uses_stored_highest_slot(spark, dim):
    prior, _ = merge_steps(None, steps_df(spark, [(13, "P-811", 10, "S", D(2015, 1, 1), D(2015, 1, 2), "1", "1")]), dim)
    batch = steps_df(spark, [(13, "P-811", 5, "S", D(2014, 1, 1), D(2014, 1, 2), "1", "1"), (14, "P-811", 5, "S", D(2014, 1, 1), D(2014, 1, 2), "1", "1")])
    got = {(r.ref_number, r.slot, r.stored_max) for r in continue_numbering(batch, prior).collect()}
    assert got == {("WO-13", 2, 1), ("WO-14", 1, 0)}


def test_pivot_compares_one_value_per_slot(spark, dim):
    """An order's steps are carried as one value for each of the six slots, not one for every column."""
    fact, _ = merge_steps(None, steps_df(spark, [(13, "P-811", 10, "S", D(2015, 1, 1), D(2015, 1, 2), "1", "1")]), dim)
    plan = fact._jdf.queryExecution().analyzed().toString()
    assert plan.count("max(CASE WHEN (slot") == 6


def test_sequence_number_matches_row_number_on_a_skewed_group(spark):
    from pyspark.sql import Window

    rng = random.Random(3)
    # Made-up rows: one group holds most of them, with many ties on the first key.
    rows = [(0 if rng.random() < 0.7 else rng.randint(1, 20), rng.randint(0, 30), rng.randint(0, 1000), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, a int, b int, u int")
    ours = sequence_number(df, ["g"], ["a", "b", "u"], "n")
    plain = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("a", "b", "u")))
    assert sorted(map(tuple, ours.select("u", "n").collect())) == sorted(map(tuple, plain.select("u", "n").collect()))


def _random_steps(rng, orders, days, n):
    out = []
    for _ in range(n):
        wo = rng.choice(orders)
        start = D(2015, 1, 1) + dt.timedelta(days=rng.randint(0, 60))
        end = start + dt.timedelta(days=rng.randint(-1, 3))
        if rng.random() < 0.05:
            end = D(2031, 1, 1)
        if rng.random() < 0.05:
            start = None
        pn = "P-811" if wo % 3 else "HL-U509-R"
        if wo % 5 == 0:
            start = start and D(2012, 6, 1)
        out.append((wo, pn, rng.choice([10, 20, 30]), rng.choice(["A", "B"]), start, end, str(rng.randint(1, 5)), str(rng.randint(1, 5)), rng.choice(days)))
    return out


def test_batches_applied_in_one_pass_equal_sequential_loads(spark, dim):
    rng = random.Random(11)
    days = [D(2020, 1, d) for d in range(1, 8)]
    rows = _random_steps(rng, list(range(1, 25)), days, 400)
    steps = steps_df(spark, rows)
    fact, rejects = merge_steps(None, steps, dim, batch_col="modified_date")
    dim_rows = [r.asDict() for r in dim.collect()]
    batches = []
    for day in days:
        batches.append(
            [
                dict(zip(["work_order_id", "product_number", "operation_sequence", "step_name", "start_date", "end_date", "planned_cost", "actual_cost"], [str(r[0]), *r[1:5], r[5], Decimal(r[6]), Decimal(r[7])]))
                for r in rows
                if r[8] == day
            ]
        )
    expected = fact_rows(apply_batches(batches, [dim_rows] * len(batches)))
    assert spark_fact_rows(fact) == expected
    stored = sum(len([1 for n in range(1, 7) if getattr(r, f"step{n}_name") is not None]) for r in fact.collect())
    assert stored + rejects.count() == len(rows)


def _as_dicts(rows):
    keys = ["work_order_id", "product_number", "operation_sequence", "step_name", "start_date", "end_date", "planned_cost", "actual_cost"]
    return [dict(zip(keys, [str(r[0]), *r[1:6], Decimal(r[6]), Decimal(r[7])])) for r in rows]


def test_batches_on_top_of_a_stored_fact_equal_sequential_loads(spark, dim):
    rng = random.Random(29)
    first_days = [D(2020, 1, d) for d in range(1, 4)]
    later_days = [D(2020, 2, d) for d in range(1, 6)]
    first_rows = _random_steps(rng, list(range(1, 30)), first_days, 250)
    later_rows = _random_steps(rng, list(range(1, 40)), later_days, 300)
    prior, _ = merge_steps(None, steps_df(spark, first_rows), dim, batch_col="modified_date")
    fact, rejects = merge_steps(prior, steps_df(spark, later_rows), dim, batch_col="modified_date")
    dim_rows = [r.asDict() for r in dim.collect()]
    batches = [_as_dicts([r for r in rows if r[8] == day]) for rows, days in ((first_rows, first_days), (later_rows, later_days)) for day in days]
    assert spark_fact_rows(fact) == fact_rows(apply_batches(batches, [dim_rows] * len(batches)))


def test_fact_does_not_depend_on_partitioning(spark, dim):
    rows = _random_steps(random.Random(5), list(range(1, 20)), [D(2020, 1, 1)], 200)
    steps = steps_df(spark, rows)
    results = [spark_fact_rows(merge_steps(None, steps.repartition(n), dim)[0]) for n in (1, 7)]
    assert results[0] == results[1]


def test_large_orders_are_placed_like_small_ones(spark, dim):
    """Whether an order's steps are sorted in one task or spread over many, they get the same slots."""
    rng = random.Random(17)
    first, later = (steps_df(spark, _random_steps(rng, list(range(1, 25)), [D(2020, 1, 1)], n)) for n in (60, 300))
    prior = merge_steps(None, first, dim)[0]
    for held in (None, prior):
        whole, spread, mixed = (place_steps(held, later, dim, most=most) for most in (1000, 0, 12))
        expected = sorted(map(str, whole.select(sorted(whole.columns)).collect()))
        for other in (spread, mixed):
            assert sorted(map(str, other.select(sorted(whole.columns)).collect())) == expected


def test_steps_are_dealt_once(spark, dim, tmp_path):
    """Placing the steps of usual orders sorts them in one window and keeps no copy of them."""
    steps_df(spark, _random_steps(random.Random(2), [1, 2, 3], [D(2020, 1, 1)], 40)).write.parquet(f"{tmp_path}/steps")
    dim.write.parquet(f"{tmp_path}/dim")
    placed = place_steps(None, spark.read.parquet(f"{tmp_path}/steps"), spark.read.parquet(f"{tmp_path}/dim"))
    plan = placed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 1 and "LogicalRDD" not in plan


def test_fact_dealt_by_block_is_the_same(spark, dim):
    rng = random.Random(23)
    first, later = (steps_df(spark, _random_steps(rng, [5, 99_999, 100_000, 250_001], [D(2020, 1, 1)], n)) for n in (8, 30))
    prior = merge_steps(None, first, dim)[0]
    for held in (None, prior):
        plain, dealt = (merge_steps(held, later, dim, by_block=by_block)[0] for by_block in (False, True))
        assert spark_fact_rows(dealt.drop("order_block")) == spark_fact_rows(plain)
        assert all(r.order_block == int(r.ref_number[3:]) // 100_000 for r in dealt.collect())
