"""Steps brought into a published fact later, against loads applied one batch at a time in plain Python."""

from __future__ import annotations

import copy
import datetime as dt
from collections import defaultdict

import pytest
import simulate
from simulate import apply_batches, load_dimension
from test_sequential_loads import _product_stage, _step_stage

START, FIRST, LAST = "1900-01-01", "2016-07-01", "2021-01-01"
BIG_BANG = dt.date(1900, 1, 1)


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def rejects(steps, before, after):
    """(reason, step) of each complete step that a batch did not store."""
    by_order = defaultdict(list)
    for s in steps:
        if None not in (s["start_date"], s["end_date"], s["actual_cost"]):
            by_order[f"WO-{s['work_order_id']}"].append(s)
    for ref, rows in by_order.items():
        base = before[ref]["max"] if ref in before else 0
        for slot, s in enumerate(sorted(rows, key=simulate._q6), base + 1):
            if slot > 6:
                yield "slot_overflow", s
            elif not simulate._in_cal(s):
                yield "date_not_in_calendar", s
            elif ref not in after:
                yield "no_product_version" if slot == 1 else "no_fact_row", s


def two_runs(source):
    """Dimension and fact after the two runs, and all that they rejected."""
    old = load_dimension([], _product_stage(source, START, FIRST))
    new = load_dimension(old, _product_stage(source, FIRST, LAST))
    fact, rejected = {}, []
    for steps, dim in ((_step_stage(source, START, FIRST), old), (_step_stage(source, FIRST, LAST), new)):
        before = copy.deepcopy(fact)
        fact = apply_batches([steps], [dim], fact=fact)
        rejected += rejects(steps, before, fact)
    return new, fact, rejected


def test_a_late_copy_is_not_a_missed_row(spark):
    from shopfloor.operators.incremental import missed_rows, row_digests

    day = dt.datetime(2020, 1, 1)
    rows = spark.createDataFrame([(1, None, day), (None, 1, day), (2, 2, day), (2, 2, day), (3, 3, day + dt.timedelta(1))], "a int, b int, at timestamp_ntz")
    read = row_digests(rows.filter("a = 1 or a = 3"), "at")
    assert sorted(map(tuple, missed_rows(rows, read, "at").collect()), key=repr) == [(2, 2, day), (None, 1, day)]
    repeated = rows.unionAll(rows)
    assert missed_rows(repeated, row_digests(rows, "at"), "at").isEmpty()
    assert missed_rows(rows, read.limit(0), "at").count() == 4
