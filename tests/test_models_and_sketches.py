"""Queries without an exact answer: error bounds, held-out accuracy and brute-force chains."""

from __future__ import annotations

import math
import shutil

import numpy as np
import pandas as pd
import pytest

from oracle import duckdb_rows
from shopfloor.plans import flow, models
from shopfloor.plans.reports import LATEST_STEPS_CTE


def _df(source_dir, sql):
    cols, rows = duckdb_rows(source_dir, sql)
    return pd.DataFrame(rows, columns=cols)


def _auc(labels, scores):
    ranks = pd.Series(scores).rank().values
    labels = np.asarray(labels)
    pos = labels == 1
    n1, n0 = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_step_duration_model_beats_center_median(spark, sf_oracle):
    pred = models.predict_step_duration(spark, sf_oracle).toPandas()
    lab = _df(
        sf_oracle,
        "WITH " + LATEST_STEPS_CTE + """
        SELECT work_order_id, operation_sequence, location_id, actual_end_date,
               date_diff('day', CAST(actual_start_date AS DATE), CAST(actual_end_date AS DATE)) AS y
        FROM latest
        WHERE actual_start_date IS NOT NULL AND actual_end_date IS NOT NULL AND actual_end_date >= actual_start_date
          AND CAST(actual_start_date AS DATE) BETWEEN DATE '2010-01-01' AND DATE '2021-01-01'
          AND CAST(actual_end_date AS DATE) BETWEEN DATE '2010-01-01' AND DATE '2021-01-01'""",
    )
    train = lab[lab.actual_end_date < pd.Timestamp("2019-01-01")]
    test = lab[lab.actual_end_date >= pd.Timestamp("2019-01-01")]
    base = test.location_id.map(train.groupby("location_id").y.median())
    scored = test.merge(pred, on=["work_order_id", "operation_sequence"], how="left")
    assert scored.predicted_days.notna().all() and len(pred) == len(test)
    assert (scored.y - scored.predicted_days).abs().mean() <= 0.9 * (test.y - base).abs().mean()


def test_late_order_model_beats_subcategory_rate(spark, sf_oracle):
    pred = models.predict_late_order(spark, sf_oracle).toPandas()
    orders = _df(
        sf_oracle,
        """SELECT w.work_order_id, w.start_date, CAST(CAST(w.end_date AS DATE) > CAST(w.due_date AS DATE) AS INT) AS late,
                  COALESCE(s.name, 'None') AS sub
           FROM work_order w LEFT JOIN product p USING (product_id) LEFT JOIN subcategory s ON s.subcategory_id = p.subcategory_id
           WHERE w.end_date IS NOT NULL""",
    )
    train = orders[orders.start_date < pd.Timestamp("2019-01-01")]
    test = orders[orders.start_date >= pd.Timestamp("2019-01-01")].merge(pred, on="work_order_id")
    assert len(test) == len(pred) and pred.late_probability.between(0, 1).all()
    rate = test["sub"].map(train.groupby("sub").late.mean()).fillna(train.late.mean())
    assert _auc(test.late, test.late_probability) >= _auc(test.late, rate) + 0.05


def test_workload_forecast_beats_same_month_last_year(spark, sf_oracle):
    fc = models.forecast_location_workload(spark, sf_oracle).toPandas()
    counts = _df(
        sf_oracle,
        "WITH " + LATEST_STEPS_CTE + " SELECT location_id, date_trunc('month', actual_end_date)::DATE AS month, count(*) AS n "
        "FROM latest WHERE actual_end_date IS NOT NULL GROUP BY 1, 2",
    )
    counts["month"] = pd.to_datetime(counts.month)
    fc["month"] = pd.to_datetime(fc.month)
    actual = counts[counts.month.dt.year == 2020].set_index(["location_id", "month"]).n
    last = counts[counts.month.dt.year == 2019].assign(month=lambda d: d.month + pd.DateOffset(years=1)).set_index(["location_id", "month"]).n
    keys = fc.set_index(["location_id", "month"]).forecast_steps
    assert (keys >= 0).all() and len(keys) == 12 * counts[counts.month.dt.year == 2019].location_id.nunique()
    model_err = (keys - actual.reindex(keys.index).fillna(0)).abs().sum()
    naive_err = (last.reindex(keys.index).fillna(0) - actual.reindex(keys.index).fillna(0)).abs().sum()
    assert model_err <= naive_err


def test_route_families_cover_every_order_once(spark, sf_small):
    fam = models.cluster_work_orders_by_route(spark, sf_small).toPandas()
    assert fam.work_order_id.is_unique and fam.family.between(0, models.ROUTE_FAMILIES - 1).all()


def _transitions(source_dir):
    return _df(
        source_dir,
        "WITH " + LATEST_STEPS_CTE + """
        , s AS (SELECT work_order_id, location_id,
                       row_number() OVER (PARTITION BY work_order_id ORDER BY actual_start_date, operation_sequence, location_id) AS n,
                       count(*) OVER (PARTITION BY work_order_id) AS k
                FROM latest WHERE actual_start_date IS NOT NULL)
        SELECT a.location_id AS a, b.location_id AS b FROM s a LEFT JOIN s b ON a.work_order_id = b.work_order_id AND b.n = a.n + 1""",
    )


def test_flow_rank_matches_power_iteration(spark, sf_small):
    t = _transitions(sf_small).dropna()
    nodes = sorted(set(t.a) | set(t.b))
    ix = {n: i for i, n in enumerate(nodes)}
    p = np.zeros((len(nodes), len(nodes)))
    for a, b in zip(t.a, t.b):
        p[ix[a], ix[int(b)]] += 1
    out = p.sum(1)
    p = np.where(out[:, None] > 0, p / np.where(out > 0, out, 1)[:, None], 1.0 / len(nodes))
    r = np.full(len(nodes), 1.0 / len(nodes))
    for _ in range(10_000):
        r2 = 0.15 / len(nodes) + 0.85 * r @ p
        if np.abs(r2 - r).sum() < 1e-12:
            r = r2
            break
        r = r2
    got = flow.work_center_flow_rank(spark, sf_small).toPandas().set_index("location_id").flow_rank
    assert abs(got.sum() - 1) < 1e-9
    assert np.allclose([got[n] for n in nodes], r, atol=1e-9)


def test_expected_remaining_steps_solve_the_chain(spark, sf_small):
    t = _transitions(sf_small)
    nodes = sorted(set(t.a))
    ix = {n: i for i, n in enumerate(nodes)}
    q = np.zeros((len(nodes), len(nodes)))
    for a, b in zip(t.a, t.b):
        if not pd.isna(b):
            q[ix[a], ix[int(b)]] += 1
    totals = t.groupby("a").size().reindex(nodes).values
    q = q / totals[:, None]
    e = np.linalg.solve(np.eye(len(nodes)) - q, q.sum(1))
    got = flow.expected_remaining_steps(spark, sf_small).toPandas().set_index("location_id").expected_steps
    assert np.allclose([got[n] for n in nodes], e, rtol=1e-6)
