"""Routing flow between work centers: hand-overs, paths and Markov-chain views.

Steps of a work order are ordered by actual start, then operation sequence,
then work center. Consecutive steps form a hand-over. The standing rework
order holds a large share of all steps, so the ordering never puts one
order in one task: steps are numbered with the skew-safe
:func:`~shopfloor.operators.windows.sequence_number` and hand-overs are an
equi-join of step ``n`` to step ``n + 1`` of the same order.

The chain-level results (flow rank, expected remaining steps) need only the
hand-over counts, one number per pair of work centers, so the iteration runs
on that small matrix once Spark has counted it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.routing import latest_step_versions
from shopfloor.operators.windows import sequence_number
from shopfloor.sources.files import read_source

FLOW_ORDER = ["actual_start_date", "operation_sequence", "location_id"]
MOST_REPETITIONS = 1_000_000


def started_steps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest version of every routing step that has started, with its ordering columns."""
    steps = latest_step_versions(read_source(spark, source_dir, "routing"), FLOW_ORDER)
    return steps.filter(F.col("actual_start_date").isNotNull()).select("work_order_id", *FLOW_ORDER)


def numbered_steps(steps: DataFrame) -> DataFrame:
    """Steps numbered ``n`` = 1, 2, ... within their work order in flow order (skew-safe)."""
    return sequence_number(steps, ["work_order_id"], FLOW_ORDER, "n")


def hand_overs(numbered: DataFrame) -> DataFrame:
    """(work_order_id, from_location, to_location) for each pair of consecutive steps."""
    a = numbered.select("work_order_id", "n", F.col("location_id").alias("from_location"))
    b = numbered.select("work_order_id", (F.col("n") - 1).alias("n"), F.col("location_id").alias("to_location"))
    return a.join(b, ["work_order_id", "n"], "inner").select("work_order_id", "from_location", "to_location")


def step_transition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often a step at one work center is followed by one at another, and in how many orders."""
    pairs = hand_overs(numbered_steps(started_steps(spark, source_dir)))
    return pairs.groupBy("from_location", "to_location").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("work_order_id").alias("orders")
    )


def routing_path_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many work orders follow each distinct sequence of work centers.

    A path is by definition one value per order; it is built from the
    (start, sequence, center) triples of the order's steps, sorted, so the
    sort key travels with each element instead of a window over the order.
    """
    steps = started_steps(spark, source_dir)
    paths = steps.groupBy("work_order_id").agg(
        F.array_sort(F.collect_list(F.struct(*FLOW_ORDER))).alias("_steps")
    ).select(F.transform("_steps", lambda s: s["location_id"]).alias("path"))
    return paths.groupBy("path").agg(F.count(F.lit(1)).alias("orders"))


def _edge_counts(spark: SparkSession, source_dir: str, with_end: bool) -> list[tuple]:
    numbered = numbered_steps(started_steps(spark, source_dir))
    pairs = hand_overs(numbered)
    counts = pairs.groupBy("from_location", "to_location").agg(F.count(F.lit(1)).alias("c"))
    if with_end:
        last = numbered.join(
            numbered.select("work_order_id", (F.col("n") - 1).alias("n")), ["work_order_id", "n"], "left_anti"
        ).groupBy(F.col("location_id").alias("from_location")).agg(F.count(F.lit(1)).alias("c")).withColumn(
            "to_location", F.lit(None).cast("bigint")
        )
        counts = counts.unionByName(last)
    return [tuple(r) for r in counts.collect()]


def _fixed_point(step: Callable[[np.ndarray], np.ndarray], start: np.ndarray, change: Callable[[np.ndarray], float], tol: float) -> np.ndarray:
    """Repeat ``step`` until the change is below ``tol``; an answer that does not settle is an error."""
    for _ in range(MOST_REPETITIONS):
        new = step(start)
        if change(new - start) < tol:
            return new
        start = new
    raise ArithmeticError(f"the chain has not settled after {MOST_REPETITIONS} repetitions")


def flow_shares(edges: list[tuple], damping: float = 0.85, tol: float = 1e-12) -> dict[int, float]:
    """Rank of each node of weighted edges (from, to, count)."""
    if not edges:
        return {}
    nodes, ends = np.unique([e[:2] for e in edges], return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    count = np.array([e[2] for e in edges], float)
    n, out = len(nodes), np.bincount(a, count, len(nodes))
    weight = count / out[a]

    def step(r: np.ndarray) -> np.ndarray:
        return (1 - damping) / n + damping * (np.bincount(b, r[a] * weight, n) + r[out == 0].sum() / n)

    return dict(zip(nodes.tolist(), _fixed_point(step, np.full(n, 1.0 / n), lambda d: np.abs(d).sum(), tol).tolist(), strict=True))


def expected_steps(edges: list[tuple], tol: float = 1e-12) -> dict[int, float]:
    """Expected further steps from each node of edges (from, to or None for the end, count), where finite."""
    if not edges:
        return {}
    nodes = np.unique([x for e in edges for x in e[:2] if x is not None])
    n = len(nodes)
    a = np.searchsorted(nodes, [e[0] for e in edges])
    last = np.array([e[1] is None for e in edges])
    count = np.array([e[2] for e in edges], float)
    total = np.bincount(a, count, n)
    ends = np.bincount(a[last], minlength=n) > 0
    a, weight = a[~last], (count / total[a])[~last]
    b = np.searchsorted(nodes, [e[1] for e in edges if e[1] is not None])

    def leading_to(goal: np.ndarray) -> np.ndarray:
        while True:
            grown = goal | (np.bincount(a[goal[b]], minlength=n) > 0)
            if (grown == goal).all():
                return goal
            goal = grown

    finite = ~leading_to(~leading_to(ends))
    ahead = np.bincount(a, weight, n)

    def step(e: np.ndarray) -> np.ndarray:
        return np.where(finite, ahead + np.bincount(a, weight * e[b], n), 0.0)

    found = _fixed_point(step, np.zeros(n), lambda d: np.abs(d).max(), tol)
    return {int(node): float(e) for node, e, ok in zip(nodes, found, finite, strict=True) if ok}


def work_center_flow_rank(spark: SparkSession, source_dir: str, damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    """Long-run share of flow through each work center (PageRank over hand-overs).

    Spark counts the hand-overs over all routing; the repetition runs over the
    distinct pairs of work centers, a fixed and small set.
    """
    shares = flow_shares(_edge_counts(spark, source_dir, with_end=False), damping, tol)
    return spark.createDataFrame(list(shares.items()), "location_id bigint, flow_rank double")


def expected_remaining_steps(spark: SparkSession, source_dir: str, tol: float = 1e-12) -> DataFrame:
    """Expected further steps of a work order after a step at each work center.

    Outcomes of a step are a hand-over to the next center or the order's end.
    Centers from which the end is not reached with certainty have an infinite
    expectation and are left out; the others are solved by repetition from 0.
    """
    steps = expected_steps(_edge_counts(spark, source_dir, with_end=True), tol)
    return spark.createDataFrame(list(steps.items()), "location_id bigint, expected_steps double")


# --- reference SQL -------------------------------------------------------------------


def _with_latest(body: str) -> str:
    from shopfloor.plans.reports import LATEST_STEPS_CTE

    return "WITH " + LATEST_STEPS_CTE + body


STEP_TRANSITION_COUNTS_SQL = _with_latest("""
, s AS (
    SELECT work_order_id, location_id,
           row_number() OVER (PARTITION BY work_order_id ORDER BY actual_start_date, operation_sequence, location_id) AS n
    FROM latest WHERE actual_start_date IS NOT NULL
)
SELECT a.location_id AS from_location, b.location_id AS to_location, count(*) AS transitions,
       count(DISTINCT a.work_order_id) AS orders
FROM s a JOIN s b ON a.work_order_id = b.work_order_id AND b.n = a.n + 1
GROUP BY 1, 2
""")

ROUTING_PATH_FREQUENCY_SQL = _with_latest("""
, p AS (
    SELECT work_order_id, list(location_id ORDER BY actual_start_date, operation_sequence, location_id) AS path
    FROM latest WHERE actual_start_date IS NOT NULL GROUP BY work_order_id
)
SELECT path, count(*) AS orders FROM p GROUP BY path
""")
