"""Aggregation building blocks that stay distributed on skewed groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k.

    A window over a whole group would put every row of a large group in one
    task. Here each group is first cut into hash buckets and only the top
    ``k`` of every bucket survive; the final window sees at most
    ``k * buckets`` rows per group. ``order`` must be a total order (end it
    with a unique column) for the result to be deterministic.
    """
    salted = df.withColumn("_bucket", F.pmod(F.xxhash64(*df.columns), F.lit(buckets)))
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    survivors = salted.withColumn("_local_rank", F.row_number().over(local)).filter(F.col("_local_rank") <= k)
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        survivors.withColumn(rank_col, F.row_number().over(final).cast("int"))
        .filter(F.col(rank_col) <= k)
        .drop("_bucket", "_local_rank")
    )


def histogram_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: dict[str, float],
) -> DataFrame:
    """Exact nearest-rank percentiles of an integer-like column per group.

    The q-percentile is the smallest value v with at least ``q * n`` of the
    group's values ``<= v``. Values are first counted per (group, value) with
    partial aggregation, so the running totals are computed over the distinct
    values of a group (for durations in days, a few hundred), never over its
    rows.
    """
    hist = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(*group_cols).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*group_cols)
    cum = hist.withColumns({"_cum": F.sum("_n").over(upto), "_total": F.sum("_n").over(whole)})
    aggs = [F.max("_total").alias("steps")]
    for name, q in quantiles.items():
        aggs.append(F.min(F.when(F.col("_cum") >= F.lit(q) * F.col("_total"), F.col(value_col))).alias(name))
    return cum.groupBy(*group_cols).agg(*aggs)


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str, accuracy: int = 10_000) -> DataFrame:
    """Exact median of ``value_col`` per group (mean of the two middle values when even).

    An exact percentile aggregate holds a whole group in one task's memory.
    Instead, a ``percentile_approx`` sketch (rank error at most
    ``n / accuracy``) brackets the middle ranks; one more pass counts the
    values below the bracket and keeps the (value, count) pairs inside it,
    about ``6 n / accuracy`` of them per group. Walking those pairs in order
    gives the exact middle values. Returns ``group_cols``, ``median`` and
    ``n``; NULL values are ignored.
    """
    margin = 3.0 / accuracy
    v = F.col(value_col)
    rows = df.filter(v.isNotNull())
    bounds = rows.groupBy(*group_cols).agg(
        F.percentile_approx(v, [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("_b"),
        F.count(F.lit(1)).alias("n"),
    ).select(*group_cols, "n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    tagged = rows.join(bounds, list(group_cols), "inner")
    below = tagged.groupBy(*group_cols).agg(F.sum(F.when(v < F.col("_lo"), 1).otherwise(0)).alias("_below"))
    band = tagged.filter(v.between(F.col("_lo"), F.col("_hi"))).groupBy(*group_cols, value_col).agg(
        F.count(F.lit(1)).alias("_c")
    )
    upto = Window.partitionBy(*group_cols).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    walked = (
        band.withColumn("_cum", F.sum("_c").over(upto))
        .join(below, list(group_cols))
        .join(bounds.select(*group_cols, "n"), list(group_cols))
        .withColumn("_pos", F.col("_below") + F.col("_cum"))
    )
    k_low = F.floor((F.col("n") + 1) / 2)
    k_high = F.floor(F.col("n") / 2) + 1
    picked = walked.groupBy(*group_cols).agg(
        F.min(F.when(F.col("_pos") >= k_low, v)).alias("_a"),
        F.min(F.when(F.col("_pos") >= k_high, v)).alias("_b"),
        F.max("n").alias("n"),
    )
    return picked.select(*group_cols, ((F.col("_a") + F.col("_b")) / 2).alias("median"), "n")
