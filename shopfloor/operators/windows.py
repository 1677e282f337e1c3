"""Window-style operators that stay safe when one group holds a large share of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sequence_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    out_col: str = "rank",
) -> DataFrame:
    """``row_number()`` within ``group_cols`` by ``order_cols``, without one task per group.

    A plain window puts a whole group in one task, so a group holding a third
    of the rows would stall the job. Here the first ordering column splits
    each group into sub-groups: rows are numbered within their sub-group, and
    each sub-group's offset is the running total of the sub-group sizes before
    it, computed on a table of counts that has one row per sub-group. The
    counts are partially aggregated before their shuffle, the numbering
    shuffle is keyed by (group, first ordering column), and the offsets join
    reuses that partitioning, so the large side is shuffled once.

    The first ordering column must not be NULL; ties on all ordering columns
    get consecutive numbers in an arbitrary order.
    """
    lead, rest = order_cols[0], list(order_cols[1:])
    split = [*group_cols, lead]
    inner = Window.partitionBy(*split).orderBy(*(rest or [lead]))
    local = df.withColumn("_sub_rn", F.row_number().over(inner))
    before = Window.partitionBy(*group_cols).orderBy(lead).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        df.groupBy(*split)
        .agg(F.count(F.lit(1)).alias("_sub_n"))
        .withColumn("_sub_off", F.coalesce(F.sum("_sub_n").over(before), F.lit(0)))
        .drop("_sub_n")
    )
    return (
        local.join(offsets, split, "inner")
        .withColumn(out_col, (F.col("_sub_off") + F.col("_sub_rn")).cast("int"))
        .drop("_sub_rn", "_sub_off")
    )
