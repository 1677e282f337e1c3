"""Relational building blocks: bounded broadcasts, joins on frequent keys, hierarchy lookups."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup table (rows) that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it has at most ``max_rows`` rows.

    The proof is a ``limit(max_rows + 1).count()``, which stops reading as soon
    as the bound is exceeded. Beyond the bound the table is joined normally and
    Spark's planner (with adaptive execution) picks a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` to a table with one row per ``key`` (a column or several), so that a frequent key can be split between tasks.

    A table that was just aggregated is already dealt by its key. A join on the
    key alone keeps that layout, and then all rows of a key must meet in one
    task. A second key, which follows from the first, makes Spark deal both
    sides for the join, and adaptive execution can split such a join.
    """
    keys = [key] if isinstance(key, str) else list(key)
    dealt = F.hash(*keys)
    return rows.withColumn("_dealt", dealt).join(per_key.withColumn("_dealt", dealt), [*keys, "_dealt"], how).drop("_dealt")


def row_digest(columns: Iterable[str]) -> Column:
    """A 128-bit digest of a row, to compare rows without moving them; NULL is a value of its own.

    The values are hashed as they are stored, so both sides need the same types.
    """
    names = sorted(columns)
    # A hash passes over NULLs, so which values are NULL is hashed as well.
    values = [F.col(c) for c in names] + [F.col(c).isNull() for c in names]
    return F.struct(F.xxhash64(*values).alias("high"), F.xxhash64(F.lit(1), *reversed(values)).alias("low"))


def row_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows of ``after`` that ``before`` lacks or holds with other values, as ``change`` (insert or update) and the row.

    Both have the same columns and one row per ``key``; NULLs count as equal.
    """
    held = before.select(key, row_digest(before.columns).alias("_held"))
    same_types = after.select(*[F.col(f.name).cast(f.dataType) for f in before.schema])
    joined = same_types.join(held, key, "left").filter(~F.col("_held").eqNullSafe(row_digest(before.columns)))
    return joined.select(F.when(F.col("_held").isNull(), "insert").otherwise("update").alias("change"), *after.columns)


def flatten_hierarchy(
    product: DataFrame,
    subcategory: DataFrame,
    category: DataFrame,
    bounded: bool = True,
) -> DataFrame:
    """Attach ``subcategory_name`` and ``category_name`` to each product row.

    Two chained left lookups, product -> subcategory -> category. A NULL or
    unknown id gives a NULL name, and a missing subcategory gives a NULL
    category as well. Every product row is kept exactly once: the parents
    are reduced to one row per id first, so a repeated parent id cannot
    multiply products.
    """
    sub = subcategory.groupBy("subcategory_id").agg(
        F.min("name").alias("subcategory_name"), F.min("category_id").alias("_category_id")
    )
    cat = category.groupBy("category_id").agg(F.min("name").alias("category_name"))
    if bounded:
        sub = broadcast_if_bounded(sub)
        cat = broadcast_if_bounded(cat)
    out = product.join(sub, "subcategory_id", "left")
    out = out.join(cat, out["_category_id"] == cat["category_id"], "left").drop(cat["category_id"])
    return out.drop("_category_id")
