"""Data-quality constraints as DataFrame operators.

Parquet enforces no keys, so each declared constraint is a query returning
the violating rows; ``assert_clean`` turns a non-empty result into an error
before anything is published.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(RuntimeError):
    """A table failed a declared constraint; nothing was published."""


def check_primary_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, or with a NULL part."""
    dup = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    nulls = rows.filter(null_key).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return dup.unionByName(nulls)


def check_foreign_key(child: DataFrame, columns: Sequence[str], parent: DataFrame, key: str) -> DataFrame:
    """Child values with no parent row; NULL values pass.

    Several role columns (e.g. the twelve date keys of the fact) are unpivoted
    into one column first, so the check is a single anti join per parent.
    """
    if len(columns) == 1:
        values = child.select(F.col(columns[0]).alias("value"), F.lit(columns[0]).alias("column"))
    else:
        values = child.select(F.explode(F.array(*[F.struct(F.col(c).alias("value"), F.lit(c).alias("column")) for c in columns])).alias("_v")).select("_v.*")
    values = values.filter(F.col("value").isNotNull())
    return values.join(parent.select(F.col(key).alias("value")).distinct(), "value", "left_anti")


def check_not_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a NULL in any required column."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return rows.filter(cond)


def assert_clean(checks: Mapping[str, DataFrame], parallel: int = 8) -> None:
    """Raise if any check returns a row.

    Each check only asks for its first row, and the independent checks are
    submitted concurrently, so the cluster runs them side by side; only the
    names of failed checks reach the driver.
    """
    if not checks:
        return
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(checks)))) as pool:
        found = dict(zip(checks, pool.map(lambda df: df.limit(1).count() > 0, checks.values())))
    failed = sorted(name for name, hit in found.items() if hit)
    if failed:
        raise ConstraintViolation("constraint check(s) failed: " + ", ".join(failed))
