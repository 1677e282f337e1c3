"""Held-out folds and bounded training samples, both decided by hashes and so repeatable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str, folds: int = 5) -> Column:
    """Whether a document belongs to the fold that no model may learn from."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds)) == 0


def bounded_sample(rows: DataFrame, class_col: str, per_class: int, *key: str) -> DataFrame:
    """About ``per_class`` rows of each class, or all if there are fewer.

    Rows are taken by the hash of ``key``, spread over the whole table. Classes
    are counted first, so each has its own rate and nothing is sorted or shuffled.
    """
    counts = {k: n for k, n in rows.groupBy(class_col).count().collect() if k is not None}
    if not counts:
        return rows.limit(0)
    rates = F.create_map([F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_class / n))])
    draw = F.pmod(F.xxhash64(*key), F.lit(1 << 30)) / float(1 << 30)
    return rows.filter(draw < F.element_at(rates, F.col(class_col)))
