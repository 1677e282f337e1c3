"""Type-2 slowly changing dimension operators.

A version is identified by its natural key plus its start date. Loading a
stage into a dimension is three set operations, each an equi-join on that
identity: insert the unseen versions (anti join), close the versions whose
staged end date changed (inner join with an inequality), and give the new
versions surrogate keys that continue after the stored maximum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.expressions import OPEN_END_DATE, fill_none
from shopfloor.session import cut_lineage

VERSION_KEY = ("product_number", "cost_start_date")
DIM_COLUMNS = [
    "product_key",
    "product_number",
    "product_name",
    "subcategory_name",
    "category_name",
    "cost_start_date",
    "cost_end_date",
    "standard_cost",
]


def scd2_insert_versions(dim: DataFrame, stage: DataFrame, key: Sequence[str] = VERSION_KEY) -> DataFrame:
    """Staged versions whose (natural key, start date) is not stored yet.

    Both open and already closed versions are inserted, so two changes between
    loads leave no gap; a version already stored is never inserted again, so
    reloading the same stage adds nothing. Values are conformed the way the
    dimension stores them: missing names become ``None``, an open end becomes
    9999-01-01.
    """
    new = stage.join(dim.select(*key), list(key), "left_anti")
    return new.select(
        "product_number",
        "product_name",
        fill_none("subcategory_name").alias("subcategory_name"),
        fill_none("category_name").alias("category_name"),
        "cost_start_date",
        F.coalesce(F.col("cost_end_date"), F.lit(OPEN_END_DATE)).alias("cost_end_date"),
        F.col("standard_cost").cast("decimal(19,4)").alias("standard_cost"),
    )


def scd2_close_versions(dim: DataFrame, stage: DataFrame, key: Sequence[str] = VERSION_KEY) -> DataFrame:
    """Stored versions whose staged end date is non-NULL and different.

    Returns the key with ``old_end_date`` (stored) and ``new_end_date``
    (staged). The comparison is a plain ``<>``: a NULL staged end never
    matches, so it can neither reopen nor change a version.
    """
    s = stage.select(*key, F.col("cost_end_date").alias("new_end_date"))
    d = dim.select(*key, F.col("cost_end_date").alias("old_end_date"))
    out = d.join(s, list(key), "inner").filter(F.col("new_end_date") != F.col("old_end_date"))
    # A stage holds one row per version key, but keep the result a function of
    # the key even if it did not.
    return out.groupBy(*key).agg(F.max("old_end_date").alias("old_end_date"), F.max("new_end_date").alias("new_end_date"))


def assign_surrogate_keys(
    rows: DataFrame,
    start_after: int,
    order_cols: Sequence[str] = VERSION_KEY,
    key_col: str = "product_key",
    partitions: int | None = None,
) -> DataFrame:
    """Number ``rows`` ``start_after + 1 .. start_after + n`` in ``order_cols`` order.

    No global sort into one partition: the rows are range-partitioned and
    sorted by ``order_cols``, then checkpointed to the shared folder, because
    range bounds are sampled and every later read must see the same
    partitions. One small aggregation counts rows per partition; a
    partition's offset is the running total of the partitions before it, and
    a row's key is ``start_after + offset + position in its partition + 1``.
    Only one number per partition reaches the driver, and the keys equal
    ``start_after + row_number() OVER (ORDER BY order_cols)``.
    """
    spark = rows.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = cut_lineage(rows.repartitionByRange(n_parts, *order_cols).sortWithinPartitions(*order_cols))
    tagged = staged.withColumns({"_pid": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()})
    counts = sorted(tuple(r) for r in tagged.groupBy("_pid").count().collect())
    offsets, running = [], 0
    for pid, count in counts:
        offsets.append((pid, running))
        running += count
    if not offsets:
        return staged.withColumn(key_col, F.lit(None).cast("bigint"))
    offset_df = F.broadcast(spark.createDataFrame(offsets, "_pid int, _offset long"))
    local = F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        tagged.join(offset_df, "_pid")
        .withColumn(key_col, (F.lit(start_after) + F.col("_offset") + local + 1).cast("bigint"))
        .drop("_pid", "_pos", "_offset")
    )


def max_key(dim: DataFrame, key_col: str = "product_key") -> int:
    """The largest stored surrogate key, 0 for an empty dimension."""
    value = dim.agg(F.max(key_col)).first()[0]
    return int(value or 0)


def load_dimension(dim: DataFrame, stage: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply a stage to a type-2 dimension; returns (next dim, inserted, closed).

    Stored keys and all stored columns but the end date never change; only a
    non-NULL, different staged end date is copied onto its version. New
    versions get keys above every stored key.
    """
    inserted = assign_surrogate_keys(scd2_insert_versions(dim, stage), max_key(dim))
    closed = scd2_close_versions(dim, stage)
    kept = (
        dim.join(closed.select(*VERSION_KEY, "new_end_date"), list(VERSION_KEY), "left")
        .withColumn("cost_end_date", F.coalesce("new_end_date", "cost_end_date"))
        .select(*DIM_COLUMNS)
    )
    return kept.unionByName(inserted.select(*DIM_COLUMNS)), inserted, closed


def version_as_of(
    rows: DataFrame,
    dim: DataFrame,
    id_cols: Sequence[str],
    at_col: str,
    take: Sequence[str] = ("product_key",),
    key: str = "product_number",
) -> DataFrame:
    """For each row, the version of its ``key`` valid on ``at_col``; latest start wins.

    Validity is inclusive at both ends. The candidate search is an equi-join on
    the natural key with the range as a residual condition, reduced per row by
    ``max(struct(start, ...))``. The reduction groups by the row alone, so the
    join stands by itself and a frequent key can be split. Rows without
    a valid version get NULLs. ``id_cols`` must identify a row.
    """
    extra = [c for c in take if c != "cost_start_date"]
    d = dim.select(
        F.col(key).alias("_k"),
        F.col("cost_start_date").alias("_s"),
        F.col("cost_end_date").alias("_e"),
        *[F.col(c).alias(f"_t_{c}") for c in extra],
    )
    r = rows.select(*id_cols, F.col(key).alias("_rk"), F.col(at_col).alias("_at"))
    cand = r.join(d, (F.col("_rk") == F.col("_k")) & F.col("_at").between(F.col("_s"), F.col("_e")), "inner")
    best = cand.groupBy(*id_cols).agg(F.max(F.struct("_s", *[f"_t_{c}" for c in extra])).alias("_v"))
    picked = [F.col(f"_v._t_{c}").alias(c) for c in extra]
    if "cost_start_date" in take:
        picked.append(F.col("_v._s").alias("cost_start_date"))
    return rows.join(best.select(*id_cols, *picked), list(id_cols), "left")


def record_cost_change(history: DataFrame, changes: DataFrame, product: DataFrame) -> DataFrame:
    """Apply requested cost changes to a cost history; returns the whole history.

    A request counts if its cost is non-NULL and not negative and its product
    exists; requests equal in product, instant and cost count once. Per
    product, in order of ``effective_at`` then ``change_id``, each request
    closes the open rows (end and modified become its instant) and adds an
    open row at that instant. Sequentially applied, the first request closes
    the rows open before it and each later request closes its predecessor's
    row, so the result is computed in one pass with ``lead``/``min``.
    """
    valid = (
        changes.filter(F.col("new_standard_cost").isNotNull() & (F.col("new_standard_cost") >= 0))
        .join(product.select("product_id").distinct(), "product_id", "left_semi")
        .groupBy("product_id", "effective_at", "new_standard_cost")
        .agg(F.min("change_id").alias("change_id"))
    )
    order = Window.partitionBy("product_id").orderBy("effective_at", "change_id")
    chain = valid.withColumn("_next", F.lead("effective_at").over(order))
    added = chain.select(
        "product_id",
        F.col("effective_at").alias("start_date"),
        F.col("_next").alias("end_date"),
        F.col("new_standard_cost").alias("standard_cost"),
        F.coalesce("_next", "effective_at").alias("modified_at"),
    )
    first = valid.groupBy("product_id").agg(F.min(F.struct("effective_at", "change_id")).alias("_f")).select(
        "product_id", F.col("_f.effective_at").alias("_first")
    )
    closes = history.join(first, "product_id", "left")
    is_open = F.col("end_date").isNull() & F.col("_first").isNotNull()
    updated = closes.select(
        "product_id",
        "start_date",
        F.when(is_open, F.col("_first")).otherwise(F.col("end_date")).alias("end_date"),
        "standard_cost",
        F.when(is_open, F.col("_first")).otherwise(F.col("modified_at")).alias("modified_at"),
    )
    return updated.unionByName(added)


def load_dimension_by_day(dim: DataFrame, stage: DataFrame, day_col: str = "modified_date") -> DataFrame:
    """Apply a stage holding several days of changes as if each day were its own load.

    Applied day by day, a version is inserted by the first day that stages
    it, with that day's attributes, and its end date is the last non-NULL end
    staged for it. Those are a ``min`` and a ``max`` over (day, values), so all
    days are applied in one pass; new versions get keys in (day, natural key,
    start date) order, so every key of an earlier day is smaller than any key
    of a later one.
    """
    attrs = ["product_name", "subcategory_name", "category_name", "cost_end_date", "standard_cost"]
    first = stage.groupBy(*VERSION_KEY).agg(F.min(F.struct(day_col, *attrs)).alias("_f"))
    last_end = (
        stage.filter(F.col("cost_end_date").isNotNull())
        .groupBy(*VERSION_KEY)
        .agg(F.max(F.struct(day_col, "cost_end_date")).alias("_l"))
        .select(*VERSION_KEY, F.col("_l.cost_end_date").alias("_last_end"))
    )
    fresh = first.join(dim.select(*VERSION_KEY), list(VERSION_KEY), "left_anti").join(last_end, list(VERSION_KEY), "left")
    fresh = fresh.select(
        F.col(f"_f.{day_col}").alias("_first_day"),
        "product_number",
        F.col("_f.product_name").alias("product_name"),
        fill_none(F.col("_f.subcategory_name")).alias("subcategory_name"),
        fill_none(F.col("_f.category_name")).alias("category_name"),
        "cost_start_date",
        F.coalesce(F.col("_last_end"), F.lit(OPEN_END_DATE)).alias("cost_end_date"),
        F.col("_f.standard_cost").cast("decimal(19,4)").alias("standard_cost"),
    )
    keyed = assign_surrogate_keys(fresh, max_key(dim), order_cols=("_first_day", *VERSION_KEY))
    kept = (
        dim.join(last_end, list(VERSION_KEY), "left")
        .withColumn("cost_end_date", F.coalesce("_last_end", "cost_end_date"))
        .select(*DIM_COLUMNS)
    )
    return kept.unionByName(keyed.select(*DIM_COLUMNS))
