"""The warehouse load: extracts, the product dimension, the work-order fact.

Jobs come in two layers. ``*_rows`` functions are pure DataFrame
transformations of source DataFrames. The job functions take
``(spark, source_dir)``, read the sources with their declared schemas and
compose those transformations; the ``run_*`` functions additionally write a
warehouse through :class:`~shopfloor.sources.store.WarehouseStore`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.functions.expressions import BIG_BANG_DATE, as_day, fill_none
from shopfloor.operators import incremental as inc
from shopfloor.operators.dates import CALENDAR_END, CALENDAR_START, date_dimension
from shopfloor.operators.quality import (
    ConstraintViolation,
    assert_clean,
    check_foreign_key,
    check_not_null,
    check_primary_key,
)
from shopfloor.operators.relational import broadcast_if_bounded, flatten_hierarchy, row_changes
from shopfloor.operators.scd import (
    DIM_COLUMNS,
    VERSION_KEY,
    assign_surrogate_keys,
    load_dimension,
    max_key,
    record_cost_change,
    scd2_close_versions,
    scd2_insert_versions,
    version_as_of,
)
from shopfloor.operators.snapshot import BLOCK_COL, continue_numbering, merge_steps, number_steps, order_block, reject_reason, step_rows, touched_blocks
from shopfloor.schemas import DIM_PRODUCT, FACT_WORK_ORDER
from shopfloor.session import cut_lineage, scratch_path, sized_shuffles
from shopfloor.sources.files import read_source, read_sources
from shopfloor.sources.store import RunAttempt, WarehouseStore

FULL_LOAD_MARK = dt.datetime(1900, 1, 1)
# Run timestamps of the plant's standard loads: a full load up to the end of
# the data period, and a first run up to mid-2016 for the two-run history.
FINAL_RUN_TS = dt.datetime(2021, 1, 1)
FIRST_RUN_TS = dt.datetime(2016, 7, 1)
# Preview of requested cost changes: reload up to this instant.
PREVIEW_RUN_TS = dt.datetime(2021, 3, 2)
# End of the data period, for "as of" views of the dimension.
PERIOD_END = dt.date(2020, 12, 31)

# Table that marks a batch whose rejects stand for all earlier ones.
SETTLED = "rejects_settled"
PRODUCT_SOURCES = ["product", "cost_history", "subcategory", "category"]
STEP_SOURCES = ["routing", "work_order", "product", "work_center"]
# Characters that the warehouse's text columns are meant to hold.
STAGE_WIDTHS = {
    "stage_product": {"product_number": 50, "product_name": 100, "subcategory_name": 50, "category_name": 50},
    "stage_steps": {"work_order_id": 25, "product_number": 50, "step_name": 50},
}
LOAD_SOURCES = ["routing", "work_order", "product", "work_center", "cost_history", "subcategory", "category"]


# --- extracts ------------------------------------------------------------------


def extract_products_rows(
    product: DataFrame,
    cost_history: DataFrame,
    subcategory: DataFrame,
    category: DataFrame,
    mark: dt.datetime,
    run_ts: dt.datetime,
    per_day: bool = False,
    history_less: bool = True,
    all_history: DataFrame | None = None,
) -> DataFrame:
    """Stage product cost versions changed in ``(mark, run_ts]``, flattened.

    A product with no history at all stages one version starting 1900-01-01 at
    its own standard cost, on every run, so products added later are never
    missed. The window filter applies to history rows only and is pushed to
    the history scan; the history-less test is a separate anti join, so a
    product whose history merely did not change is not mistaken for one
    without history. One row per (product_number, cost_start_date): among
    rows falling on one day the latest start, then latest modification, then
    highest cost wins. With ``per_day`` the reduction is per day of change as
    well, for loads that apply each day as its own batch. ``history_less``
    turns the placeholder versions off; ``all_history`` is the full history
    that decides which products have none, when ``cost_history`` holds only
    part of it (a stream's micro-batch).
    """
    prod = flatten_hierarchy(product, subcategory, category).select(
        "product_id",
        "product_number",
        F.col("name").alias("product_name"),
        "subcategory_name",
        "category_name",
        F.col("standard_cost").alias("_product_cost"),
    )
    changed = inc.changed_since(cost_history, "modified_at", mark, run_ts)
    with_history = prod.join(changed, "product_id", "inner").select(
        "product_number",
        "product_name",
        "subcategory_name",
        "category_name",
        as_day("start_date").alias("cost_start_date"),
        as_day("end_date").alias("cost_end_date"),
        F.coalesce(F.col("standard_cost"), F.col("_product_cost")).alias("standard_cost"),
        as_day("modified_at").alias("modified_date"),
        F.col("start_date").alias("_start"),
        F.col("modified_at").alias("_modified"),
        F.col("standard_cost").alias("_history_cost"),
    )
    known = (all_history if all_history is not None else cost_history).select("product_id")
    without_history = prod.join(known, "product_id", "left_anti").filter(F.lit(history_less)).select(
        "product_number",
        "product_name",
        "subcategory_name",
        "category_name",
        F.lit(BIG_BANG_DATE).alias("cost_start_date"),
        F.lit(None).cast("date").alias("cost_end_date"),
        F.col("_product_cost").alias("standard_cost"),
        F.lit(BIG_BANG_DATE).alias("modified_date"),
        F.lit(None).cast("timestamp_ntz").alias("_start"),
        F.lit(None).cast("timestamp_ntz").alias("_modified"),
        F.lit(None).cast("decimal(19,4)").alias("_history_cost"),
    )
    rows = with_history.unionByName(without_history)
    payload = ["product_name", "subcategory_name", "category_name", "cost_end_date", "standard_cost", "modified_date"]
    keys = ["product_number", "cost_start_date"] + (["_day"] if per_day else [])
    if per_day:
        rows = rows.withColumn("_day", F.col("modified_date"))
    best = rows.groupBy(*keys).agg(F.max(F.struct("_start", "_modified", "_history_cost", *payload)).alias("_v"))
    return best.select(
        "product_number",
        *[F.col(f"_v.{c}").alias(c) for c in ["product_name", "subcategory_name", "category_name"]],
        "cost_start_date",
        F.col("_v.cost_end_date").alias("cost_end_date"),
        F.col("_v.standard_cost").cast("decimal(19,4)").alias("standard_cost"),
        F.col("_v.modified_date").alias("modified_date"),
    )


def extract_steps_rows(
    routing: DataFrame,
    work_order: DataFrame,
    product: DataFrame,
    work_center: DataFrame,
    mark: dt.datetime,
    run_ts: dt.datetime,
) -> DataFrame:
    """Stage routing steps changed in ``(mark, run_ts]`` with their context.

    The product number comes from the order header (the routing row's own
    product is ignored) and the step name is the work center's name as
    stored. Steps of unknown orders, products or work centers are dropped.
    The order header and product are joined first (one row per order), so the
    large routing side meets a single lookup; the work centers, a fixed small
    table, are broadcast after a size check.
    """
    steps = inc.changed_since(routing, "modified_at", mark, run_ts).select(
        "work_order_id",
        "operation_sequence",
        "location_id",
        "actual_start_date",
        "actual_end_date",
        "planned_cost",
        "actual_cost",
        "modified_at",
    )
    headers = work_order.select("work_order_id", "product_id").join(
        product.select("product_id", "product_number"), "product_id", "inner"
    ).drop("product_id")
    centers = broadcast_if_bounded(work_center.select("location_id", F.col("name").alias("step_name")))
    joined = steps.join(headers, "work_order_id", "inner").join(centers, "location_id", "inner")
    return joined.select(
        F.col("work_order_id").cast("string").alias("work_order_id"),
        "product_number",
        "operation_sequence",
        "step_name",
        as_day("actual_start_date").alias("start_date"),
        as_day("actual_end_date").alias("end_date"),
        "planned_cost",
        "actual_cost",
        as_day("modified_at").alias("modified_date"),
    )


def empty_dimension(spark: SparkSession) -> DataFrame:
    """A product dimension with no rows, the state before the first load."""
    return spark.createDataFrame([], DIM_PRODUCT)


def _sources(spark: SparkSession, source_dir: str, names) -> dict[str, DataFrame]:
    return read_sources(spark, source_dir, names)


def staged_products(spark, source_dir, mark=FULL_LOAD_MARK, run_ts=FINAL_RUN_TS, src=None) -> DataFrame:
    """The product stage of the window ``(mark, run_ts]`` read from ``source_dir``."""
    src = src or _sources(spark, source_dir, PRODUCT_SOURCES)
    return extract_products_rows(src["product"], src["cost_history"], src["subcategory"], src["category"], mark, run_ts)


def staged_steps(spark, source_dir, mark=FULL_LOAD_MARK, run_ts=FINAL_RUN_TS, src=None) -> DataFrame:
    """The step stage of the window ``(mark, run_ts]`` read from ``source_dir``."""
    src = src or _sources(spark, source_dir, STEP_SOURCES)
    return extract_steps_rows(src["routing"], src["work_order"], src["product"], src["work_center"], mark, run_ts)


def full_dimension(spark, source_dir, run_ts=FINAL_RUN_TS, src=None) -> DataFrame:
    """The product dimension of a first load up to ``run_ts``."""
    stage = staged_products(spark, source_dir, FULL_LOAD_MARK, run_ts, src)
    dim, _, _ = load_dimension(empty_dimension(spark), stage)
    return dim


def dimension_versions(spark, source_dir, run_ts=FINAL_RUN_TS, src=None) -> DataFrame:
    """The versions of a first load's product dimension, without surrogate keys.

    For lookups that need validity periods and costs but not keys; it skips the
    key assignment (range partitioning and its checkpoint).
    """
    stage = staged_products(spark, source_dir, FULL_LOAD_MARK, run_ts, src)
    return scd2_insert_versions(empty_dimension(spark), stage)


# --- (spark, source_dir) jobs of the product dimension --------------------------


def flatten_product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product with its subcategory and category names (``None`` when missing)."""
    src = _sources(spark, source_dir, ["product", "subcategory", "category"])
    flat = flatten_hierarchy(src["product"], src["subcategory"], src["category"])
    return flat.select(
        "product_id",
        "product_number",
        F.col("name").alias("product_name"),
        fill_none("subcategory_name").alias("subcategory_name"),
        fill_none("category_name").alias("category_name"),
    )


def extract_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the product stage of a full load (mark 1900-01-01, run 2021-01-01) and return it.

    Nothing is published, so no watermark moves.
    """
    attempt = WarehouseStore(spark, scratch_path(spark, "stage")).begin(FINAL_RUN_TS)
    return attempt.write("stage_product", staged_products(spark, source_dir))


def load_product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the type-2 product dimension into a new warehouse, publish it and return it."""
    store = WarehouseStore(spark, scratch_path(spark, "dimension"))
    publish_dimension(spark, source_dir, store, FINAL_RUN_TS)
    return store.read("dim_product")


def write_dimension(write: Callable[..., DataFrame], stored: DataFrame, stage: DataFrame) -> DataFrame:
    """Write the product stage and the dimension after it; returns the dimension read back."""
    next_dim, _, _ = load_dimension(stored, write("stage_product", stage))
    return write("dim_product", next_dim, ["product_number", "cost_start_date"])


def dimension_checks(dim: DataFrame) -> dict[str, DataFrame]:
    """What must hold before a product dimension is published."""
    return {
        "dim_product primary key": check_primary_key(dim, list(VERSION_KEY)),
        "dim_product surrogate key": check_primary_key(dim, ["product_key"]),
        "dim_product required columns": check_not_null(dim, DIM_COLUMNS),
    }


def publish_dimension(spark: SparkSession, source_dir: str, store: WarehouseStore, run_ts: dt.datetime) -> None:
    """First load of the product dimension alone. Its watermark moves only if all checks pass."""
    attempt = store.begin(run_ts)
    dim = write_dimension(attempt.write, empty_dimension(spark), staged_products(spark, source_dir, run_ts=run_ts))
    assert_clean(dimension_checks(dim))
    attempt.commit(inc.watermarks_table(spark, dict.fromkeys(inc.FEEDS, FULL_LOAD_MARK), ["product_cost"], run_ts))


def _two_run_dimension_inputs(spark, source_dir, keyed=False):
    src = _sources(spark, source_dir, PRODUCT_SOURCES)
    stored = (full_dimension if keyed else dimension_versions)(spark, source_dir, FIRST_RUN_TS, src)
    stage = staged_products(spark, source_dir, FIRST_RUN_TS, FINAL_RUN_TS, src)
    return stored, stage


def scd2_insert_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions the second run of the dimension must insert (stored up to mid-2016)."""
    stored, stage = _two_run_dimension_inputs(spark, source_dir)
    return scd2_insert_versions(stored, stage)


def scd2_close_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored versions the second run must close with a new end date."""
    stored, stage = _two_run_dimension_inputs(spark, source_dir)
    return scd2_close_versions(stored, stage)


def assign_surrogate_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys of the second run's new versions, continuing after the stored maximum."""
    stored, stage = _two_run_dimension_inputs(spark, source_dir, keyed=True)
    keyed = assign_surrogate_keys(scd2_insert_versions(stored, stage), max_key(stored))
    return keyed.select("product_number", "cost_start_date", "product_key")


def current_product_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's version valid at the end of the data period (latest start wins)."""
    dim = dimension_versions(spark, source_dir)
    at = F.lit(PERIOD_END)
    valid = dim.filter((F.col("cost_start_date") <= at) & (at <= F.col("cost_end_date")))
    best = valid.groupBy("product_number").agg(
        F.max(F.struct("cost_start_date", "cost_end_date", "standard_cost")).alias("_v")
    )
    return best.select(
        "product_number",
        F.col("_v.cost_start_date").alias("cost_start_date"),
        F.col("_v.cost_end_date").alias("cost_end_date"),
        F.col("_v.standard_cost").alias("standard_cost"),
        (F.col("_v.cost_end_date") == F.lit(dt.date(9999, 1, 1))).alias("is_open"),
    )


def product_version_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each work order, the product version valid on the order's start date."""
    src = _sources(spark, source_dir, ["work_order", *PRODUCT_SOURCES])
    dim = dimension_versions(spark, source_dir, src=src)
    orders = src["work_order"].join(src["product"].select("product_id", "product_number"), "product_id", "inner").select(
        "work_order_id", "product_number", as_day("start_date").alias("start_day")
    )
    found = version_as_of(orders, dim, ["work_order_id"], "start_day", take=("cost_start_date", "standard_cost"))
    return found.filter(F.col("cost_start_date").isNotNull()).select(
        "work_order_id", "product_number", "cost_start_date", "standard_cost"
    )


def monthly_product_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product's standard cost at each month end of 2011-2020.

    Each version lists the months that it covers within the period, so nothing
    is joined.
    """
    first = F.greatest("cost_start_date", F.lit(dt.date(2011, 1, 1)))
    last = F.least("cost_end_date", F.lit(dt.date(2020, 12, 31)))
    months = F.when(first <= last, F.sequence(F.trunc(first, "month"), last, F.expr("interval 1 month")))
    listed = dimension_versions(spark, source_dir).withColumn("month_end", F.explode(F.transform(months, F.last_day)))
    valid = listed.filter(F.col("month_end") <= F.col("cost_end_date"))
    best = valid.groupBy("product_number", "month_end").agg(F.max(F.struct("cost_start_date", "standard_cost")).alias("_v"))
    return best.select("product_number", "month_end", F.col("_v.standard_cost").alias("standard_cost"))


def dimension_version_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension versions whose validity overlaps the next version of the same product.

    On the shared days a point-in-time lookup has to choose (the later start
    wins), so the overlaps size that ambiguity. Versions of a product are few,
    so the ordered scan per product is short.
    """
    dim = dimension_versions(spark, source_dir)
    w = Window.partitionBy("product_number").orderBy("cost_start_date")
    nxt = dim.withColumns({"next_start_date": F.lead("cost_start_date").over(w), "_next_end": F.lead("cost_end_date").over(w)})
    return nxt.filter(F.col("next_start_date") <= F.col("cost_end_date")).select(
        "product_number",
        "cost_start_date",
        "cost_end_date",
        "next_start_date",
        (F.datediff(F.least("cost_end_date", "_next_end"), "next_start_date") + 1).alias("overlap_days"),
    )


def changed_since_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routing rows changed after 2016-07-01 and no later than 2018-01-01."""
    routing = read_source(spark, source_dir, "routing")
    return inc.changed_since(routing, "modified_at", dt.datetime(2016, 7, 1), dt.datetime(2018, 1, 1))


def record_cost_change_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cost history after applying the requested cost changes."""
    src = _sources(spark, source_dir, ["cost_change", "cost_history", "product"])
    return record_cost_change(src["cost_history"], src["cost_change"], src["product"])


# --- step numbering and the fact ----------------------------------------------


def extract_steps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the step stage of a full load (mark 1900-01-01, run 2021-01-01) and return it.

    Nothing is published, so no watermark moves.
    """
    attempt = WarehouseStore(spark, scratch_path(spark, "stage")).begin(FINAL_RUN_TS)
    return attempt.write("stage_steps", staged_steps(spark, source_dir))


def number_steps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every complete staged step with its slot number in its work order."""
    ranked = number_steps(staged_steps(spark, source_dir))
    return ranked.select(
        "ref_number", "operation_sequence", "step_name", "start_date", "end_date", "planned_cost", "actual_cost",
        F.col("rank").alias("slot"),
    )


def _first_load(spark, source_dir, run_ts=FINAL_RUN_TS, src=None):
    src = src or _sources(spark, source_dir, LOAD_SOURCES)
    dim = full_dimension(spark, source_dir, run_ts, src)
    # The merge reads the staged steps several times.
    steps = cut_lineage(staged_steps(spark, source_dir, FULL_LOAD_MARK, run_ts, src))
    fact, rejects = merge_steps(None, steps, dim)
    return dim, steps, fact, rejects


def load_work_order_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the accumulating fact into a new warehouse, publish it with its rejects and return it."""
    warehouse = scratch_path(spark, "fact")
    attempt = WarehouseStore(spark, warehouse).begin(FINAL_RUN_TS)
    src = _sources(spark, source_dir, LOAD_SOURCES)
    with ThreadPoolExecutor(max_workers=2) as pool:
        dim_f = pool.submit(write_dimension, attempt.write, empty_dimension(spark), staged_products(spark, source_dir, src=src))
        steps_f = pool.submit(attempt.write, "stage_steps", staged_steps(spark, source_dir, src=src))
    dim = dim_f.result()
    rows, rejects = merge_steps(None, steps_f.result(), dim, materialize=lambda placed: attempt.write("numbered_steps", placed), by_block=True)
    with ThreadPoolExecutor(max_workers=2) as pool:
        fact_f = pool.submit(write_fact, attempt, rows)
        rejects_f = pool.submit(attempt.write, "step_rejects", rejects)
    fact, _ = fact_f.result(), rejects_f.result()
    assert_clean(dimension_checks(dim) | fact_checks(fact, dim))
    attempt.commit(inc.watermarks_table(spark, dict.fromkeys(inc.FEEDS, FULL_LOAD_MARK), ["work_order", "product_cost"], FINAL_RUN_TS))
    return published(spark, warehouse, "fact_work_order")


def write_fact(attempt: RunAttempt, rows: DataFrame, whole: bool = False) -> DataFrame:
    """Write fact rows in blocks of orders, or with ``whole`` the fact anew; returns them read back."""
    if BLOCK_COL not in rows.columns:
        rows = rows.withColumn(BLOCK_COL, order_block())
    attempt.write_parts("fact_work_order", rows, BLOCK_COL, sort_within=["ref_number"], whole=whole)
    return rows.sparkSession.read.schema(FACT_WORK_ORDER).parquet(f"{attempt.folder}/fact_work_order")


def fact_checks(fact: DataFrame, dim: DataFrame) -> dict[str, DataFrame]:
    """What must hold before a fact is published next to its product dimension."""
    first_slot = [f"step1_{n}" for n in ("name", "start_date", "end_date", "start_date_id", "end_date_id", "lag", "planned_cost", "actual_cost")]
    return {
        "fact primary key": check_primary_key(fact, ["ref_number"]),
        "fact product reference": check_foreign_key(fact, ["product_key"], dim, "product_key"),
        "fact required columns": check_not_null(fact, ["ref_number", "product_key", *first_slot, "total_lag", "max_sequence_number"]),
    }


def fact_load_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged steps the full load does not store, with the first reason that applies."""
    return _first_load(spark, source_dir)[3]


def continue_numbering_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A second batch numbered after the slots stored by a first load up to mid-2016."""
    src = _sources(spark, source_dir, LOAD_SOURCES)
    _, _, prior, _ = _first_load(spark, source_dir, FIRST_RUN_TS, src)
    batch = staged_steps(spark, source_dir, FIRST_RUN_TS, FINAL_RUN_TS, src)
    out = continue_numbering(batch, prior)
    return out.select(
        "ref_number", "operation_sequence", "step_name", "start_date", "end_date", "planned_cost", "actual_cost",
        "slot", "stored_max",
    )


# --- published runs ------------------------------------------------------------


def width_violations(stages: dict[str, DataFrame], run_ts: dt.datetime) -> DataFrame:
    """Distinct staged texts longer than their column, with the number of staged rows that hold each."""
    parts = []
    for table, stage in stages.items():
        too_long = F.greatest(*[F.coalesce(F.char_length(c) > n, F.lit(False)) for c, n in STAGE_WIDTHS[table].items()])
        texts = F.array(*[F.struct(F.lit(f"{table}.{c}").alias("table_column"), F.col(c).alias("value"), F.lit(n).alias("most")) for c, n in STAGE_WIDTHS[table].items()])
        parts.append(stage.filter(too_long).select(F.explode(F.filter(texts, lambda t: F.char_length(t["value"]) > t["most"])).alias("t")).select("t.table_column", "t.value"))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    counted = rows.groupBy("table_column", "value").agg(F.count(F.lit(1)).alias("staged_rows"))
    at = F.lit(run_ts.isoformat()).cast("timestamp_ntz")
    return counted.select(at.alias("run_ts"), "table_column", "value", F.char_length("value").cast("bigint").alias("size"), "staged_rows")


def _switches(spark: SparkSession, warehouse: str) -> WarehouseStore:
    return WarehouseStore(spark, f"{warehouse}/control", commit_table="holds")


def hold_table(spark: SparkSession, warehouse: str, table: str, held: bool = True) -> None:
    """Switch the load of a warehouse table off, or on again, for all runs from now on."""
    switches = _switches(spark, warehouse)
    since = WarehouseStore(spark, warehouse).published_folder() or ""
    rows = {name: since_ for name, since_ in held_tables(spark, warehouse).items() if name != table} | ({table: since} if held else {})
    marker = spark.createDataFrame([("", ""), *rows.items()], "table string, since string")
    switches.begin_named(f"switch-{len(switches.committed_runs()):06d}").commit(marker)


def held_tables(spark: SparkSession, warehouse: str) -> dict[str, str]:
    """Tables whose load is switched off, with the attempt that was published when that was done."""
    rows = _switches(spark, warehouse).read("holds")
    return {} if rows is None else {r.table: r.since for r in rows.filter("table <> ''").collect()}


def run_load(
    spark: SparkSession,
    source_dir: str,
    warehouse: str,
    run_ts: dt.datetime,
    slots: int = 6,
    on_table_written: Callable[[str], None] | None = None,
    change_feed: bool = False,
    step_fact: bool = False,
    calendar_end: dt.date | None = None,
    routing: DataFrame | None = None,
) -> str:
    """One warehouse run: calendar, product dimension, fact; publish; advance marks.

    Reads the published state (or starts empty), extracts what changed since
    each feed's mark and up to ``run_ts``, writes every table into a fresh
    attempt folder, checks keys, references and required columns on the
    written tables, and only then writes the watermarks, which publishes the
    run. Any failure leaves the previous state published and the marks
    unmoved, and the run can simply be started again. Returns the attempt
    folder.

    While ``dim_product`` is held (see ``hold_table``), products are staged but
    the dimension stays as it is; ``maintenance.release_products`` loads them
    later. ``change_feed`` adds the fact rows that the run changed as the table
    ``fact_changes``. ``step_fact`` adds the batch's steps to ``fact_step``, which
    takes any number of steps per order; set it for all runs of a warehouse or for none.
    ``calendar_end`` makes the calendar longer from this run on; steps rejected
    because their dates were missing from it are then offered again.
    ``routing`` replaces the source's routing rows.
    """
    store = WarehouseStore(spark, warehouse)
    stored_marks = store.read("watermarks")
    marks = inc.read_marks(stored_marks if stored_marks is not None else inc.seed_watermarks(spark))
    product_mark = inc.mark_of(marks, "product_cost")
    step_mark = inc.mark_of(marks, "work_order")

    src = _sources(spark, source_dir, LOAD_SOURCES) | ({} if routing is None else {"routing": routing})
    known_end = stored_calendar_end(store)
    last_day = max(calendar_end or known_end, known_end)
    retried, settled = None, None
    if last_day > known_end and stored_marks is not None:
        waiting = open_rejects(store)
        now_known = F.coalesce((F.col("reason") == "date_not_in_calendar") & F.col("start_date").between(CALENDAR_START, last_day) & F.col("end_date").between(CALENDAR_START, last_day), F.lit(False))
        retried, settled = waiting.filter(now_known), waiting.filter(~now_known)
    attempt = store.begin(run_ts)
    notify = on_table_written or (lambda name: None)

    def written(name: str, df: DataFrame, sort_within=None) -> DataFrame:
        out = attempt.write(name, df, sort_within)
        notify(name)
        return out

    def product_dimension() -> DataFrame:
        stored_dim = store.read("dim_product")
        if stored_dim is None:
            stored_dim = empty_dimension(spark)
        stage = extract_products_rows(src["product"], src["cost_history"], src["subcategory"], src["category"], product_mark, run_ts)
        if "dim_product" in held_tables(spark, warehouse):
            written("stage_product", stage)
            return written("dim_product", stored_dim, ["product_number", "cost_start_date"])
        return write_dimension(written, stored_dim, stage)

    def step_stage() -> DataFrame:
        steps = extract_steps_rows(src["routing"], src["work_order"], src["product"], src["work_center"], step_mark, run_ts)
        return written("stage_steps", steps if retried is None else steps.unionByName(retried.select(steps.columns)))

    # The calendar, the product dimension and the step stage do not depend on
    # each other: their jobs are submitted together and run side by side.
    with sized_shuffles(src["routing"]), ThreadPoolExecutor(max_workers=4) as pool:
        calendar_f = pool.submit(written, "dim_date", date_dimension(spark, CALENDAR_START, last_day))
        dim_f = pool.submit(product_dimension)
        steps_f = pool.submit(step_stage)
        read_f = pool.submit(written, "rows_read", inc.row_digests(inc.changed_since(src["routing"], "modified_at", step_mark, run_ts), "modified_at"))
    calendar, dim, steps, _ = calendar_f.result(), dim_f.result(), steps_f.result(), read_f.result()

    # Texts too long for their columns are recorded and loaded all the same.
    stages = {"stage_product": spark.read.parquet(f"{attempt.folder}/stage_product"), "stage_steps": steps}
    with ThreadPoolExecutor(max_workers=2) as pool:
        widths_f = pool.submit(written, "width_violations", width_violations(stages, run_ts))
        fact_f = pool.submit(merge_into_fact, store, attempt, steps, dim, written, slots, change_feed=change_feed, calendar_end=last_day, settled=settled)
    fact, _ = fact_f.result(), widths_f.result()
    if step_fact:
        held = store.read_all("fact_step")
        if held is not None:
            held = held.filter(F.col(BLOCK_COL).isin(touched_blocks(steps)))
        with sized_shuffles(steps):
            added = written("fact_step", step_rows(held, spark.read.parquet(f"{attempt.folder}/numbered_steps")), [BLOCK_COL, "ref_number", "slot"])
        assert_clean({"step fact product reference": check_not_null(added, ["ref_number", "slot", "product_key"])})
    notify("fact_work_order")
    publish(attempt, calendar, dim, fact, inc.watermarks_table(spark, marks, ["work_order", "product_cost", "date"], run_ts), slots)
    return attempt.folder


def stored_calendar_end(store: WarehouseStore) -> dt.date:
    """The last day of the published calendar, or of the default one before the first run."""
    calendar = store.read("dim_date")
    return (None if calendar is None else calendar.agg(F.max("date_value")).first()[0]) or CALENDAR_END


def open_rejects(store: WarehouseStore) -> DataFrame:
    """Steps of all batches that are not in the fact, as last placed, with their ``reason``.

    Each batch keeps its own. One that offers earlier rejects again also takes over
    the rest of them, so batches before the last such one no longer count.
    """
    committed = store.committed_attempts()
    takeovers = set(WarehouseStore(store.spark, store.root, SETTLED).committed_attempts()) & set(committed)
    since = max(takeovers, default="")
    placed = store.spark.read.parquet(*(f"{folder}/numbered_steps" for folder in committed if folder >= since))
    return placed.filter(~F.col("filled")).withColumn("reason", reject_reason())


def merge_into_fact(
    store: WarehouseStore,
    attempt: RunAttempt,
    steps: DataFrame,
    dim: DataFrame,
    write: Callable[..., DataFrame] | None = None,
    slots: int = 6,
    batch_col: str | None = None,
    change_feed: bool = False,
    calendar_end: dt.date | None = None,
    settled: DataFrame | None = None,
) -> DataFrame:
    """Merge staged steps into the published fact and write its new rows and the rejected steps; returns the blocks written.

    Only the fact blocks of the batch's orders are read, merged and rewritten.
    With ``change_feed`` the rows that differ from the published ones are
    written as ``fact_changes``, too. ``settled`` holds what remains of earlier
    rejects when the batch offers some of them again: it joins the batch's own
    rejects, which then stand for all earlier ones.
    """
    write = write or attempt.write
    prior = store.read_latest_parts("fact_work_order", FACT_WORK_ORDER, BLOCK_COL, touched_blocks(steps))
    calendar = (CALENDAR_START, calendar_end or stored_calendar_end(store))

    def materialize(placed: DataFrame) -> DataFrame:
        if settled is None:
            return write("numbered_steps", placed)
        write(SETTLED, store.spark.range(1))
        return write("numbered_steps", placed.unionByName(settled.select(placed.columns)))

    with sized_shuffles(steps):
        rows, rejects = merge_steps(prior, steps, dim, slots, calendar, batch_col, materialize, by_block=True)
        with ThreadPoolExecutor(max_workers=2) as pool:
            fact_f = pool.submit(write_fact, attempt, rows)
            rejects_f = pool.submit(write, "step_rejects", rejects)
        fact, _ = fact_f.result(), rejects_f.result()
        if change_feed:
            before = prior if prior is not None else store.spark.createDataFrame([], FACT_WORK_ORDER)
            write("fact_changes", row_changes(before, fact.select(before.columns), "ref_number"))
    return fact


def publish(attempt: RunAttempt, calendar: DataFrame, dim: DataFrame, fact: DataFrame, marks: DataFrame, slots: int = 6) -> None:
    """Check the written tables and publish them by writing the watermarks."""
    date_cols = [f"step{n}_{r}_date_id" for n in range(1, slots + 1) for r in ("start", "end")]
    assert_clean(
        {
            **dimension_checks(dim),
            **fact_checks(fact, dim),
            "dim_date primary key": check_primary_key(calendar, ["date_id"]),
            "fact date references": check_foreign_key(fact, date_cols, calendar, "date_id"),
        }
    )
    attempt.commit(marks)


def published(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """A table of the warehouse's published state (the fact assembled from its blocks)."""
    store = WarehouseStore(spark, warehouse)
    if table == "fact_work_order":
        df = store.read_latest_parts(table, FACT_WORK_ORDER, BLOCK_COL)
    else:
        df = store.read(table)
    if df is None:
        raise LookupError(f"nothing published under {warehouse}")
    return df


def warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """A full first load up to 2021-01-01 into a new warehouse; returns its fact."""
    warehouse = scratch_path(spark, "warehouse")
    run_load(spark, source_dir, warehouse, FINAL_RUN_TS)
    return published(spark, warehouse, "fact_work_order")


def _two_runs(spark, source_dir) -> str:
    warehouse = scratch_path(spark, "warehouse")
    run_load(spark, source_dir, warehouse, FIRST_RUN_TS)
    run_load(spark, source_dir, warehouse, FINAL_RUN_TS)
    return warehouse


def incremental_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two runs (to mid-2016, then to 2021); returns the fact after the second."""
    return published(spark, _two_runs(spark, source_dir), "fact_work_order")


def incremental_load_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Steps the second of two runs (mid-2016, then 2021) did not store, with the reason.

    Read back from the ``step_rejects`` table that run published, so the
    report shows exactly what the load wrote.
    """
    warehouse = scratch_path(spark, "warehouse")
    run_load(spark, source_dir, warehouse, FIRST_RUN_TS)
    second = run_load(spark, source_dir, warehouse, FINAL_RUN_TS)
    return spark.read.parquet(f"{second}/step_rejects")


def load_width_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Texts too long for their warehouse columns, as recorded by each of two runs (mid-2016, then 2021)."""
    warehouse = scratch_path(spark, "warehouse")
    runs = [run_load(spark, source_dir, warehouse, run_ts) for run_ts in (FIRST_RUN_TS, FINAL_RUN_TS)]
    return spark.read.parquet(*(f"{folder}/width_violations" for folder in runs))


def watermarks_after_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """The control table after the two runs."""
    return published(spark, _two_runs(spark, source_dir), "watermarks")


def inconsistent_lags(fact: DataFrame) -> DataFrame:
    """Orders whose ``total_lag`` is missing or differs from the sum of their slots' lags."""
    lag_sum = sum(F.coalesce(F.col(f"step{n}_lag").cast("bigint"), F.lit(0)) for n in range(1, 7)).cast("bigint")
    out = fact.select("ref_number", F.col("total_lag").cast("int").alias("total_lag"), lag_sum.alias("lag_sum"))
    return out.filter(~F.col("total_lag").eqNullSafe(F.col("lag_sum")))


def fact_lag_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the lags of the fact published by two runs; a sound fact gives no rows."""
    return inconsistent_lags(incremental_warehouse_load(spark, source_dir))


class _Interrupted(RuntimeError):
    pass


def restart_after_failure(spark: SparkSession, source_dir: str) -> DataFrame:
    """A full load stopped after two tables, then retried; returns the retry's fact.

    While the stopped attempt lies there, the store still publishes nothing
    (the previous state); the retry needs no cleanup.
    """
    warehouse = scratch_path(spark, "warehouse")

    def stop_after_dimension(table: str) -> None:
        if table == "dim_product":
            raise _Interrupted("stopped after dim_product")

    try:
        run_load(spark, source_dir, warehouse, FINAL_RUN_TS, on_table_written=stop_after_dimension)
    except _Interrupted:
        pass
    if WarehouseStore(spark, warehouse).published_folder() is not None:
        raise ConstraintViolation("an interrupted run became visible")
    run_load(spark, source_dir, warehouse, FINAL_RUN_TS)
    return published(spark, warehouse, "fact_work_order")


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of a full load: staged, stored, rejected by reason, table sizes."""
    warehouse = scratch_path(spark, "warehouse")
    run_load(spark, source_dir, warehouse, FINAL_RUN_TS)
    store = WarehouseStore(spark, warehouse)
    fact = published(spark, warehouse, "fact_work_order")
    filled = sum(F.when(F.col(f"step{n}_name").isNotNull(), 1).otherwise(0) for n in range(1, 7))
    parts = [
        store.read("stage_steps").agg(F.count(F.lit(1)).alias("value")).withColumn("metric", F.lit("staged_steps")),
        fact.agg(F.sum(filled).cast("bigint").alias("value")).withColumn("metric", F.lit("stored_steps")),
        fact.agg(F.count(F.lit(1)).alias("value")).withColumn("metric", F.lit("fact_rows")),
        store.read("dim_product").agg(F.count(F.lit(1)).alias("value")).withColumn("metric", F.lit("dim_product_rows")),
        store.read("dim_date").agg(F.count(F.lit(1)).alias("value")).withColumn("metric", F.lit("dim_date_rows")),
    ]
    reasons = spark.createDataFrame(
        [(r,) for r in ["missing_value", "slot_overflow", "date_not_in_calendar", "no_product_version", "no_fact_row"]], "reason string"
    )
    by_reason = reasons.join(store.read("step_rejects").groupBy("reason").count(), "reason", "left").select(
        F.coalesce("count", F.lit(0)).alias("value"), F.concat(F.lit("rejected_"), F.col("reason")).alias("metric")
    )
    out = parts[0]
    for p in parts[1:] + [by_reason]:
        out = out.unionByName(p)
    return out.select("metric", F.coalesce(F.col("value").cast("bigint"), F.lit(0)).alias("value"))


def out_of_order_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Steps appended by the second run that started before the order's last stored step."""
    warehouse = scratch_path(spark, "warehouse")
    first = run_load(spark, source_dir, warehouse, FIRST_RUN_TS)
    run_load(spark, source_dir, warehouse, FINAL_RUN_TS)
    before = spark.read.schema(FACT_WORK_ORDER).parquet(f"{first}/fact_work_order")
    after = published(spark, warehouse, "fact_work_order")
    m = F.col("b.max_sequence_number").cast("int")
    prior_last = F.element_at(F.array(*[F.col(f"b.step{n}_start_date") for n in range(1, 7)]), m)
    slots = F.explode(
        F.array(*[F.struct(F.lit(n).alias("slot"), F.col(f"a.step{n}_start_date").alias("start")) for n in range(1, 7)])
    )
    joined = before.alias("b").join(after.alias("a"), "ref_number").select(
        "ref_number", m.alias("m"), prior_last.cast("date").alias("prior_last_start"), slots.alias("_s")
    )
    return joined.filter((F.col("_s.slot") > F.col("m")) & F.col("_s.start").isNotNull()).filter(
        F.col("_s.start").cast("date") < F.col("prior_last_start")
    ).select("ref_number", F.col("_s.slot").cast("int").alias("slot"), F.col("_s.start").cast("date").alias("start_date"), "prior_last_start")


def preview_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension rows of products with requested cost changes, after a reload; writes nothing.

    The changes are applied to the cost history as a DataFrame overlay, the
    dimension is reloaded incrementally from the full load's state, and only
    the affected products' rows are returned.
    """
    src = _sources(spark, source_dir, ["cost_change", *PRODUCT_SOURCES])
    dim = full_dimension(spark, source_dir, FINAL_RUN_TS, src)
    history = record_cost_change(src["cost_history"], src["cost_change"], src["product"])
    stage = extract_products_rows(src["product"], history, src["subcategory"], src["category"], FINAL_RUN_TS, PREVIEW_RUN_TS)
    next_dim, _, _ = load_dimension(dim, stage)
    requested = (
        src["cost_change"]
        .filter(F.col("new_standard_cost").isNotNull() & (F.col("new_standard_cost") >= 0))
        .join(src["product"].select("product_id", "product_number"), "product_id", "inner")
        .select("product_number")
        .distinct()
    )
    return next_dim.join(requested, "product_number", "left_semi").select(*DIM_COLUMNS)


FACT_COLUMNS = [f.name for f in FACT_WORK_ORDER.fields]


# --- reference SQL -------------------------------------------------------------
# Plain SQL statements of what the jobs above return, over the source tables
# registered under their own names; the tests run them on DuckDB and compare.

_PRODUCT_STAGE_CTE = """
prod AS (
    SELECT p.product_id, p.product_number, p.name AS product_name,
           s.name AS subcategory_name, c.name AS category_name, p.standard_cost AS product_cost
    FROM product p
    LEFT JOIN subcategory s ON p.subcategory_id = s.subcategory_id
    LEFT JOIN category c ON s.category_id = c.category_id
),
stage_rows AS (
    SELECT pr.product_number, pr.product_name, pr.subcategory_name, pr.category_name,
           CAST(h.start_date AS DATE) AS cost_start_date, CAST(h.end_date AS DATE) AS cost_end_date,
           COALESCE(h.standard_cost, pr.product_cost) AS standard_cost,
           CAST(h.modified_at AS DATE) AS modified_date,
           h.start_date AS s_ts, h.modified_at AS m_ts, h.standard_cost AS h_cost
    FROM prod pr JOIN cost_history h ON h.product_id = pr.product_id
    WHERE h.modified_at > TIMESTAMP '{mark}' AND h.modified_at <= TIMESTAMP '{run_ts}'
    UNION ALL
    SELECT pr.product_number, pr.product_name, pr.subcategory_name, pr.category_name,
           DATE '1900-01-01', NULL, pr.product_cost, DATE '1900-01-01', NULL, NULL, NULL
    FROM prod pr
    WHERE NOT EXISTS (SELECT 1 FROM cost_history h WHERE h.product_id = pr.product_id)
),
{name} AS (
    SELECT product_number, product_name, subcategory_name, category_name,
           cost_start_date, cost_end_date, CAST(standard_cost AS DECIMAL(19,4)) AS standard_cost, modified_date
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY product_number, cost_start_date
            ORDER BY s_ts DESC NULLS LAST, m_ts DESC NULLS LAST, h_cost DESC NULLS LAST,
                     product_name DESC NULLS LAST, subcategory_name DESC NULLS LAST,
                     category_name DESC NULLS LAST, cost_end_date DESC NULLS LAST,
                     standard_cost DESC NULLS LAST, modified_date DESC NULLS LAST) AS rn
        FROM stage_rows
    ) WHERE rn = 1
)"""

_FULL_DIM_CTE = """
full_dim AS (
    SELECT row_number() OVER (ORDER BY product_number, cost_start_date) AS product_key,
           product_number, product_name,
           COALESCE(subcategory_name, 'None') AS subcategory_name,
           COALESCE(category_name, 'None') AS category_name,
           cost_start_date, COALESCE(cost_end_date, DATE '9999-01-01') AS cost_end_date, standard_cost
    FROM product_stage
)"""

_STEP_STAGE_CTE = """
step_stage AS (
    SELECT CAST(r.work_order_id AS VARCHAR) AS work_order_id, p.product_number, r.operation_sequence,
           wc.name AS step_name, CAST(r.actual_start_date AS DATE) AS start_date,
           CAST(r.actual_end_date AS DATE) AS end_date, r.planned_cost, r.actual_cost,
           CAST(r.modified_at AS DATE) AS modified_date
    FROM routing r
    JOIN work_order w ON w.work_order_id = r.work_order_id
    JOIN product p ON p.product_id = w.product_id
    JOIN work_center wc ON wc.location_id = r.location_id
    WHERE r.modified_at > TIMESTAMP '{mark}' AND r.modified_at <= TIMESTAMP '{run_ts}'
)"""

_RANKED_STEPS_CTE = """
ranked AS (
    SELECT *, 'WO-' || work_order_id AS ref_number,
           CAST(row_number() OVER (
               PARTITION BY work_order_id
               ORDER BY start_date, operation_sequence, end_date, step_name, planned_cost, actual_cost) AS INT) AS slot,
           (start_date BETWEEN DATE '2010-01-01' AND DATE '2021-01-01'
            AND end_date BETWEEN DATE '2010-01-01' AND DATE '2021-01-01') AS in_cal
    FROM step_stage
    WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND actual_cost IS NOT NULL
),
first_version AS (
    SELECT r.ref_number, arg_max(d.product_key, d.cost_start_date) AS product_key
    FROM ranked r JOIN full_dim d
      ON d.product_number = r.product_number AND r.start_date BETWEEN d.cost_start_date AND d.cost_end_date
    WHERE r.slot = 1
    GROUP BY r.ref_number
),
opened AS (
    SELECT r.ref_number, v.product_key FROM ranked r JOIN first_version v USING (ref_number)
    WHERE r.slot = 1 AND r.in_cal
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


def _product_stage(mark: str, run_ts: str, name: str = "product_stage") -> str:
    return _PRODUCT_STAGE_CTE.format(mark=mark, run_ts=run_ts, name=name)


def _slot_select_sql(slots: int = 6) -> str:
    parts = []
    for n in range(1, slots + 1):
        parts += [
            f"max(CASE WHEN slot = {n} THEN step_name END) AS step{n}_name",
            f"max(CASE WHEN slot = {n} THEN CAST(start_date AS TIMESTAMP) END) AS step{n}_start_date",
            f"max(CASE WHEN slot = {n} THEN CAST(end_date AS TIMESTAMP) END) AS step{n}_end_date",
            f"max(CASE WHEN slot = {n} THEN CAST(strftime(start_date, '%Y%m%d') AS INT) END) AS step{n}_start_date_id",
            f"max(CASE WHEN slot = {n} THEN CAST(strftime(end_date, '%Y%m%d') AS INT) END) AS step{n}_end_date_id",
            f"max(CASE WHEN slot = {n} THEN CAST(date_diff('day', start_date, end_date) AS SMALLINT) END) AS step{n}_lag",
            f"max(CASE WHEN slot = {n} THEN planned_cost END) AS step{n}_planned_cost",
            f"max(CASE WHEN slot = {n} THEN actual_cost END) AS step{n}_actual_cost",
        ]
    return ",\n       ".join(parts)


FLATTEN_PRODUCT_HIERARCHY_SQL = """
SELECT p.product_id, p.product_number, p.name AS product_name,
       COALESCE(s.name, 'None') AS subcategory_name, COALESCE(c.name, 'None') AS category_name
FROM product p
LEFT JOIN subcategory s ON p.subcategory_id = s.subcategory_id
LEFT JOIN category c ON s.category_id = c.category_id
"""



def _width_violations_sql(mark: str, run_ts: str) -> str:
    stages = {"stage_product": "product_stage", "stage_steps": "step_stage"}
    found = [
        f"""SELECT TIMESTAMP '{run_ts}' AS run_ts, '{table}.{c}' AS table_column, {c} AS value,
       CAST(length({c}) AS BIGINT) AS size, count(*) AS staged_rows FROM {stages[table]} WHERE length({c}) > {most} GROUP BY {c}"""
        for table, widths in STAGE_WIDTHS.items()
        for c, most in widths.items()
    ]
    ctes = _with(_product_stage(mark, run_ts), _STEP_STAGE_CTE.format(mark=mark, run_ts=run_ts))
    return f"SELECT * FROM ({ctes}\n" + "\nUNION ALL\n".join(found) + ")"


LOAD_WIDTH_VIOLATIONS_SQL = _width_violations_sql("1900-01-01", "2016-07-01") + "\nUNION ALL\n" + _width_violations_sql("2016-07-01", "2021-01-01")

EXTRACT_PRODUCTS_SQL = _with(_product_stage("1900-01-01", "2021-01-01")) + "\nSELECT * FROM product_stage"

LOAD_PRODUCT_DIMENSION_SQL = _with(_product_stage("1900-01-01", "2021-01-01"), _FULL_DIM_CTE) + "\nSELECT * FROM full_dim"

EXTRACT_STEPS_SQL = _with(_STEP_STAGE_CTE.format(mark="1900-01-01", run_ts="2021-01-01")) + "\nSELECT * FROM step_stage"

NUMBER_STEPS_SQL = _with(
    _product_stage("1900-01-01", "2021-01-01"), _FULL_DIM_CTE, _STEP_STAGE_CTE.format(mark="1900-01-01", run_ts="2021-01-01"), _RANKED_STEPS_CTE
) + """
SELECT ref_number, operation_sequence, step_name, start_date, end_date, planned_cost, actual_cost, slot FROM ranked
"""

FULL_LOAD_FACT_SQL = _with(
    _product_stage("1900-01-01", "2021-01-01"), _FULL_DIM_CTE, _STEP_STAGE_CTE.format(mark="1900-01-01", run_ts="2021-01-01"), _RANKED_STEPS_CTE
) + f"""
SELECT o.ref_number, o.product_key,
       {_slot_select_sql()},
       CAST(sum(date_diff('day', start_date, end_date)) AS INT) AS total_lag,
       CAST(max(slot) AS SMALLINT) AS max_sequence_number
FROM ranked r JOIN opened o USING (ref_number)
WHERE r.slot <= 6 AND r.in_cal
GROUP BY o.ref_number, o.product_key
"""

FULL_LOAD_REJECTS_SQL = _with(
    _product_stage("1900-01-01", "2021-01-01"), _FULL_DIM_CTE, _STEP_STAGE_CTE.format(mark="1900-01-01", run_ts="2021-01-01"), _RANKED_STEPS_CTE
) + """
SELECT r.ref_number, r.operation_sequence, r.step_name, r.start_date, r.end_date, r.slot,
       CASE WHEN r.slot > 6 THEN 'slot_overflow'
            WHEN NOT r.in_cal THEN 'date_not_in_calendar'
            WHEN r.slot = 1 AND v.product_key IS NULL THEN 'no_product_version'
            ELSE 'no_fact_row' END AS reason
FROM ranked r
LEFT JOIN first_version v USING (ref_number)
LEFT JOIN opened o USING (ref_number)
WHERE NOT (o.ref_number IS NOT NULL AND r.slot <= 6 AND r.in_cal)
UNION ALL
SELECT 'WO-' || work_order_id, operation_sequence, step_name, start_date, end_date, CAST(NULL AS INT), 'missing_value'
FROM step_stage
WHERE start_date IS NULL OR end_date IS NULL OR actual_cost IS NULL
"""

CURRENT_PRODUCT_VERSIONS_SQL = _with(_product_stage("1900-01-01", "2021-01-01"), _FULL_DIM_CTE) + """
SELECT product_number, arg_max(cost_start_date, cost_start_date) AS cost_start_date,
       arg_max(cost_end_date, cost_start_date) AS cost_end_date,
       arg_max(standard_cost, cost_start_date) AS standard_cost,
       arg_max(cost_end_date, cost_start_date) = DATE '9999-01-01' AS is_open
FROM full_dim
WHERE cost_start_date <= DATE '2020-12-31' AND DATE '2020-12-31' <= cost_end_date
GROUP BY product_number
"""

PRODUCT_VERSION_AS_OF_SQL = _with(_product_stage("1900-01-01", "2021-01-01"), _FULL_DIM_CTE) + """
SELECT w.work_order_id, p.product_number,
       arg_max(d.cost_start_date, d.cost_start_date) AS cost_start_date,
       arg_max(d.standard_cost, d.cost_start_date) AS standard_cost
FROM work_order w
JOIN product p ON p.product_id = w.product_id
JOIN full_dim d ON d.product_number = p.product_number
 AND CAST(w.start_date AS DATE) BETWEEN d.cost_start_date AND d.cost_end_date
GROUP BY w.work_order_id, p.product_number
"""

MONTHLY_PRODUCT_COST_SQL = _with(_product_stage("1900-01-01", "2021-01-01"), _FULL_DIM_CTE) + """
, ends AS (
    SELECT CAST(last_day(m) AS DATE) AS month_end
    FROM generate_series(DATE '2011-01-01', DATE '2020-12-01', INTERVAL 1 MONTH) t(m)
)
SELECT d.product_number, e.month_end, arg_max(d.standard_cost, d.cost_start_date) AS standard_cost
FROM full_dim d JOIN ends e ON e.month_end BETWEEN d.cost_start_date AND d.cost_end_date
GROUP BY d.product_number, e.month_end
"""

CHANGED_SINCE_SQL = """
SELECT * FROM routing
WHERE modified_at > TIMESTAMP '2016-07-01 00:00:00' AND modified_at <= TIMESTAMP '2018-01-01 00:00:00'
"""

_TWO_RUN_DIM_CTES = [
    _product_stage("1900-01-01", "2016-07-01", "stage_one"),
    """
stored_dim AS (
    SELECT row_number() OVER (ORDER BY product_number, cost_start_date) AS product_key,
           product_number, product_name, COALESCE(subcategory_name, 'None') AS subcategory_name,
           COALESCE(category_name, 'None') AS category_name, cost_start_date,
           COALESCE(cost_end_date, DATE '9999-01-01') AS cost_end_date, standard_cost
    FROM stage_one
)""",
    _product_stage("2016-07-01", "2021-01-01", "stage_two").replace("prod AS", "prod2 AS").replace("FROM prod pr", "FROM prod2 pr").replace("stage_rows", "stage_rows2"),
    """
inserted AS (
    SELECT s.product_number, s.product_name, COALESCE(s.subcategory_name, 'None') AS subcategory_name,
           COALESCE(s.category_name, 'None') AS category_name, s.cost_start_date,
           COALESCE(s.cost_end_date, DATE '9999-01-01') AS cost_end_date, s.standard_cost
    FROM stage_two s
    WHERE NOT EXISTS (SELECT 1 FROM stored_dim d
                      WHERE d.product_number = s.product_number AND d.cost_start_date = s.cost_start_date)
)""",
]

SCD2_INSERT_VERSIONS_SQL = _with(*_TWO_RUN_DIM_CTES) + "\nSELECT * FROM inserted"

SCD2_CLOSE_VERSIONS_SQL = _with(*_TWO_RUN_DIM_CTES) + """
SELECT d.product_number, d.cost_start_date, d.cost_end_date AS old_end_date, s.cost_end_date AS new_end_date
FROM stored_dim d JOIN stage_two s
  ON d.product_number = s.product_number AND d.cost_start_date = s.cost_start_date
WHERE s.cost_end_date <> d.cost_end_date
"""

ASSIGN_SURROGATE_KEYS_SQL = _with(*_TWO_RUN_DIM_CTES) + """
SELECT product_number, cost_start_date,
       (SELECT max(product_key) FROM stored_dim) + row_number() OVER (ORDER BY product_number, cost_start_date) AS product_key
FROM inserted
"""

_COST_CHANGE_CTES = """
valid_change AS (
    SELECT product_id, effective_at, new_standard_cost, min(change_id) AS change_id
    FROM cost_change
    WHERE new_standard_cost IS NOT NULL AND new_standard_cost >= 0
      AND product_id IN (SELECT product_id FROM product)
    GROUP BY product_id, effective_at, new_standard_cost
),
change_chain AS (
    SELECT *, lead(effective_at) OVER (PARTITION BY product_id ORDER BY effective_at, change_id) AS next_at
    FROM valid_change
),
first_change AS (SELECT product_id, min(effective_at) AS first_at FROM valid_change GROUP BY product_id),
new_history AS (
    SELECT h.product_id, h.start_date,
           CASE WHEN h.end_date IS NULL AND f.first_at IS NOT NULL THEN f.first_at ELSE h.end_date END AS end_date,
           h.standard_cost,
           CASE WHEN h.end_date IS NULL AND f.first_at IS NOT NULL THEN f.first_at ELSE h.modified_at END AS modified_at
    FROM cost_history h LEFT JOIN first_change f USING (product_id)
    UNION ALL
    SELECT product_id, effective_at, next_at, new_standard_cost, COALESCE(next_at, effective_at) FROM change_chain
)"""

RECORD_COST_CHANGE_SQL = "WITH " + _COST_CHANGE_CTES + "\nSELECT * FROM new_history"

PREVIEW_LOAD_SQL = _with(
    _product_stage("1900-01-01", "2021-01-01"),
    _FULL_DIM_CTE,
    _COST_CHANGE_CTES,
    _product_stage("2021-01-01", "2021-03-02", "stage_two")
    .replace("prod AS", "prod2 AS")
    .replace("FROM prod pr", "FROM prod2 pr")
    .replace("stage_rows", "stage_rows2")
    .replace("cost_history h", "new_history h"),
) + """
, inserted AS (
    SELECT s.product_number, s.product_name, COALESCE(s.subcategory_name, 'None') AS subcategory_name,
           COALESCE(s.category_name, 'None') AS category_name, s.cost_start_date,
           COALESCE(s.cost_end_date, DATE '9999-01-01') AS cost_end_date, s.standard_cost
    FROM stage_two s
    WHERE NOT EXISTS (SELECT 1 FROM full_dim d WHERE d.product_number = s.product_number AND d.cost_start_date = s.cost_start_date)
),
keyed AS (
    SELECT (SELECT max(product_key) FROM full_dim) + row_number() OVER (ORDER BY product_number, cost_start_date) AS product_key, *
    FROM inserted
),
closed AS (
    SELECT d.product_key, s.cost_end_date AS new_end
    FROM full_dim d JOIN stage_two s ON d.product_number = s.product_number AND d.cost_start_date = s.cost_start_date
    WHERE s.cost_end_date <> d.cost_end_date
),
next_dim AS (
    SELECT d.product_key, d.product_number, d.product_name, d.subcategory_name, d.category_name, d.cost_start_date,
           COALESCE(c.new_end, d.cost_end_date) AS cost_end_date, d.standard_cost
    FROM full_dim d LEFT JOIN closed c USING (product_key)
    UNION ALL
    SELECT product_key, product_number, product_name, subcategory_name, category_name, cost_start_date, cost_end_date, standard_cost
    FROM keyed
)
SELECT * FROM next_dim
WHERE product_number IN (
    SELECT p.product_number FROM cost_change c JOIN product p USING (product_id)
    WHERE c.new_standard_cost IS NOT NULL AND c.new_standard_cost >= 0)
"""

CONTINUE_NUMBERING_SQL = _with(
    _product_stage("1900-01-01", "2016-07-01"),
    _FULL_DIM_CTE,
    _STEP_STAGE_CTE.format(mark="1900-01-01", run_ts="2016-07-01"),
    _RANKED_STEPS_CTE,
    _STEP_STAGE_CTE.format(mark="2016-07-01", run_ts="2021-01-01").replace("step_stage AS", "batch_stage AS"),
) + """
, stored AS (
    SELECT o.ref_number, max(r.slot) AS stored_max
    FROM ranked r JOIN opened o USING (ref_number)
    WHERE r.slot <= 6 AND r.in_cal
    GROUP BY o.ref_number
),
batch AS (
    SELECT *, 'WO-' || work_order_id AS ref_number,
           row_number() OVER (PARTITION BY work_order_id
                              ORDER BY start_date, operation_sequence, end_date, step_name, planned_cost, actual_cost) AS rk
    FROM batch_stage
    WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND actual_cost IS NOT NULL
)
SELECT b.ref_number, b.operation_sequence, b.step_name, b.start_date, b.end_date, b.planned_cost, b.actual_cost,
       CAST(COALESCE(s.stored_max, 0) + b.rk AS INT) AS slot, CAST(COALESCE(s.stored_max, 0) AS INT) AS stored_max
FROM batch b LEFT JOIN stored s USING (ref_number)
"""

INCREMENTAL_FACT_SQL = _with(
    *_TWO_RUN_DIM_CTES,
    "\nfull_dim AS (SELECT * FROM stored_dim)",
    _STEP_STAGE_CTE.format(mark="1900-01-01", run_ts="2016-07-01"),
    _RANKED_STEPS_CTE,
    _STEP_STAGE_CTE.format(mark="2016-07-01", run_ts="2021-01-01").replace("step_stage AS", "batch_stage AS"),
) + f"""
, filled_one AS (
    SELECT r.ref_number, o.product_key, r.slot, r.step_name, r.start_date, r.end_date, r.planned_cost, r.actual_cost
    FROM ranked r JOIN opened o USING (ref_number)
    WHERE r.slot <= 6 AND r.in_cal
),
stored AS (SELECT ref_number, max(slot) AS stored_max, max(product_key) AS product_key FROM filled_one GROUP BY ref_number),
closed AS (
    SELECT d.product_key, s.cost_end_date AS new_end
    FROM stored_dim d JOIN stage_two s ON d.product_number = s.product_number AND d.cost_start_date = s.cost_start_date
    WHERE s.cost_end_date <> d.cost_end_date
),
dim_two AS (
    SELECT d.product_key, d.product_number, d.cost_start_date, COALESCE(c.new_end, d.cost_end_date) AS cost_end_date
    FROM stored_dim d LEFT JOIN closed c USING (product_key)
    UNION ALL
    SELECT (SELECT max(product_key) FROM stored_dim) + row_number() OVER (ORDER BY product_number, cost_start_date),
           product_number, cost_start_date, cost_end_date
    FROM inserted
),
batch AS (
    SELECT *, 'WO-' || work_order_id AS ref_number,
           row_number() OVER (PARTITION BY work_order_id
                              ORDER BY start_date, operation_sequence, end_date, step_name, planned_cost, actual_cost) AS rk,
           (start_date BETWEEN DATE '2010-01-01' AND DATE '2021-01-01'
            AND end_date BETWEEN DATE '2010-01-01' AND DATE '2021-01-01') AS in_cal
    FROM batch_stage
    WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND actual_cost IS NOT NULL
),
placed AS (
    SELECT b.*, COALESCE(s.stored_max, 0) + b.rk AS slot, s.ref_number IS NOT NULL AS has_row, s.product_key AS stored_key
    FROM batch b LEFT JOIN stored s USING (ref_number)
),
opened_two AS (
    SELECT p.ref_number, arg_max(d.product_key, d.cost_start_date) AS product_key
    FROM placed p JOIN dim_two d
      ON d.product_number = p.product_number AND p.start_date BETWEEN d.cost_start_date AND d.cost_end_date
    WHERE NOT p.has_row AND p.slot = 1 AND p.in_cal
    GROUP BY p.ref_number
),
filled_two AS (
    SELECT p.ref_number, COALESCE(p.stored_key, o.product_key) AS product_key, p.slot, p.step_name, p.start_date,
           p.end_date, p.planned_cost, p.actual_cost
    FROM placed p LEFT JOIN opened_two o USING (ref_number)
    WHERE (p.has_row OR o.ref_number IS NOT NULL) AND p.slot <= 6 AND p.in_cal
),
all_filled AS (SELECT * FROM filled_one UNION ALL SELECT * FROM filled_two)
SELECT ref_number, max(product_key) AS product_key,
       {_slot_select_sql()},
       CAST(sum(date_diff('day', start_date, end_date)) AS INT) AS total_lag,
       CAST(max(slot) AS SMALLINT) AS max_sequence_number
FROM all_filled
GROUP BY ref_number
"""

OUT_OF_ORDER_ARRIVALS_SQL = INCREMENTAL_FACT_SQL[: INCREMENTAL_FACT_SQL.index("\nSELECT ref_number, max(product_key)")] + """
SELECT f2.ref_number, CAST(f2.slot AS INT) AS slot, f2.start_date, f1.start_date AS prior_last_start
FROM filled_two f2
JOIN stored s USING (ref_number)
JOIN filled_one f1 ON f1.ref_number = s.ref_number AND f1.slot = s.stored_max
WHERE f2.start_date < f1.start_date
"""

LOAD_AUDIT_SQL = FULL_LOAD_REJECTS_SQL.replace("\nSELECT r.ref_number, r.operation_sequence", "\n, rejects AS (\nSELECT r.ref_number, r.operation_sequence", 1) + """)
, stored AS (SELECT count(*) AS n FROM ranked r JOIN opened o USING (ref_number) WHERE r.slot <= 6 AND r.in_cal)
SELECT 'staged_steps' AS metric, (SELECT count(*) FROM step_stage) AS value
UNION ALL SELECT 'stored_steps', (SELECT n FROM stored)
UNION ALL SELECT 'fact_rows', (SELECT count(*) FROM opened)
UNION ALL SELECT 'dim_product_rows', (SELECT count(*) FROM full_dim)
UNION ALL SELECT 'dim_date_rows', 4019
UNION ALL SELECT 'rejected_' || reason, count(*) FROM rejects GROUP BY reason
UNION ALL SELECT 'rejected_' || r, 0 FROM (VALUES ('missing_value'), ('slot_overflow'), ('date_not_in_calendar'),
                                                  ('no_product_version'), ('no_fact_row')) t(r)
    WHERE r NOT IN (SELECT reason FROM rejects)
"""

WATERMARKS_AFTER_LOADS_SQL = """
SELECT feed, TIMESTAMP '2021-01-01 00:00:00' AS last_load_at
FROM (VALUES ('work_order'), ('product_cost'), ('date')) t(feed)
"""

DIMENSION_VERSION_OVERLAPS_SQL = _with(_product_stage("1900-01-01", "2021-01-01"), _FULL_DIM_CTE) + """
, n AS (
    SELECT product_number, cost_start_date, cost_end_date,
           lead(cost_start_date) OVER (PARTITION BY product_number ORDER BY cost_start_date) AS next_start_date,
           lead(cost_end_date) OVER (PARTITION BY product_number ORDER BY cost_start_date) AS next_end_date
    FROM full_dim
)
SELECT product_number, cost_start_date, cost_end_date, next_start_date,
       CAST(date_diff('day', next_start_date, least(cost_end_date, next_end_date)) + 1 AS INT) AS overlap_days
FROM n WHERE next_start_date <= cost_end_date
"""

INCREMENTAL_LOAD_REJECTS_SQL = INCREMENTAL_FACT_SQL[: INCREMENTAL_FACT_SQL.index("\nSELECT ref_number, max(product_key)")] + """
, first_version_two AS (
    SELECT p.ref_number, arg_max(d.product_key, d.cost_start_date) AS product_key
    FROM placed p JOIN dim_two d
      ON d.product_number = p.product_number AND p.start_date BETWEEN d.cost_start_date AND d.cost_end_date
    WHERE p.slot = 1
    GROUP BY p.ref_number
)
SELECT p.ref_number, p.operation_sequence, p.step_name, p.start_date, p.end_date, CAST(p.slot AS INT) AS slot,
       CASE WHEN p.slot > 6 THEN 'slot_overflow'
            WHEN NOT p.in_cal THEN 'date_not_in_calendar'
            WHEN p.slot = 1 AND v.product_key IS NULL THEN 'no_product_version'
            ELSE 'no_fact_row' END AS reason
FROM placed p
LEFT JOIN opened_two o USING (ref_number)
LEFT JOIN first_version_two v USING (ref_number)
WHERE NOT ((p.has_row OR o.ref_number IS NOT NULL) AND p.slot <= 6 AND p.in_cal)
UNION ALL
SELECT 'WO-' || work_order_id, operation_sequence, step_name, start_date, end_date, CAST(NULL AS INT), 'missing_value'
FROM batch_stage
WHERE start_date IS NULL OR end_date IS NULL OR actual_cost IS NULL
"""
