"""The accumulating work-order fact.

A fact row holds up to ``slots`` steps of one work order in slot columns,
filled across loads. A load numbers each order's new steps after the slots it
already holds, opens a row only when step 1 arrives with valid dates and a
product version, fills free slots and keeps running totals.

Everything is one pass over the batch:

1. number valid steps per (order, batch) by start date;
2. reduce each (order, batch) to a tiny summary: which of the first ``slots``
   ranks have calendar dates, and whether rank 1 can open a row;
3. fold each order's summaries in batch order, starting from its stored
   state, to get the slot base of every batch (at most one summary per
   delivery batch, so the fold is bounded by the number of batches, not by
   the rows of a large order);
4. pivot the filled slots into columns and merge with the stored fact.

A single batch needs no fold, so the steps of all but very large orders are numbered
and placed in one window.

Filled slots never move: a batch's slots start after the highest filled slot,
so coalescing stored and new slot values is exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.expressions import date_key, ref_number
from shopfloor.operators.dates import CALENDAR_END, CALENDAR_START
from shopfloor.operators.relational import join_per_key
from shopfloor.operators.scd import version_as_of
from shopfloor.operators.windows import sequence_number
from shopfloor.schemas import SLOT_FIELDS, fact_schema
from shopfloor.session import cut_lineage

# Order of steps within a work order's batch: start date first; the planned
# operation sequence and the other staged values only break ties.
STEP_ORDER = ["start_date", "operation_sequence", "end_date", "step_name", "planned_cost", "actual_cost"]

# Reject reasons, in order of precedence.
REJECT_REASONS = ["missing_value", "slot_overflow", "date_not_in_calendar", "no_product_version", "no_fact_row"]

_BATCH = "_batch"

# The stored fact is split into blocks of consecutive work-order ids. A load
# touches the blocks of the orders in its batch (recent ids, plus the blocks of
# late steps), so it reads and rewrites those blocks only; a block holds at most
# this many orders, which bounds the size of every part.
ORDERS_PER_BLOCK = 100_000
BLOCK_COL = "order_block"
# Steps of one order that a single task sorts; an order with more is spread over many.
ORDER_ROWS = 100_000


def order_block(ref_col: str = "ref_number") -> Column:
    """The block of a fact row, from the digits of its ``WO-`` key."""
    return F.floor(F.substring(F.col(ref_col), 4, 40).cast("bigint") / F.lit(ORDERS_PER_BLOCK)).cast("int")


def touched_blocks(steps: DataFrame) -> list[int]:
    """Blocks of the orders in a batch of staged steps (one small number per block)."""
    ids = F.col("work_order_id").cast("bigint")
    return sorted(r[0] for r in steps.select(F.floor(ids / F.lit(ORDERS_PER_BLOCK)).cast("int")).distinct().collect())


def step_is_complete() -> Column:
    """A staged step can be numbered only with a start, an end and an actual cost."""
    return F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & F.col("actual_cost").isNotNull()


def number_steps(steps: DataFrame, batch_col: str | None = None) -> DataFrame:
    """Add ``ref_number`` and ``rank``: each order's complete steps numbered 1, 2, ...

    Steps lacking a start, end or actual cost are not numbered (dropped).
    With ``batch_col`` the numbering restarts in every batch.
    """
    s = steps.withColumn("ref_number", ref_number("work_order_id")).filter(step_is_complete())
    groups = ["ref_number"] + ([batch_col] if batch_col else [])
    return sequence_number(s, groups, STEP_ORDER, "rank")


def stored_state(prior: DataFrame | None) -> DataFrame | None:
    """Per stored order: the highest filled slot."""
    if prior is None:
        return None
    return prior.select("ref_number", F.col("max_sequence_number").cast("int").alias("stored_max"))


def continue_numbering(steps: DataFrame, prior: DataFrame | None) -> DataFrame:
    """Number a batch after each order's stored highest slot (0 without a fact row)."""
    ranked = number_steps(steps)
    state = stored_state(prior)
    if state is None:
        ranked = ranked.withColumn("stored_max", F.lit(0))
    else:
        ranked = join_per_key(ranked, state, "ref_number", "left").withColumn("stored_max", F.coalesce("stored_max", F.lit(0)))
    return ranked.withColumn("slot", F.col("stored_max") + F.col("rank"))


def _fold_type(batch_type: str) -> str:
    return f"array<struct<batch:{batch_type},base:int,row_after:boolean,opened:boolean>>"


def _batch_bases(summary: DataFrame, state: DataFrame | None, slots: int, batch_type: str) -> DataFrame:
    """Fold each order's batch summaries in order; one row per (order, batch).

    State per order is (has_row, m): m is the highest filled slot. A batch is
    numbered from base = m if the order has a row, else from 0. Without a row
    the batch opens one iff its rank 1 can open. With a row afterwards, the
    new m is base plus the highest in-calendar rank that still fits.
    """
    per_order = summary.groupBy("ref_number").agg(
        F.sort_array(F.collect_list(F.struct(F.col(_BATCH).alias("batch"), "open_ok", "cal_ranks"))).alias("batches")
    )
    if state is not None:
        per_order = per_order.join(state, "ref_number", "left")
    else:
        per_order = per_order.withColumn("stored_max", F.lit(None).cast("int"))

    init = F.struct(
        F.col("stored_max").isNotNull().alias("has_row"),
        F.coalesce(F.col("stored_max"), F.lit(0)).alias("m"),
        F.expr(f"CAST(array() AS {_fold_type(batch_type)})").alias("out"),
    )

    def step(acc, x):
        base = F.when(acc["has_row"], acc["m"]).otherwise(F.lit(0))
        opened = ~acc["has_row"] & x["open_ok"]
        row_after = acc["has_row"] | opened
        fits = F.filter(x["cal_ranks"], lambda r: r <= F.lit(slots) - base)
        hi = F.coalesce(F.array_max(fits), F.lit(0))
        new_m = F.when(row_after & (hi > 0), base + hi).when(row_after, acc["m"]).otherwise(F.lit(0))
        entry = F.struct(
            x["batch"].alias("batch"),
            base.cast("int").alias("base"),
            row_after.alias("row_after"),
            opened.alias("opened"),
        )
        return F.struct(
            row_after.alias("has_row"),
            new_m.cast("int").alias("m"),
            F.array_append(acc["out"], entry).alias("out"),
        )

    folded = per_order.select("ref_number", F.aggregate("batches", init, step).alias("_acc"))
    return folded.select("ref_number", F.explode("_acc.out").alias("_b")).select(
        "ref_number",
        F.col("_b.batch").alias(_BATCH),
        F.col("_b.base").alias("base"),
        F.col("_b.row_after").alias("row_after"),
        F.col("_b.opened").alias("opened"),
    )


def large_orders(steps: DataFrame, most: int = ORDER_ROWS) -> list[str]:
    """Orders with more than ``most`` of the staged steps. Each takes up that many rows, so they are few."""
    sizes = steps.groupBy("work_order_id").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > most)
    return [r[0] for r in sizes.select(ref_number("work_order_id")).collect()]


def _place_orders(prior: DataFrame | None, steps: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Place complete steps that form one batch, all steps of an order in one task.

    The steps are dealt and sorted once. What the slots depend on besides, the product
    version and the stored slots, is looked up before, with one row per order.
    """
    # An order names one product; grouping by it as well keeps the aggregation on fixed-size values.
    begun = steps.groupBy("ref_number", "product_number").agg(F.min("start_date").alias("_first"))
    begun = begun.groupBy("ref_number").agg(F.max("product_number").alias("product_number"), F.min("_first").alias("_first"))
    orders = version_as_of(begun, dim_product, ["ref_number"], "_first").select("ref_number", F.col("product_key").alias("_batch_key"))
    state = stored_state(prior)
    orders = orders.withColumn("stored_max", F.lit(None).cast("int")) if state is None else orders.join(state, "ref_number", "left")

    by_order = Window.partitionBy("ref_number").orderBy(*STEP_ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = steps.withColumns({"rank": F.row_number().over(by_order), "_first_in_cal": F.first("in_cal").over(by_order)})
    has_row = F.col("stored_max").isNotNull()
    return (
        ranked.join(orders, "ref_number", "left")
        .withColumns({"base": F.coalesce("stored_max", F.lit(0)), "opened": ~has_row & F.col("_first_in_cal") & F.col("_batch_key").isNotNull()})
        .withColumn("row_after", has_row | F.col("opened"))
        .drop("stored_max", "_first_in_cal")
    )


def _place_spread(prior: DataFrame | None, steps: DataFrame, dim_product: DataFrame, slots: int) -> DataFrame:
    """Place complete steps of any number of batches, the steps of an order spread over many tasks."""
    batch_type = steps.schema[_BATCH].dataType.simpleString()
    # Numbered steps feed both the batch summaries and the placement; they are
    # checkpointed to the shared folder so the numbering runs once and a lost
    # executor does not recompute it.
    ranked = cut_lineage(sequence_number(steps, ["ref_number", _BATCH], STEP_ORDER, "rank"))

    # One row per (order, batch) describing what the batch can do.
    summary = ranked.filter(F.col("rank") <= slots).groupBy("ref_number", _BATCH).agg(
        F.expr("collect_list(CASE WHEN in_cal THEN rank END)").alias("cal_ranks"),
        F.expr("max(CASE WHEN rank = 1 THEN start_date END)").alias("first_start"),
        F.expr("max(CASE WHEN rank = 1 THEN in_cal END)").alias("first_in_cal"),
        F.max("product_number").alias("product_number"),
    )
    summary = version_as_of(summary, dim_product, ["ref_number", _BATCH], "first_start", take=("product_key",))
    summary = summary.withColumn("open_ok", F.expr("coalesce(first_in_cal, false) AND product_key IS NOT NULL"))

    bases = _batch_bases(summary, stored_state(prior), slots, batch_type)
    facts = bases.join(summary.select("ref_number", _BATCH, F.col("product_key").alias("_batch_key")), ["ref_number", _BATCH])
    return join_per_key(ranked, facts, ["ref_number", _BATCH], "left")


def place_steps(
    prior: DataFrame | None,
    steps: DataFrame,
    dim_product: DataFrame,
    slots: int = 6,
    calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
    batch_col: str | None = None,
    most: int = ORDER_ROWS,
) -> DataFrame:
    """Every staged step with its slot and what the load does with it.

    Columns added: ``ref_number``, ``_batch``, ``rank`` and ``slot`` (NULL for
    incomplete steps), ``complete``, ``in_cal``, ``row_after`` (the order has a
    fact row after this batch), ``opened`` (this batch opened it),
    ``_batch_key`` (product key valid for the batch's first step) and
    ``filled``. The fact and the rejects are both derived from this one table,
    so a load can materialise it once. In a single batch, orders of up to ``most``
    steps are placed whole; larger ones are spread over many tasks.
    """
    cal_start, cal_end = calendar
    s = steps.withColumn("ref_number", ref_number("work_order_id"))
    s = s.withColumn(_BATCH, F.lit(0) if batch_col is None else F.col(batch_col))

    complete = step_is_complete()
    in_cal = F.expr(
        f"start_date BETWEEN DATE'{cal_start}' AND DATE'{cal_end}' AND end_date BETWEEN DATE'{cal_start}' AND DATE'{cal_end}'"
    )
    numbered = s.filter(complete).withColumn("in_cal", in_cal)
    if batch_col is not None:
        placed = _place_spread(prior, numbered, dim_product, slots)
    else:
        large = large_orders(steps, most)
        is_large = F.col("ref_number").isin(large)
        placed = _place_orders(prior, numbered.filter(~is_large) if large else numbered, dim_product)
        if large:
            held = None if prior is None else prior.filter(is_large)
            placed = placed.unionByName(_place_spread(held, numbered.filter(is_large), dim_product, slots))
    placed = placed.withColumns({"slot": (F.col("base") + F.col("rank")).cast("int"), "complete": F.lit(True)})
    incomplete = s.filter(~complete).withColumns(
        {
            "rank": F.lit(None).cast("int"),
            "in_cal": F.lit(None).cast("boolean"),
            "base": F.lit(None).cast("int"),
            "row_after": F.lit(None).cast("boolean"),
            "opened": F.lit(None).cast("boolean"),
            "_batch_key": F.lit(None).cast("bigint"),
            "slot": F.lit(None).cast("int"),
            "complete": F.lit(False),
        }
    )
    placed = placed.unionByName(incomplete)
    return placed.withColumn("filled", F.expr(f"complete AND row_after AND in_cal AND slot <= {slots}"))


def reject_reason(slots: int = 6) -> Column:
    """Why a placed step is not stored: the first reason that applies."""
    return F.expr(
        "CASE WHEN NOT complete THEN 'missing_value'"
        f" WHEN slot > {slots} THEN 'slot_overflow'"
        " WHEN NOT in_cal THEN 'date_not_in_calendar'"
        " WHEN slot = 1 AND _batch_key IS NULL THEN 'no_product_version'"
        " WHEN NOT row_after THEN 'no_fact_row' END"
    )


def rejects_from_placed(placed: DataFrame, slots: int = 6, batch_col: str | None = None) -> DataFrame:
    """Staged steps the load does not store, with the first reason that applies."""
    cols = ["ref_number", "operation_sequence", "step_name", "start_date", "end_date", "slot", reject_reason(slots).alias("reason")]
    if batch_col is not None:
        cols.append(F.col(_BATCH).alias(batch_col))
    return placed.filter(~F.col("filled")).select(*cols)


def _pivot_sql(slots: int) -> list[str]:
    """One struct per slot: a single value to compare and carry for each, not one for every column."""
    values = {
        "name": "step_name",
        "start_date": "CAST(start_date AS TIMESTAMP_NTZ)",
        "end_date": "CAST(end_date AS TIMESTAMP_NTZ)",
        "start_date_id": "year(start_date) * 10000 + month(start_date) * 100 + day(start_date)",
        "end_date_id": "year(end_date) * 10000 + month(end_date) * 100 + day(end_date)",
        "lag": "CAST(datediff(end_date, start_date) AS SMALLINT)",
        "planned_cost": "planned_cost",
        "actual_cost": "actual_cost",
    }
    step = ", ".join(f"{values[name]} AS {name}" for name, _ in SLOT_FIELDS)
    return [f"max(CASE WHEN slot = {n} THEN struct({step}) END) AS _step{n}" for n in range(1, slots + 1)]


def _stored_sql(slots: int) -> str:
    """A stored row as one value, its filled slots as structs like those of ``_pivot_sql``."""
    fields = {n: ", ".join(f"step{n}_{name} AS {name}" for name, _ in SLOT_FIELDS) for n in range(1, slots + 1)}
    filled = [f"CASE WHEN step{n}_start_date IS NOT NULL THEN struct({fields[n]}) END AS _step{n}" for n in fields]
    return f"struct(product_key, total_lag, CAST(max_sequence_number AS INT) AS last, {', '.join(filled)}) AS _held"


def fact_from_placed(prior: DataFrame | None, placed: DataFrame, slots: int = 6, by_block: bool = False) -> DataFrame:
    """Pivot the filled slots of each order and merge them into the stored fact.

    Filled slots of one order are unique (each batch numbers after the highest
    filled slot), so ``max`` per slot picks the one step and
    ``coalesce(stored, new)`` never overwrites a stored slot. A stored row is
    grouped with the steps of its order. With ``by_block`` all of a block meets in
    one task, ready to be written, and the result has the column ``order_block``.
    """
    rows = placed.filter("filled").select(
        "ref_number", "slot", "step_name", "start_date", "end_date", "planned_cost", "actual_cost", F.expr("CASE WHEN opened THEN _batch_key END").alias("_new_key")
    )
    aggs = [F.expr(e) for e in _pivot_sql(slots)] + [
        F.expr("sum(datediff(end_date, start_date))").alias("_new_lag"),
        F.max("slot").alias("_new_max"),
        F.max("_new_key").alias("_new_key"),
    ]
    if prior is not None:
        rows = rows.unionByName(prior.select("ref_number", F.expr(_stored_sql(slots))), allowMissingColumns=True)
        aggs.append(F.max("_held").alias("_held"))
    keys = ["ref_number"]
    if by_block:
        rows = rows.withColumn(BLOCK_COL, order_block()).repartition(BLOCK_COL)
        keys = [BLOCK_COL, "ref_number"]
    fact = rows.groupBy(*keys).agg(*aggs)
    if prior is None:
        fact = fact.select(*keys, *[f"_step{n}" for n in range(1, slots + 1)], F.col("_new_key").alias("product_key"), F.col("_new_lag").alias("total_lag"), F.col("_new_max").alias("max_sequence_number"))
    else:
        fact = fact.selectExpr(
            *keys,
            *[f"coalesce(_held._step{n}, _step{n}) AS _step{n}" for n in range(1, slots + 1)],
            "coalesce(_held.product_key, _new_key) AS product_key",
            "coalesce(_held.total_lag, 0) + coalesce(_new_lag, 0) AS total_lag",
            "greatest(_held.last, _new_max) AS max_sequence_number",
        )
    slot_cols = [F.col(f"_step{n}.{name}").alias(f"step{n}_{name}") for n in range(1, slots + 1) for name, _ in SLOT_FIELDS]
    fact = fact.filter(F.col("product_key").isNotNull()).select(*keys, "product_key", *slot_cols, "total_lag", "max_sequence_number")
    return fact.select(*[F.col(f.name).cast(f.dataType) for f in fact_schema(slots).fields], *keys[:-1])


def merge_steps(
    prior: DataFrame | None,
    steps: DataFrame,
    dim_product: DataFrame,
    slots: int = 6,
    calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
    batch_col: str | None = None,
    materialize=None,
    by_block: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Merge staged steps into the fact; returns (next fact, rejected steps).

    ``steps`` has the staged-step columns (``work_order_id`` as text). With
    ``batch_col`` the steps are applied batch by batch in ascending order, as
    if each batch were its own load; without it they form one batch. Rejects
    carry the first reason that applies, in the order of ``REJECT_REASONS``;
    stored steps plus rejects equal the staged steps. ``materialize``, if
    given, receives the placed-steps table and returns it stored (for example
    written and read back), so fact and rejects do not recompute it.
    ``by_block`` deals the fact by ``order_block`` (see ``fact_from_placed``).
    """
    placed = place_steps(prior, steps, dim_product, slots, calendar, batch_col)
    if materialize is not None:
        placed = materialize(placed)
    return fact_from_placed(prior, placed, slots, by_block), rejects_from_placed(placed, slots, batch_col)


def step_rows(held: DataFrame | None, placed: DataFrame) -> DataFrame:
    """One row per step of a batch whose order has a fact row, however many steps it has.

    ``held`` has the rows of earlier batches, or None. Steps are numbered after
    the order's highest slot there and keep its product version.
    """
    kept = placed.filter("complete AND in_cal AND row_after")
    if held is None:
        kept = kept.withColumns({"_last": F.lit(0), "_key": F.lit(None).cast("bigint")})
    else:
        state = held.groupBy("ref_number").agg(F.max("slot").alias("_last"), F.max("product_key").alias("_key"))
        kept = join_per_key(kept, state, "ref_number", "left")
    return kept.select(
        "ref_number", (F.coalesce("_last", F.lit(0)) + F.col("rank")).cast("int").alias("slot"),
        F.when(F.col("opened"), F.col("_batch_key")).otherwise(F.col("_key")).alias("product_key"),
        "operation_sequence", "step_name", "start_date", "end_date",
        date_key(F.col("start_date")).alias("start_date_id"), date_key(F.col("end_date")).alias("end_date_id"),
        F.datediff("end_date", "start_date").alias("lag"), "planned_cost", "actual_cost", order_block().alias(BLOCK_COL),
    )
