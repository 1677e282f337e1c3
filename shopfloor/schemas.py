"""Declared schemas of the plant sources and of the warehouse tables.

Sources are read with these schemas and nothing is inferred. Money is
``decimal(19,4)``; timestamps carry no time zone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TS = T.TimestampNTZType()
MONEY = T.DecimalType(19, 4)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "category": _struct(
        ("category_id", T.IntegerType()), ("name", T.StringType()), ("modified_at", TS)
    ),
    "subcategory": _struct(
        ("subcategory_id", T.IntegerType()),
        ("category_id", T.IntegerType()),
        ("name", T.StringType()),
        ("modified_at", TS),
    ),
    "work_center": _struct(
        ("location_id", T.LongType()),
        ("name", T.StringType()),
        ("cost_rate", T.DecimalType(10, 4)),
        ("availability", T.DecimalType(8, 2)),
        ("modified_at", TS),
    ),
    "product": _struct(
        ("product_id", T.LongType()),
        ("product_number", T.StringType()),
        ("name", T.StringType()),
        ("make_flag", T.BooleanType()),
        ("color", T.StringType()),
        ("size", T.StringType()),
        ("weight", T.DecimalType(8, 2)),
        ("standard_cost", MONEY),
        ("list_price", MONEY),
        ("subcategory_id", T.IntegerType()),
        ("sell_start_date", TS),
        ("sell_end_date", TS),
        ("discontinued_date", TS),
        ("modified_at", TS),
    ),
    "cost_history": _struct(
        ("product_id", T.LongType()),
        ("start_date", TS),
        ("end_date", TS),
        ("standard_cost", MONEY),
        ("modified_at", TS),
    ),
    "work_order": _struct(
        ("work_order_id", T.LongType()),
        ("product_id", T.LongType()),
        ("order_qty", T.IntegerType()),
        ("stocked_qty", T.IntegerType()),
        ("scrapped_qty", T.ShortType()),
        ("start_date", TS),
        ("end_date", TS),
        ("due_date", TS),
        ("scrap_reason_id", T.ShortType()),
        ("modified_at", TS),
    ),
    "routing": _struct(
        ("work_order_id", T.LongType()),
        ("product_id", T.LongType()),
        ("operation_sequence", T.IntegerType()),
        ("location_id", T.LongType()),
        ("scheduled_start_date", TS),
        ("scheduled_end_date", TS),
        ("actual_start_date", TS),
        ("actual_end_date", TS),
        ("actual_resource_hours", T.DecimalType(9, 4)),
        ("planned_cost", MONEY),
        ("actual_cost", MONEY),
        ("modified_at", TS),
    ),
    "cost_change": _struct(
        ("change_id", T.LongType()),
        ("product_id", T.LongType()),
        ("effective_at", TS),
        ("new_standard_cost", MONEY),
        ("requested_at", TS),
    ),
}

SOURCE_TABLES = list(SOURCE_SCHEMAS)

ROUTING_COLUMNS = [f.name for f in SOURCE_SCHEMAS["routing"].fields]

# Warehouse tables -------------------------------------------------------------

WATERMARKS = _struct(("feed", T.StringType()), ("last_load_at", TS))

DIM_DATE = _struct(
    ("date_id", T.IntegerType()),
    ("date_value", T.DateType()),
    ("day", T.ShortType()),
    ("day_name", T.StringType()),
    ("month", T.ShortType()),
    ("month_name", T.StringType()),
    ("year", T.IntegerType()),
)

STAGE_PRODUCT = _struct(
    ("product_number", T.StringType()),
    ("product_name", T.StringType()),
    ("subcategory_name", T.StringType()),
    ("category_name", T.StringType()),
    ("cost_start_date", T.DateType()),
    ("cost_end_date", T.DateType()),
    ("standard_cost", MONEY),
    ("modified_date", T.DateType()),
)

DIM_PRODUCT = _struct(
    ("product_key", T.LongType()),
    ("product_number", T.StringType()),
    ("product_name", T.StringType()),
    ("subcategory_name", T.StringType()),
    ("category_name", T.StringType()),
    ("cost_start_date", T.DateType()),
    ("cost_end_date", T.DateType()),
    ("standard_cost", MONEY),
)

# What a product version has in columns that a load leaves out.
DIM_PRODUCT_DEFAULTS = {"subcategory_name": "NONE", "category_name": "NONE", "cost_end_date": dt.date(9999, 12, 31), "standard_cost": 0}


def with_defaults(rows: DataFrame, schema: T.StructType, defaults: Mapping[str, object]) -> DataFrame:
    """Add the columns of ``schema`` that ``rows`` lacks and ``defaults`` names, filled with their defaults."""
    absent = {f.name: F.lit(defaults[f.name]).cast(f.dataType) for f in schema if f.name not in rows.columns and f.name in defaults}
    return rows.withColumns(absent)


STAGE_STEPS = _struct(
    ("work_order_id", T.StringType()),
    ("product_number", T.StringType()),
    ("operation_sequence", T.IntegerType()),
    ("step_name", T.StringType()),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
    ("planned_cost", MONEY),
    ("actual_cost", MONEY),
    ("modified_date", T.DateType()),
)

SLOT_FIELDS: list[tuple[str, T.DataType]] = [
    ("name", T.StringType()),
    ("start_date", TS),
    ("end_date", TS),
    ("start_date_id", T.IntegerType()),
    ("end_date_id", T.IntegerType()),
    ("lag", T.ShortType()),
    ("planned_cost", MONEY),
    ("actual_cost", MONEY),
]


def fact_schema(slots: int = 6) -> T.StructType:
    """The accumulating work-order fact: key, product, ``slots`` step groups, totals."""
    fields: list[tuple[str, T.DataType]] = [("ref_number", T.StringType()), ("product_key", T.LongType())]
    for n in range(1, slots + 1):
        fields += [(f"step{n}_{name}", dtype) for name, dtype in SLOT_FIELDS]
    fields += [("total_lag", T.IntegerType()), ("max_sequence_number", T.ShortType())]
    return _struct(*fields)


FACT_WORK_ORDER = fact_schema(6)

STEP_REJECTS = _struct(
    ("ref_number", T.StringType()),
    ("operation_sequence", T.IntegerType()),
    ("step_name", T.StringType()),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
    ("slot", T.IntegerType()),
    ("reason", T.StringType()),
)

# Column width limits of the warehouse (characters).
WIDTH_LIMITS = {
    "product.product_number": 50,
    "product.name": 100,
    "subcategory.name": 50,
    "category.name": 50,
    "work_center.name": 50,
    "work_order.work_order_id": 25,
}
