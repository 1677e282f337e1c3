"""Data-quality jobs over the raw sources, run before a load fails on bad input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.functions.expressions import as_day
from shopfloor.operators.routing import dedupe_rows
from shopfloor.schemas import SOURCE_SCHEMAS, SOURCE_TABLES, WIDTH_LIMITS
from shopfloor.session import cut_lineage
from shopfloor.sources.files import read_source, read_sources

# Every reference between the sources: (child table, column, parent table, key).
REFERENCES = [
    ("routing", "work_order_id", "work_order", "work_order_id"),
    ("routing", "location_id", "work_center", "location_id"),
    ("routing", "product_id", "product", "product_id"),
    ("work_order", "product_id", "product", "product_id"),
    ("cost_history", "product_id", "product", "product_id"),
    ("cost_change", "product_id", "product", "product_id"),
    ("product", "subcategory_id", "subcategory", "subcategory_id"),
    ("subcategory", "category_id", "category", "category_id"),
]


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Id values pointing to a missing parent row, per reference, with the rows holding them.

    Child values are counted per value first (partial aggregation), so each
    anti join meets one row per distinct value rather than every child row.
    """
    src = read_sources(spark, source_dir)
    parts = []
    for child, column, parent, key in REFERENCES:
        counts = src[child].filter(F.col(column).isNotNull()).groupBy(F.col(column).cast("bigint").alias("missing_id")).agg(
            F.count(F.lit(1)).alias("row_count")
        )
        keys = src[parent].select(F.col(key).cast("bigint").alias("missing_id")).distinct()
        parts.append(counts.join(keys, "missing_id", "left_anti").select(F.lit(f"{child}.{column}").alias("relation"), "missing_id", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_domain_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct values longer than the warehouse column they load into (characters)."""
    parts = []
    for table_column, limit in WIDTH_LIMITS.items():
        table, column = table_column.split(".")
        text = F.col(column).cast("string")
        values = read_source(spark, source_dir, table).select(text.alias("value")).filter(F.char_length("value") > limit).distinct()
        parts.append(values.select(F.lit(table_column).alias("table_column"), "value", F.char_length("value").cast("bigint").alias("size")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values of every source column.

    One aggregation per table computes all of its columns' counts; the wide
    row is then unpivoted into one row per column.
    """
    parts = []
    for table in SOURCE_TABLES:
        df = read_source(spark, source_dir, table)
        cols = [f.name for f in SOURCE_SCHEMAS[table].fields]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in cols:
            aggs += [F.count(F.when(F.col(c).isNull(), 1)).alias(f"n_{c}"), F.countDistinct(c).alias(f"d_{c}")]
        wide = df.agg(*aggs)
        long = wide.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("null_count"), F.col(f"d_{c}").alias("distinct_count")) for c in cols])
            ).alias("_c"),
            "_rows",
        )
        parts.append(
            long.select(
                F.lit(table).alias("table_name"),
                F.col("_c.column_name").alias("column_name"),
                F.col("_rows").cast("bigint").alias("row_count"),
                F.col("_c.null_count").cast("bigint").alias("null_count"),
                F.col("_c.distinct_count").cast("bigint").alias("distinct_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cost_version_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with two different history rows starting on the same day."""
    history = dedupe_rows(read_source(spark, source_dir, "cost_history"))
    out = history.groupBy("product_id", as_day("start_date").alias("start_day")).agg(
        F.count(F.lit(1)).cast("int").alias("versions"),
        F.array_sort(F.collect_set("standard_cost")).alias("costs"),
    )
    return out.filter(F.col("versions") > 1)


def _ordered_versions(history: DataFrame) -> DataFrame:
    rows = dedupe_rows(history).select(
        "product_id", "start_date", "end_date", "modified_at", "standard_cost",
        as_day("start_date").alias("start_day"), as_day("end_date").alias("end_day"),
    )
    return rows


def cost_period_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost history periods that are reversed, overlap the next version, or leave a gap.

    Versions of a product are ordered by start day, then end day (open last);
    the window per product covers a handful of rows.
    """
    rows = _ordered_versions(read_source(spark, source_dir, "cost_history"))
    w = Window.partitionBy("product_id").orderBy(
        "start_day", F.col("end_day").asc_nulls_last(), "start_date", F.col("end_date").asc_nulls_last(), "modified_at",
        F.col("standard_cost").asc_nulls_last(),
    )
    nxt = rows.withColumn("_next", F.lead("start_day").over(w))
    checks = F.array(
        F.when(F.col("end_day") < F.col("start_day"), F.lit("reversed")),
        F.when(F.col("_next").isNotNull() & F.col("end_day").isNotNull() & (F.col("_next") <= F.col("end_day")), F.lit("overlap")),
        F.when(
            F.col("_next").isNotNull() & (F.col("end_day").isNull() | (F.col("_next") > F.date_add("end_day", 1))), F.lit("gap")
        ),
    )
    return nxt.select("product_id", "start_day", "end_day", F.explode(checks).alias("anomaly")).filter(F.col("anomaly").isNotNull())


def cost_version_chain_depth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chains of cost versions, each ending where the next begins, with their lengths.

    Links are two equi-joins (next start on the end day, or the day after), so
    no product's versions are paired all with all. The longest path from each
    version is found by repeated relaxation from the chain ends backwards; each
    round joins the link table once and the loop stops when nothing changes
    (the number of rounds is the longest chain). Lineage is cut with a
    checkpoint in the shared folder every round.
    """
    rows = _ordered_versions(read_source(spark, source_dir, "cost_history"))
    best = rows.groupBy("product_id", "start_day").agg(
        F.max(F.struct("start_date", "modified_at", "standard_cost", "end_day")).alias("_v")
    )
    versions = cut_lineage(best.select("product_id", "start_day", F.col("_v.end_day").alias("end_day")))
    far = F.lit("9999-12-31").cast("date")
    v = versions.alias("v")
    w = versions.alias("w")
    link_cols = [F.col("v.product_id").alias("product_id"), F.col("v.start_day").alias("src"), F.col("w.start_day").alias("dst")]
    same_day = v.join(w, (F.col("v.product_id") == F.col("w.product_id")) & (F.col("w.start_day") == F.col("v.end_day")))
    next_day = v.join(w, (F.col("v.product_id") == F.col("w.product_id")) & (F.col("w.start_day") == F.date_add(F.col("v.end_day"), 1)))
    links = cut_lineage(
        same_day.filter(F.col("w.start_day") > F.col("v.start_day")).select(*link_cols)
        .unionByName(next_day.filter(F.col("w.start_day") > F.col("v.start_day")).select(*link_cols))
        .distinct()
    )
    # State per version: (depth, last end) of the longest path starting there;
    # an open end counts as the latest.
    state = cut_lineage(
        versions.select("product_id", F.col("start_day").alias("node"), F.lit(1).alias("depth"), F.coalesce("end_day", far).alias("last_end"))
    )
    while True:
        via = links.join(state.withColumnRenamed("node", "dst"), ["product_id", "dst"]).select(
            "product_id", F.col("src").alias("node"), (F.col("depth") + 1).alias("depth"), "last_end"
        )
        nxt = cut_lineage(
            state.unionByName(via).groupBy("product_id", "node").agg(F.max(F.struct("depth", "last_end")).alias("_b")).select(
                "product_id", "node", F.col("_b.depth").alias("depth"), F.col("_b.last_end").alias("last_end")
            )
        )
        changed = nxt.join(state, ["product_id", "node", "depth", "last_end"], "left_anti").limit(1).count()
        state = nxt
        if changed == 0:
            break
    starts = state.join(links.select("product_id", F.col("dst").alias("node")).distinct(), ["product_id", "node"], "left_anti")
    return starts.select(
        "product_id",
        F.col("node").alias("start_day"),
        F.col("depth").cast("int").alias("depth"),
        F.when(F.col("last_end") != far, F.col("last_end")).alias("last_end_day"),
    )


# --- reference SQL -------------------------------------------------------------------

_REFERENCE_SQL_PARTS = [
    f"""SELECT '{child}.{column}' AS relation, CAST(c.{column} AS BIGINT) AS missing_id, count(*) AS row_count
FROM {child} c
WHERE c.{column} IS NOT NULL AND c.{column} NOT IN (SELECT {key} FROM {parent})
GROUP BY c.{column}"""
    for child, column, parent, key in REFERENCES
]
ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(_REFERENCE_SQL_PARTS)

VALUE_DOMAIN_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT DISTINCT '{tc}' AS table_column, CAST({tc.split('.')[1]} AS VARCHAR) AS value,
       CAST(length(CAST({tc.split('.')[1]} AS VARCHAR)) AS BIGINT) AS size
FROM {tc.split('.')[0]} WHERE length(CAST({tc.split('.')[1]} AS VARCHAR)) > {limit}"""
    for tc, limit in WIDTH_LIMITS.items()
)

SOURCE_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count,
       count(*) - count({f.name}) AS null_count, count(DISTINCT {f.name}) AS distinct_count FROM {t}"""
    for t in SOURCE_TABLES
    for f in SOURCE_SCHEMAS[t].fields
)

COST_VERSION_KEY_CONFLICTS_SQL = """
SELECT product_id, CAST(start_date AS DATE) AS start_day, CAST(count(*) AS INT) AS versions,
       list_sort(list_distinct(list(standard_cost) FILTER (WHERE standard_cost IS NOT NULL))) AS costs
FROM (SELECT DISTINCT * FROM cost_history)
GROUP BY 1, 2 HAVING count(*) > 1
"""

COST_PERIOD_ANOMALIES_SQL = """
WITH h AS (
    SELECT DISTINCT *, CAST(start_date AS DATE) AS start_day, CAST(end_date AS DATE) AS end_day FROM cost_history
),
n AS (
    SELECT *, lead(start_day) OVER (PARTITION BY product_id
        ORDER BY start_day, end_day NULLS LAST, start_date, end_date NULLS LAST, modified_at, standard_cost NULLS LAST) AS nxt
    FROM h
)
SELECT product_id, start_day, end_day, 'reversed' AS anomaly FROM n WHERE end_day < start_day
UNION ALL
SELECT product_id, start_day, end_day, 'overlap' FROM n WHERE nxt IS NOT NULL AND end_day IS NOT NULL AND nxt <= end_day
UNION ALL
SELECT product_id, start_day, end_day, 'gap' FROM n WHERE nxt IS NOT NULL AND (end_day IS NULL OR nxt > end_day + 1)
"""

COST_VERSION_CHAIN_DEPTH_SQL = """
WITH RECURSIVE v AS (
    SELECT product_id, start_day, arg_max(end_day, (start_date, modified_at, standard_cost, end_day)) AS end_day
    FROM (SELECT DISTINCT *, CAST(start_date AS DATE) AS start_day, CAST(end_date AS DATE) AS end_day FROM cost_history)
    GROUP BY product_id, start_day
),
links AS (
    SELECT DISTINCT a.product_id, a.start_day AS src, b.start_day AS dst
    FROM v a JOIN v b ON a.product_id = b.product_id
     AND (b.start_day = a.end_day OR b.start_day = a.end_day + 1) AND b.start_day > a.start_day
),
paths(product_id, root, node, depth) AS (
    SELECT product_id, start_day, start_day, 1 FROM v
    WHERE NOT EXISTS (SELECT 1 FROM links l WHERE l.product_id = v.product_id AND l.dst = v.start_day)
    UNION ALL
    SELECT p.product_id, p.root, l.dst, p.depth + 1
    FROM paths p JOIN links l ON l.product_id = p.product_id AND l.src = p.node
),
ends AS (
    SELECT p.product_id, p.root, p.depth, COALESCE(v.end_day, DATE '9999-12-31') AS last_end
    FROM paths p JOIN v ON v.product_id = p.product_id AND v.start_day = p.node
)
SELECT product_id, root AS start_day, CAST(max(depth) AS INT) AS depth,
       CASE WHEN arg_max(last_end, (depth, last_end)) <> DATE '9999-12-31' THEN arg_max(last_end, (depth, last_end)) END AS last_end_day
FROM ends GROUP BY product_id, root
"""
