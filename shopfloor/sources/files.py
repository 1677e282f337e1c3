"""Schema-checked reads of the plant's source files.

Each source ``<name>`` lives at ``<source_dir>/<name>.parquet``. A read compares
the file's own schema with the declared one (names, order-insensitive, and
types) and refuses the file on any difference, naming the table; then it reads
with the declared schema, so nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.schemas import SOURCE_SCHEMAS, SOURCE_TABLES


class SourceSchemaError(ValueError):
    """A source file whose columns or types differ from its declaration."""


def source_path(source_dir: str, name: str) -> str:
    """Where the source table ``name`` lives: ``<source_dir>/<name>.parquet``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def schema_differences(actual: T.StructType, declared: T.StructType) -> list[str]:
    """Human-readable differences between a file schema and a declaration."""
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    problems = [f"missing column {c}" for c in want if c not in have]
    problems += [f"extra column {c}" for c in have if c not in want]
    problems += [
        f"column {c} is {have[c].simpleString()}, declared {want[c].simpleString()}"
        for c in want
        if c in have and have[c] != want[c]
    ]
    return problems


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source with its declared schema after checking the file's schema."""
    declared = SOURCE_SCHEMAS[name]
    path = source_path(source_dir, name)
    problems = schema_differences(spark.read.parquet(path).schema, declared)
    if problems:
        raise SourceSchemaError(f"source table {name} at {path}: " + "; ".join(problems))
    return spark.read.schema(declared).parquet(path)


def read_sources(spark: SparkSession, source_dir: str, names=None) -> dict[str, DataFrame]:
    """Read several sources; the result maps table name to DataFrame."""
    return {n: read_source(spark, source_dir, n) for n in (names or SOURCE_TABLES)}


def ingest_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read all eight sources with their declared schemas and report row counts.

    Any file whose columns or types differ fails the job, naming the table.
    The counts are one aggregation per table, combined into one result.
    """
    parts = []
    for name in SOURCE_TABLES:
        df = read_source(spark, source_dir, name)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.col("row_count").cast("bigint"),
                F.lit(len(SOURCE_SCHEMAS[name].fields)).cast("int").alias("column_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL: row and declared column counts of every source table.
INGEST_SOURCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, CAST({len(SOURCE_SCHEMAS[name].fields)} AS INT) AS column_count FROM {name}"
    for name in SOURCE_TABLES
)
