"""Rows that are compared by digest, and how tables are written."""

from __future__ import annotations

from pathlib import Path

from shopfloor.operators.relational import row_changes
from shopfloor.sources.store import WarehouseStore


def test_changes_between_rows_with_nulls(spark):
    schema = "id int, a int, b int"
    before = spark.createDataFrame([(1, None, 1), (2, None, None), (3, 3, 3)], schema)
    after = spark.createDataFrame([(1, 1, None), (2, None, None), (3, 3, 3), (4, None, None)], schema)
    assert sorted(map(tuple, row_changes(before, after, "id").collect())) == [("insert", 4, None, None), ("update", 1, 1, None)]


def test_tables_are_written_compactly(spark, tmp_path):
    attempt = WarehouseStore(spark, str(tmp_path)).begin_named("run")
    attempt.write("numbers", spark.range(3))
    attempt.write_parts("parts", spark.range(3).selectExpr("id", "cast(id as int) as part"), "part")
    files = [p for name in ("numbers", "parts") for p in Path(attempt.folder, name).rglob("*.parquet")]
    assert files and all(p.name.endswith(".zstd.parquet") for p in files)
