"""Work that has to be dealt by the number of rows."""

from __future__ import annotations

from shopfloor import session
from shopfloor.plans import warehouse
from shopfloor.session import sized_shuffles

PARTITIONS = "spark.sql.shuffle.partitions"


def test_more_rows_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    before = spark.conf.get(PARTITIONS)
    with sized_shuffles(spark.range(201)):
        assert spark.conf.get(PARTITIONS) == "21"
    with sized_shuffles(spark.range(5)):
        assert spark.conf.get(PARTITIONS) == before
    assert spark.conf.get(PARTITIONS) == before


def test_load_is_dealt_by_the_number_of_rows(spark, sf_small, tmp_path, monkeypatch):
    rows = spark.read.parquet(f"{sf_small}/routing.parquet").count()
    monkeypatch.setattr(session, "ROWS_PER_TASK", rows // 20)
    before, tasks = spark.conf.get(PARTITIONS), {}
    warehouse.run_load(spark, sf_small, str(tmp_path), warehouse.FINAL_RUN_TS, on_table_written=lambda table: tasks.setdefault(table, int(spark.conf.get(PARTITIONS))))
    assert tasks["stage_steps"] >= 20
    assert tasks["numbered_steps"] > int(before)
    assert spark.conf.get(PARTITIONS) == before
