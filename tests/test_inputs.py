"""Tables stored as folders, long chains, many work centers, and inputs with one kind of row only."""

from __future__ import annotations

import datetime as dt
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shopfloor.plans import flow, quality, reports
from shopfloor.schemas import SOURCE_SCHEMAS


def copy_with(sf_small, target, table, rows, files=1):
    """A copy of the source folder with another version of one table, stored as a folder of files."""
    target.mkdir()
    for path in Path(sf_small).glob("*.parquet"):
        if path.name != f"{table}.parquet":
            (shutil.copytree if path.is_dir() else shutil.copyfile)(path, target / path.name)
    rows.repartition(files).write.parquet(f"{target}/{table}.parquet")
    return str(target)


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_chain_of_a_hundred_versions_has_depth_100(spark, sf_small, tmp_path):
    day = dt.datetime(2011, 1, 1)
    week = dt.timedelta(days=7)
    schema = SOURCE_SCHEMAS["cost_history"]
    values = {"product_id": lambda k: 1, "start_date": lambda k: day + k * week, "end_date": lambda k: day + (k + 1) * week, "modified_at": lambda k: day + k * week}
    rows = spark.createDataFrame([tuple(values.get(f.name, lambda k: None)(k) for f in schema) for k in range(100)], schema)
    folder = copy_with(sf_small, tmp_path / "plant", "cost_history", rows)
    [found] = quality.cost_version_chain_depth(spark, folder).collect()
    assert (found.depth, found.last_end_day) == (100, (day + 100 * week).date())


def test_flow_over_many_centers():
    n = 6_000
    ring = [(k, (k + 1) % n, 2) for k in range(n)]
    assert all(abs(x - 1 / n) < 1e-9 for x in flow.flow_shares(ring).values())
    line = [(k, k + 1, 1) for k in range(n)] + [(n, None, 1)]
    assert flow.expected_steps(line)[0] == n
    assert flow.expected_steps([(1, 2, 1), (2, 1, 1), (3, None, 1)]) == {3: 0.0}


def test_unsettled_flow_is_an_error(monkeypatch):
    monkeypatch.setattr(flow, "MOST_REPETITIONS", 2)
    with pytest.raises(ArithmeticError):
        flow.flow_shares([(1, 2, 1), (2, 1, 1), (1, 3, 1)])


def test_ingest_with_only_valid_or_only_invalid_rows(spark, sf_small, tmp_path):
    valid = reports.ingest_routing(spark, sf_small)
    assert same_rows(reports.ingest_routing(spark, copy_with(sf_small, tmp_path / "valid", "routing", valid)), valid)
    invalid = valid.withColumn("work_order_id", F.lit(-1).cast(valid.schema["work_order_id"].dataType))
    assert reports.ingest_routing(spark, copy_with(sf_small, tmp_path / "invalid", "routing", invalid)).isEmpty()
