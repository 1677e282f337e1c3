"""The command line runs a job and a published load."""

from __future__ import annotations

import os
import tempfile

from shopfloor.__main__ import main
from shopfloor.plans import warehouse


def test_run_writes_a_job_result(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "durations")
    main(["run", "reports.step_durations_by_location", sf_small, out])
    assert spark.read.parquet(out).count() > 0


def test_load_publishes_a_run(spark, sf_small):
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "warehouse")
    main(["load", sf_small, root, "2021-01-01T00:00:00"])
    assert warehouse.published(spark, root, "fact_work_order").count() > 0
