"""Session helpers: the shared scratch folder and a session builder for scripts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Rows that one task of a shuffle takes, about; more rows get more tasks, not larger ones.
ROWS_PER_TASK = 500_000


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-shared folder named by ``spark.checkpoint.dir``.

    Lineage cuts and intermediate tables go there. The setting is read from
    the session and must be set by whoever launches a cluster job. Only a
    single-machine session (``local`` master), where every executor shares
    the driver's disk, gets a fresh scratch folder when none is set.
    """
    sc = spark.sparkContext
    value = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not value and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        value = sc.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return value.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one job's own tables."""
    return f"{shared_dir(spark)}/shopfloor-{label}-{uuid.uuid4().hex[:12]}"


def build_session(app_name: str = "shopfloor", master: str | None = None, **conf) -> SparkSession:
    """Session with the settings the jobs are tuned for (AQE on, UI off)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def tasks_for(rows: DataFrame) -> int:
    """Shuffle partitions for ``rows``: as the session has them, or more if each would take over ``ROWS_PER_TASK``."""
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // ROWS_PER_TASK))


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def sized_shuffles(rows: DataFrame) -> Iterator[None]:
    """Give what is run inside enough shuffle partitions for ``rows``, so that memory per task does not grow with them.

    Count only rows that are cheap to count, such as a whole source table.
    """
    with _settings(rows.sparkSession, {"spark.sql.shuffle.partitions": str(tasks_for(rows))}):
        yield


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on the executors' disks, with a fixed share of memory."""
    store = "spark.sql.streaming.stateStore"
    settings = {
        f"{store}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{store}.rocksdb.boundedMemoryUsage": "true",
        # Counting the rows would read each key once more before it is written.
        f"{store}.rocksdb.trackTotalNumberOfRows": "false",
    }
    with _settings(spark, settings):
        yield


def cut_lineage(df):
    """Checkpoint ``df`` (eagerly) into the shared folder and return the checkpointed copy.

    The copy survives lost executors without recomputation and keeps the
    plan of later steps short.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
