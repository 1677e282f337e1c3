"""The warehouse store: run folders published atomically by their watermarks.

Layout under the warehouse root::

    run-<run_ts>/attempt-<started>-<id>/<table>/part-*.parquet

Every attempt of a run writes its tables into a fresh attempt folder and
never touches another folder, so a job never overwrites the tables it is
reading. The ``watermarks`` table is written last and is the commit marker:
readers take the newest committed attempt of the newest run, so they see
either the previous state or the new one, never a mix. An attempt that stops
part way leaves an uncommitted folder that no reader looks at, and a retry
simply starts a new attempt.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_TABLE = "watermarks"
# Smaller files than Spark's default codec, at little more work.
CODEC = "zstd"


PARTS_SUFFIX = "__parts"
# In a list of parts: the table was written whole, so older copies of any part no longer count.
WHOLE = -1


def run_folder_name(run_ts: dt.datetime) -> str:
    """Folder name of a run; names sort in run order."""
    return "run-" + run_ts.strftime("%Y%m%dT%H%M%S")


def attempt_of(table: str) -> Column:
    """Run and attempt of the row's file. The folders above may be written differently there, as blanks are encoded."""
    return F.regexp_extract("_metadata.file_path", r"([^/]+/attempt-[^/]+)/" + table + r"/[^/]+$", 1)


class WarehouseStore:
    """Reads the published state of a warehouse root and opens new attempts."""

    def __init__(self, spark: SparkSession, root: str, commit_table: str = COMMIT_TABLE):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commit_table = commit_table

    def committed_attempts(self) -> list[str]:
        """Folders of all committed attempts, oldest first."""
        pattern = f"{self.root}/*/attempt-*/{self.commit_table}"
        try:
            paths = (
                self.spark.read.parquet(pattern)
                .select(attempt_of(self.commit_table).alias("folder"))
                .distinct()
                .collect()
            )
        except AnalysisException:
            return []
        return sorted(f"{self.root}/{r.folder}" for r in paths if r.folder)

    def published_folder(self) -> str | None:
        attempts = self.committed_attempts()
        return attempts[-1] if attempts else None

    def read(self, table: str) -> DataFrame | None:
        """A table of the published state, or None before the first publish."""
        folder = self.published_folder()
        if folder is None:
            return None
        return self.spark.read.parquet(f"{folder}/{table}")

    def read_all(self, table: str) -> DataFrame | None:
        """A table that runs only add to: the rows of all committed attempts, or None if none wrote it."""
        names = [folder.removeprefix(f"{self.root}/") for folder in self.committed_attempts()]
        try:
            rows = self.spark.read.parquet(f"{self.root}/*/attempt-*/{table}")
        except AnalysisException:
            return None
        return rows.filter(attempt_of(table).isin(names))

    def read_latest_parts(self, table: str, schema, part_col: str, parts=None) -> DataFrame | None:
        """A partitioned table assembled from the newest committed copy of each part.

        Runs that change only some parts of a large table write just those
        parts plus a small list of the parts they wrote; the table is the
        newest committed copy of every part. ``parts`` limits the read to some
        parts (for a run that will rewrite only those).
        """
        committed = self.committed_attempts()
        if not committed:
            return None
        lists = [f"{folder}/{table}{PARTS_SUFFIX}" for folder in committed]
        listed = self.spark.read.schema(f"{part_col} int").parquet(*lists).withColumn("_folder", attempt_of(table + PARTS_SUFFIX))
        newest: dict[int, str] = {}
        for row in listed.groupBy(part_col).agg(F.max("_folder").alias("_folder")).collect():
            newest[row[part_col]] = f"{self.root}/{row['_folder']}"
        whole = newest.pop(WHOLE, "")
        newest = {part: folder for part, folder in newest.items() if folder >= whole}
        wanted = sorted(newest if parts is None else set(parts) & set(newest))
        if not wanted:
            return self.spark.createDataFrame([], schema)
        paths = [f"{newest[p]}/{table}/{part_col}={p}" for p in wanted]
        return self.spark.read.schema(schema).parquet(*paths)

    def committed_runs(self) -> set[str]:
        """Names of the runs with at least one committed attempt."""
        return {f.rstrip("/").split("/")[-2] for f in self.committed_attempts()}

    def begin(self, run_ts: dt.datetime) -> RunAttempt:
        return self.begin_named(run_folder_name(run_ts))

    def begin_named(self, run_name: str) -> RunAttempt:
        """A new attempt of the run ``run_name`` (names sort in run order)."""
        started = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        folder = f"{self.root}/{run_name}/attempt-{started}-{uuid.uuid4().hex[:8]}"
        return RunAttempt(self.spark, folder, self.commit_table)


class RunAttempt:
    """One attempt of a run: writes tables, then commits with the watermarks."""

    def __init__(self, spark: SparkSession, folder: str, commit_table: str = COMMIT_TABLE):
        self.spark = spark
        self.folder = folder
        self.commit_table = commit_table
        self.written: list[str] = []

    def write(self, table: str, df: DataFrame, sort_within: list[str] | None = None) -> DataFrame:
        """Write one table into the attempt folder and return it read back."""
        if sort_within:
            df = df.sortWithinPartitions(*sort_within)
        path = f"{self.folder}/{table}"
        df.write.mode("errorifexists").option("compression", CODEC).parquet(path)
        self.written.append(table)
        return self.spark.read.parquet(path)

    def write_parts(self, table: str, df: DataFrame, part_col: str, sort_within: list[str] | None = None, whole: bool = False) -> list[int]:
        """Write ``df`` partitioned by the integer ``part_col``; returns the parts written.

        Each part goes to one task (parts are bounded in size by the caller's
        choice of part column), so every part is one file. The list of parts
        written goes next to the table, so readers can assemble the newest copy
        of every part across runs without listing folders. With ``whole`` the
        table is replaced: parts that ``df`` lacks are gone.
        """
        out = df.repartition(part_col)
        if sort_within:
            # The writer needs each part's rows together; sorted that way here, they are not sorted again.
            out = out.sortWithinPartitions(part_col, *sort_within)
        path = f"{self.folder}/{table}"
        out.write.mode("errorifexists").option("compression", CODEC).partitionBy(part_col).parquet(path)
        written = self.spark.read.schema(f"{part_col} int").parquet(path)
        parts = sorted(r[0] for r in written.select(part_col).distinct().collect())
        self.spark.createDataFrame([(p,) for p in ([WHOLE] if whole else []) + parts], f"{part_col} int").coalesce(1).write.mode("errorifexists").parquet(
            f"{path}{PARTS_SUFFIX}"
        )
        self.written.append(table)
        return parts

    def commit(self, marker: DataFrame) -> None:
        """Publish the attempt: its commit table (the watermarks) is the last thing written."""
        marker.coalesce(1).write.mode("errorifexists").parquet(f"{self.folder}/{self.commit_table}")
