"""High-water-mark extraction and the watermark control table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.relational import broadcast_if_bounded, row_digest
from shopfloor.schemas import WATERMARKS

# Feeds of the warehouse and the mark that makes the first load a full load.
FEEDS = ("work_order", "product_cost", "date")
INITIAL_MARK = dt.datetime(1900, 1, 1)


class UnknownFeedError(KeyError):
    """A run asked for a feed the control table does not register."""


def changed_since(rows: DataFrame, column: str, mark: dt.datetime, run_ts: dt.datetime) -> DataFrame:
    """Rows with ``mark < column <= run_ts``.

    The lower bound is exclusive, so a row stamped exactly at the previous
    run's mark is not taken twice; the upper bound is the run's own timestamp,
    so rows stamped later wait for a later run instead of being extracted
    repeatedly. Both bounds are literals and reach the Parquet scan.
    """
    c = F.col(column)
    return rows.filter((c > F.lit(mark)) & (c <= F.lit(run_ts)))


def text_digest(columns: Iterable[str]) -> Column:
    """A 128-bit digest of a row's values as text, which older warehouses keep."""
    return F.unhex(F.md5(F.to_json(F.array(*[F.col(c).cast("string") for c in sorted(columns)]))))


def row_digests(rows: DataFrame, column: str, digest: Callable[[Iterable[str]], Column] = row_digest) -> DataFrame:
    """What a load keeps of the rows that it read: the day of ``column`` and a digest of each row."""
    return rows.select(F.to_date(column).alias("day"), digest(rows.columns).alias("digest"))


def missed_rows(rows: DataFrame, read: DataFrame, column: str, digest: Callable[[Iterable[str]], Column] = row_digest) -> DataFrame:
    """Distinct rows that no load has read, told by the digests that the loads kept (``row_digests``).

    Most days were read whole: their number of rows and the sum of their digests
    agree, and they need no shuffle of rows. Only rows of other days are compared one by one.
    """

    def totals(digests: DataFrame) -> DataFrame:
        return digests.groupBy("day").agg(F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("digest").cast("decimal(20,0)"))).alias("total"))

    whole = totals(read).withColumnRenamed("total", "known")
    days = totals(row_digests(rows, column, digest)).join(whole, "day", "left").filter(~F.col("total").eqNullSafe(F.col("known")))
    days = broadcast_if_bounded(days.select("day"))
    told = rows.withColumns({"day": F.to_date(column), "digest": digest(rows.columns)}).join(days, "day", "left_semi")
    known = read.join(days, "day", "left_semi").select("digest")
    return told.dropDuplicates(["digest"]).join(known, "digest", "left_anti").select(rows.columns)


def seed_watermarks(spark: SparkSession, feeds: Iterable[str] = FEEDS, mark: dt.datetime = INITIAL_MARK) -> DataFrame:
    """The control table with every feed at the initial mark."""
    return spark.createDataFrame([(f, mark) for f in feeds], WATERMARKS)


def read_mark(watermarks: DataFrame, feed: str) -> dt.datetime:
    """The stored mark of one feed; an unknown feed raises."""
    rows = watermarks.filter(F.col("feed") == feed).select("last_load_at").collect()
    if not rows:
        raise UnknownFeedError(f"unknown feed {feed!r}")
    return rows[0][0]


def read_marks(watermarks: DataFrame) -> dict[str, dt.datetime]:
    """The whole control table (one row per feed) as a mapping."""
    return {r.feed: r.last_load_at for r in watermarks.collect()}


def mark_of(marks: dict[str, dt.datetime], feed: str) -> dt.datetime:
    """One feed's mark from the control table; an unknown feed raises."""
    if feed not in marks:
        raise UnknownFeedError(f"unknown feed {feed!r}")
    return marks[feed]


def watermarks_table(spark: SparkSession, marks: dict[str, dt.datetime], feeds: Iterable[str], run_ts: dt.datetime) -> DataFrame:
    """The next control table: each listed (known) feed moves to ``run_ts``."""
    feeds = list(feeds)
    unknown = [f for f in feeds if f not in marks]
    if unknown:
        raise UnknownFeedError(f"unknown feed(s) {unknown}")
    return spark.createDataFrame([(f, run_ts if f in feeds else m) for f, m in marks.items()], WATERMARKS)


def advance_watermarks(watermarks: DataFrame, feeds: Iterable[str], run_ts: dt.datetime) -> DataFrame:
    """Set each listed feed's mark to ``run_ts``, even for an empty batch.

    Every named feed must already be registered; a misspelt feed name raises
    instead of silently matching nothing.
    """
    feeds = list(feeds)
    known = {r[0] for r in watermarks.select("feed").collect()}
    unknown = [f for f in feeds if f not in known]
    if unknown:
        raise UnknownFeedError(f"unknown feed(s) {unknown}")
    hit = F.col("feed").isin(feeds)
    return watermarks.select(
        "feed", F.when(hit, F.lit(run_ts)).otherwise(F.col("last_load_at")).cast("timestamp_ntz").alias("last_load_at")
    )
