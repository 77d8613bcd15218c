"""Restartable merge of monthly publication batches into a current-state table.

Batches are the UTC calendar months of ``date_publication``, applied oldest
first, two years' worth in each pass over the source. A pass writes every month's
latest row per key to a folder of its own in the target's change log, which
records the months only after the write has returned. After a stop the job
resumes with the first month that isn't recorded; what an interrupted write left
behind is never read. A month is recorded with its number of rows, so one that has
grown since is applied again. Reading the target resolves the log per key by the
latest publication, which is the merge rule "replace only when later".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweek.functions.labels import canonical_segment
from gridweek.functions.timestamps import utc_date
from gridweek.operators.consumption import CURRENT_COLUMNS, STATE_ORDER, latest_per_key
from gridweek.sources import keyed_log

KEY = ("zone_id", "segment", "date_debut")
MONTHS_PER_PASS = 24


def with_batch_month(source: DataFrame) -> DataFrame:
    """Add ``batch_month``, the UTC month (yyyy-MM) of publication, and the canonical ``segment``."""
    month = F.date_format(utc_date(F.col("date_publication")), "yyyy-MM")
    return source.withColumn("batch_month", month).withColumn("segment", canonical_segment(F.col("segment_client")))


def batch_months(rows: DataFrame) -> list:
    """Publication months, oldest first, with their numbers of rows and of rows of unknown segment."""
    counts = F.count("*").alias("rows"), F.count_if(F.col("segment").isNull()).alias("unknown")
    months = rows.where(F.col("batch_month").isNotNull()).groupBy("batch_month").agg(*counts)
    return months.orderBy("batch_month").collect()


def _batch_id(month) -> str:
    return f"{month['batch_month']}/{month['rows']}"


def rows_between(rows: DataFrame, first: str, last: str) -> DataFrame:
    """Rows of the months ``first`` to ``last``; the time range lets the scan skip files of other months."""
    start, end = (F.lit(f"{month}-01T00:00:00Z").cast("timestamp") for month in (first, last))
    near = F.col("date_publication").between(start, end + F.expr("INTERVAL 32 DAYS"))
    return rows.where(near & F.col("batch_month").between(first, last))


def merge_monthly_batches(
    source: DataFrame, *, target: str, quarantine: str, stop_after: int | None = None
) -> list[str]:
    """Apply every month of ``source`` that is new or has grown, in order; return the months applied now.

    Rows whose segment is unknown go to ``quarantine``, where those of a month
    that has grown replace the ones before. ``stop_after`` stops after that many
    months; calling again resumes with the next one.
    """
    spark, rows = source.sparkSession, with_batch_month(source)
    done = keyed_log.recorded_batches(spark, target)
    todo = [m for m in batch_months(rows) if _batch_id(m) not in done][:stop_after]
    for i in range(0, len(todo), MONTHS_PER_PASS):
        months = todo[i : i + MONTHS_PER_PASS]
        ids = {m["batch_month"]: _batch_id(m) for m in months}
        batch = rows_between(rows, min(ids), max(ids)).where(F.col("batch_month").isin(list(ids)))
        odd = {m["batch_month"]: _batch_id(m) for m in months if m["unknown"]}
        if odd:
            unknown = batch.where(F.col("segment").isNull()).drop("segment")
            keyed_log.write_batches(unknown, quarantine, "batch_month", odd)
        known = latest_per_key(batch.where(F.col("segment").isNotNull()), "batch_month")
        empty = [ids.pop(m["batch_month"]) for m in months if m["unknown"] == m["rows"]]
        keyed_log.write_batches(known, target, "batch_month", ids, empty)
    keyed_log.fold(spark, target, lambda log: keyed_log.resolve(log, KEY, STATE_ORDER))
    return [m["batch_month"] for m in todo]


def read_target(spark: SparkSession, target: str) -> DataFrame:
    """Current state: per key the row with the latest publication."""
    return keyed_log.read_current(spark, target, KEY, STATE_ORDER).select(*CURRENT_COLUMNS)
