"""Streaming jobs over the consumption publication stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweek.functions.labels import canonical_segment
from gridweek.operators.consumption import STATE_ORDER, latest_per_key
from gridweek.sources import keyed_log
from gridweek.streaming.sources import read_stream, run

KEY = ("zone_id", "segment", "date_debut")
STATE_COLUMNS = (
    "zone_id",
    "segment",
    "date_debut",
    "date_fin",
    "week",
    "conso_tr",
    "conso_tn",
    "nb_points_soutirage",
    "date_publication",
)
ALERT_COLUMNS = ("zone_id", "segment", "date_debut", "date_publication", "conso_tr", "conso_tn")


def _canonical(stream: DataFrame) -> DataFrame:
    rows = stream.withColumn("segment", canonical_segment(F.col("segment_client")))
    return rows.where(F.col("segment").isNotNull())


def below_normal_alerts(
    spark: SparkSession,
    source: str,
    *,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Alert once for every new publication whose actual is below normal.

    Exact repeats give one alert, however far apart they arrive: each
    micro-batch is compared with the alerts already written for the same span of
    publication times. A revised publication that is still below normal alerts
    again. The log takes a batch only once, so a restart never repeats or loses
    an alert.
    """
    rows = _canonical(read_stream(spark, source, max_files_per_trigger))
    raw_columns = [c for c in rows.columns if c != "segment"]
    below = rows.where(F.col("conso_lissee_tr_ref") < F.col("conso_lissee_tn_ref")).select(
        "zone_id",
        "segment",
        "date_debut",
        "date_publication",
        F.col("conso_lissee_tr_ref").alias("conso_tr"),
        F.col("conso_lissee_tn_ref").alias("conso_tn"),
        # Tells rows apart that differ only in columns an alert doesn't have; null and values differ.
        F.xxhash64(F.to_json(F.struct(*raw_columns))).alias("row_key"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        alerts = batch.distinct()
        written = keyed_log.read_log(spark, target)
        if written is not None:
            first, last = batch.agg(F.min("date_publication"), F.max("date_publication")).first()
            same_time = written.where(F.col("date_publication").between(F.lit(first), F.lit(last)))
            key = ["zone_id", "segment", "date_debut", "date_publication", "row_key"]
            alerts = alerts.join(same_time.select(*key), key, "left_anti")
        keyed_log.write_batch(alerts, target, batch_id)

    query = below.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return run(query, available_now)


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """All alerts written by :func:`below_normal_alerts`."""
    return keyed_log.read_log(spark, target).select(*ALERT_COLUMNS)


def current_state_stream(
    spark: SparkSession,
    source: str,
    *,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Maintain the current consumption table from the publication stream.

    Each micro-batch keeps the latest publication per zone, segment and week
    and writes it to the target's change log. Reading the target keeps per key the row with
    the latest publication, so an incoming row replaces the stored one only
    if it is later, whatever the batch boundaries.
    """
    rows = _canonical(read_stream(spark, source, max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        keyed_log.write_batch(latest_per_key(batch), target, batch_id)
        keyed_log.fold(spark, target, lambda log: keyed_log.resolve(log, KEY, STATE_ORDER))

    query = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return run(query, available_now)


def read_current_state(spark: SparkSession, target: str) -> DataFrame:
    """The current table maintained by :func:`current_state_stream`."""
    current = keyed_log.read_current(spark, target, KEY, STATE_ORDER)
    return current.select(*STATE_COLUMNS)
