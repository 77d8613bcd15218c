"""Streaming jobs over the weather observation stream.

Each job reads a folder (or a single file) of observation files as a file
stream, keeps its progress in a checkpoint folder, and writes every micro-batch
to a change log that takes a batch only once. A stopped job thus resumes where
it stopped, and neither the order of the files nor their split into batches
changes a result. With ``available_now`` a job drains what is there and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridweek.functions.timestamps import iso_week, parse_timestamp, utc_date, week_monday
from gridweek.sources import keyed_log
from gridweek.streaming.sources import read_stream, run

LATENESS_DAYS = 14
WEEK = ("region", "annee", "week")
SUMS = ("n_rows", "t_sum", "t_count")
STATION_ORDER = ("obs_time", "received_at", "temperature")


def with_obs_time(stream: DataFrame) -> DataFrame:
    return stream.withColumn("obs_time", parse_timestamp(F.col("date_obs")))


def ingest_observations(
    spark: SparkSession,
    source: str,
    *,
    target: str,
    quarantine: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Append every observation, with ``obs_time`` parsed, to a raw table.

    Rows whose time text does not parse also go to ``quarantine``. Both
    tables are change logs, so a restart neither loses nor repeats rows.
    """
    rows = with_obs_time(read_stream(spark, source, max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        keyed_log.write_batch(batch, target, batch_id)
        keyed_log.write_batch(batch.where(F.col("obs_time").isNull()), quarantine, batch_id)

    query = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return run(query, available_now)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The raw table written by :func:`ingest_observations`."""
    return keyed_log.read_log(spark, target)


def _weekly_keys(rows: DataFrame) -> DataFrame:
    """Add the week's key and ``is_late``: it arrived over 14 days after the week's end."""
    day = utc_date(F.col("obs_time"))
    week_end = F.timestamp_seconds((F.unix_date(week_monday(day)) + 7) * F.lit(86_400))
    deadline = week_end + F.expr(f"INTERVAL {LATENESS_DAYS} DAYS")
    return rows.select(
        "*",
        F.col("region_name").alias("region"),
        F.year(day).alias("annee"),
        iso_week(day).alias("week"),
        (F.col("received_at") > deadline).alias("is_late"),
    )


def _summed(log: DataFrame) -> DataFrame:
    return log.groupBy(*WEEK).agg(*(F.sum(c).alias(c) for c in SUMS))


def weekly_mean_stream(
    spark: SparkSession,
    source: str,
    *,
    target: str,
    late_target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Streaming weekly mean per region text with a lateness limit.

    A row counts only if it arrives (``received_at``) at most 14 days after
    the end of its ISO week (UTC); other rows go to ``late_target``. Each
    micro-batch adds one row of counts and sums per (region, calendar year, ISO
    week) that it holds. When the log is folded, a week's rows become one, and a
    week that is over costs no more than that row.
    """
    rows = with_obs_time(read_stream(spark, source, max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        keyed = _weekly_keys(batch.where(F.col("obs_time").isNotNull()))
        sums = keyed.where(~F.col("is_late")).groupBy(*WEEK).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("temperature_c").alias("t_sum"),
            F.count("temperature_c").alias("t_count"),
        )
        keyed_log.write_batch(keyed.where("is_late").select(*batch.columns), late_target, batch_id)
        keyed_log.write_batch(sums, target, batch_id)
        keyed_log.fold(spark, target, _summed)

    query = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return run(query, available_now)


def read_weekly_mean(spark: SparkSession, target: str) -> DataFrame:
    """Weekly means of all rows that :func:`weekly_mean_stream` has counted."""
    sums = _summed(keyed_log.read_log(spark, target))
    return sums.select(*WEEK, "n_rows", F.when(F.col("t_count") > 0, F.col("t_sum") / F.col("t_count")).alias("temp_moy"))


def latest_per_station_stream(
    spark: SparkSession,
    source: str,
    *,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Keep each station's most recent observation up to date.

    A streaming aggregation keeps, per station, the greatest
    (obs_time, received_at, temperature) seen so far, so a late row for an
    older time never replaces a newer one; every micro-batch writes the
    stations it changed to a keyed log. State holds one row per station.
    """
    rows = with_obs_time(read_stream(spark, source, max_files_per_trigger)).where(
        F.col("obs_time").isNotNull()
    )
    best = F.max(F.struct("obs_time", "received_at", "temperature_c", "region_name")).alias("b")
    latest = rows.groupBy(F.col("id_omm_station").alias("station_id")).agg(best).select(
        "station_id",
        F.col("b.obs_time").alias("obs_time"),
        F.col("b.temperature_c").alias("temperature"),
        F.col("b.region_name").alias("region"),
        F.col("b.received_at").alias("received_at"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        keyed_log.write_batch(batch, target, batch_id)
        keyed_log.fold(spark, target, lambda log: keyed_log.resolve(log, ["station_id"], STATION_ORDER))

    query = (
        latest.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    return run(query, available_now)


def read_latest_per_station(spark: SparkSession, target: str) -> DataFrame:
    """Current table of :func:`latest_per_station_stream`."""
    current = keyed_log.read_current(spark, target, ["station_id"], STATION_ORDER)
    return current.select("station_id", "obs_time", "temperature", "region", "received_at")


def station_outages_stream(
    spark: SparkSession,
    source: str,
    *,
    target: str,
    seen: str,
    checkpoint: str,
    silence_hours: int = 24,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Alert when a station has sent nothing for ``silence_hours``, and note its return.

    Time is the latest arrival of any station, so the files must come in order of
    ``received_at``; any row is a sign of life. Log ``seen`` keeps each station's
    last arrival. A micro-batch writes an outage when time passes its limit while
    the station is still silent, and again with ``resumed_at`` once it is back.
    Outages are recorded before the arrivals that led to them, so a batch that was
    cut off is repeated from the same state and written once.
    """
    rows = read_stream(spark, source, max_files_per_trigger)
    limit = F.expr(f"INTERVAL {silence_hours} HOURS")
    state = "station_id long, received_at timestamp"

    def latest(log: DataFrame) -> DataFrame:
        return log.groupBy("station_id").agg(F.max("received_at").alias("received_at"))

    def write(batch: DataFrame, batch_id: int) -> None:
        log = keyed_log.read_log(spark, seen)
        before = latest(log) if log is not None else spark.createDataFrame([], state)
        arrivals = batch.select(F.col("id_omm_station").alias("station_id"), "received_at").distinct()
        was, now = (df.agg(F.max("received_at")).first()[0] for df in (before, arrivals))
        if now is None:
            return
        following = F.lead("received_at").over(Window.partitionBy("station_id").orderBy("received_at"))
        gaps = before.unionByName(arrivals).distinct().select(
            "station_id",
            F.col("received_at").alias("silent_since"),
            (F.col("received_at") + limit).alias("alert_at"),
            following.alias("resumed_at"),
        )
        back = F.col("resumed_at") > F.col("alert_at")
        # A station still silent is reported by the batch in which time passes its limit.
        silent = F.isnull("resumed_at") & (F.col("alert_at") < F.lit(now))
        if was is not None:
            silent &= F.col("alert_at") >= F.lit(was)
        keyed_log.write_batch(gaps.where(back | silent), target, batch_id)
        keyed_log.write_batch(latest(arrivals), seen, batch_id)
        keyed_log.fold(spark, target, _outages)
        keyed_log.fold(spark, seen, latest)

    query = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return run(query, available_now)


def _outages(log: DataFrame) -> DataFrame:
    return keyed_log.resolve(log, ["station_id", "silent_since"], ["resumed_at"])


def read_outages(spark: SparkSession, target: str) -> DataFrame:
    """Every outage once, with the station's return if it is known."""
    return _outages(keyed_log.read_log(spark, target)).select("station_id", "silent_since", "alert_at", "resumed_at")
