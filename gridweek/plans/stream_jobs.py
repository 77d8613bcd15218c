"""Streaming and incremental jobs run over a data folder.

Each job streams a table of the folder (its rows in arrival order) into
durable tables, drains the stream, and returns the resulting table.

The tables and the stream's progress lie in ``work_dir``. Called again with the
same folder, a job resumes after the last complete batch and takes in what has
arrived since. Without one, a new folder below the session's checkpoint folder
is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridweek.plans import upsert
from gridweek.session import new_work_dir
from gridweek.sources.tables import read_table, table_path
from gridweek.streaming import consumption as SC
from gridweek.streaming import weather as SW


#: Files that a micro-batch takes at most, so that a backlog is worked off in steps.
FILES_PER_BATCH = 100


def weather_stream_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Raw observation table with parsed times, filled from the stream."""
    work = work_dir or new_work_dir(spark, "weather_ingest")
    SW.ingest_observations(
        spark,
        table_path(data_dir, "weather_obs"),
        target=f"{work}/raw",
        quarantine=f"{work}/quarantine",
        checkpoint=f"{work}/checkpoint",
        max_files_per_trigger=FILES_PER_BATCH,
    )
    return SW.read_ingested(spark, f"{work}/raw")


def weather_stream_weekly_mean(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Weekly mean per region text from the stream, late rows set aside."""
    work = work_dir or new_work_dir(spark, "weather_weekly_mean")
    SW.weekly_mean_stream(
        spark,
        table_path(data_dir, "weather_obs"),
        target=f"{work}/weekly",
        late_target=f"{work}/late",
        checkpoint=f"{work}/checkpoint",
        max_files_per_trigger=FILES_PER_BATCH,
    )
    return SW.read_weekly_mean(spark, f"{work}/weekly")


def weather_stream_latest_per_station(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Each station's most recent observation, kept up to date from the stream."""
    work = work_dir or new_work_dir(spark, "weather_latest")
    SW.latest_per_station_stream(
        spark,
        table_path(data_dir, "weather_obs"),
        target=f"{work}/latest",
        checkpoint=f"{work}/checkpoint",
        max_files_per_trigger=FILES_PER_BATCH,
    )
    return SW.read_latest_per_station(spark, f"{work}/latest")


def station_outage_alerts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Times at which a station sent nothing for over a day, from the stream."""
    work = work_dir or new_work_dir(spark, "station_outages")
    SW.station_outages_stream(
        spark,
        table_path(data_dir, "weather_obs"),
        target=f"{work}/outages",
        seen=f"{work}/seen",
        checkpoint=f"{work}/checkpoint",
        max_files_per_trigger=FILES_PER_BATCH,
    )
    return SW.read_outages(spark, f"{work}/outages")


def consumption_stream_below_normal(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Below-normal alerts from the publication stream, each exactly once."""
    work = work_dir or new_work_dir(spark, "consumption_alerts")
    SC.below_normal_alerts(
        spark,
        table_path(data_dir, "weekly_consumption"),
        target=f"{work}/alerts",
        checkpoint=f"{work}/checkpoint",
        max_files_per_trigger=FILES_PER_BATCH,
    )
    return SC.read_alerts(spark, f"{work}/alerts")


def consumption_stream_upsert(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Current consumption table maintained from the publication stream."""
    work = work_dir or new_work_dir(spark, "consumption_stream_state")
    SC.current_state_stream(
        spark,
        table_path(data_dir, "weekly_consumption"),
        target=f"{work}/state",
        checkpoint=f"{work}/checkpoint",
        max_files_per_trigger=FILES_PER_BATCH,
    )
    return SC.read_current_state(spark, f"{work}/state")


def consumption_upsert(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Current consumption table after merging every monthly batch in order."""
    work = work_dir or new_work_dir(spark, "consumption_upsert")
    source = read_table(spark, data_dir, "weekly_consumption")
    upsert.merge_monthly_batches(source, target=f"{work}/state", quarantine=f"{work}/quarantine")
    return upsert.read_target(spark, f"{work}/state")
