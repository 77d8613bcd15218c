"""Weather jobs: each reads a data folder and returns its result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweek.functions.timestamps import iso_week, iso_year, utc_date
from gridweek.operators import weather as W
from gridweek.operators.relational import publish
from gridweek.session import new_work_dir
from gridweek.sources.tables import read_table, write_partitions

OBS = "weather_obs"


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OBS)


def regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geo_regions")


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_stations")


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct time text with the instant it names (null when bad)."""
    texts = observations(spark, data_dir).select(F.col("date_obs").alias("date_text"))
    texts = texts.where(F.col("date_text").isNotNull()).distinct()
    return W.with_obs_time(texts, "date_text")


def week_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct observation instant with its calendar year, ISO year and week."""
    times = W.with_obs_time(observations(spark, data_dir)).select("obs_time")
    times = times.where(F.col("obs_time").isNotNull()).distinct()
    day = utc_date(F.col("obs_time"))
    return times.select(
        "obs_time",
        F.year(day).alias("cal_year"),
        iso_year(day).alias("iso_year"),
        iso_week(day).alias("iso_week"),
    )


def weekly_mean_temperature(
    spark: SparkSession, data_dir: str, region: str = "Bretagne"
) -> DataFrame:
    """Weekly mean of one region (calendar year with ISO week); view ``meteo_agg``."""
    result = W.weekly_mean_temperature(observations(spark, data_dir), region=region)
    return publish(result, "meteo_agg", cache=False)


def weekly_mean_temperature_iso(
    spark: SparkSession, data_dir: str, region: str = "Bretagne"
) -> DataFrame:
    """Weekly mean of one region keyed by ISO week-based year and week."""
    return W.weekly_mean_temperature(
        observations(spark, data_dir), region=region, week_year_mode="iso"
    )


def weekly_mean_temperature_all_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean of every region text at once (calendar-year mode)."""
    return W.weekly_mean_temperature(observations(spark, data_dir))


def weekly_mean_temperature_local_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean per region with weeks cut in the region's time zone."""
    return W.weekly_mean_temperature_local(observations(spark, data_dir), regions(spark, data_dir))


def weekly_region_temperature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, min, max, mean and sample deviation per region text and week."""
    return W.weekly_temperature_stats(observations(spark, data_dir))


def daily_station_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count and min, max, mean temperature per station (UTC days)."""
    return W.daily_station_temperature(observations(spark, data_dir))


def weather_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last received version of each station reading."""
    return W.latest_reading(observations(spark, data_dir))


def weekly_region_temperature_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean per canonical region on deduplicated valid readings (ISO weeks)."""
    return W.weekly_region_temperature_clean(
        observations(spark, data_dir), regions(spark, data_dir)
    ).select("region", "annee", "week", "n_readings", "temp_moy")


def late_observation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late arrivals and longest delay per canonical region and ISO week."""
    return W.late_observations(observations(spark, data_dir), regions(spark, data_dir))


def approx_distinct_stations_per_region_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting stations per region text and week."""
    return W.approx_distinct_stations(observations(spark, data_dir))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate temperature percentiles per canonical region and month."""
    return W.approx_temperature_quantiles(observations(spark, data_dir), regions(spark, data_dir))


def stratified_weather_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 7
) -> DataFrame:
    """Reproducible Bernoulli sample of observations at the same rate in every region."""
    return W.stratified_sample(observations(spark, data_dir), fraction, seed)


def coldest_weeks_top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each region's ``k`` coldest weeks by mean temperature."""
    return W.coldest_weeks(observations(spark, data_dir), regions(spark, data_dir), k)


def station_week_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hourly times per known station and period week, and coverage."""
    return W.station_week_completeness(observations(spark, data_dir), stations(spark, data_dir))


def asof_temperature_week_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last known temperature of each known station at each week's end."""
    return W.asof_week_end(observations(spark, data_dir), stations(spark, data_dir))


def weather_validate_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate raw observations and route them to clean and quarantine tables.

    The classified rows are written once, partitioned by status, below
    ``out_dir`` (a new folder under the checkpoint folder by default):
    ``status=clean`` holds valid rows with ``obs_time``, ``status=quarantine``
    the others with their reason. The result is read back from those tables.
    """
    classified = W.classify_observations(observations(spark, data_dir), stations(spark, data_dir))
    out_dir = out_dir or new_work_dir(spark, "weather_validation")
    status = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    write_partitions(classified.withColumn("status", status), out_dir, "status")
    classified = spark.read.parquet(out_dir).drop("status")
    return classified.select(
        F.col("id_omm_station").alias("station_id"),
        F.col("date_obs").alias("date_text"),
        "received_at",
        "obs_time",
        "reason",
    )


def weather_spike_screen(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Screen the latest readings for absurd temperatures and set these aside.

    Written once below ``out_dir`` (a new folder under the checkpoint folder by
    default): ``is_spike=false`` is the clean table, ``is_spike=true`` the quarantine.
    """
    out_dir = out_dir or new_work_dir(spark, "weather_spikes")
    screened = W.screen_spikes(observations(spark, data_dir))
    write_partitions(screened, out_dir, "is_spike")
    return spark.read.schema(screened.schema).parquet(out_dir).select(*screened.columns)


def weather_neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading compared with those of nearby stations at the same time."""
    readings = W.latest_temperatures(observations(spark, data_dir))
    return W.neighbour_check(readings, stations(spark, data_dir))
