"""Operators on raw weather observations.

Input is the observation table as received: one row per station report
with the local observation time as ISO 8601 text (``date_obs``), the region
text, the temperature and the arrival time (``received_at``), including
repeats, corrections sent later and bad time text.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridweek.functions.labels import match_key
from gridweek.functions.timestamps import (
    hours_between,
    iso_week,
    iso_year,
    local_date,
    parse_timestamp,
    utc_date,
    week_monday,
    week_year,
)
from gridweek.operators.relational import quote
from gridweek.sources.tables import stored

TIME_TEXT = "date_obs"
REGION_TEXT = "region_name"
TEMPERATURE = "temperature_c"
STATION = "id_omm_station"

# First and last Monday of the 312-week study period.
PERIOD_FIRST_MONDAY = dt.date(2019, 1, 7)
PERIOD_LAST_MONDAY = dt.date(2024, 12, 23)
HOURS_PER_WEEK = 168
EARTH_KM = 6371.0

#: A reading compared with those of its station's neighbours.
COMPARED = pa.schema([
    ("station_id", pa.int64()),
    ("time", pa.int64()),
    ("temperature", pa.float64()),
    ("n_neighbours", pa.int64()),
    ("deviation", pa.float64()),
])


def with_obs_time(obs: DataFrame, time_col: str = TIME_TEXT) -> DataFrame:
    """Add ``obs_time``, the parsed instant of the time text (null if bad)."""
    return obs.withColumn("obs_time", parse_timestamp(F.col(time_col)))


def with_week_key(
    df: DataFrame, mode: str = "calendar", ts: str = "obs_time", time_zone: str = "UTC"
) -> DataFrame:
    """Add ``annee`` and ``week`` of an instant, with days cut in ``time_zone``.

    ``mode="calendar"`` pairs the calendar year with the ISO week;
    ``mode="iso"`` uses the ISO week-based year. The result never depends
    on the session time zone.
    """
    if time_zone.upper() == "UTC":
        day = utc_date(F.col(ts))
    else:
        day = local_date(F.col(ts), F.lit(time_zone))
    return df.withColumn("annee", week_year(day, mode)).withColumn("week", iso_week(day))


def weekly_mean_temperature(
    obs: DataFrame,
    *,
    region: str | None = None,
    week_year_mode: str = "calendar",
    time_zone: str = "UTC",
    time_col: str = TIME_TEXT,
    region_col: str = REGION_TEXT,
    temperature_col: str = TEMPERATURE,
) -> DataFrame:
    """Mean temperature per region text, year and ISO week.

    ``region`` keeps only rows whose region text equals it exactly. Every
    row weighs one (repeats and corrections count each time); null readings
    are ignored and an all-null week gives null; unparseable times form one
    group with null year and week. Days are cut in ``time_zone`` (UTC by
    default). Column names are settings, for exports with other headers.
    """
    reg = F.col(quote(region_col))
    rows = obs if region is None else obs.where(reg == F.lit(region))
    keyed = with_week_key(
        rows.withColumn("obs_time", parse_timestamp(F.col(quote(time_col)))),
        week_year_mode,
        time_zone=time_zone,
    )
    return keyed.groupBy(reg.alias("region"), "annee", "week").agg(
        F.avg(F.col(quote(temperature_col))).alias("temp_moy")
    )


def weekly_mean_temperature_local(obs: DataFrame, regions: DataFrame) -> DataFrame:
    """Weekly mean per region with weeks cut in the region's own time zone.

    Rows whose region text equals a region name exactly are kept; the week
    key is the ISO year and week of the local date in the region's zone, so
    the result does not depend on the session time zone.
    """
    zones = regions.select(F.col("nom_region").alias(REGION_TEXT), "fuseau")
    rows = with_obs_time(obs.join(zones, REGION_TEXT)).where(F.col("obs_time").isNotNull())
    day = local_date(F.col("obs_time"), F.col("fuseau"))
    keyed = rows.select(
        F.col(REGION_TEXT).alias("region"),
        iso_year(day).alias("annee"),
        iso_week(day).alias("week"),
        TEMPERATURE,
    )
    return keyed.groupBy("region", "annee", "week").agg(F.avg(TEMPERATURE).alias("temp_moy"))


def weekly_temperature_stats(obs: DataFrame) -> DataFrame:
    """Per region text, calendar year and ISO week: counts and statistics.

    ``t_stddev`` is the sample standard deviation, null below two values;
    all statistics are null when the group has no reading.
    """
    keyed = with_week_key(with_obs_time(obs), "calendar")
    t = F.col(TEMPERATURE)
    return keyed.groupBy(F.col(REGION_TEXT).alias("region"), "annee", "week").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(t).alias("n_temps"),
        F.min(t).alias("t_min"),
        F.max(t).alias("t_max"),
        F.avg(t).alias("t_mean"),
        F.stddev_samp(t).alias("t_stddev"),
    )


def daily_station_temperature(obs: DataFrame) -> DataFrame:
    """Per station and UTC day: row count and min, max, mean temperature."""
    rows = with_obs_time(obs).where(F.col("obs_time").isNotNull())
    t = F.col(TEMPERATURE)
    return rows.groupBy(
        F.col(STATION).alias("station_id"), utc_date(F.col("obs_time")).alias("day")
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(t).alias("t_min"),
        F.max(t).alias("t_max"),
        F.avg(t).alias("t_mean"),
    )


def latest_reading(obs: DataFrame) -> DataFrame:
    """One reading per station and observation time: the last one received.

    Corrections replace earlier values; among rows received at the same
    instant the higher temperature wins (null lowest). Rows with a bad time
    are left out. ``max`` over a struct is an ordinary aggregate, so copies
    collapse map-side before the shuffle.
    """
    rows = with_obs_time(obs).where(F.col("obs_time").isNotNull())
    best = F.max(F.struct("received_at", TEMPERATURE, REGION_TEXT)).alias("best")
    agg = rows.groupBy(STATION, "obs_time").agg(best, F.count(F.lit(1)).alias("n_received"))
    return agg.select(
        F.col(STATION).alias("station_id"),
        "obs_time",
        F.col(f"best.{REGION_TEXT}").alias("region"),
        F.col(f"best.{TEMPERATURE}").alias("temperature"),
        F.col("best.received_at").alias("received_at"),
        "n_received",
    )


def latest_temperatures(obs: DataFrame) -> DataFrame:
    """Temperature of the last received version of each station reading.

    The same choice as :func:`latest_reading` (latest arrival, higher
    temperature on a tie) with only numbers in the aggregation buffers, so
    both steps are hash aggregations that combine map-side.
    Columns: station_id, obs_time, temperature.
    """
    rows = with_obs_time(obs).where(F.col("obs_time").isNotNull())
    arrivals = rows.groupBy(STATION, "obs_time", "received_at").agg(F.max(TEMPERATURE).alias("_t"))
    latest = arrivals.groupBy(STATION, "obs_time").agg(
        F.max_by("_t", "received_at").alias("temperature")
    )
    return latest.select(F.col(STATION).alias("station_id"), "obs_time", "temperature")


def canonical_regions(
    df: DataFrame, regions: DataFrame, text_col: str, how: str = "inner"
) -> DataFrame:
    """Add ``_canonical`` and ``_code``: name and code of the region a dirty text matches.

    With ``how="inner"`` unmatched and null rows are left out; with
    ``how="left"`` they get nulls. Most texts are written like the region's name
    and match as they are; only the others are normalised by ``match_key``
    (accents, case, hyphens and surrounding blanks ignored) and looked up again.
    Spark broadcasts the region table by its size.
    """
    names = regions.select(F.col("nom_region").alias("_name"), F.col("code_region").alias("_name_code"))
    keys = regions.select(
        match_key("nom_region").alias("_key"), F.col("nom_region").alias("_key_name"), F.col("code_region").alias("_key_code")
    )
    exact = df.join(names, df[text_col] == names["_name"], "left")
    other = F.when(F.col("_name").isNull(), match_key(F.col(text_col)))
    found = exact.join(keys, other == F.col("_key"), "left").select(
        *df.columns,
        F.coalesce("_name", "_key_name").alias("_canonical"),
        F.coalesce("_name_code", "_key_code").alias("_code"),
    )
    return found if how == "left" else found.where(F.col("_canonical").isNotNull())


def clean_readings(obs: DataFrame, regions: DataFrame) -> DataFrame:
    """Valid readings in canonical regions, latest received version only.

    Keeps rows whose region text matches a region and whose time parses, then
    per station and observation time the row received last. On a tie the higher
    temperature wins (null lowest), then the higher region code. The row wins as
    a whole, and copies of one reading collapse before the shuffle.
    Columns: region, station_id, obs_time, temperature.
    """
    rows = with_obs_time(canonical_regions(obs, regions, REGION_TEXT)).where(
        F.col("obs_time").isNotNull()
    )
    last = F.max(F.struct("received_at", TEMPERATURE, "_code", "_canonical")).alias("last")
    return rows.groupBy(STATION, "obs_time").agg(last).select(
        F.col("last._canonical").alias("region"),
        F.col(STATION).alias("station_id"),
        "obs_time",
        F.col(f"last.{TEMPERATURE}").alias("temperature"),
    )


def weekly_region_temperature_clean(obs: DataFrame, regions: DataFrame) -> DataFrame:
    """Weekly mean per canonical region, ISO year and ISO week in UTC.

    Built on :func:`clean_readings`; ``n_readings`` counts kept rows with a
    temperature.
    """
    day = utc_date(F.col("obs_time"))
    readings = clean_readings(obs, regions).select(
        "region", iso_year(day).alias("annee"), iso_week(day).alias("week"), "temperature"
    )
    return readings.groupBy("region", "annee", "week").agg(
        F.count("temperature").alias("n_readings"),
        F.avg("temperature").alias("temp_moy"),
    )


def late_observations(obs: DataFrame, regions: DataFrame, late_after_days: float = 3.0) -> DataFrame:
    """Per canonical region and ISO week: rows, late rows and longest delay.

    delay = received_at - obs_time; a row is late when the delay is over
    ``late_after_days``. ``max_delay_hours`` is negative when every row
    arrived before its stated time.
    """
    rows = with_obs_time(canonical_regions(obs, regions, REGION_TEXT)).where(
        F.col("obs_time").isNotNull()
    )
    day = utc_date(F.col("obs_time"))
    delay = hours_between(F.col("received_at"), F.col("obs_time"))
    keyed = rows.select(
        F.col("_canonical").alias("region"),
        iso_year(day).alias("annee"),
        iso_week(day).alias("week"),
        delay.alias("delay_h"),
    )
    return keyed.groupBy("region", "annee", "week").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("delay_h") > late_after_days * 24).alias("n_late"),
        F.max("delay_h").alias("max_delay_hours"),
    )


def approx_distinct_stations(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct stations per region text, calendar year, ISO week.

    HyperLogLog++ sketches of bounded size are merged map-side, so the cost
    does not grow with the number of distinct stations.
    """
    keyed = with_week_key(with_obs_time(obs), "calendar").where(F.col("obs_time").isNotNull())
    return keyed.groupBy(F.col(REGION_TEXT).alias("region"), "annee", "week").agg(
        F.approx_count_distinct(STATION, rsd).alias("approx_stations")
    )


def approx_temperature_quantiles(
    obs: DataFrame, regions: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate 10th, 50th, 90th temperature percentiles per region and month."""
    rows = with_obs_time(canonical_regions(obs, regions, REGION_TEXT)).where(
        F.col("obs_time").isNotNull() & F.col(TEMPERATURE).isNotNull()
    )
    day = utc_date(F.col("obs_time"))
    keyed = rows.select(
        F.col("_canonical").alias("region"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        TEMPERATURE,
    )
    q = F.percentile_approx(TEMPERATURE, [0.1, 0.5, 0.9], accuracy)
    agg = keyed.groupBy("region", "year", "month").agg(q.alias("q"))
    return agg.select(
        "region",
        "year",
        "month",
        F.col("q")[0].alias("p10"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p90"),
    )


def screen_spikes(obs: DataFrame, factor: float = 8.0) -> DataFrame:
    """Latest readings with what their station usually reports in that month.

    ``centre`` is the median of a station's temperatures in a calendar month of
    all years, ``spread`` the median distance from it. ``is_spike`` marks readings
    more than ``factor`` spreads away. Medians hardly move with the absurd values
    that they are to find. Readings without a temperature are left out.
    """
    readings = latest_temperatures(obs).where(F.col("temperature").isNotNull())
    readings = stored(readings.withColumn("month", F.month(utc_date("obs_time"))), "monthly-readings")
    group = ["station_id", "month"]
    centred = readings.join(readings.groupBy(*group).agg(F.median("temperature").alias("centre")), group)
    distance = F.abs(F.col("temperature") - F.col("centre"))
    screened = centred.join(centred.groupBy(*group).agg(F.median(distance).alias("spread")), group)
    is_spike = (F.col("spread") > 0) & (distance > factor * F.col("spread") + 0.001)
    return screened.select("station_id", "obs_time", "temperature", "centre", "spread", is_spike.alias("is_spike"))


def stratified_sample(obs: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw hashes the row's file and position within the file with the
    seed, so a rerun on the same files keeps the same rows whatever the
    partitioning, and repeated rows are drawn independently. Every stratum
    (region text) is sampled at the same rate.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    h = F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"), F.lit(seed))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return obs.where(u < F.lit(fraction)).select(*obs.columns)


def coldest_weeks(obs: DataFrame, regions: DataFrame, k: int = 5) -> DataFrame:
    """Per region, its ``k`` coldest weeks (calendar year, ISO week).

    Rows count for a region when the region text equals its name exactly.
    Ranked by mean temperature, then year, then week.
    """
    names = regions.select(F.col("nom_region").alias(REGION_TEXT))
    means = weekly_mean_temperature(obs.join(names, REGION_TEXT, "left_semi"))
    means = means.where(
        F.col("annee").isNotNull() & F.col("week").isNotNull() & F.col("temp_moy").isNotNull()
    )
    w = Window.partitionBy("region").orderBy("temp_moy", "annee", "week")
    ranked = means.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "region", F.col("rank").cast("int").alias("rank"), "annee", "week", "temp_moy"
    )


def period_weeks(first: dt.date = PERIOD_FIRST_MONDAY, last: dt.date = PERIOD_LAST_MONDAY):
    """Column expression exploding to the Mondays of the study period."""
    return F.explode(
        F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 7 DAYS"))
    )


def station_week_grid(stations: DataFrame) -> DataFrame:
    """One row per known station and period week (``station_id``, ``week_start``).

    Generated from the station table with ``explode(sequence(...))``, so it
    needs no join.
    """
    return stations.select(
        F.col(STATION).alias("station_id"), period_weeks().alias("week_start")
    )


def station_week_completeness(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct hourly times per known station and period week, and coverage.

    Times are first made distinct per station (corrections and repeats of
    one time count once), then counted per week; the count table is joined
    to the station-week grid, with 0 for weeks without readings.
    """
    rows = with_obs_time(obs).where(F.col("obs_time").isNotNull())
    times = rows.select(F.col(STATION).alias("station_id"), "obs_time").distinct()
    counts = times.select(
        "station_id", week_monday(utc_date(F.col("obs_time"))).alias("week_start")
    ).groupBy("station_id", "week_start").agg(F.count(F.lit(1)).alias("n_times"))
    grid = station_week_grid(stations)
    joined = grid.join(counts, ["station_id", "week_start"], "left")
    n = F.coalesce(F.col("n_times"), F.lit(0)).cast("bigint")
    return joined.select(
        "station_id",
        "week_start",
        n.alias("n_times"),
        (n / F.lit(float(HOURS_PER_WEEK))).alias("completeness"),
    )


def asof_week_end(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Per known station and period week, the last reading before week end.

    As-of lookup with unlimited look-back, without a range join: readings
    (latest received version, non-null temperature) are reduced to the last
    one of each station and week, stacked under the station-week grid, and a
    running ``last(..., ignorenulls)`` per station carries the latest value
    forward. Per station the window sees one row per week, not per reading;
    stations absent from the station table have no grid rows and drop out.
    """
    readings = latest_temperatures(obs).where(F.col("temperature").isNotNull())
    weekly = readings.select(
        "station_id",
        week_monday(utc_date(F.col("obs_time"))).alias("week_start"),
        F.struct("obs_time", "temperature").alias("reading"),
    ).groupBy("station_id", "week_start").agg(F.max("reading").alias("reading"))
    weekly = weekly.where(F.col("week_start") <= F.lit(PERIOD_LAST_MONDAY)).withColumn(
        "in_grid", F.lit(False)
    )
    grid = station_week_grid(stations).select(
        "station_id",
        "week_start",
        F.lit(None).cast(weekly.schema["reading"].dataType).alias("reading"),
        F.lit(True).alias("in_grid"),
    )
    # Within a week the reading row sorts before the grid row, so it is carried.
    w = Window.partitionBy("station_id").orderBy("week_start", "in_grid").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    stacked = weekly.unionByName(grid)
    carried = stacked.withColumn("last", F.last("reading", ignorenulls=True).over(w))
    return carried.where(F.col("in_grid")).select(
        "station_id",
        "week_start",
        F.col("last.obs_time").alias("obs_time"),
        F.col("last.temperature").alias("temperature"),
    )


def classify_observations(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Validate raw observations; ``reason`` is null for a valid row.

    Reasons, first that applies: bad_time, no_region (null or only blanks),
    unknown_station. Null or absurd temperatures are valid.
    """
    known = stations.select(STATION).withColumn("_known_station", F.lit(True))
    rows = with_obs_time(obs).join(known, STATION, "left")
    blank = F.regexp_replace(F.col(REGION_TEXT), r"[\s\p{Z}]+", "") == ""
    reason = (
        F.when(F.col("obs_time").isNull(), "bad_time")
        .when(F.col(REGION_TEXT).isNull() | blank, "no_region")
        .when(F.col("_known_station").isNull(), "unknown_station")
    )
    return rows.withColumn("reason", reason).drop("_known_station")


def near_stations(stations: DataFrame, count: int = 5, within_km: float = 150.0) -> DataFrame:
    """Up to ``count`` nearest other stations of each station within a distance.

    Positions become points on the unit sphere, cut into cubes as wide as the
    distance. Only stations of neighbouring cubes are compared, near the poles and
    the date line, too. Columns: station_id, neighbour_id.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    points = stations.select(
        F.col(STATION).alias("id"),
        F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)).alias("at"),
    ).where("forall(at, x -> x IS NOT NULL)")
    chord = 2 * math.sin(min(within_km / EARTH_KM, math.pi) / 2)
    cube = F.transform("at", lambda x: F.floor(x / F.lit(chord)))
    around = F.array(*(F.array(*map(F.lit, step)) for step in itertools.product((-1, 0, 1), repeat=3)))
    own = points.withColumn("step", F.explode(around)).withColumn("cube", F.zip_with(cube, "step", lambda a, b: a + b))
    other = points.select(F.col("id").alias("neighbour_id"), F.col("at").alias("there"), cube.alias("cube"))
    apart = F.aggregate(F.zip_with("at", "there", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda n, x: n + x)
    km = 2 * EARTH_KM * F.asin(F.least(F.sqrt(apart) / 2, F.lit(1.0)))
    pairs = own.join(other, "cube").where(F.col("id") != F.col("neighbour_id")).withColumn("km", km)
    rank = F.row_number().over(Window.partitionBy("id").orderBy("km", "neighbour_id"))
    nearest = pairs.where(F.col("km") <= within_km).withColumn("rank", rank).where(F.col("rank") <= count)
    return nearest.select(F.col("id").alias("station_id"), "neighbour_id")


def _medians(rows: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Median of the ``count`` lowest values of each row; NaN is highest, as in Spark."""
    rows, at = np.sort(rows, axis=1), np.arange(len(rows))
    return (rows[at, (count - 1) // 2] + rows[at, count // 2]) / 2


def _deviations(own: pa.Table, others: pa.Table) -> pa.Table:
    """One station's readings with their deviation from those of its neighbours.

    Both tables have a station's readings in one row: ``own`` the station's,
    ``others`` those of each neighbour.
    """
    if not own.num_rows:
        return pa.table({name: [] for name in COMPARED.names}, COMPARED)

    def series(table: pa.Table, row: int) -> tuple[np.ndarray, np.ndarray]:
        return tuple(table[name][row].values.to_numpy() for name in ("times", "temperatures"))

    times, temperatures = series(own, 0)
    off = np.full((len(times), max(others.num_rows, 1)), np.nan)
    count = np.zeros(len(times), dtype=np.int64)
    for row in range(others.num_rows):
        there_times, there = series(others, row)
        _, here, at = np.intersect1d(times, there_times, assume_unique=True, return_indices=True)
        if len(here):
            apart = temperatures[here] - there[at]
            off[here, row] = apart - _medians(apart[None], np.array([len(apart)]))
            count[here] += 1
    deviation = pa.array(_medians(off, count), mask=count == 0)
    station = pa.repeat(own["station_id"][0], len(times))
    return pa.table([station, times, temperatures, count, deviation], COMPARED)


def neighbour_check(readings: DataFrame, stations: DataFrame, limit: float = 12.0) -> DataFrame:
    """Readings that disagree with what nearby stations report at the same time.

    ``readings`` has station_id, obs_time and temperature, one row per station and
    time. From each difference to a neighbour the pair's usual difference, its
    median over all common times, is taken off; the median of what is left is the
    reading's ``deviation``. It is suspect if at least two neighbours have a
    reading and it lies over ``limit`` degrees off.

    A station's readings are kept together in one row, so that a few long rows go
    to each neighbour instead of every reading by itself. A task holds those of one
    station and its neighbours at a time.
    """
    known = readings.where(F.col("temperature").isNotNull()).join(
        stations.select(F.col(STATION).cast("bigint").alias("station_id")), "station_id", "left_semi"
    )
    reading = F.struct(F.unix_micros("obs_time").alias("time"), F.col("temperature").cast("double").alias("temperature"))
    kept = known.groupBy(F.col("station_id").cast("bigint")).agg(F.collect_list(reading).alias("all"))
    series = stored(
        kept.select("station_id", F.col("all.time").alias("times"), F.col("all.temperature").alias("temperatures")),
        "station-readings",
    )
    there = series.toDF("neighbour_id", "_times", "_temperatures")
    others = near_stations(stations).join(there, "neighbour_id").select(
        F.col("station_id").cast("bigint"), F.col("_times").alias("times"), F.col("_temperatures").alias("temperatures")
    )
    compared = series.groupBy("station_id").cogroup(others.groupBy("station_id")).applyInArrow(
        _deviations, "station_id bigint, time bigint, temperature double, n_neighbours bigint, deviation double"
    )
    deviation = F.round("deviation", 3)
    off = (F.col("n_neighbours") >= 2) & (F.abs(deviation) > limit)
    return compared.select(
        "station_id",
        F.timestamp_micros("time").alias("obs_time"),
        "temperature",
        "n_neighbours",
        deviation.alias("deviation"),
        F.coalesce(off, F.lit(False)).alias("is_suspect"),
    )
