"""Regional consumption and weather report jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweek.functions.labels import canonical_segment
from gridweek.functions.labels import label_slug as slug_expr
from gridweek.operators import forecast as FC
from gridweek.operators import regional as R
from gridweek.operators import weather as W
from gridweek.operators.relational import publish, quote
from gridweek.plans import consumption_jobs
from gridweek.plans.catalog import run_sql
from gridweek.sources.jdbc import DEFAULT_TABLE, write_jdbc
from gridweek.sources.tables import read_table, stored

REGIONAL = "regional_consumption"


def regional(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REGIONAL)


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_obs")


def regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geo_regions")


def configured_report(
    load: DataFrame, obs: DataFrame, settings: Mapping[str, str | None], *, region: str, category: str
) -> DataFrame:
    """Consumption of one region and category with its weather, as settings say.

    ``time_column``, ``region_column`` and ``temperature_column`` name the
    weather columns. ``weather_sql`` replaces the weekly mean temperature: it reads
    view ``meteo_raw``, the observations with ``obs_time``. ``report_sql`` replaces
    the report: it reads views ``regional_consumption`` and ``meteo_agg``, the
    result of the former. Both may use the bound parameters ``:region`` and
    ``:categorie``; leftover ``${...}`` placeholders raise. What is missing or
    blank keeps its default.
    """
    spark = load.sparkSession
    given = {name: value for name, value in settings.items() if value and value.strip()}
    columns = {
        "time_col": given.get("time_column", W.TIME_TEXT),
        "region_col": given.get("region_column", W.REGION_TEXT),
        "temperature_col": given.get("temperature_column", W.TEMPERATURE),
    }
    bound = {"region": region, "categorie": category}
    if "weather_sql" in given:
        publish(W.with_obs_time(obs, quote(columns["time_col"])), "meteo_raw", cache=False)
        weather = run_sql(spark, given["weather_sql"], bound)
    else:
        weather = W.weekly_mean_temperature(obs, region=region, **columns)
    publish(weather, "meteo_agg", cache=False)
    if "report_sql" not in given:
        return R.report_with_weather(load, weather, region=region, category=category)
    publish(load, REGIONAL, cache=False)
    return run_sql(spark, given["report_sql"], bound)


def regional_weather_report(
    spark: SparkSession,
    data_dir: str,
    region: str = "Bretagne",
    category: str = "Entreprises",
    *,
    jdbc_url: str | None = None,
    jdbc_table: str = DEFAULT_TABLE,
    jdbc_user: str | None = None,
    jdbc_password: str | None = None,
    jdbc_mode: str = "errorifexists",
    weather_sql: str | None = None,
    report_sql: str | None = None,
) -> DataFrame:
    """Consumption of one region and category with its weekly mean temperature.

    Publishes the region's weekly temperature as view ``meteo_agg`` and,
    when a JDBC url is given, writes the report to ``jdbc_table`` (failing
    by default when it exists). Returns the report.

    ``weather_sql`` and ``report_sql`` replace its statements, see
    :func:`configured_report`.
    """
    statements = {"weather_sql": weather_sql, "report_sql": report_sql}
    obs, load = observations(spark, data_dir), regional(spark, data_dir)
    report = configured_report(load, obs, statements, region=region, category=category)
    if jdbc_url:
        write_jdbc(
            report,
            url=jdbc_url,
            table=jdbc_table,
            user=jdbc_user,
            password=jdbc_password,
            mode=jdbc_mode,
        )
    return report


def weekly_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every regional row with the weekly mean of its region text, year and week."""
    weather = W.weekly_mean_temperature(observations(spark, data_dir))
    joined = R.weekly_weather_join(regional(spark, data_dir), weather)
    return joined.select("zone_id", "region", "annee", "week", "categorie", "valeur", "temp_moy")


def unmatched_report_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional keys that find no weekly temperature group."""
    weather = W.weekly_mean_temperature(observations(spark, data_dir))
    return R.unmatched_weeks(regional(spark, data_dir), weather)


def _totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.canonical_weekly_totals(regional(spark, data_dir), regions(spark, data_dir))


def _weekly_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.weekly_region_temperature_clean(observations(spark, data_dir), regions(spark, data_dir))


def regional_weather_report_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather report for all regions and categories on cleaned inputs."""
    return R.clean_report(_totals(spark, data_dir), _weekly_clean(spark, data_dir))


def year_over_year_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical regional totals against the same week of the previous year."""
    return R.year_over_year(_totals(spark, data_dir))


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.weather_pairs(_totals(spark, data_dir), _weekly_clean(spark, data_dir))


def temperature_consumption_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of weekly consumption and temperature per region and category."""
    return R.temperature_correlation(_pairs(spark, data_dir))


def thermosensitivity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumption change per degree: least-squares line per region and category."""
    return R.thermosensitivity(_pairs(spark, data_dir))


def heating_threshold_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heating threshold per region and category by grid search."""
    return R.heating_threshold(_pairs(spark, data_dir))


def label_sources(spark: SparkSession, data_dir: str) -> list[tuple[str, DataFrame, str]]:
    """Label columns of the data: (source name, table, column)."""
    wc = read_table(spark, data_dir, "weekly_consumption")
    rc = regional(spark, data_dir)
    wo = observations(spark, data_dir)
    return [
        ("weekly_consumption.segment_client", wc, "segment_client"),
        ("regional_consumption.categorie", rc, "categorie"),
        ("regional_consumption.region", rc, "region"),
        ("weather_obs.region_name", wo, "region_name"),
    ]


def _label_counts(df: DataFrame, column: str, source: str) -> DataFrame:
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("label"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("source", F.lit(source))
    )


def label_canonical_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw segment, category and region spelling with its canonical label.

    Labels are counted per source first, so the matching runs on distinct
    spellings only. Segment spellings match by a CASE expression; region
    spellings by a join to the region table on the match key.
    """
    geo = regions(spark, data_dir)
    parts = []
    for source, df, column in label_sources(spark, data_dir):
        counts = _label_counts(df, column, source)
        if column in ("segment_client", "categorie"):
            mapped = counts.withColumn("canonical", canonical_segment(F.col("label")))
        else:
            mapped = W.canonical_regions(counts, geo, "label", how="left").withColumnRenamed(
                "_canonical", "canonical"
            )
        parts.append(mapped.select("source", "label", "canonical", "n_rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def label_slug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct label of the data with its safe identifier."""
    cols = [(src, df, col) for src, df, col in label_sources(spark, data_dir)]
    cols.append(("geo_regions.nom_region", regions(spark, data_dir), "nom_region"))
    labels = None
    for _, df, column in cols:
        part = df.select(F.col(column).alias("label")).where(F.col("label").isNotNull()).distinct()
        labels = part if labels is None else labels.unionByName(part)
    return labels.distinct().select("label", slug_expr(F.col("label")).alias("slug"))


def _forecast_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current consumption with region, temperature and calendar features."""
    zones = read_table(spark, data_dir, "delivery_zones").select("zone_id", "code_region")
    names = regions(spark, data_dir).select("code_region", F.col("nom_region").alias("region"))
    zone_regions = zones.join(names, "code_region").select("zone_id", "region")
    rows = FC.training_rows(consumption_jobs.current(spark, data_dir), zone_regions, _weekly_clean(spark, data_dir))
    # Training and prediction pass over these rows many times.
    return stored(rows, "forecast-rows")


def normal_consumption_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out forecast of normal weekly consumption per zone and segment.

    Trains a heating-degree and holiday model per zone and segment on the
    weeks before 2024 and predicts the normal figure of all 2024 weeks, from
    their regional mean temperature or, without one, from the calendar.
    """
    return FC.forecast_normal(_forecast_rows(spark, data_dir))


def temperature_adjusted_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly savings against the modelled instead of the published normal consumption."""
    return FC.temperature_adjusted_savings(_forecast_rows(spark, data_dir))
