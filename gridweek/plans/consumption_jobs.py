"""Consumption jobs: each reads a data folder and returns its result table.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds one Parquet
dataset per table, plus keyword parameters with the usual defaults.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweek.functions.labels import SEGMENTS
from gridweek.operators import consumption as C
from gridweek.operators import savings as S
from gridweek.operators.relational import earliest, preview, project, publish, slice_by
from gridweek.session import new_work_dir
from gridweek.sources.tables import read_table, write_partitions

WEEKLY = "weekly_consumption"
REGIONAL = "regional_consumption"

# Output names of the projection of weekly consumption, in output order.
RESULT_COLUMNS = {
    "date_fin": "date_fin",
    "week": "week",
    "segment_client": "segment",
    "conso_lissee_tr_ref": "conso_tr",
    "conso_lissee_tn_ref": "conso_tn",
}


def weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WEEKLY)


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of weekly consumption (latest publication per key)."""
    return C.latest_per_key(C.with_segment(weekly(spark, data_dir)).where(F.col("segment").isNotNull()))


def below_normal_weeks(
    spark: SparkSession, data_dir: str, segment: str = "Résidentiels"
) -> DataFrame:
    """Flagship: weeks of a segment with actual strictly below normal.

    Sorted by end date with null dates first; cached and published as
    ``result_api_<slug>``.
    """
    return C.below_normal_weeks(weekly(spark, data_dir), segment)


def below_normal_weeks_all_segments(
    spark: SparkSession, data_dir: str, segments: Sequence[str] = SEGMENTS
) -> DataFrame:
    """Below-normal rows of all segments in one pass, tagged by segment."""
    return C.below_normal_rows(weekly(spark, data_dir), segments)


def earliest_weeks(
    spark: SparkSession, data_dir: str, segment: str = "Entreprises", n: int | None = 10
) -> DataFrame:
    """First ``n`` below-normal weeks of a segment by end date, nulls first (top-k)."""
    rows = C.below_normal_rows(weekly(spark, data_dir), segment)
    return earliest(rows, "date_fin", n)


def dimension_slice(
    spark: SparkSession,
    data_dir: str,
    region: str = "Bretagne",
    category: str = "Entreprises",
) -> DataFrame:
    """Regional consumption rows of one region and category (exact text)."""
    return slice_by(read_table(spark, data_dir, REGIONAL), {"region": region, "categorie": category})


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly consumption projected to the five result columns."""
    return project(weekly(spark, data_dir), RESULT_COLUMNS)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Any ``n`` rows of weekly consumption."""
    return preview(weekly(spark, data_dir), n)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the table and of two below-normal results (one absent segment).

    All three counts come from one scan: conditional counts in a single
    aggregation, unpivoted to one row per target.
    """
    wc = weekly(spark, data_dir)
    below = F.col(C.ACTUAL) < F.col(C.NORMAL)
    counts = wc.agg(
        F.count(F.lit(1)).alias(WEEKLY),
        F.count_if((F.col(C.SEGMENT_TEXT) == "Résidentiels") & below).alias("below_normal_residentiels"),
        F.count_if((F.col(C.SEGMENT_TEXT) == "Industriels") & below).alias("below_normal_industriels"),
    )
    return counts.unpivot([], counts.columns, "target", "rows")


def cached_view(spark: SparkSession, data_dir: str, view: str = "consumption_current") -> DataFrame:
    """Publish regional then weekly consumption under one name; read it back."""
    publish(read_table(spark, data_dir, REGIONAL), view)
    publish(weekly(spark, data_dir), view)
    return spark.table(view)


def consumption_latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest publication per zone, canonical segment and week, with version count."""
    return C.latest_revision(weekly(spark, data_dir))


def consumption_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All publications per key with validity intervals."""
    return C.revision_history(weekly(spark, data_dir))


def missing_consumption_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mondays missing inside each zone and segment series."""
    return C.missing_weeks(weekly(spark, data_dir))


def savings_rate_weekly_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """National weekly actual, normal and savings rate per segment."""
    return C.national_savings(current(spark, data_dir))


def below_normal_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive national below-normal weeks per segment."""
    return C.below_normal_streaks(C.national_savings(current(spark, data_dir)))


def rolling_four_week_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing four-week national savings rate per segment."""
    return C.rolling_savings(C.national_savings(current(spark, data_dir)), weeks=4)


def zone_region_weekly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current zone consumption rolled up to region, ISO week and segment."""
    return C.zone_region_weekly(
        current(spark, data_dir),
        read_table(spark, data_dir, "delivery_zones"),
        read_table(spark, data_dir, "geo_regions"),
    ).select("region", "annee", "week", "segment", "conso_tr", "conso_tn", "n_zones")


def region_segment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly totals per region and segment, region, year and overall."""
    return C.region_segment_rollup(
        current(spark, data_dir),
        read_table(spark, data_dir, "delivery_zones"),
        read_table(spark, data_dir, "geo_regions"),
    )


def zone_savings_ranking(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` zones by savings rate per region code and ISO year."""
    return C.zone_savings_ranking(
        current(spark, data_dir), read_table(spark, data_dir, "delivery_zones"), k
    )


def approx_savings_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th, 95th percentiles of zone-week savings rates."""
    return C.approx_savings_quantiles(current(spark, data_dir))


def consumption_validate_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate raw consumption rows and route them to clean and quarantine tables.

    The classified rows are written once, partitioned by status, below
    ``out_dir`` (a new folder under the checkpoint folder by default):
    ``status=clean`` holds valid rows with their canonical segment,
    ``status=quarantine`` the others with their reason. The result is read
    back from those tables.
    """
    classified = C.classify_consumption(
        weekly(spark, data_dir), read_table(spark, data_dir, "delivery_zones")
    )
    out_dir = out_dir or new_work_dir(spark, "consumption_validation")
    status = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    write_partitions(classified.withColumn("status", status), out_dir, "status")
    classified = spark.read.parquet(out_dir).drop("status")
    return classified.select(
        "zone_id",
        F.col("segment_client").alias("segment_text"),
        "date_debut",
        "date_publication",
        "segment",
        "reason",
    )


def regional_savings_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly actual, normal and savings rate per region and segment."""
    return C.regional_savings_yearly(
        current(spark, data_dir),
        read_table(spark, data_dir, "delivery_zones"),
        read_table(spark, data_dir, "geo_regions"),
    )


def zone_revision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative change of actual consumption between first and latest publication."""
    return C.revision_drift(weekly(spark, data_dir))


def savings_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The week from which each region and segment consumed at another savings rate."""
    zones, regions = read_table(spark, data_dir, "delivery_zones"), read_table(spark, data_dir, "geo_regions")
    return S.savings_onset(S.regional_rates(current(spark, data_dir), zones, regions))


def savings_rate_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly savings rate per segment as known at the end of every publication month."""
    return S.rate_vintages(weekly(spark, data_dir))


def published_state_diff(
    spark: SparkSession, data_dir: str, old: str = "2024-07-01 00:00:00", new: str = "2024-10-01 00:00:00"
) -> DataFrame:
    """Figures added, revised or lost between the states published before two times (UTC)."""
    return C.state_diff(weekly(spark, data_dir), old, new)


def consumption_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly change of consumption by cause: metering points, normal demand, saving."""
    zones, regions = read_table(spark, data_dir, "delivery_zones"), read_table(spark, data_dir, "geo_regions")
    return C.change_breakdown(current(spark, data_dir), zones, regions)


def seasonal_trend_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, season and rest of every zone's weekly consumption."""
    return C.seasonal_trend_split(current(spark, data_dir))
