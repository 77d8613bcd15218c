"""Operators on weekly consumption: below-normal weeks, current state, history.

Input is the weekly consumption table: one row per zone, customer segment
and week (``date_debut`` Monday to ``date_fin`` Sunday), with the actual
(``conso_lissee_tr_ref``) and normal (``conso_lissee_tn_ref``) smoothed
consumption, republished with revised figures over time.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridweek.functions.labels import canonical_segment, slug_text
from gridweek.functions.timestamps import iso_week, iso_year
from gridweek.operators.relational import publish, quote

ACTUAL = "conso_lissee_tr_ref"
NORMAL = "conso_lissee_tn_ref"
SEGMENT_TEXT = "segment_client"

#: Week numbers that a season tells apart.
WEEK_NUMBERS = 52

# Input columns of the below-normal query, by role.
DEFAULT_COLUMNS = {
    "segment": SEGMENT_TEXT,
    "date": "date_fin",
    "week": "week",
    "actual": ACTUAL,
    "normal": NORMAL,
}

CURRENT_COLUMNS = (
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


def _measure(df: DataFrame, name: str, decimal: str) -> F.Column:
    """A measure column as a double; text measures are parsed with ``decimal``."""
    col = F.col(quote(name))
    if isinstance(df.schema[name].dataType, T.StringType):
        text = F.trim(col)
        if decimal != ".":
            text = F.translate(text, decimal, ".")
        return text.try_cast("double")
    return col


def below_normal_rows(
    df: DataFrame,
    segments,
    *,
    columns: Mapping[str, str] | None = None,
    decimal: str = ".",
) -> DataFrame:
    """Rows of the given segments whose actual is strictly below normal.

    Segment text must match exactly; null or equal measures drop out; each
    kept input row gives one output row (repeats and revisions stay).
    ``columns`` renames the inputs (keys ``segment``, ``date``, ``week``,
    ``actual``, ``normal``); measures read as text (decimal commas) are
    compared as numbers, never as strings.
    """
    names = {**DEFAULT_COLUMNS, **(columns or {})}
    segs = [segments] if isinstance(segments, str) else list(segments)
    actual = _measure(df, names["actual"], decimal)
    normal = _measure(df, names["normal"], decimal)
    cond = F.col(quote(names["segment"])).isin(segs) & (actual < normal)
    return df.where(cond).select(
        F.col(quote(names["date"])).alias("date_fin"),
        F.col(quote(names["week"])).alias("week"),
        F.col(quote(names["segment"])).alias("segment"),
        actual.alias("conso_tr"),
        normal.alias("conso_tn"),
    )


def below_normal_weeks(
    df: DataFrame,
    segment: str,
    *,
    columns: Mapping[str, str] | None = None,
    decimal: str = ".",
    publish_view: bool = True,
) -> DataFrame:
    """Weeks of one segment with actual strictly below normal, by end date.

    Ordered by ``date_fin`` ascending with null dates first. The result is
    cached and published as view ``result_api_<slug of segment>``.
    """
    rows = below_normal_rows(df, segment, columns=columns, decimal=decimal)
    result = rows.orderBy(F.col("date_fin").asc_nulls_first())
    if publish_view:
        result = publish(result, f"result_api_{slug_text(segment)}")
    return result


def with_segment(df: DataFrame) -> DataFrame:
    """Add ``segment``: the canonical segment of ``segment_client`` or null."""
    return df.withColumn("segment", canonical_segment(F.col(SEGMENT_TEXT)))


def _current_struct():
    return F.struct(
        F.col("date_fin"),
        F.col("week"),
        F.col(ACTUAL).alias("conso_tr"),
        F.col(NORMAL).alias("conso_tn"),
        F.col("nb_points_soutirage"),
        F.col("date_publication"),
    )


def publications(df: DataFrame) -> DataFrame:
    """One row per zone, canonical segment, week and publication time.

    Rows whose segment matches none of the three are left out; exact
    repeats collapse. Should different rows share one publication time,
    the greatest row wins (fields compared in order, null lowest), so the
    choice is deterministic. Partial aggregation collapses repeats before
    the shuffle, so a hot key never ships all its copies.
    """
    keyed = with_segment(df).where(F.col("segment").isNotNull())
    return keyed.groupBy("zone_id", "segment", "date_debut", "date_publication").agg(
        F.max(_current_struct()).alias("row")
    )


def latest_revision(df: DataFrame) -> DataFrame:
    """Current state: per zone, segment and week the latest publication.

    ``n_versions`` counts the distinct publication times of the key. Nulls
    of the kept row stay null; an older version never fills them.
    """
    pubs = publications(df)
    current = pubs.groupBy("zone_id", "segment", "date_debut").agg(
        F.max_by(F.col("row"), F.col("date_publication")).alias("row"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    return current.select(
        "zone_id",
        "segment",
        "date_debut",
        "row.date_fin",
        "row.week",
        "row.conso_tr",
        "row.conso_tn",
        "row.nb_points_soutirage",
        "row.date_publication",
        "n_versions",
    )


def latest_per_key(keyed: DataFrame, *batch: str) -> DataFrame:
    """Per zone, segment and week the latest publication of rows with a ``segment``, within each ``batch`` if given.

    Ordered by publication time, then by the row itself (null lowest), the
    same tie rule as :func:`publications`. One aggregation with partial
    aggregation; used by the incremental merges on each batch.
    """
    ranked = F.struct(
        F.col("date_publication"),
        F.col("date_fin"),
        F.col("week"),
        F.col(ACTUAL).alias("conso_tr"),
        F.col(NORMAL).alias("conso_tn"),
        F.col("nb_points_soutirage"),
    )
    agg = keyed.groupBy("zone_id", "segment", "date_debut", *batch).agg(F.max(ranked).alias("r"))
    return agg.select(*batch, *[F.col(c) if c in ("zone_id", "segment", "date_debut") else F.col(f"r.{c}").alias(c) for c in CURRENT_COLUMNS])


# Ordering of current-state rows when resolving a change log: publication
# time first, then the row itself, as in :func:`latest_per_key`.
STATE_ORDER = ("date_publication", "date_fin", "week", "conso_tr", "conso_tn", "nb_points_soutirage")


def revision_history(df: DataFrame) -> DataFrame:
    """Every publication of every key with its validity interval.

    Versions are numbered in publication order; ``valid_to`` is the next
    version's publication time, null for the current one.
    """
    pubs = publications(df)
    key = Window.partitionBy("zone_id", "segment", "date_debut").orderBy("date_publication")
    return pubs.select(
        "zone_id",
        "segment",
        "date_debut",
        F.row_number().over(key).cast("int").alias("version"),
        F.col("row.conso_tr").alias("conso_tr"),
        F.col("row.conso_tn").alias("conso_tn"),
        F.col("date_publication").alias("valid_from"),
        F.lead("date_publication").over(key).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def missing_weeks(df: DataFrame) -> DataFrame:
    """Mondays missing inside each zone and segment series.

    A series runs from its first to its last ``date_debut`` in 7-day steps;
    the job only looks at gaps between consecutive present weeks, so its
    output grows with the number of missing weeks, not with the span.
    """
    weeks = with_segment(df).where(F.col("segment").isNotNull())
    weeks = weeks.select("zone_id", "segment", "date_debut").where(
        F.col("date_debut").isNotNull()
    ).distinct()
    series = Window.partitionBy("zone_id", "segment")
    ordered = series.orderBy("date_debut")
    day = F.unix_date("date_debut")
    gaps = weeks.select(
        "zone_id",
        "segment",
        day.alias("d"),
        F.lag(day).over(ordered).alias("prev"),
        F.min(day).over(series).alias("first"),
    ).where(F.col("prev").isNotNull() & (F.col("d") - F.col("prev") > 7))
    # First grid point after prev, last grid point before d (grid: first + 7k).
    start = F.col("first") + (F.floor((F.col("prev") - F.col("first")) / 7) + 1) * 7
    stop = F.col("first") + F.ceil((F.col("d") - F.col("first")) / 7 - 1) * 7
    bounded = gaps.select("zone_id", "segment", start.alias("start"), stop.alias("stop"))
    missing = bounded.where(F.col("start") <= F.col("stop")).select(
        "zone_id", "segment", F.explode(F.sequence("start", "stop", F.lit(7))).alias("m")
    )
    return missing.select(
        "zone_id", "segment", F.date_from_unix_date(F.col("m").cast("int")).alias("date_debut")
    )


def national_savings(current: DataFrame) -> DataFrame:
    """National weekly actual, normal and savings rate per segment.

    Only current rows with both measures count, so both sums cover the same
    zones. ``savings_rate`` = 1 - actual / normal, null when normal is 0.
    """
    both = current.where(F.col("conso_tr").isNotNull() & F.col("conso_tn").isNotNull())
    agg = both.groupBy("segment", "date_debut").agg(
        F.sum("conso_tr").alias("actual"),
        F.sum("conso_tn").alias("normal"),
        F.count(F.lit(1)).alias("n_zones"),
    )
    return agg.select(
        "segment",
        "date_debut",
        "actual",
        "normal",
        F.when(F.col("normal") != 0, 1 - F.col("actual") / F.col("normal")).alias("savings_rate"),
        (F.col("actual") < F.col("normal")).alias("below_normal"),
        "n_zones",
    )


def below_normal_streaks(national: DataFrame) -> DataFrame:
    """Maximal runs of consecutive below-normal weeks per segment.

    Gaps and islands: among below-normal weeks, ``day - 7 * row_number`` is
    constant exactly along a run of weeks 7 days apart, so a missing or
    non-below week starts a new run.
    """
    below = national.where(F.col("below_normal")).select("segment", "date_debut")
    w = Window.partitionBy("segment").orderBy("date_debut")
    island = F.unix_date("date_debut") - F.row_number().over(w) * 7
    runs = below.withColumn("island", island).groupBy("segment", "island").agg(
        F.min("date_debut").alias("streak_start"),
        F.max("date_debut").alias("streak_end"),
        F.count(F.lit(1)).cast("int").alias("n_weeks"),
    )
    return runs.select("segment", "streak_start", "streak_end", "n_weeks")


def rolling_savings(national: DataFrame, weeks: int = 4) -> DataFrame:
    """Trailing savings rate over ``weeks`` weeks per segment.

    The window covers ``date_debut`` from ``d - 7 * (weeks - 1)`` days to
    ``d``; missing weeks simply contribute nothing.
    """
    span = 7 * (weeks - 1)
    w = (
        Window.partitionBy("segment")
        .orderBy(F.unix_date("date_debut"))
        .rangeBetween(-span, 0)
    )
    rolled = national.select(
        "segment",
        "date_debut",
        F.sum("actual").over(w).alias("actual_4w"),
        F.sum("normal").over(w).alias("normal_4w"),
        F.count(F.lit(1)).over(w).cast("int").alias("n_weeks"),
    )
    return rolled.withColumn(
        "rate_4w",
        F.when(F.col("normal_4w") != 0, 1 - F.col("actual_4w") / F.col("normal_4w")),
    )


def with_zone_region(current: DataFrame, zones: DataFrame, regions: DataFrame) -> DataFrame:
    """Attach ``region``, the region name of each row's delivery zone.

    Rows of zones absent from the zone table are left out.
    """
    zone_region = zones.select("zone_id", "code_region").join(
        regions.select("code_region", F.col("nom_region").alias("region")),
        "code_region",
    )
    return current.join(zone_region.select("zone_id", "region"), "zone_id")


def zone_region_weekly(current: DataFrame, zones: DataFrame, regions: DataFrame) -> DataFrame:
    """Current consumption rolled up to region, ISO week and segment.

    Sums of the non-null values (null when all are null) and the number of
    distinct zones; zones are first summed on their own, so the distinct
    count needs no extra distinct aggregation.
    """
    rows = with_zone_region(current, zones, regions)
    rows = rows.withColumn("annee", iso_year("date_debut")).withColumn(
        "week", iso_week("date_debut")
    )
    keys = ["region", "annee", "week", "segment"]
    per_zone = rows.groupBy(*keys, "zone_id").agg(
        F.sum("conso_tr").alias("conso_tr"), F.sum("conso_tn").alias("conso_tn")
    )
    return per_zone.groupBy(*keys).agg(
        F.sum("conso_tr").alias("conso_tr"),
        F.sum("conso_tn").alias("conso_tn"),
        F.count(F.lit(1)).alias("n_zones"),
    )


def region_segment_rollup(current: DataFrame, zones: DataFrame, regions: DataFrame) -> DataFrame:
    """Yearly totals at four levels: region and segment, region, year, total.

    The finest level is aggregated first; the rollup then expands only that
    small result.
    """
    rows = with_zone_region(current, zones, regions).withColumn(
        "year", iso_year("date_debut")
    )
    fine = rows.groupBy("year", "region", "segment").agg(
        F.sum("conso_tr").alias("conso_tr"), F.sum("conso_tn").alias("conso_tn")
    )
    rolled = fine.rollup("year", "region", "segment").agg(
        F.sum("conso_tr").alias("conso_tr"),
        F.sum("conso_tn").alias("conso_tn"),
        F.grouping_id().alias("gid"),
    )
    level = (
        F.when(F.col("gid") == 0, "region_year_segment")
        .when(F.col("gid") == 1, "region_year")
        .when(F.col("gid") == 3, "year")
        .otherwise("total")
    )
    return rolled.select(
        level.alias("level"), "region", "year", "segment", "conso_tr", "conso_tn"
    )


def zone_savings_ranking(current: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """Per region code and ISO year, the ``k`` zones with the highest savings.

    savings = 1 - sum(actual) / sum(normal) over the zone's current rows
    with both measures; zones with a zero normal sum are left out. Ties go
    to the lower zone id. The ``rank <= k`` filter lets Spark insert a
    partial per-group limit before the shuffle (WindowGroupLimit), so a
    region with many zones ships only its local top-k.
    """
    both = current.where(F.col("conso_tr").isNotNull() & F.col("conso_tn").isNotNull())
    per_zone = both.withColumn("year", iso_year("date_debut")).groupBy("zone_id", "year").agg(
        F.sum("conso_tr").alias("tr"), F.sum("conso_tn").alias("tn")
    )
    per_zone = per_zone.where(F.col("tn") != 0).select(
        "zone_id", "year", (1 - F.col("tr") / F.col("tn")).alias("savings")
    )
    ranked = per_zone.join(zones.select("zone_id", "code_region"), "zone_id")
    w = Window.partitionBy("code_region", "year").orderBy(
        F.col("savings").desc(), F.col("zone_id").asc()
    )
    ranked = ranked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "code_region", "year", F.col("rank").cast("int").alias("rank"), "zone_id", "savings"
    )


def savings_rates(current: DataFrame) -> DataFrame:
    """Per current row with a positive normal: segment, ISO year, savings rate."""
    rows = current.where(
        F.col("conso_tr").isNotNull() & F.col("conso_tn").isNotNull() & (F.col("conso_tn") > 0)
    )
    return rows.select(
        "segment",
        iso_year("date_debut").alias("year"),
        (1 - F.col("conso_tr") / F.col("conso_tn")).alias("rate"),
    )


def approx_savings_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of savings rates.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error about 1 / accuracy), merged map-side before the shuffle.
    """
    rates = savings_rates(current)
    q = F.percentile_approx("rate", [0.05, 0.5, 0.95], accuracy)
    agg = rates.groupBy("segment", "year").agg(q.alias("q"))
    return agg.select(
        "segment",
        "year",
        F.col("q")[0].alias("p05"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p95"),
    )


def classify_consumption(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Validate raw consumption rows; ``reason`` is null for a valid row.

    Reasons, first that applies: unknown_segment, unknown_zone,
    missing_end_date, missing_measure. Equal measures are valid.
    """
    # Zone ids are unique in the zone table, so the left join keeps row counts.
    known = zones.select("zone_id").withColumn("_known_zone", F.lit(True))
    rows = with_segment(df).join(known, "zone_id", "left")
    reason = (
        F.when(F.col("segment").isNull(), "unknown_segment")
        .when(F.col("_known_zone").isNull(), "unknown_zone")
        .when(F.col("date_fin").isNull(), "missing_end_date")
        .when(F.col(ACTUAL).isNull() | F.col(NORMAL).isNull(), "missing_measure")
    )
    return rows.withColumn("reason", reason).drop("_known_zone")


def regional_savings_yearly(current: DataFrame, zones: DataFrame, regions: DataFrame) -> DataFrame:
    """Yearly savings per region and segment from current zone rows.

    Rows with both measures count; year is the ISO week-based year of
    ``date_debut``. ``savings_rate`` = 1 - actual / normal (null when
    normal is 0); ``n_rows`` counts the zone-weeks summed.
    """
    both = current.where(F.col("conso_tr").isNotNull() & F.col("conso_tn").isNotNull())
    rows = with_zone_region(both, zones, regions).withColumn("year", iso_year("date_debut"))
    agg = rows.groupBy("region", "segment", "year").agg(
        F.sum("conso_tr").alias("actual"),
        F.sum("conso_tn").alias("normal"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    rate = F.when(F.col("normal") != 0, 1 - F.col("actual") / F.col("normal"))
    return agg.select(
        "region", "segment", "year", "actual", "normal", rate.alias("savings_rate"), "n_rows"
    )


def revision_drift(df: DataFrame) -> DataFrame:
    """How far revisions move actual consumption, per zone and segment.

    For each zone, segment and week published more than once, the relative
    change of ``conso_tr`` from the first to the latest publication (both
    non-null, first non-zero). Per zone and segment: the number of revised
    weeks, their mean relative change and the largest absolute one.
    """
    pubs = publications(df)
    per_key = pubs.groupBy("zone_id", "segment", "date_debut").agg(
        F.min_by(F.col("row.conso_tr"), F.col("date_publication")).alias("first_tr"),
        F.max_by(F.col("row.conso_tr"), F.col("date_publication")).alias("latest_tr"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    revised = per_key.where(
        (F.col("n_versions") > 1)
        & F.col("first_tr").isNotNull()
        & F.col("latest_tr").isNotNull()
        & (F.col("first_tr") != 0)
    ).withColumn("change", F.col("latest_tr") / F.col("first_tr") - 1)
    return revised.groupBy("zone_id", "segment").agg(
        F.count(F.lit(1)).alias("n_revised_weeks"),
        F.avg("change").alias("mean_change"),
        F.max(F.abs(F.col("change"))).alias("max_abs_change"),
    )


def state_diff(df: DataFrame, old: str, new: str) -> DataFrame:
    """What changed between the states published before two times (UTC).

    Each key's version in both states comes from the same aggregation, so the
    table is read and shuffled once. ``change`` is ``added``, ``lost`` or
    ``revised``; figures that were published again unchanged give no row.
    """
    values = {"tr": "conso_tr", "tn": "conso_tn", "points": "nb_points_soutirage"}
    times = {"old": F.lit(f"{old}Z").cast("timestamp"), "new": F.lit(f"{new}Z").cast("timestamp")}
    published = F.col("date_publication")
    rows = publications(df.where(published < F.greatest(*times.values())))
    states = rows.groupBy("zone_id", "segment", "date_debut").agg(
        *(F.max_by("row", F.when(published < time, published)).alias(name) for name, time in times.items())
    )
    same = F.lit(True)
    for value in values.values():
        same &= F.col(f"old.{value}").eqNullSafe(F.col(f"new.{value}"))
    change = F.when(F.isnull("old"), "added").when(F.isnull("new"), "lost").otherwise("revised")
    return states.where((F.isnull("old") != F.isnull("new")) | ~same).select(
        "zone_id",
        "segment",
        "date_debut",
        change.alias("change"),
        *(F.col(f"{state}.{value}").alias(f"{name}_{state}") for name, value in values.items() for state in times),
    )


def change_breakdown(current: DataFrame, zones: DataFrame, regions: DataFrame) -> DataFrame:
    """Why yearly consumption changed: metering points, normal demand or saving.

    Every figure is set against that of the same zone and segment 364 days
    earlier, found with a window instead of a join. The three effects add up to
    the change. Pairs without metering points on either side are left out.
    """
    figure = F.struct(
        F.col("conso_tr").alias("tr"), F.col("conso_tn").alias("tn"), F.col("nb_points_soutirage").alias("points")
    )
    year_before = Window.partitionBy("zone_id", "segment").orderBy(F.unix_date("date_debut")).rangeBetween(-364, -364)
    both = current.where(F.col("conso_tr").isNotNull() & F.col("conso_tn").isNotNull())
    pairs = both.select(
        "zone_id", "segment", iso_year("date_debut").alias("annee"), figure.alias("b"), F.first(figure).over(year_before).alias("a")
    ).where("a.points > 0 AND b.points > 0")
    growth = "(b.points / a.points)"
    sums = {
        "previous": "a.tr",
        "actual": "b.tr",
        "change": "b.tr - a.tr",
        "points_effect": f"({growth} - 1) * a.tr",
        "normal_effect": f"b.tn - {growth} * a.tn",
        "saving_effect": f"(b.tr - b.tn) - {growth} * (a.tr - a.tn)",
    }
    return with_zone_region(pairs, zones, regions).groupBy("region", "segment", "annee").agg(
        F.count("*").alias("n_pairs"), *(F.sum(F.expr(e)).alias(name) for name, e in sums.items())
    )


def _split_series(weeks: np.ndarray, values: np.ndarray, season: np.ndarray, stiffness: float) -> np.ndarray:
    """Trend at every week given and season of every week number, by penalised least squares."""
    n = int(weeks.max()) + 1
    bend = np.diff(np.eye(n), 2, axis=0)
    # The last week number's season is what makes all of them add up to 0.
    seasons = np.vstack([np.eye(WEEK_NUMBERS - 1), -np.ones(WEEK_NUMBERS - 1)])[season]
    design = np.hstack([np.eye(n)[weeks], seasons])
    normal = design.T @ design
    normal[:n, :n] += stiffness * bend.T @ bend
    found = np.linalg.solve(normal, design.T @ values)
    return np.stack([found[:n][weeks], seasons @ found[n:]])


def seasonal_trend_split(current: DataFrame, stiffness: float = 100_000.0) -> DataFrame:
    """Split every zone's and segment's actual consumption into trend, season and rest.

    The split has the least sum of squared rests plus ``stiffness`` times the
    squared second differences of the weekly trend. The season has one value per
    ISO week number (53 counts as 52), adding up to 0. A series is solved on its own,
    at one value a week a small system. Series with under two years of values, or
    none for some week number, are left out.
    """
    series = ["zone_id", "segment"]
    rows = current.where(F.col("conso_tr").isNotNull() & F.col("date_debut").isNotNull()).select(
        *series, "date_debut", "conso_tr", F.least(iso_week("date_debut"), F.lit(WEEK_NUMBERS)).alias("number")
    )
    whole = Window.partitionBy(*series)
    enough = rows.select("*", F.count("*").over(whole).alias("n"), F.size(F.collect_set("number").over(whole)).alias("numbers"))
    enough = enough.where((F.col("n") >= 2 * WEEK_NUMBERS) & (F.col("numbers") == WEEK_NUMBERS))

    def split(group: pd.DataFrame) -> pd.DataFrame:
        days = pd.to_datetime(group["date_debut"])
        weeks = ((days - days.min()).dt.days // 7).to_numpy()
        values = group["conso_tr"].to_numpy()
        trend, season = _split_series(weeks, values, group["number"].to_numpy() - 1, stiffness)
        return group[[*series, "date_debut", "conso_tr"]].assign(trend=trend, season=season, rest=values - trend - season)

    return enough.groupBy(*series).applyInPandas(
        split, "zone_id long, segment string, date_debut date, conso_tr double, trend double, season double, rest double"
    )
