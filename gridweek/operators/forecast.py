"""Model of normal weekly consumption from temperature and calendar.

Per zone and segment, normal consumption is fitted by least squares as

    conso_tn = intercept + heating * HDD + holiday * H

where HDD = max(0, base - temp_moy) are heating degrees of the week's mean
regional temperature and H marks holiday weeks (ISO weeks of the summer
and year-end breaks). The fit uses only aggregated moments (means,
variances, covariances) of each group, solved in closed form, so training
is one aggregation over any number of zones and needs no Python. Groups
whose holiday regressor is constant fall back to the heating term alone,
and groups with constant heating degrees to the mean.

The normal figure may follow the calendar more closely than the weather, so the
better of both predicts a series. Weeks without a temperature and series too short
for a fit always get a prediction from the calendar: the series' mean in the same ISO week of earlier years, else
its mean times the segment's usual course over the year, else the segment's own.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweek.functions.timestamps import iso_week, iso_year

# Heating degrees are counted below this weekly mean temperature (°C).
HEATING_BASE = 15.0
# ISO weeks of the summer break and the year-end holidays.
HOLIDAY_WEEKS = (31, 32, 33, 34, 52, 53, 1)
# Weeks starting on or after this date are held out for evaluation.
HOLDOUT_START = dt.date(2024, 1, 1)
MIN_TRAIN_WEEKS = 8


def features(rows: DataFrame, base: float = HEATING_BASE) -> DataFrame:
    """Add ``hdd`` (null without a temperature) and ``holiday``."""
    heating = F.greatest(F.lit(0.0), F.lit(base) - F.col("temp_moy"))
    return rows.withColumn("hdd", F.when(F.col("temp_moy").isNotNull(), heating)).withColumn(
        "holiday", F.when(iso_week("date_debut").isin(*HOLIDAY_WEEKS), 1.0).otherwise(0.0)
    )


def training_rows(
    current: DataFrame, zone_regions: DataFrame, weekly_temperature: DataFrame
) -> DataFrame:
    """Current consumption with its region's weekly mean temperature, null where there is none.

    ``zone_regions`` maps zone_id to region; ``weekly_temperature`` holds
    region, ISO year (``annee``), ISO week and ``temp_moy``.
    """
    temps = weekly_temperature.select("region", "annee", "week", "temp_moy")
    rows = current.drop("week").join(zone_regions, "zone_id", "left")
    rows = rows.withColumn("annee", iso_year("date_debut")).withColumn("week", iso_week("date_debut"))
    return features(rows.join(temps, ["region", "annee", "week"], "left"))


def fit(train: DataFrame, min_weeks: int = MIN_TRAIN_WEEKS) -> DataFrame:
    """Least-squares coefficients per zone and segment from aggregated moments."""
    m = train.where("hdd IS NOT NULL AND conso_tn IS NOT NULL").groupBy("zone_id", "segment").agg(
        F.count(F.lit(1)).alias("n_fit"),
        F.avg("conso_tn").alias("my"),
        F.avg("hdd").alias("m1"),
        F.avg("holiday").alias("m2"),
        F.var_pop("hdd").alias("s11"),
        F.var_pop("holiday").alias("s22"),
        F.covar_pop("hdd", "holiday").alias("s12"),
        F.covar_pop("hdd", "conso_tn").alias("s1y"),
        F.covar_pop("holiday", "conso_tn").alias("s2y"),
        F.var_pop("conso_tn").alias("syy"),
    ).where(F.col("n_fit") >= min_weeks)
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    both = det > F.lit(1e-12) * (F.col("s11") * F.col("s22") + F.lit(1e-300))
    b1_both = (F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y")) / det
    b2_both = (F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y")) / det
    b1_alone = F.when(F.col("s11") > 0, F.col("s1y") / F.col("s11")).otherwise(F.lit(0.0))
    heating = F.when(both, b1_both).otherwise(b1_alone)
    holiday = F.when(both, b2_both).otherwise(F.lit(0.0))
    coef = m.select(
        "zone_id", "segment", "my", "m1", "m2",
        heating.alias("heating"), holiday.alias("holiday_effect"),
        (F.col("syy") - heating * F.col("s1y") - holiday * F.col("s2y")).alias("fit_error"),
    )
    intercept = F.col("my") - F.col("heating") * F.col("m1") - F.col("holiday_effect") * F.col("m2")
    return coef.select(
        "zone_id", "segment", intercept.alias("intercept"), "heating", "holiday_effect", "fit_error"
    )


def with_usual_figure(rows: DataFrame, train: DataFrame) -> DataFrame:
    """Add ``usual_tn``, what the calendar alone suggests, and ``n_train``, the series' known weeks.

    ``usual_error`` is the mean squared error of predicting each known week from
    the same week of the other years; null if no week occurs in two years.
    """
    known = train.where(F.col("conso_tn").isNotNull()).withColumn("week", iso_week("date_debut"))
    mean = F.avg("conso_tn")
    series = known.groupBy("zone_id", "segment").agg(mean.alias("series_tn"), F.count("*").alias("n_train"))
    series_week = known.groupBy("zone_id", "segment", "week").agg(
        mean.alias("series_week_tn"), F.count("*").alias("years"), F.var_pop("conso_tn").alias("spread")
    )
    others = F.expr("CASE WHEN years > 1 THEN years * spread * pow(years / (years - 1), 2) END")
    errors = series_week.groupBy("zone_id", "segment").agg(
        (F.sum(others) / F.sum(F.expr("CASE WHEN years > 1 THEN years END"))).alias("usual_error")
    )
    segment = known.groupBy("segment").agg(mean.alias("segment_tn"))
    segment_week = known.groupBy("segment", "week").agg(mean.alias("segment_week_tn"))
    joined = (
        rows.withColumn("week", iso_week("date_debut"))
        .join(series_week.drop("years", "spread"), ["zone_id", "segment", "week"], "left")
        .join(series.join(errors, ["zone_id", "segment"]), ["zone_id", "segment"], "left")
        .join(segment_week, ["segment", "week"], "left")
        .join(segment, "segment", "left")
    )
    course = F.coalesce(F.try_divide("segment_week_tn", "segment_tn"), F.lit(1.0))
    usual = F.coalesce("series_week_tn", F.col("series_tn") * course, "segment_week_tn", "segment_tn")
    return joined.withColumn("usual_tn", usual).withColumn("n_train", F.coalesce("n_train", F.lit(0)))


def predict(rows: DataFrame, train: DataFrame, min_weeks: int = MIN_TRAIN_WEEKS) -> DataFrame:
    """Add ``predicted_tn`` to every feature row.

    Of temperature model and calendar, the one with the smaller error on the
    series' known weeks predicts; without a model or a temperature the calendar.
    """
    scored = with_usual_figure(rows, train).join(fit(train, min_weeks), ["zone_id", "segment"], "left")
    modelled = (
        F.col("intercept") + F.col("heating") * F.col("hdd") + F.col("holiday_effect") * F.col("holiday")
    )
    by_calendar = F.col("usual_error") <= F.col("fit_error")
    return scored.withColumn(
        "predicted_tn", F.when(by_calendar, F.col("usual_tn")).otherwise(F.coalesce(modelled, "usual_tn"))
    )


def forecast_normal(
    rows: DataFrame, holdout_start: dt.date = HOLDOUT_START, min_weeks: int = MIN_TRAIN_WEEKS
) -> DataFrame:
    """Train on weeks before ``holdout_start`` and predict the weeks from it on.

    One row per held-out zone, segment and week: the actual normal figure (null
    if it isn't known), the prediction, its error and the number of weeks that
    the series was learned from.
    """
    cutoff = F.lit(holdout_start)
    scored = predict(rows.where(F.col("date_debut") >= cutoff), rows.where(F.col("date_debut") < cutoff), min_weeks)
    return scored.select(
        "zone_id",
        "segment",
        "date_debut",
        "region",
        "temp_moy",
        F.col("conso_tn").alias("actual_tn"),
        "predicted_tn",
        (F.col("predicted_tn") - F.col("conso_tn")).alias("error"),
        "n_train",
    )


def modelled_normal(rows: DataFrame, folds: int = 3) -> DataFrame:
    """Add ``predicted_tn`` to every row, from a model that hasn't seen the row's year.

    The ISO years are dealt to ``folds`` groups; each group is predicted by what
    the others teach, so no figure of a week has a part in that week's prediction.
    """
    fold = F.pmod(iso_year("date_debut"), F.lit(folds))
    parts = [predict(rows.where(fold == k), rows.where(fold != k)) for k in range(folds)]
    return reduce(DataFrame.unionByName, parts)


def temperature_adjusted_savings(rows: DataFrame) -> DataFrame:
    """Weekly savings per region and segment of actual against modelled normal consumption.

    Counts rows with an actual figure. ``savings_rate`` is null if the modelled
    normal is 0.
    """
    weekly = modelled_normal(rows).where(F.col("conso_tr").isNotNull() & F.col("region").isNotNull())
    sums = weekly.groupBy("region", "segment", "date_debut").agg(
        F.count(F.lit(1)).alias("n_zones"),
        F.sum("conso_tr").alias("actual"),
        F.sum("predicted_tn").alias("modelled_normal"),
    )
    rate = F.when(F.col("modelled_normal") != 0, 1 - F.col("actual") / F.col("modelled_normal"))
    return sums.withColumn("savings_rate", rate)
