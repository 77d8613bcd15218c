"""Queries without a SQL statement: brute-force and held-out checks."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from gridweek.operators import forecast as FC
from gridweek.operators.consumption import below_normal_rows
from gridweek.plans import consumption_jobs, report_jobs, sql_jobs
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def _dates(rows):
    return sorted((r.date_fin is not None, r.date_fin or dt.date.min) for r in rows)


def test_earliest_weeks_against_full_sort(spark, folder):
    got = consumption_jobs.earliest_weeks(spark, folder).collect()
    rows = below_normal_rows(consumption_jobs.weekly(spark, folder), "Entreprises").collect()
    full = sorted(rows, key=lambda r: (r.date_fin is not None, r.date_fin or dt.date.min))
    assert len(got) == min(10, len(full))
    # Only the multiset of end dates is fixed when ties cross the tenth place.
    assert _dates(got) == _dates(full[: len(got)])
    assert all(r.segment == "Entreprises" and r.conso_tr < r.conso_tn for r in got)
    everything = consumption_jobs.earliest_weeks(spark, folder, n=None).collect()
    assert len(everything) == len(full)


def test_preview_rows_are_input_rows(spark, folder):
    table = consumption_jobs.weekly(spark, folder)
    for n in (0, 20, 50):
        preview = consumption_jobs.preview_rows(spark, folder, n=n)
        assert preview.columns == table.columns
        assert preview.count() == min(n, table.count())
        assert preview.exceptAll(table).count() == 0


def test_segment_named_queries_against_views(spark, folder):
    out = sql_jobs.segment_named_queries(spark, folder).collect()
    table = consumption_jobs.weekly(spark, folder)
    for key, segment in (
        ("sql.residentiels.ref", "Résidentiels"),
        ("sql.professionnels.ref", "Professionnels"),
        ("sql.entreprises.ref", "Entreprises"),
    ):
        rows = [r for r in out if r.query_key == key]
        expected = below_normal_rows(table, segment).collect()
        assert {r.view_name for r in rows} == {"result_" + key.replace(".", "_")}
        assert {r.total_rows for r in rows} == {len(expected)}
        if expected:
            full = sorted(expected, key=lambda r: (r.date_fin is not None, r.date_fin or dt.date.min))
            assert _dates(rows) == _dates(full[: min(10, len(full))])
            assert {r.segment for r in rows} == {segment}
        else:
            assert len(rows) == 1 and rows[0].date_fin is None


def test_forecast_recovers_a_known_model(spark):
    # Made-up weekly rows that follow an exact heating and holiday model.
    rng = random.Random(3)
    rows = []
    start = dt.date(2022, 1, 3)
    for zone in (1, 2):
        base, heat, holiday = 100.0 * zone, 4.0 * zone, -15.0
        for i in range(104):
            day = start + dt.timedelta(days=7 * i)
            temp = 12 + 9 * rng.uniform(-1, 1)
            week = day.isocalendar()[1]
            h = 1.0 if week in FC.HOLIDAY_WEEKS else 0.0
            tn = base + heat * max(0.0, FC.HEATING_BASE - temp) + holiday * h
            rows.append((zone, "Entreprises", day, "R", temp, tn))
    df = spark.createDataFrame(
        rows, "zone_id bigint, segment string, date_debut date, region string, temp_moy double, conso_tn double"
    )
    out = FC.forecast_normal(FC.features(df), holdout_start=dt.date(2023, 7, 3)).collect()
    assert out
    assert max(abs(r.error) for r in out) < 1e-6


def test_forecast_beats_the_training_mean(spark):
    folder = data_dir("sf0.01")
    result = report_jobs.normal_consumption_forecast(spark, folder)
    assert result.count() > 0
    current = consumption_jobs.current(spark, folder)
    train_mean = current.where(F.col("date_debut") < F.lit(FC.HOLDOUT_START)).groupBy("zone_id", "segment").agg(
        F.avg("conso_tn").alias("mean_tn")
    )
    scored = result.join(train_mean, ["zone_id", "segment"])
    model_err, naive_err = scored.agg(
        F.avg(F.abs("error") / F.col("actual_tn")),
        F.avg(F.abs(F.col("mean_tn") - F.col("actual_tn")) / F.col("actual_tn")),
    ).first()
    assert model_err < 0.15
    assert model_err < naive_err
