"""Onset of saving, vintages and spikes against brute-force versions on the test tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F

from gridweek.operators import savings as S
from gridweek.operators import weather as W
from gridweek.operators.consumption import latest_revision
from gridweek.plans import consumption_jobs, weather_jobs
from tests.conftest import data_dir


def squares(values):
    middle = fmean(values)
    return sum((x - middle) ** 2 for x in values)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_onset_has_the_least_error(spark, folder):
    zones, regions = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("delivery_zones", "geo_regions"))
    series = defaultdict(list)
    for r in S.regional_rates(consumption_jobs.current(spark, folder), zones, regions).orderBy("date_debut").collect():
        series[r.region, r.segment].append((r.date_debut, r.rate))
    found = {(r.region, r.segment): r for r in consumption_jobs.savings_onset(spark, folder).collect()}
    assert found.keys() == series.keys()
    for key, weeks in series.items():
        rates = [rate for _, rate in weeks]
        errors = [squares(rates[:i]) + squares(rates[i:]) for i in range(1, len(rates))]
        assert found[key].n_weeks == len(rates)
        if errors:
            best = next(i for i, e in enumerate(errors, 1) if e - min(errors) <= 1e-9 * squares(rates))
            assert found[key].onset == weeks[best][0]
            assert found[key].rate_before == pytest.approx(fmean(rates[:best]))
            assert found[key]["shift"] == pytest.approx(fmean(rates[best:]) - fmean(rates[:best]))
        else:
            assert found[key].onset is found[key]["shift"] is None


def test_vintages_are_states_of_their_time(spark, folder):
    weekly = consumption_jobs.weekly(spark, folder)
    got = defaultdict(dict)
    for r in consumption_jobs.savings_rate_vintages(spark, folder).collect():
        got[r.vintage][r.segment, r.year] = (r.n_figures, r.actual, r.normal)
    months = sorted(got)
    for vintage in (months[0], months[len(months) // 2], months[-1]):
        end = (vintage + dt.timedelta(days=32)).replace(day=1)
        state = latest_revision(weekly.where(F.col("date_publication") < F.lit(f"{end}T00:00:00Z").cast("timestamp")))
        state = state.where("conso_tr IS NOT NULL AND conso_tn IS NOT NULL")
        year = F.extract(F.lit("YEAROFWEEK"), "date_debut").alias("year")
        sums = state.groupBy("segment", year).agg(F.count("*"), F.sum("conso_tr"), F.sum("conso_tn")).collect()
        assert got[vintage] == {(r[0], r[1]): (r[2], pytest.approx(r[3]), pytest.approx(r[4])) for r in sums}


def test_spikes_differ_from_the_station_month(spark, folder):
    groups = defaultdict(list)
    readings = W.latest_temperatures(weather_jobs.observations(spark, folder)).where("temperature IS NOT NULL").collect()
    for r in readings:
        groups[r.station_id, r.obs_time.month].append(r.temperature)
    usual = {}
    for key, values in groups.items():
        centre = median(values)
        usual[key] = centre, median(abs(v - centre) for v in values)
    got = weather_jobs.weather_spike_screen(spark, folder).collect()
    assert len(got) == len(readings)
    for r in got:
        centre, spread = usual[r.station_id, r.obs_time.month]
        assert (r.centre, r.spread) == (pytest.approx(centre), pytest.approx(spread))
        assert r.is_spike == (spread > 0 and abs(r.temperature - r.centre) > 8 * r.spread + 0.001)
