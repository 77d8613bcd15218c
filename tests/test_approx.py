"""Approximate and sampled queries against exact brute-force results."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from gridweek.functions.timestamps import utc_date
from gridweek.operators import consumption as C
from gridweek.operators import weather as W
from gridweek.plans import consumption_jobs, weather_jobs
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_approx_distinct_stations_within_error(spark, folder):
    approx = weather_jobs.approx_distinct_stations_per_region_week(spark, folder)
    obs = W.with_week_key(W.with_obs_time(weather_jobs.observations(spark, folder)), "calendar")
    exact = obs.where(F.col("obs_time").isNotNull()).groupBy(
        F.col("region_name").alias("region"), "annee", "week"
    ).agg(F.countDistinct("id_omm_station").alias("exact"))
    keys = ["region", "annee", "week"]
    joined = exact.join(approx, [exact[k].eqNullSafe(approx[k]) for k in keys], "full").collect()
    assert joined
    for row in joined:
        assert row.exact is not None and row.approx_stations is not None
        assert abs(row.approx_stations - row.exact) <= max(1, 0.05 * row.exact)


def _check_quantiles(groups, quantiles):
    for values, estimates in groups:
        values = sorted(values)
        n = len(values)
        for q, est in zip(quantiles, estimates):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, "estimate must be a value of the group"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_temperature_quantiles_rank_error(spark, folder):
    approx = weather_jobs.approx_temperature_quantiles(spark, folder)
    geo = weather_jobs.regions(spark, folder)
    rows = W.with_obs_time(W.canonical_regions(weather_jobs.observations(spark, folder), geo, "region_name"))
    rows = rows.where(F.col("obs_time").isNotNull() & F.col("temperature_c").isNotNull())
    day = utc_date(F.col("obs_time"))
    values = rows.groupBy(
        F.col("_canonical").alias("region"), F.year(day).alias("year"), F.month(day).alias("month")
    ).agg(F.collect_list("temperature_c").alias("values"))
    joined = values.join(approx, ["region", "year", "month"]).collect()
    assert len(joined) == approx.count() == values.count()
    _check_quantiles([(r["values"], (r.p10, r.p50, r.p90)) for r in joined], (0.1, 0.5, 0.9))


def test_savings_quantiles_rank_error(spark, folder):
    approx = consumption_jobs.approx_savings_quantiles(spark, folder)
    rates = C.savings_rates(consumption_jobs.current(spark, folder))
    values = rates.groupBy("segment", "year").agg(F.collect_list("rate").alias("values"))
    joined = values.join(approx, ["segment", "year"]).collect()
    assert len(joined) == approx.count() == values.count()
    _check_quantiles([(r["values"], (r.p05, r.p50, r.p95)) for r in joined], (0.05, 0.5, 0.95))


def test_sample_rate_per_stratum_and_reproducible(spark, folder):
    obs = weather_jobs.observations(spark, folder)
    sample = weather_jobs.stratified_weather_sample(spark, folder)
    assert sample.columns == obs.columns
    f = 0.01
    totals = {r.region_name: r["count"] for r in obs.groupBy("region_name").count().collect()}
    kept = {r.region_name: r["count"] for r in sample.groupBy("region_name").count().collect()}
    for region, n in totals.items():
        k = kept.get(region, 0)
        assert abs(k - f * n) <= 4 * math.sqrt(f * (1 - f) * n) + 2
    again = weather_jobs.stratified_weather_sample(spark, folder)
    assert sorted(map(tuple, sample.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    other = weather_jobs.stratified_weather_sample(spark, folder, seed=8)
    assert sorted(map(str, other.collect())) != sorted(map(str, sample.collect()))
    # Every sampled row is a row of the input (multiset containment).
    assert sample.exceptAll(obs).count() == 0


def test_sample_does_not_depend_on_partitioning(spark, folder):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
        small = sorted(map(str, weather_jobs.stratified_weather_sample(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    default = sorted(map(str, weather_jobs.stratified_weather_sample(spark, folder).collect()))
    assert small == default
