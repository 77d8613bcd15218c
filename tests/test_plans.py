"""Physical plans: pushdown, top-k, JVM-only batch plans, bounded broadcasts."""

from __future__ import annotations

import pytest

from gridweek.plans import consumption_jobs, report_jobs, sql_jobs, weather_jobs
from tests.conftest import data_dir


def plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_flagship_filter_reaches_the_scan(spark, folder):
    text = plan(consumption_jobs.below_normal_weeks(spark, folder).unpersist())
    assert "EqualTo(segment_client,Résidentiels)" in text
    assert "ReadSchema: struct<segment_client:string,date_fin:date,week:int" in text


def test_earliest_weeks_is_a_top_k(spark, folder):
    text = plan(consumption_jobs.earliest_weeks(spark, folder))
    assert "TakeOrderedAndProject" in text
    assert "Exchange rangepartitioning" not in text


def test_report_region_filter_reaches_both_scans(spark, folder):
    text = plan(report_jobs.regional_weather_report(spark, folder))
    assert "EqualTo(region,Bretagne)" in text
    assert "EqualTo(region_name,Bretagne)" in text


def test_scans_read_only_needed_columns(spark, folder):
    text = plan(weather_jobs.weekly_mean_temperature_all_regions(spark, folder))
    assert "ReadSchema: struct<date_obs:string,region_name:string,temperature_c:double>" in text


@pytest.mark.parametrize(
    "job",
    [
        consumption_jobs.consumption_latest_revision,
        consumption_jobs.zone_savings_ranking,
        weather_jobs.weekly_region_temperature_clean,
        weather_jobs.asof_temperature_week_end,
        report_jobs.heating_threshold_fit,
        report_jobs.regional_weather_report_clean,
        sql_jobs.sql_api_parity,
    ],
)
def test_batch_plans_stay_in_the_jvm(spark, folder, job):
    text = plan(job(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_ranking_limits_before_the_shuffle(spark, folder):
    text = consumption_jobs.zone_savings_ranking(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in text


def test_named_query_report_limits_each_key_before_the_shuffle(spark, folder):
    df = sql_jobs.segment_named_queries(spark, folder)
    assert "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString()


def test_as_of_lookup_has_no_range_join(spark, folder):
    text = plan(weather_jobs.asof_temperature_week_end(spark, folder))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_parity_counts_without_sorting(spark, folder):
    spark.catalog.clearCache()  # else the sorted result of an earlier test serves the statement
    assert "Sort" not in sql_jobs.sql_api_parity(spark, folder)._jdf.queryExecution().optimizedPlan().toString()


def test_current_state_needs_one_exchange(spark, folder):
    assert plan(consumption_jobs.current(spark, folder)).count("Arguments: hashpartitioning") == 1


def test_clean_readings_cache_nothing(spark, folder):
    spark.catalog.clearCache()
    assert "InMemoryRelation" not in plan(weather_jobs.weekly_region_temperature_clean(spark, folder))


@pytest.mark.parametrize("job", [report_jobs.normal_consumption_forecast, report_jobs.temperature_adjusted_savings])
def test_models_do_not_read_the_weather_again(spark, job):
    assert "weather_obs" not in job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
