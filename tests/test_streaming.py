"""Streaming and incremental jobs: restarts, late rows, exactly-once output."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gridweek.operators.consumption import latest_revision
from gridweek.plans import stream_jobs, upsert
from gridweek.sources import keyed_log
from gridweek.streaming import consumption as SC
from gridweek.streaming import weather as SW
from tests.conftest import assert_same_rows, to_pandas

UTC = dt.timezone.utc
OBS_SCHEMA = (
    "id_omm_station bigint, date_obs string, region_name string, temperature_c double, "
    "humidite int, pression_mer int, vent_moyen_10mn double, received_at timestamp"
)
CONSO_SCHEMA = (
    "zone_id bigint, segment_client string, date_debut date, date_fin date, week int, "
    "conso_lissee_tr_ref double, conso_lissee_tn_ref double, nb_points_soutirage int, "
    "date_publication timestamp"
)


def ts(*args):
    return dt.datetime(*args, tzinfo=UTC)


def obs_row(station, text, region, temp, received):
    return (station, text, region, temp, 80, 101000, 3.0, received)


# Invented observations in arrival order: a correction, an exact repeat, a
# bad time text, a row 30 days late and a late row for an older time.
OBS_BATCHES = [
    [
        obs_row(1, "2023-01-02T10:00:00+01:00", "Bretagne", 5.0, ts(2023, 1, 2, 9, 30)),
        obs_row(1, "2023-01-02T11:00:00+01:00", "Bretagne", 6.0, ts(2023, 1, 2, 10, 30)),
        obs_row(2, "2023-01-02T11:00:00+01:00", "Normandie", 4.0, ts(2023, 1, 2, 10, 40)),
        obs_row(2, "2023-01-02T11:00:00+01:00", "Normandie", 4.0, ts(2023, 1, 2, 10, 40)),
    ],
    [
        obs_row(1, "2023-01-02T11:00:00+01:00", "Bretagne", 6.5, ts(2023, 1, 4, 8, 0)),
        obs_row(3, "n/a", "Bretagne", 3.0, ts(2023, 1, 5, 8, 0)),
        obs_row(2, "2023-01-09T11:00:00+01:00", "Normandie", None, ts(2023, 1, 9, 10, 40)),
    ],
    [
        obs_row(1, "2023-01-03T11:00:00+01:00", "Bretagne", -1.0, ts(2023, 2, 3, 12, 0)),
        obs_row(2, "2023-01-01T11:00:00+01:00", "Normandie", 9.0, ts(2023, 2, 4, 12, 0)),
    ],
]


def source_with(spark, batches, schema):
    """A stream source folder holding one Parquet file per batch."""
    root = tempfile.mkdtemp(prefix="gridweek-stream-")
    folder = f"{root}/src"
    os.makedirs(folder)
    for i, rows in enumerate(batches):
        tmp = f"{root}/tmp{i}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
        part = [p for p in os.listdir(tmp) if p.endswith(".parquet")][0]
        os.rename(os.path.join(tmp, part), os.path.join(folder, f"batch{i:03d}.parquet"))
    return root, folder


def add_file(spark, root, folder, rows, schema, i):
    tmp = f"{root}/late{i}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    part = [p for p in os.listdir(tmp) if p.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, part), os.path.join(folder, f"batch{i:03d}.parquet"))


def all_obs(spark):
    return spark.createDataFrame([r for b in OBS_BATCHES for r in b], OBS_SCHEMA)


def test_ingest_survives_restarts(spark):
    root, folder = source_with(spark, OBS_BATCHES[:1], OBS_SCHEMA)
    out = tempfile.mkdtemp(prefix="gridweek-out-")
    args = dict(target=f"{out}/raw", quarantine=f"{out}/q", checkpoint=f"{out}/ck", max_files_per_trigger=1)
    SW.ingest_observations(spark, folder, **args)
    SW.ingest_observations(spark, folder, **args)  # restart with nothing new
    for i, batch in enumerate(OBS_BATCHES[1:], start=1):
        add_file(spark, root, folder, batch, OBS_SCHEMA, i)
    SW.ingest_observations(spark, folder, **args)
    got = SW.read_ingested(spark, f"{out}/raw")
    assert got.count() == sum(len(b) for b in OBS_BATCHES)
    expected = all_obs(spark)
    assert_same_rows(to_pandas(got.drop("obs_time")), to_pandas(expected))
    assert keyed_log.read_log(spark, f"{out}/q").count() == 1


def _weekly(spark, folder, per_trigger):
    out = tempfile.mkdtemp(prefix="gridweek-out-")
    SW.weekly_mean_stream(
        spark, folder, target=f"{out}/w", late_target=f"{out}/late", checkpoint=f"{out}/ck",
        max_files_per_trigger=per_trigger,
    )
    return SW.read_weekly_mean(spark, f"{out}/w"), keyed_log.read_log(spark, f"{out}/late")


def test_weekly_mean_stream_sets_late_rows_aside(spark):
    _, folder = source_with(spark, OBS_BATCHES, OBS_SCHEMA)
    weekly, late = _weekly(spark, folder, 1)
    got = {(r.region, r.annee, r.week): (r.n_rows, r.temp_moy) for r in weekly.collect()}
    # Week 1 of 2023 in Bretagne: 10:00, 11:00 and its correction; the
    # reading of 3 January arrived a month later and is late.
    assert got[("Bretagne", 2023, 1)] == (3, pytest.approx((5.0 + 6.0 + 6.5) / 3))
    assert got[("Normandie", 2023, 1)] == (2, 4.0)
    assert got[("Normandie", 2023, 2)] == (1, None)
    assert ("Normandie", 2023, 52) not in got
    assert late.count() == 2


def test_weekly_mean_stream_does_not_depend_on_batches(spark):
    _, split = source_with(spark, OBS_BATCHES, OBS_SCHEMA)
    _, single = source_with(spark, [[r for b in OBS_BATCHES for r in b]], OBS_SCHEMA)
    a, _ = _weekly(spark, split, 1)
    b, _ = _weekly(spark, single, None)
    assert_same_rows(to_pandas(a), to_pandas(b))


def test_latest_per_station(spark):
    _, folder = source_with(spark, OBS_BATCHES, OBS_SCHEMA)
    out = tempfile.mkdtemp(prefix="gridweek-out-")
    SW.latest_per_station_stream(
        spark, folder, target=f"{out}/t", checkpoint=f"{out}/ck", max_files_per_trigger=1
    )
    got = {r.station_id: (r.obs_time, r.temperature) for r in SW.read_latest_per_station(spark, f"{out}/t").collect()}
    assert got[1][1] == -1.0  # 3 January beats 2 January, though it arrived late
    assert got[2][1] is None  # the late reading of 1 January never replaces 9 January
    assert set(got) == {1, 2}


# Invented publications: a revision, an exact repeat, a dirty spelling and
# an unknown segment.
CONSO = [
    (10, "Résidentiels", dt.date(2023, 1, 2), dt.date(2023, 1, 8), 1, 90.0, 100.0, 5, ts(2023, 1, 11)),
    (10, "Résidentiels", dt.date(2023, 1, 2), dt.date(2023, 1, 8), 1, 90.0, 100.0, 5, ts(2023, 1, 11)),
    (10, "residentiels ", dt.date(2023, 1, 2), dt.date(2023, 1, 8), 1, 95.0, 94.0, 5, ts(2023, 2, 20)),
    (11, "Entreprises", dt.date(2023, 1, 2), dt.date(2023, 1, 8), 1, 10.0, 12.0, 2, ts(2023, 1, 12)),
    (11, "Entreprises", dt.date(2023, 1, 9), dt.date(2023, 1, 15), 2, 13.0, 12.0, 2, ts(2023, 1, 19)),
    (11, "Entreprises", dt.date(2023, 1, 9), dt.date(2023, 1, 15), 2, 11.0, 12.0, 2, ts(2023, 3, 1)),
    (12, "Industriels", dt.date(2023, 1, 9), dt.date(2023, 1, 15), 2, 1.0, 2.0, 2, ts(2023, 1, 19)),
]


def test_below_normal_alerts_exactly_once(spark):
    root, folder = source_with(spark, [CONSO[:3]], CONSO_SCHEMA)
    out = tempfile.mkdtemp(prefix="gridweek-out-")
    args = dict(target=f"{out}/alerts", checkpoint=f"{out}/ck", max_files_per_trigger=1)
    SC.below_normal_alerts(spark, folder, **args)
    add_file(spark, root, folder, CONSO[3:], CONSO_SCHEMA, 1)
    SC.below_normal_alerts(spark, folder, **args)
    SC.below_normal_alerts(spark, folder, **args)
    got = sorted((r.zone_id, r.date_debut.day, r.conso_tr) for r in SC.read_alerts(spark, f"{out}/alerts").collect())
    assert got == [(10, 2, 90.0), (11, 2, 10.0), (11, 9, 11.0)]


def test_stream_upsert_equals_current_state(spark):
    root, folder = source_with(spark, [CONSO[:2], CONSO[2:4], CONSO[4:]], CONSO_SCHEMA)
    out = tempfile.mkdtemp(prefix="gridweek-out-")
    args = dict(target=f"{out}/state", checkpoint=f"{out}/ck", max_files_per_trigger=1)
    SC.current_state_stream(spark, folder, **args)
    SC.current_state_stream(spark, folder, **args)
    got = SC.read_current_state(spark, f"{out}/state")
    expected = latest_revision(spark.createDataFrame(CONSO, CONSO_SCHEMA)).drop("n_versions")
    assert_same_rows(to_pandas(got), to_pandas(expected))


def test_monthly_upsert_resumes_after_an_interrupted_write(spark):
    source = spark.createDataFrame(CONSO, CONSO_SCHEMA)
    out = tempfile.mkdtemp(prefix="gridweek-out-")
    args = dict(target=f"{out}/state", quarantine=f"{out}/q")
    assert upsert.merge_monthly_batches(source, stop_after=1, **args) == ["2023-01"]
    # Part of the second month was written when the run stopped.
    upsert.rows_between(upsert.with_batch_month(source), "2023-02", "2023-02").limit(0).write.parquet(f"{out}/state/data-cut-off")
    assert upsert.merge_monthly_batches(source, **args) == ["2023-02", "2023-03"]
    assert upsert.merge_monthly_batches(source, **args) == []
    got = upsert.read_target(spark, f"{out}/state")
    expected = latest_revision(source).drop("n_versions")
    assert_same_rows(to_pandas(got), to_pandas(expected))
    assert keyed_log.read_log(spark, f"{out}/q").count() == 1


def test_monthly_upsert_applies_a_month_again_when_it_has_grown(spark):
    source = spark.createDataFrame(CONSO, CONSO_SCHEMA)
    out = tempfile.mkdtemp(prefix="gridweek-out-")
    args = dict(target=f"{out}/state", quarantine=f"{out}/q")
    unknown = spark.createDataFrame([(*CONSO[0][:1], "made up", *CONSO[0][2:8], ts(2023, 5, 1))], CONSO_SCHEMA)
    for rows in (source.limit(1), source.limit(3), source, source.unionByName(unknown)):
        upsert.merge_monthly_batches(rows, **args)
        expected = latest_revision(rows).drop("n_versions")
        assert_same_rows(to_pandas(upsert.read_target(spark, f"{out}/state")), to_pandas(expected))
    assert upsert.merge_monthly_batches(source.unionByName(unknown), **args) == []
    assert keyed_log.read_log(spark, f"{out}/q").count() == 2


def test_a_long_log_keeps_few_files_in_use(spark):
    out = tempfile.mkdtemp(prefix="gridweek-out-")
    for i in range(40):
        keyed_log.write_batch(spark.createDataFrame([(1, i), (i, 0)], "k long, v long").coalesce(1), out, i)
        keyed_log.fold(spark, out, lambda log: keyed_log.resolve(log, ["k"], ["v"]), at=4)
        assert len(keyed_log.current_folders(spark, out)) <= 3 * 3
    latest = max(os.listdir(f"{out}/ledger"), key=lambda name: int(name.partition("=")[2]))
    assert len([f for f in os.listdir(f"{out}/ledger/{latest}") if f.endswith(".parquet")]) <= 4
    assert keyed_log.recorded_batches(spark, out) >= {str(i) for i in range(40)}
    current = dict(map(tuple, keyed_log.read_current(spark, out, ["k"], ["v"]).collect()))
    assert current == {1: 39} | {i: 0 for i in range(40) if i != 1}


def test_outages_are_reported_while_a_station_is_silent(spark):
    row = lambda station, day, hour=0: obs_row(station, None, None, None, ts(2023, 1, day, hour))
    batches = [[row(1, 1), row(2, 1), row(1, 2)], [row(1, 3), row(1, 3, 1)], [row(2, 4), row(1, 4, 2), row(3, 4, 3)]]
    root, folder = source_with(spark, batches[:1], OBS_SCHEMA)
    out = tempfile.mkdtemp(prefix="gridweek-out-")
    args = dict(target=f"{out}/outages", seen=f"{out}/seen", checkpoint=f"{out}/ck", max_files_per_trigger=1)
    outage = lambda station, day, hour, resumed: (station, ts(2023, 1, day, hour), ts(2023, 1, day + 1, hour), resumed)
    expected = [
        [],
        [outage(2, 1, 0, None)],
        [outage(1, 3, 1, ts(2023, 1, 4, 2)), outage(2, 1, 0, ts(2023, 1, 4))],
    ]
    for n, wanted in enumerate(expected):
        if n:
            add_file(spark, root, folder, batches[n], OBS_SCHEMA, n)
        SW.station_outages_stream(spark, folder, **args)
        got = [tuple(v and v.astimezone(UTC) if i else v for i, v in enumerate(r)) for r in SW.read_outages(spark, args["target"]).collect()]
        assert sorted(got, key=lambda r: r[0]) == wanted


def test_log_takes_a_batch_once_and_shrinks_when_folded(spark):
    out = tempfile.mkdtemp(prefix="gridweek-out-")
    for i in range(5):
        for _ in range(2):
            keyed_log.write_batch(spark.createDataFrame([(1, i), (i, 0)], "k long, v long"), out, i)
    before = keyed_log.read_current(spark, out, ["k"], ["v"]).collect()
    assert len(keyed_log.current_folders(spark, out)) == 5
    keyed_log.fold(spark, out, lambda log: keyed_log.resolve(log, ["k"], ["v"]), at=5)
    assert len(keyed_log.current_folders(spark, out)) == 1
    keyed_log.write_batch(spark.createDataFrame([(1, 99)], "k long, v long"), out, 3)
    assert sorted(keyed_log.read_current(spark, out, ["k"], ["v"]).collect()) == sorted(before)


@pytest.mark.parametrize("per_trigger", [1, None])
def test_rows_out_of_order_count_like_any_other(spark, per_trigger):
    latest, middle, first = ts(2023, 1, 20), ts(2023, 1, 12), ts(2023, 1, 3)
    batches = [
        [obs_row(1, "2023-01-19T10:00:00Z", "Bretagne", 1.0, latest), obs_row(1, "2023-01-02T10:00:00Z", "Bretagne", 2.0, latest)],
        [obs_row(1, "2023-01-03T10:00:00Z", "Bretagne", 3.0, middle)],
        [obs_row(1, "2023-01-02T11:00:00Z", "Bretagne", 7.0, first)],
    ]
    _, folder = source_with(spark, batches, OBS_SCHEMA)
    weekly, late = _weekly(spark, folder, per_trigger)
    got = {(r.annee, r.week): (r.n_rows, r.temp_moy) for r in weekly.collect()}
    assert got == {(2023, 3): (1, 1.0), (2023, 1): (3, 4.0)}
    assert late.count() == 0


@pytest.mark.parametrize("per_trigger", [1, None])
def test_alerts_out_of_order_and_repeats_far_apart(spark, per_trigger):
    row = lambda zone, day: (zone, "Entreprises", dt.date(2023, 1, 2), None, 1, 10.0, 12.0, 2, day)
    batches = [[row(1, ts(2023, 6, 1))], [row(2, ts(2023, 1, 10))], [row(1, ts(2023, 6, 1)), row(3, ts(2023, 3, 1))]]
    _, folder = source_with(spark, batches, CONSO_SCHEMA)
    out = tempfile.mkdtemp(prefix="gridweek-out-")
    SC.below_normal_alerts(spark, folder, target=f"{out}/a", checkpoint=f"{out}/ck", max_files_per_trigger=per_trigger)
    assert sorted(r.zone_id for r in SC.read_alerts(spark, f"{out}/a").collect()) == [1, 2, 3]


def test_jobs_resume_in_their_work_folder(spark):
    root, folder = source_with(spark, [CONSO[:3]], CONSO_SCHEMA)
    data, out = f"{root}/data", tempfile.mkdtemp(prefix="gridweek-out-")
    os.makedirs(data)
    os.rename(folder, f"{data}/weekly_consumption.parquet")
    jobs = (stream_jobs.consumption_stream_upsert, stream_jobs.consumption_stream_below_normal, stream_jobs.consumption_upsert)
    for job in jobs:
        job(spark, data, work_dir=f"{out}/{job.__name__}")
    add_file(spark, root, f"{data}/weekly_consumption.parquet", CONSO[3:], CONSO_SCHEMA, 1)
    upserted, alerts, _ = [job(spark, data, work_dir=f"{out}/{job.__name__}") for job in jobs]
    expected = latest_revision(spark.createDataFrame(CONSO, CONSO_SCHEMA)).drop("n_versions")
    assert_same_rows(to_pandas(upserted), to_pandas(expected))
    assert alerts.count() == 3
