"""Weather jobs over rows made here: routing to tables and comparison with neighbours."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrameWriter

from gridweek.operators import weather as W
from gridweek.plans import weather_jobs
from gridweek.sources.tables import OPEN_FILES

NOON = dt.datetime(2023, 1, 1, 12)


def test_rows_are_routed_without_sorting(spark, tmp_path, monkeypatch):
    rows = [(1, "2023-01-01T12:00:00Z", "Bretagne", NOON), (1, "n/a", "Bretagne", NOON), (2, "2023-01-01T12:00Z", " ", NOON)]
    obs = spark.createDataFrame(rows, "id_omm_station long, date_obs string, region_name string, received_at timestamp")
    obs.write.parquet(f"{tmp_path}/weather_obs.parquet")
    spark.createDataFrame([(1,)], "id_omm_station long").write.parquet(f"{tmp_path}/weather_stations.parquet")
    before, write, open_files = spark.conf.get(OPEN_FILES), DataFrameWriter.parquet, []

    def watched(self, path, *args, **kwargs):
        open_files.append(int(spark.conf.get(OPEN_FILES)))
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    found = weather_jobs.weather_validate_quarantine(spark, str(tmp_path), f"{tmp_path}/out")
    assert sorted((r.station_id, r.reason or "") for r in found.collect()) == [(1, ""), (1, "bad_time"), (2, "no_region")]
    assert spark.read.parquet(f"{tmp_path}/out/status=clean").count() == 1
    assert len(open_files) == 1 and open_files[0] >= 2
    assert spark.conf.get(OPEN_FILES) == before


def test_neighbours_are_compared_by_station(spark, monkeypatch):
    places = [(1, 48.0, 2.0), (2, 48.1, 2.0), (3, 48.0, 2.1), (4, -21.0, 55.0)]
    stations = spark.createDataFrame(places, "id_omm_station long, latitude double, longitude double")
    hours = [NOON + dt.timedelta(hours=n) for n in range(5)]
    # Made-up temperatures: station 2 is 1 degree colder, 3 is 2 degrees warmer, 1 is absurd once.
    rows = [(1, t, 40.0 if n == 3 else 10.0 + n) for n, t in enumerate(hours)]
    rows += [(2, t, 9.0 + n) for n, t in enumerate(hours)] + [(3, t, 12.0 + n) for n, t in enumerate(hours) if n]
    rows += [(4, NOON, 25.0), (4, hours[1], None), (5, NOON, 10.0)]
    readings = spark.createDataFrame(rows, "station_id long, obs_time timestamp, temperature double")
    kept, stored = [], W.stored
    monkeypatch.setattr(W, "stored", lambda df, name: kept.append(stored(df, name)) or kept[-1])
    found = {(r.station_id, r.obs_time): r[2:] for r in W.neighbour_check(readings, stations).collect()}
    assert len(found) == 15
    assert found[1, hours[3]] == (40.0, 2, 27.0, True)
    assert found[1, NOON] == (10.0, 1, 0.0, False)
    assert found[2, hours[3]] == (12.0, 2, -13.5, True)
    assert found[3, hours[1]] == (13.0, 2, 0.0, False)
    assert found[4, NOON] == (25.0, 0, None, False)
    assert [df.count() for df in kept] == [4]  # a row per station, not per reading
