"""Season and trend, state comparison and time zones on small made-up series."""

import datetime as dt

import numpy as np

from gridweek.operators.consumption import seasonal_trend_split, state_diff
from gridweek.operators.savings import rate_vintages
from tests.conftest import assert_same_rows, data_dir, to_pandas
from gridweek.sources.tables import read_table


def test_split_minimises_rests_and_bends(spark):
    rng, first, stiffness = np.random.default_rng(4), dt.date(2019, 1, 7), 500.0
    weeks = np.setdiff1d(np.arange(170), [5, 6, 90])
    days = [first + dt.timedelta(weeks=int(w)) for w in weeks]
    values = 1000 + 3 * weeks + 200 * np.cos(weeks * 2 * np.pi / 52.18) + rng.normal(0, 20, len(weeks))
    rows = [(1, "Entreprises", d, float(v)) for d, v in zip(days, values)]
    rows += [(2, "Entreprises", d, 1.0) for d in days[:103]] + [(3, None, None, None)]
    current = spark.createDataFrame(rows, "zone_id long, segment string, date_debut date, conso_tr double")
    found = seasonal_trend_split(current, stiffness).toPandas().sort_values("date_debut")
    assert set(found["zone_id"]) == {1}

    # The same problem as one tall system, its last row holding the seasons' sum at 0.
    season = [min(d.isocalendar().week, 52) - 1 for d in days]
    fit = np.hstack([np.eye(170)[weeks], np.eye(52)[season]])
    bends = np.hstack([np.sqrt(stiffness) * np.diff(np.eye(170), 2, axis=0), np.zeros((168, 52))])
    total = np.concatenate([np.zeros(170), np.full(52, 1e4)])
    plain = np.linalg.lstsq(np.vstack([fit, bends, total]), np.concatenate([values, np.zeros(169)]), rcond=None)[0]
    assert np.allclose(found["trend"], plain[:170][weeks], atol=1e-3)
    assert np.allclose(found["season"], plain[170:][season], atol=1e-3)
    assert np.allclose(found["trend"] + found["season"] + found["rest"], values)


def test_exchanged_times_exchange_the_states(spark):
    weekly = read_table(spark, data_dir("odd"), "weekly_consumption")
    old, new = "2023-01-01 00:00:00", "2024-01-01 00:00:00"
    swapped = {"added": "lost", "lost": "added", "revised": "revised"}
    names = ["zone_id", "segment", "date_debut", "change", "tr_new", "tr_old", "tn_new", "tn_old", "points_new", "points_old"]
    forth, back = to_pandas(state_diff(weekly, old, new)), to_pandas(state_diff(weekly, new, old))
    assert len(forth)
    back["change"] = back["change"].map(swapped)
    back = back[names].set_axis(forth.columns, axis=1)
    assert_same_rows(back, forth)
    assert state_diff(weekly, new, new).count() == 0


def test_vintages_do_not_depend_on_the_session_time_zone(spark):
    weekly = read_table(spark, data_dir("sf0.001"), "weekly_consumption")
    expected = to_pandas(rate_vintages(weekly))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert_same_rows(to_pandas(rate_vintages(weekly)), expected)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
