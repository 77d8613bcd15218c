"""Column expressions: time parsing, week keys, label keys and slugs, delimiters."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from gridweek.functions import labels as L
from gridweek.functions import timestamps as TS

UTC = dt.timezone.utc


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def _instant(spark, text):
    """Parsed instant as epoch microseconds (independent of the session zone)."""
    return _one(spark, F.unix_micros(TS.parse_timestamp(F.col("v"))), text)


def _micros(*args, tz=UTC):
    return int(dt.datetime(*args, tzinfo=tz).timestamp() * 1_000_000)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2023-01-01T12:00:00+01:00", _micros(2023, 1, 1, 11)),
        ("2023-01-01T00:30:00+01:00", _micros(2022, 12, 31, 23, 30)),
        ("2023-01-01 12:00:00", _micros(2023, 1, 1, 12)),
        ("2023-01-01T12:00", _micros(2023, 1, 1, 12)),
        ("2023-01-01T12:00+02:00", _micros(2023, 1, 1, 10)),
        ("2023-01-01T12:00:00Z", _micros(2023, 1, 1, 12)),
        ("2023-01-01T12:00:00.5-04:00", _micros(2023, 1, 1, 16) + 500_000),
        ("2023-02-30T12:00:00+01:00", None),
        ("2020-13-01T00:00:00+01:00", None),
        ("2023-01-01T24:00:00", None),
        ("31/12/2022 23:00", None),
        ("n/a", None),
        ("", None),
        (None, None),
        ("2022-07-14T15:00:00+02:00 valeur reconstituée", None),
        ("2023", None),
    ],
)
def test_parse_timestamp(spark, text, expected):
    assert _instant(spark, text) == expected


def test_parse_never_raises_under_ansi(spark):
    assert spark.conf.get("spark.sql.ansi.enabled") in ("true", "false")
    rows = spark.createDataFrame([("x",), ("2023-13-45T99:99:99",)], "v string")
    assert rows.select(TS.parse_timestamp("v")).collect()[0][0] is None


@pytest.mark.parametrize(
    "text, cal_year, iso_year, iso_week",
    [
        ("2023-01-01T12:00:00Z", 2023, 2022, 52),
        ("2024-12-30T03:00:00Z", 2024, 2025, 1),
        ("2023-12-31T12:00:00Z", 2023, 2023, 52),
        ("2021-01-04T00:00:00Z", 2021, 2021, 1),
    ],
)
def test_week_keys(spark, text, cal_year, iso_year, iso_week):
    day = TS.utc_date(TS.parse_timestamp(F.col("v")))
    row = spark.createDataFrame([(text,)], "v string").select(
        TS.week_year(day, "calendar").alias("c"),
        TS.week_year(day, "iso").alias("i"),
        TS.iso_week(day).alias("w"),
    ).first()
    assert (row.c, row.i, row.w) == (cal_year, iso_year, iso_week)


def test_week_year_mode_is_checked():
    with pytest.raises(ValueError):
        TS.week_year(F.col("d"), "fiscal")


def test_days_do_not_depend_on_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    text = "2023-01-02T00:30:00+01:00"  # Monday 00:30 in Paris, Sunday in UTC
    exprs = [
        TS.utc_date(TS.parse_timestamp(F.col("v"))).alias("utc"),
        TS.local_date(TS.parse_timestamp(F.col("v")), F.lit("Europe/Paris")).alias("paris"),
    ]
    seen = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            seen.append(tuple(spark.createDataFrame([(text,)], "v string").select(*exprs).first()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert set(seen) == {(dt.date(2023, 1, 1), dt.date(2023, 1, 2))}


def test_week_monday(spark):
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(8)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(TS.week_monday("d")).collect()]
    assert got == [dt.date(2022, 12, 26)] + [dt.date(2023, 1, 2)] * 7


SLUG_CASES = [
    ("Résidentiels", "residentiels"),
    ("Île-de-France", "ile_de_france"),
    ("Côte d'Azur", "cote_d_azur"),
    ("Température (°C)", "temperature___c_"),
    ("2023 hiver", "t_2023_hiver"),
    ("Œuvre", "t__uvre"),
    ("", "t_"),
    (" Bretagne", "t__bretagne"),
    ("Provence-Alpes-Côte d'Azur", "provence_alpes_cote_d_azur"),
]


@pytest.mark.parametrize("label, slug", SLUG_CASES)
def test_label_slug(spark, label, slug):
    assert _one(spark, L.label_slug(F.col("v")), label) == slug
    assert L.slug_text(label) == slug


def test_slug_laws(spark):
    labels = [c[0] for c in SLUG_CASES] + [unicodedata.normalize("NFD", "Résidentiels"), "Ébène Ouest"]
    df = spark.createDataFrame([(x,) for x in labels], "v string")
    once = df.select(L.label_slug(F.col("v")).alias("s"))
    twice = once.select(F.col("s"), L.label_slug(F.col("s")).alias("t")).collect()
    for row in twice:
        assert row.s == row.t
        assert row.s[0].isalpha() and all(c.isalnum() and c.isascii() or c == "_" for c in row.s)
    nfd = _one(spark, L.label_slug(F.col("v")), unicodedata.normalize("NFD", "Île-de-France"))
    assert nfd == "ile_de_france"
    assert _one(spark, L.label_slug(F.col("v")), None) is None


@pytest.mark.parametrize(
    "raw",
    [
        "Résidentiels",
        "RESIDENTIELS",
        " résidentiels ",
        "Residentiels",
        " Résidentiels",
        unicodedata.normalize("NFD", "Résidentiels"),
    ],
)
def test_dirty_segment_spellings_match(spark, raw):
    assert _one(spark, L.canonical_segment(F.col("v")), raw) == "Résidentiels"


@pytest.mark.parametrize("raw", ["Industriels", "Résidentiel", None, "Entre prises"])
def test_unknown_segments_stay_unmatched(spark, raw):
    assert _one(spark, L.canonical_segment(F.col("v")), raw) is None


def test_match_key_reads_hyphens_as_blanks(spark):
    a = _one(spark, L.match_key(F.col("v")), "Provence Alpes Côte d'Azur")
    b = _one(spark, L.match_key(F.col("v")), "Provence-Alpes-Côte d'Azur")
    assert a == b == "provence alpes cote d'azur"


def test_week_key_struct(spark):
    ts = TS.parse_timestamp(F.col("v"))
    row = spark.createDataFrame([("2023-01-01T12:00:00Z",)], "v string").select(
        TS.week_key(ts).alias("c"),
        TS.week_key(ts, mode="iso").alias("i"),
        TS.week_key(TS.parse_timestamp(F.lit("2023-01-01T23:30:00Z")), time_zone="Europe/Paris").alias("p"),
    ).first()
    assert (row.c.annee, row.c.week) == (2023, 52)
    assert (row.i.annee, row.i.week) == (2022, 52)
    assert (row.p.annee, row.p.week) == (2023, 1)
