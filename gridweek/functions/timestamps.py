"""Column expressions for observation times and week keys.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation. Day and week keys are derived from the epoch
value of an instant, which makes them independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 calendar date, 'T' or one blank, hh:mm, optional :ss and fraction,
# optional offset (Z, +hh:mm or -hh:mm). Anything else is not a time.
ISO_DATETIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?\z"
)
# The common complete layout (seconds and offset present): cast as it is.
_COMPLETE_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

WEEK_YEAR_MODES = ("calendar", "iso")


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: Column | str) -> Column:
    """Read ISO 8601 text as an instant; text without an offset is UTC.

    Bad text (other layouts, impossible dates, trailing words, empty, null)
    gives null and never raises, whatever the ANSI setting of the session.
    Text with seconds and an offset is cast as it is after one regular
    expression. Other valid text is completed first by fixed-position string
    slicing: seconds are present when character 17 is ``:``, and an offset
    when the text ends in ``Z`` or its sixth-last character is a sign.
    """
    t = _as_col(text)
    n = F.length(t)
    has_z = F.endswith(t, F.lit("Z"))
    has_hhmm = F.substring(t, -6, 1).isin("+", "-")
    off_len = F.when(has_z, 1).when(has_hhmm, 6).otherwise(0)
    body = t.substr(F.lit(1), n - off_len)
    offset = F.when(off_len > 0, t.substr(n - off_len + 1, off_len)).otherwise(F.lit("Z"))
    seconds = F.when(F.substring(t, 17, 1) == ":", F.lit("")).otherwise(F.lit(":00"))
    normalized = F.concat(body, seconds, offset)
    text_to_cast = F.when(t.rlike(_COMPLETE_PATTERN), t).when(
        t.rlike(ISO_DATETIME_PATTERN), normalized
    )
    return text_to_cast.try_cast("timestamp")


def _day_from_micros(micros: Column) -> Column:
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return _day_from_micros(F.unix_micros(_as_col(ts)))


def local_date(ts: Column | str, zone: Column | str) -> Column:
    """Calendar date of an instant in a time zone (with summer time).

    ``zone`` is a column of IANA zone names, or the name of such a column;
    pass ``F.lit("Europe/Paris")`` for a fixed zone.
    """
    shifted = F.from_utc_timestamp(_as_col(ts), _as_col(zone))
    return _day_from_micros(F.unix_micros(shifted))


def iso_week(day: Column | str) -> Column:
    """ISO 8601 week number (1 to 53) of a date."""
    return F.weekofyear(_as_col(day))


def iso_year(day: Column | str) -> Column:
    """ISO 8601 week-based year of a date."""
    return F.extract(F.lit("YEAROFWEEK"), _as_col(day))


def week_year(day: Column | str, mode: str = "calendar") -> Column:
    """Year paired with the ISO week: the calendar year or the ISO week-based year.

    The calendar mode pairs 2023-01-01 with ISO week 52 of 2022 into
    (2023, 52), so readings a year apart share one key; the ISO mode never
    mixes the two ends of a year.
    """
    if mode == "calendar":
        return F.year(_as_col(day))
    if mode == "iso":
        return iso_year(day)
    raise ValueError(f"week_year mode must be one of {WEEK_YEAR_MODES}, got {mode!r}")


def week_key(ts: Column | str, *, mode: str = "calendar", time_zone: str = "UTC") -> Column:
    """Week key of an instant: ``struct(annee, week)``.

    ``week`` is the ISO week number of the instant's day in ``time_zone``;
    ``annee`` the calendar year (default) or the ISO week-based year. Both
    sides of a join must use the same mode.
    """
    if time_zone.upper() == "UTC":
        day = utc_date(ts)
    else:
        day = local_date(ts, F.lit(time_zone))
    return F.struct(week_year(day, mode).alias("annee"), iso_week(day).alias("week"))


def week_monday(day: Column | str) -> Column:
    """Monday that starts the ISO week of a date."""
    d = _as_col(day)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed difference of two instants in hours, as a double."""
    return (F.unix_micros(_as_col(later)) - F.unix_micros(_as_col(earlier))) / F.lit(
        float(MICROS_PER_HOUR)
    )
