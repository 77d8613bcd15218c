"""Built-in Spark column expressions shared by the operators."""

from gridweek.functions.labels import (
    SEGMENTS,
    canonical_label,
    canonical_segment,
    equals_all,
    label_slug,
    match_key,
    slug_text,
    strip_accents,
)
from gridweek.functions.timestamps import (
    ISO_DATETIME_PATTERN,
    hours_between,
    iso_week,
    iso_year,
    local_date,
    parse_timestamp,
    utc_date,
    week_key,
    week_monday,
    week_year,
)

__all__ = [
    "ISO_DATETIME_PATTERN",
    "SEGMENTS",
    "canonical_label",
    "canonical_segment",
    "equals_all",
    "hours_between",
    "iso_week",
    "iso_year",
    "label_slug",
    "local_date",
    "match_key",
    "parse_timestamp",
    "slug_text",
    "strip_accents",
    "utc_date",
    "week_key",
    "week_monday",
    "week_year",
]
