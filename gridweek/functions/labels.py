"""Column expressions for text labels: accent stripping, matching keys, slugs.

Spark has no Unicode normalisation function, so accents are removed in two
built-in steps: combining marks (decomposed text) are deleted with a regular
expression, and precomposed letters are mapped to their ASCII base with
``translate``. The translate table is derived once, by rule, from Python's
Unicode database: every character whose canonical decomposition is one ASCII
letter, with or without combining marks.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three customer segments of the consumption data, in their canonical spelling.
SEGMENTS = ("Résidentiels", "Professionnels", "Entreprises")

def _accent_table() -> tuple[str, str]:
    src, dst = [], []
    for ch in map(chr, range(0x80, sys.maxunicode + 1)):
        if unicodedata.decomposition(ch):
            base, *marks = unicodedata.normalize("NFD", ch)
            if base.isascii() and base.isalpha() and all(map(unicodedata.combining, marks)):
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _BASES = _accent_table()

# Blanks for trimming: Unicode separators (no-break space included) and controls.
_EDGE_BLANKS = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_accents(text: Column | str) -> Column:
    """Drop diacritics from composed and decomposed text alike."""
    no_marks = F.regexp_replace(_as_col(text), r"\p{M}+", "")
    return F.translate(no_marks, _ACCENTED, _BASES)


def match_key(text: Column | str) -> Column:
    """Key under which dirty spellings of one label compare equal.

    Accents dropped, lower-cased, hyphens read as blanks, surrounding blanks
    (no-break space included) trimmed. Case, accents, Unicode form and
    surrounding blanks never change the key.
    """
    s = F.lower(strip_accents(text))
    s = F.translate(s, "-", " ")
    return F.regexp_replace(s, _EDGE_BLANKS, "")


def canonical_label(text: Column | str, canonical: Iterable[str]) -> Column:
    """The canonical label that ``text`` matches by ``match_key``, else null.

    Meant for short fixed label sets such as the three segments: it is a
    plain CASE expression, so it needs no join and no shuffle.
    """
    key = match_key(text)
    expr = None
    for label in canonical:
        cond = key == match_key(F.lit(label))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        raise ValueError("canonical label set is empty")
    return expr


def canonical_segment(text: Column | str) -> Column:
    """Canonical customer segment of a raw segment or category spelling."""
    return canonical_label(text, SEGMENTS)


def label_slug(text: Column | str) -> Column:
    """Safe lower-case identifier for a label, e.g. for naming result views.

    Accents dropped, lower-cased, each character outside ``[a-z0-9_]``
    replaced by ``_`` (runs kept), and ``t_`` prefixed unless the result
    starts with a letter. Null stays null.
    """
    s = F.lower(strip_accents(text))
    s = F.regexp_replace(s, r"[^a-z0-9_]", "_")
    return F.when(s.rlike(r"^[a-z]"), s).otherwise(F.concat(F.lit("t_"), s))


def slug_text(text: str) -> str:
    """Python twin of :func:`label_slug` for naming a single view."""
    nfd = unicodedata.normalize("NFD", text)
    s = "".join(ch for ch in nfd if not unicodedata.combining(ch)).lower()
    s = re.sub(r"[^a-z0-9_]", "_", s)
    return s if re.match(r"[a-z]", s) else "t_" + s


def equals_all(conditions: Mapping[str, object]) -> Column | None:
    """Conjunction of exact equalities, or None when there is no condition."""
    expr = None
    for name, value in conditions.items():
        cond = F.col(name) == F.lit(value)
        expr = cond if expr is None else expr & cond
    return expr
