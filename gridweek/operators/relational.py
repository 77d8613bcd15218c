"""Generic table operators: slices, projections, top-k, previews, counts, views."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweek.functions.labels import equals_all

def quote(name: str) -> str:
    """Backtick-quote a column name that may hold blanks, accents or dots."""
    return "`" + name.replace("`", "``") + "`"


def slice_by(df: DataFrame, equals: Mapping[str, object] | None = None) -> DataFrame:
    """Rows whose given columns equal the given values exactly.

    Comparison is binary: case, blanks, accents and Unicode form matter,
    and null never matches. With no condition the whole table is returned.
    The condition is a plain filter, so it reaches the Parquet scan.
    """
    cond = equals_all({quote(k): v for k, v in (equals or {}).items()})
    return df if cond is None else df.where(cond)


def project(df: DataFrame, mapping: Mapping[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Select, order and rename columns: ``{source: output}`` in output order.

    A missing source column is an error naming it.
    """
    pairs = list(mapping.items()) if isinstance(mapping, Mapping) else list(mapping)
    missing = [src for src, _ in pairs if src not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}; available: {df.columns}")
    return df.select([F.col(quote(src)).alias(out) for src, out in pairs])


def earliest(
    df: DataFrame,
    by: str,
    n: int | None = None,
    *,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Rows by ``by`` ascending with nulls first, all of them or the first ``n``.

    With ``n`` Spark plans a top-k (TakeOrderedAndProject) instead of a full
    sort. Tie-breaker columns make the choice among equal keys exact.
    """
    order = [F.col(quote(by)).asc_nulls_first()] + [
        F.col(quote(c)).asc_nulls_first() for c in tie_breakers
    ]
    ordered = df.orderBy(*order)
    return ordered if n is None else ordered.limit(n)


def preview(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows of a table, values untouched (nothing is truncated)."""
    if n < 0:
        raise ValueError("preview size must be >= 0")
    return df.limit(n)


def row_count(df: DataFrame, target: str | None = None) -> DataFrame:
    """One-row table with the row count of ``df`` (0 when empty).

    With ``target`` the row also names what was counted: ``(target, rows)``.
    """
    counted = df.agg(F.count(F.lit(1)).alias("rows"))
    return counted if target is None else counted.select(F.lit(target).alias("target"), "rows")


def compare_counts(
    sql_result: DataFrame,
    api_result: DataFrame,
    segments: Sequence[str],
    key: str = "segment",
) -> DataFrame:
    """Row counts of two forms of one query side by side, see :func:`side_by_side`."""
    counts = [form.groupBy(key).agg(F.count(F.lit(1)).alias("rows")) for form in (sql_result, api_result)]
    return side_by_side(*counts, segments, key)


def side_by_side(sql_counts: DataFrame, api_counts: DataFrame, segments: Sequence[str], key: str) -> DataFrame:
    """Numbers of ``rows`` per key of two forms of one query, for each requested key.

    A key without rows shows 0 and 0; ``same`` is false when the counts differ.
    """
    joined = sql_counts.sparkSession.createDataFrame([(s,) for s in segments], f"{key} string")
    for name, counts in (("sql_rows", sql_counts), ("api_rows", api_counts)):
        joined = joined.join(counts.select(key, F.col("rows").alias(name)), key, "left").fillna(0, [name])
    return joined.select(key, "sql_rows", "api_rows", (F.col("sql_rows") == F.col("api_rows")).alias("same"))


def publish(df: DataFrame, name: str, *, cache: bool = True) -> DataFrame:
    """Cache ``df`` and publish it as temp view ``name``.

    An earlier view of the same name is replaced and its cache released, so
    later SQL reads exactly the new rows. Publishing the same table twice is
    idempotent.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        if spark.catalog.isCached(name):
            spark.catalog.uncacheTable(name)
        spark.catalog.dropTempView(name)
    if cache:
        df = df.cache()
    df.createOrReplaceTempView(name)
    return df
