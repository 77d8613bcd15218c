"""SQL-surface jobs: named statements, bound parameters, SQL against API parity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridweek.functions.labels import SEGMENTS
from gridweek.operators import consumption as C
from gridweek.operators.relational import publish, row_count, side_by_side
from gridweek.plans import catalog as K
from gridweek.sources.tables import read_table

# Segment of each catalog key.
SEGMENT_KEYS = {
    "Résidentiels": "sql.residentiels.ref",
    "Professionnels": "sql.professionnels.ref",
    "Entreprises": "sql.entreprises.ref",
}


def publish_consumption(
    spark: SparkSession, data_dir: str, view: str = K.CONSUMPTION_VIEW, cache: bool = False
) -> DataFrame:
    """Publish weekly consumption once as the consumption view.

    The view is not cached by default: statements over it then keep their
    filters and column pruning in the Parquet scan, and the raw table is
    never held in executor memory; the result views are what is cached.
    """
    return publish(read_table(spark, data_dir, "weekly_consumption"), view, cache=cache)


def named_query(
    spark: SparkSession, data_dir: str, key: str = "sql.entreprises.ref"
) -> DataFrame:
    """Run a catalog key over the consumption view and read its published view."""
    publish_consumption(spark, data_dir)
    view = K.run_named(spark, K.segment_catalog(), key)
    return spark.table(view)


def below_normal_weeks_sql(
    spark: SparkSession, data_dir: str, segment: str = "Résidentiels"
) -> DataFrame:
    """The SQL form of the flagship, run through the segment's catalog key."""
    publish_consumption(spark, data_dir)
    view = K.run_named(spark, K.segment_catalog(), SEGMENT_KEYS[segment])
    return spark.table(view)


def parameterized_query(
    spark: SparkSession,
    data_dir: str,
    region: str = "Provence-Alpes-Côte d'Azur",
    category: str = "Entreprises",
    statement: str | None = None,
) -> DataFrame:
    """Regional rows of one region and category with both values bound."""
    publish(read_table(spark, data_dir, "regional_consumption"), K.REGIONAL_VIEW, cache=False)
    return K.parameterized_query(
        spark, region=region, category=category, statement=statement
    )


def segment_named_queries(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each segment key: its view, row count and ``n`` earliest weeks.

    Each key's cached view is read once for its count and once for a per-key
    top-n (``row_number() <= n`` lets Spark limit each key before the
    shuffle). A key with no rows still gives one row with its count 0.
    """
    publish_consumption(spark, data_dir)
    catalog = K.segment_catalog()
    tagged = None
    for key in SEGMENT_KEYS.values():
        view = K.run_named(spark, catalog, key)
        part = spark.table(view).select(
            F.lit(key).alias("query_key"), F.lit(view).alias("view_name"), "*"
        )
        tagged = part if tagged is None else tagged.unionByName(part)
    keys = spark.createDataFrame(
        [(k, K.view_name_for(k)) for k in SEGMENT_KEYS.values()], "query_key string, view_name string"
    )
    counts = tagged.groupBy("query_key").agg(F.count(F.lit(1)).alias("total_rows"))
    w = Window.partitionBy("query_key").orderBy(F.col("date_fin").asc_nulls_first())
    top = tagged.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop(
        "_rn", "view_name"
    )
    out = keys.join(counts, "query_key", "left").join(top, "query_key", "left")
    return out.select(
        "query_key",
        "view_name",
        "date_fin",
        "week",
        "segment",
        "conso_tr",
        "conso_tn",
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
    )


def sql_api_parity(
    spark: SparkSession,
    data_dir: str,
    segments: Sequence[str] = (*SEGMENTS, "Industriels"),
) -> DataFrame:
    """Row counts of the SQL and API forms of below-normal weeks per segment.

    The SQL form runs each segment's stored statement; the API form covers
    all segments in one filtered pass. Each statement's rows are counted before
    they are stacked, so its sort is left out of the plan. A segment without rows
    shows 0 and 0; ``same`` is false when the forms disagree.
    """
    base = publish_consumption(spark, data_dir)
    api_rows = C.below_normal_rows(base, list(segments))
    sql_counts = None
    for seg in segments:
        part = row_count(K.below_normal_weeks_sql(spark, K.CONSUMPTION_VIEW, seg)).select(
            F.lit(seg).alias("segment"), "rows"
        )
        sql_counts = part if sql_counts is None else sql_counts.unionByName(part)
    api_counts = api_rows.groupBy("segment").agg(F.count(F.lit(1)).alias("rows"))
    return side_by_side(sql_counts, api_counts, segments, "segment")
