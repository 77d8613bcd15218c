"""Sources and sinks: CSV round trip, delimiter report, JDBC export, views."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from gridweek.operators.relational import publish


def write_csv(df, sep):
    folder = tempfile.mkdtemp(prefix="gridweek-csv-")
    (
        df.coalesce(1)
        .write.option("header", True)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(f"{folder}/out")
    )
    return f"{folder}/out"


def _report(spark):
    return spark.createDataFrame(
        [("Bretagne", 2023, 1, "Entreprises", 50.0, 6.0), ("Bretagne", 2023, 2, "Entreprises", None, None)],
        "region string, annee int, week int, categorie string, valeur double, temp_moy double",
    )


def test_publish_replaces_and_releases(spark):
    a = spark.range(3).withColumn("v", F.lit("a"))
    b = spark.range(5).withColumn("v", F.lit("b"))
    publish(a, "gridweek_view_test")
    assert spark.catalog.isCached("gridweek_view_test")
    publish(b, "gridweek_view_test")
    assert sorted(r.v for r in spark.table("gridweek_view_test").collect()) == ["b"] * 5
    assert not a.storageLevel.useMemory
    publish(b, "gridweek_view_test")
    assert spark.table("gridweek_view_test").count() == 5


def test_compare_counts_reports_disagreement(spark):
    from gridweek.operators.relational import compare_counts, row_count

    sql_rows = spark.createDataFrame([("x",), ("x",), ("y",)], "segment string")
    api_rows = spark.createDataFrame([("x",), ("y",), ("y",)], "segment string")
    got = {
        r.segment: (r.sql_rows, r.api_rows, r.same)
        for r in compare_counts(sql_rows, api_rows, ["x", "y", "z"]).collect()
    }
    assert got == {"x": (2, 1, False), "y": (1, 2, False), "z": (0, 0, True)}
    assert row_count(sql_rows.limit(0)).first().rows == 0
    assert row_count(sql_rows, "t").first() == ("t", 3)
