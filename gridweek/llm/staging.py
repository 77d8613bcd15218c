"""Results written once to the shared folder, so that later steps reread them.

A written table cuts the lineage: an executor lost later costs a reread of a
few files, not a recomputation of everything before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridweek.session import new_work_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and reread it."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
