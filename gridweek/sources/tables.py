"""Parquet tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridweek.session import new_work_dir

#: Setting for the number of files that a task may write to at once.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
#: Values of a partition column up to which rows are written unsorted.
FEW_VALUES = 8


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def write_partitions(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` to a new folder, partitioned by a column with few values.

    Each task keeps one file per value open. By default Spark would sort a task's
    rows by the column first, which takes memory for all of them.
    """
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, max(int(before), FEW_VALUES))
    try:
        df.write.partitionBy(column).parquet(path)
    finally:
        conf.set(OPEN_FILES, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the checkpoint root and reread it.

    For results that several later steps read: they are computed once, and a lost
    executor costs a reread instead of a recomputation.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
