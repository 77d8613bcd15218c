"""A key for every row of a table of files, whatever ids its rows have."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweek.llm.staging import staged

#: Bits of a key that hold the row's place in its file.
ROW_BITS = 40


def with_row_keys(rows: DataFrame) -> DataFrame:
    """Add ``row_key`` (long), which no two rows share and which stays the same when they are read again.

    It is made of the row's file and its place there, so that nothing has to be
    written for it. ``rows`` must be read from Parquet files, without a join or
    union since. They must not have columns named ``row_file`` or ``row_place``.
    """
    placed = rows.select(
        "*", F.col("_metadata.file_path").alias("row_file"), F.col("_metadata.row_index").alias("row_place")
    )
    files = placed.select("row_file").distinct().selectExpr("row_file", "row_number() OVER (ORDER BY row_file) AS file_no")
    keyed = placed.join(F.broadcast(staged(files, "files")), "row_file")
    return keyed.select(*rows.columns, F.expr(f"shiftleft(cast(file_no AS bigint), {ROW_BITS}) + row_place").alias("row_key"))
