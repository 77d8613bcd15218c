"""Change log: an upsert target built from plain Parquet writes.

Without a table format (Delta, Iceberg) on the classpath, a target is kept as a
log of batches. A batch is written to a folder of its own and then recorded in
a ledger; only recorded folders are ever read. A write that was cut off thus
leaves nothing but an unread folder, and a batch that is already recorded isn't
written again. Nothing is deleted or overwritten.

``fold`` replaces many batches of one level by a single one of the next level,
so that old data is seldom rewritten however long a stream runs. It also starts
a new generation of the ledger in a single file. Folders and generations that
were replaced are no longer read and can be removed by whoever looks after the
storage. A log has one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: ``folder`` is null once the batch has been folded into another one.
LEDGER_SCHEMA = "batch string, folder string, level int"
#: Batches of one level that a log may have before they are folded.
FOLD_AT = 16


def _ledger(spark: SparkSession, path: str) -> tuple[int, list]:
    """Number and rows of the latest generation."""
    folder = f"{path.rstrip('/')}/ledger"
    try:
        files = spark.read.schema(LEDGER_SCHEMA).parquet(folder).inputFiles()
        generation = max(int(re.search(r"/generation=(\d+)/", f)[1]) for f in files)
        return generation, spark.read.schema(LEDGER_SCHEMA).parquet(f"{folder}/generation={generation}").collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, []


def _record(spark: SparkSession, path: str, generation: int, rows: Iterable[tuple]) -> None:
    ledger = spark.createDataFrame(list(rows), LEDGER_SCHEMA).coalesce(1)
    ledger.write.mode("append").parquet(f"{path.rstrip('/')}/ledger/generation={generation}")


def _new_folder() -> str:
    return f"data-{uuid.uuid4().hex[:16]}"


def recorded_batches(spark: SparkSession, path: str) -> set[str]:
    """Ids of all batches that were written completely, folded ones included."""
    return {row["batch"] for row in _ledger(spark, path)[1]}


def current_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders that make up the log now."""
    return sorted(row["folder"] for row in _ledger(spark, path)[1] if row["folder"])


def write_batch(df: DataFrame, path: str, batch_id: int | str) -> None:
    """Write one batch of changes, unless it is recorded already."""
    spark = df.sparkSession
    generation, ledger = _ledger(spark, path)
    if str(batch_id) not in {row["batch"] for row in ledger}:
        folder = _new_folder()
        df.write.parquet(f"{path.rstrip('/')}/{folder}")
        _record(spark, path, generation, [(str(batch_id), folder, 0)])


def write_batches(df: DataFrame, path: str, column: str, batch_ids: dict[str, str], empty: Iterable[str] = ()) -> None:
    """Write many batches in one pass and record them together.

    ``column`` says which batch a row belongs to and isn't stored. ``batch_ids``
    maps each of its values that has rows to the id to record, ``empty`` names
    batches without any. A batch replaces an earlier one of the same value that
    hasn't been folded.
    """
    folder = _new_folder()
    # Few files per batch where batches are small, many tasks where they are large.
    df.hint("rebalance", column).write.partitionBy(column).parquet(f"{path.rstrip('/')}/{folder}")
    rows = [(batch_id, f"{folder}/{column}={value}", 0) for value, batch_id in batch_ids.items()]
    rows += [(batch_id, None, 0) for batch_id in empty]
    generation, ledger = _ledger(df.sparkSession, path)
    values = {f"{column}={value}" for value in batch_ids}
    replaced = {r["folder"] for r in ledger if r["folder"] and r["folder"].rpartition("/")[2] in values}
    if replaced:
        generation += 1
        rows += [(r["batch"], None if r["folder"] in replaced else r["folder"], r["level"]) for r in ledger]
    _record(df.sparkSession, path, generation, rows)


def _read(spark: SparkSession, path: str, folders: Sequence[str]) -> DataFrame:
    return spark.read.parquet(*(f"{path.rstrip('/')}/{folder}" for folder in folders))


def read_log(spark: SparkSession, path: str) -> DataFrame | None:
    """All changes of the log, or None if nothing is recorded."""
    folders = current_folders(spark, path)
    return _read(spark, path, folders) if folders else None


def fold(spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame], at: int = FOLD_AT) -> None:
    """Replace ``at`` or more batches of one level by a single one, made by ``merge``.

    ``merge`` sees only these batches, so it must give the same in the end
    whether it is applied to all of a log or first to parts of it.
    """
    generation, ledger = _ledger(spark, path)
    level = 0
    while any((row["level"] or 0) >= level for row in ledger):
        folders = [row["folder"] for row in ledger if row["folder"] and row["level"] == level]
        if len(folders) >= at:
            folder = _new_folder()
            merge(_read(spark, path, folders)).write.parquet(f"{path.rstrip('/')}/{folder}")
            kept = [(r["batch"], None if r["folder"] in folders else r["folder"], r["level"]) for r in ledger]
            generation += 1
            _record(spark, path, generation, [*kept, (f"fold-{folder}", folder, level + 1)])
            ledger = _ledger(spark, path)[1]
        level += 1


def resolve(log: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Current rows of a change log: per key the row greatest by ``order``, then by all columns."""
    values = [c for c in log.columns if c not in keys]
    rest = [c for c in values if c not in order]
    best = F.max(F.struct(*order, *rest)).alias("_row")
    return log.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def read_current(spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str]) -> DataFrame | None:
    """The current table of a log (None when nothing was written yet)."""
    log = read_log(spark, path)
    return None if log is None else resolve(log, keys, order)
