"""File stream sources and run helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a folder or a single file.

    The file source wants a folder or a glob; a single-file path is turned
    into a glob that matches exactly that file (its last character as a
    one-character class), which also still matches a folder of that name.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a folder or file of Parquet data as a stream, with its batch schema."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def run(writer, available_now: bool = True):
    """Start a stream writer; with ``available_now`` drain the input and stop."""
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
