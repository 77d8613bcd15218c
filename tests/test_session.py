"""Work folders below the checkpoint folder, and stream source paths."""

from __future__ import annotations

from gridweek.session import checkpoint_root, new_work_dir
from gridweek.streaming.sources import stream_path


def test_work_dirs_live_below_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(root + "/job-") and b.startswith(root + "/job-")


def test_stream_path_matches_only_the_given_file_or_folder():
    assert stream_path("/data/weather_obs.parquet") == "/data/weather_obs.parque[t]"
    assert stream_path("/data/stream/") == "/data/strea[m]"
    assert stream_path("/data/*.parquet") == "/data/*.parquet"
