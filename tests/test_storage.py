"""Tests for stored tables and checkpoints: replays, interruptions, compaction and lossless round trips."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from reelrank.operators.encoding import feature_names
from reelrank.sources.tables import read_table
from reelrank.sources.versions import VersionedFolder


def test_latest_ignores_uncommitted_version(spark, tmp_path):
    with pytest.raises(KeyboardInterrupt), VersionedFolder(
        spark, tmp_path
    ).publish() as path:
        spark.range(1).write.parquet(path)
        raise KeyboardInterrupt
    with pytest.raises(FileNotFoundError):
        VersionedFolder(spark, tmp_path).latest()
