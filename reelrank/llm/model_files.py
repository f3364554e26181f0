"""Persistence for fitted models, so that later batches are processed exactly like the first."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from reelrank.functions.batches import to_bytes
from reelrank.operators.tensor_sums import decode_tensors
from reelrank.operators.vectors import Tensors
from reelrank.sources.versions import VersionedFolder


def save_tensors(
    spark: SparkSession, folder: str, kind: str, **tensors: ArrayLike
) -> None:
    """Save a model's tensors losslessly as a new version in ``folder``, visible only once the write completes."""
    table = pa.table(
        {
            "name": list(tensors),
            "tensor": [to_bytes(np.asarray(tensor)) for tensor in tensors.values()],
        }
    )
    with VersionedFolder(spark, folder).publish(kind) as path:
        spark.createDataFrame(table).write.parquet(f"{path}/tensors")


def load_tensors(spark: SparkSession, folder: str, kind: str) -> Tensors:
    """Load the latest model version in ``folder``. Raise ``ValueError`` if its label does not match ``kind``."""
    version = VersionedFolder(spark, folder).latest()
    if version.label != kind:
        raise ValueError(f"{folder} holds a {version.label}, not a {kind}.")
    return decode_tensors(spark.read.parquet(f"{version.path}/tensors").toArrow())
