"""Sums of long count vectors that many tasks fill, as a tree of groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, total = None, 0
    for batch in batches:
        for key, counts in zip(batch.column("part"), batch.column("counts"), strict=True):
            part, total = key, total + np.frombuffer(counts.as_buffer(), np.int64)
    yield pa.RecordBatch.from_arrays([pa.array([part.as_py()]), pa.array([total.tobytes()], pa.binary())], names=["part", "counts"])


def tree_sum(vectors: DataFrame, branches: int = 64) -> DataFrame:
    """Add up the vectors of each ``part``.

    ``vectors`` has ``part`` (long), ``leaf`` (the number of the task that made the vector) and
    ``counts`` (64-bit numbers as bytes, equally many within a part). They are summed in ``branches``
    groups first, so no task reads them all.
    """
    branch = F.pmod("leaf", F.lit(branches))
    schema = "part long, counts binary"
    return vectors.groupBy("part", branch.alias("branch")).applyInArrow(_sum, schema).groupBy("part").applyInArrow(_sum, schema)
