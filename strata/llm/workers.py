"""Makes this library importable in the Python workers of a cluster."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

import strata

_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Send the package to the executors once per application, as ``--py-files`` would."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = os.path.dirname(os.path.abspath(strata.__file__))
        archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="strata-library-"), "strata"), "zip", os.path.dirname(package), "strata")
        context.addPyFile(archive)
        _shipped.add(context.applicationId)
