"""Fitted models kept per session, so several reports share one fit.

A fit is model-sized (node lists, coefficients, bin tables) and is keyed by
the Spark application, the input folder, the names, sizes and times of its
table files, and the fitting settings. Replaced or added files therefore give
a new fit. ``clear()`` forgets all fits.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

_FITS: dict[tuple, Any] = {}


def table_files(spark: SparkSession, folder: str) -> tuple:
    """(path, size, modification time) of the tables in a folder and of their part files."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    system = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    found = [f for depth in ("*", "*/*") for f in system.globStatus(path(f"{folder}/{depth}")) or []]
    return tuple((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in found)


def remember(spark: SparkSession, key: tuple, fit: Callable[[], Any]) -> Any:
    """The result of ``fit``; ``key`` holds a name, the input folder and any settings."""
    full = (spark.sparkContext.applicationId, table_files(spark, key[1])) + key
    if full not in _FITS:
        _FITS[full] = fit()
    return _FITS[full]


def clear() -> None:
    _FITS.clear()
