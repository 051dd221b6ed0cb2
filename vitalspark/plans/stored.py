"""Derived tables that are written once and reused by later jobs and sessions.

A derived table belongs to the exact files that it was made from: their paths,
sizes and modification times. When any of them changes, it is built anew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.session import fresh_path, shared_path

#: Raise this when the way that stored tables are computed changes.
LAYOUT = 1


def files_digest(spark: SparkSession, folder: str, tables: Sequence[str]) -> str:
    """A digest of the tables' files by path, size and modification time; their contents are not read."""
    files = spark.read.format("binaryFile").load([f"{folder}/{name}.parquet" for name in tables])
    row = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{row[0]}-{(row[1] or 0) % (1 << 64):016x}"


def stored_table(spark: SparkSession, folder: str, name: str, tables: Sequence[str], build: Callable[[], DataFrame]) -> DataFrame:
    """The table ``name`` derived from ``tables`` of ``folder``: read if it is stored, else built and stored.

    Each build writes a folder of its own. A one-row table that names the folder is written
    last, so a build that stopped midway is never read.
    """
    pointer = shared_path(spark, "stored", name, f"{LAYOUT}-{files_digest(spark, folder, tables)}")
    try:
        found = spark.read.schema("path string").parquet(pointer).first()
        if found:
            return spark.read.parquet(found.path)
    except AnalysisException:
        pass  # not stored yet, or removed since
    path = fresh_path(spark, "stored", name)
    build().write.parquet(path)
    spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("overwrite").parquet(pointer)
    return spark.read.parquet(path)
