"""CSV roster input and prediction output.

Rosters and predictions are small headered CSV files exchanged with people who
use spreadsheets. Reading always uses a declared schema; an empty field is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vitalspark.sources.tables import ROSTER_SCHEMA


def read_roster_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered ``No,Target`` roster; CRLF or LF line ends, empty Target is null."""
    return spark.read.schema(ROSTER_SCHEMA).option("header", True).option("mode", "FAILFAST").csv(path)


def write_predictions(labels: DataFrame, path: str, columns: Sequence[str] = ("No", "Target"), in_order: bool = False) -> None:
    """Write ``No,Target`` rows as headered CSV part files, replacing any earlier output.

    ``columns`` may name more columns to write; ``in_order`` sorts the lines by No across all files.

    Spark commits the folder only after every task has finished, and an
    overwrite replaces the whole folder, so a run stopped midway and restarted
    leaves exactly one complete copy. A null Target is written as an empty field.
    """
    rows = labels.select(*columns)
    ((rows.orderBy("No") if in_order else rows).write.mode("overwrite")
     .option("header", True).option("nullValue", "").option("emptyValue", "")
     .csv(path))


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read back a predictions folder written by :func:`write_predictions`."""
    return read_roster_csv(spark, path)
