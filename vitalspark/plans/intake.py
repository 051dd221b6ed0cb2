"""Intake jobs: raw workbook rows and roster files into typed, stored tables.

Each job writes its typed table and its quarantine under the shared folder,
replacing earlier output, and returns the stored typed rows.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.plans.features import write_table
from vitalspark.session import fresh_path
from vitalspark.sources import sheets
from vitalspark.sources.tables import read_table
from vitalspark.sources.workbooks import read_workbooks


def _store(result: sheets.Ingested, name: str) -> DataFrame:
    spark = result.accepted.sparkSession
    result.rejected.write.mode("overwrite").parquet(fresh_path(spark, "quarantine", name))
    return write_table(result.accepted, fresh_path(spark, "intake", name))


def ingest_info_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Typed patient attribute rows from the Info sheets of intake workbooks."""
    return _store(sheets.ingest_info(read_table(spark, folder, "sheet_rows")), "info")


def ingest_tpr_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Typed vital-sign readings from the TPR sheets of intake workbooks."""
    return _store(sheets.ingest_tpr(read_table(spark, folder, "sheet_rows")), "tpr")


def sheet_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine table of the raw sheet rows that the Info and TPR ingest reject."""
    quarantine = sheets.rejects(read_table(spark, folder, "sheet_rows"))
    return write_table(quarantine, fresh_path(spark, "quarantine", "sheets"))


class LoadedWorkbooks(NamedTuple):
    """Stored tables of one load: typed rows, rejected rows, and (workbook, status, reason) of every file."""

    info: DataFrame
    tpr: DataFrame
    rejected: DataFrame
    files: DataFrame


def load_workbooks(spark: SparkSession, folder: str) -> LoadedWorkbooks:
    """Load all .xlsx workbooks under a folder. Damaged files are listed with a reason and give no rows."""
    found = write_table(read_workbooks(spark, folder), fresh_path(spark, "intake", "workbooks"))
    rows = found.where("status IS NULL")
    tables = {"loaded_info": sheets.ingest_info(rows).accepted, "loaded_tpr": sheets.ingest_tpr(rows).accepted,
              "loaded_rejected": sheets.rejects(rows), "files": found.where("status IS NOT NULL").select("workbook", "status", "reason")}
    return LoadedWorkbooks(*(write_table(table, fresh_path(spark, "intake", name)) for name, table in tables.items()))


def load_report(loaded: LoadedWorkbooks) -> DataFrame:
    """What became of each file: workbook, status, reason, and how many Info, TPR and rejected rows it gave."""
    kinds = {"n_info": loaded.info, "n_tpr": loaded.tpr, "n_rejected": loaded.rejected}
    counts = reduce(DataFrame.unionByName, (rows.groupBy("workbook").agg(F.count(F.lit(1)).alias("n")).withColumn("kind", F.lit(kind))
                                            for kind, rows in kinds.items()))
    wide = counts.groupBy("workbook").agg(*(F.sum(F.when(F.col("kind") == kind, F.col("n"))).alias(kind) for kind in kinds))
    return loaded.files.join(wide, "workbook", "left").fillna(0, list(kinds))
