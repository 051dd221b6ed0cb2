"""Typed tables from raw spreadsheet rows of intake workbooks.

Each raw row is ``(workbook, sheet, row_num, cells)`` with the cell texts left to
right. Row 1 of every sheet is its header and is skipped. Cells bind to columns
by position under a declared schema; each cell is trimmed, and the usual
spreadsheet spellings of "no value" count as missing, as do cells past the end
of a short row. Rows with nothing in them are skipped. Every other row is
either accepted as a typed row or set aside with a reason, so the typed tables
and the quarantine together cover each data row exactly once.

All parsing is built-in column expressions over the cell arrays, so it runs in
generated code, in parallel over all workbooks.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.columns import VITALS

# Cell texts read as "no value", compared after trimming and lower-casing.
MISSING_TEXTS = ("", "na", "n/a", "#n/a", "null")
INFO_COLUMNS = ("No", "Gender", "Age", "Comorbidities", "Antibiotics", "Bacteria")
TPR_COLUMNS = ("No",) + VITALS
_INTEGER = r"^[+-]?[0-9]+(\.0+)?$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_EDGE_SPACE = r"(?U)^\s+|\s+$"


class Ingested(NamedTuple):
    """Accepted typed rows and the quarantined raw rows with a reason."""

    accepted: DataFrame
    rejected: DataFrame


def _cell(i: int) -> Column:
    """The i-th (0-based) cell, trimmed, or null when missing or past the row's end."""
    raw = F.get(F.col("cells"), i)
    text = F.regexp_replace(raw, _EDGE_SPACE, "")
    return F.when(raw.isNull() | F.lower(text).isin(*MISSING_TEXTS), F.lit(None)).otherwise(text)


def _all_missing() -> Column:
    return F.forall(F.col("cells"), lambda c: c.isNull() | F.lower(F.regexp_replace(c, _EDGE_SPACE, ""))
                    .isin(*MISSING_TEXTS))


def _integer(c: Column) -> Column:
    return F.when(c.rlike(_INTEGER), F.regexp_extract(c, r"^([+-]?[0-9]+)", 1).try_cast("bigint"))


def _decimal(c: Column) -> Column:
    return F.when(c.rlike(_DECIMAL), c.try_cast("double"))


def _bad(c: Column, parsed: Column) -> Column:
    return c.isNotNull() & parsed.isNull()


def _data_rows(sheet_rows: DataFrame, sheet: str) -> DataFrame:
    return (sheet_rows.where((F.col("sheet") == sheet) & (F.col("row_num") > 1))
            .where(~_all_missing()))


def _split(rows: DataFrame, reason: Column, typed: list[Column]) -> Ingested:
    judged = rows.withColumn("reason", reason)
    accepted = judged.where(F.col("reason").isNull()).select("workbook", "row_num", *typed)
    rejected = judged.where(F.col("reason").isNotNull()).select("workbook", "sheet", "row_num", "cells", "reason")
    return Ingested(accepted, rejected)


def ingest_info(sheet_rows: DataFrame) -> Ingested:
    """Attribute rows from ``Info`` sheets; ``train_`` workbooks also carry Target."""
    rows = _data_rows(sheet_rows, "Info").withColumn(
        "_train", F.element_at(F.split(F.col("workbook"), "/"), -1).startswith("train_"))
    cells = {name: _cell(i) for i, name in enumerate(INFO_COLUMNS + ("Target",))}
    no, gender, age, target = (_integer(cells["No"]), _integer(cells["Gender"]),
                               _decimal(cells["Age"]), _integer(cells["Target"]))
    width = F.when(F.col("_train"), F.lit(7)).otherwise(F.lit(6))
    train = F.col("_train")
    reason = (F.when(F.size("cells") > width, F.lit("too many cells"))
              .when(cells["No"].isNull(), F.lit("missing No"))
              .when(_bad(cells["No"], no), F.lit("unparseable No"))
              .when(cells["Gender"].isNull(), F.lit("missing Gender"))
              .when(_bad(cells["Gender"], gender), F.lit("unparseable Gender"))
              .when(~gender.isin(0, 1), F.lit("Gender not 0 or 1"))
              .when(cells["Age"].isNull(), F.lit("missing Age"))
              .when(_bad(cells["Age"], age), F.lit("unparseable Age"))
              .when(train & cells["Target"].isNull(), F.lit("missing Target"))
              .when(train & _bad(cells["Target"], target), F.lit("unparseable Target"))
              .when(train & ~target.isin(0, 1), F.lit("Target not 0 or 1")))
    typed = [no.alias("No"), gender.cast("int").alias("Gender"), age.alias("Age"),
             cells["Comorbidities"].alias("Comorbidities"), cells["Antibiotics"].alias("Antibiotics"),
             cells["Bacteria"].alias("Bacteria"),
             F.when(train, target).cast("int").alias("Target")]
    return _split(rows, reason, typed)


def ingest_tpr(sheet_rows: DataFrame) -> Ingested:
    """Vital-sign readings from ``TPR`` sheets; values kept as recorded, not range checked."""
    rows = _data_rows(sheet_rows, "TPR")
    cells = {name: _cell(i) for i, name in enumerate(TPR_COLUMNS)}
    no = _integer(cells["No"])
    values = {v: _decimal(cells[v]) for v in VITALS}
    reason = (F.when(F.size("cells") > len(TPR_COLUMNS), F.lit("too many cells"))
              .when(cells["No"].isNull(), F.lit("missing No"))
              .when(_bad(cells["No"], no), F.lit("unparseable No")))
    for v in VITALS:
        reason = reason.when(_bad(cells[v], values[v]), F.lit(f"unparseable {v}"))
    typed = [no.alias("No")] + [values[v].alias(v) for v in VITALS]
    return _split(rows, reason, typed)


def rejects(sheet_rows: DataFrame) -> DataFrame:
    """Quarantine of both sheets: rejected data rows with their original cells and a reason."""
    return ingest_info(sheet_rows).rejected.unionByName(ingest_tpr(sheet_rows).rejected)
