"""Bulk reading of .xlsx intake workbooks.

A folder of workbooks is listed with Spark's ``binaryFile`` source; each file is
one task's input, decoded with the standard library (an .xlsx file is a zip of
XML parts) into raw sheet rows ``(workbook, sheet, row_num, cells)``. Those rows
then go through the same typed ingest as any other sheet rows, so decoding is
parallel across files and parsing stays in Spark expressions.

A task holds a file's bytes, its shared strings and a few thousand rows at a time,
never a whole sheet as a tree. A damaged file gives no rows at all, only
its status and the reason, and never stops the job or changes what other files give.

Cell values are read as text: shared strings, inline strings and numbers as
written. Omitted cells inside a row become empty texts; trailing omitted cells
are not added.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
import zlib
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from itertools import batched, islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"([A-Z]+)(\d+)")
_ROW = ("workbook", "sheet", "row_num", "cells")
#: Rows of one file that are held at once.
HELD_ROWS = 5000
LOADED, UNREADABLE, MISSING_SHEET = "loaded", "unreadable", "missing_sheet"
#: What the standard library raises on damaged archives, parts and values.
_DAMAGE = (zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, LookupError, ValueError, AttributeError, RuntimeError)


class MissingSheet(Exception):
    """A workbook lacks a sheet that it should have."""


def _column_index(ref: str) -> int:
    letters = _REF.match(ref).group(1)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _elements(part, tag: str) -> Iterator[ET.Element]:
    """Every element of a kind, as soon as it has been read. It is dropped before the next one is read."""
    tag, open_nodes, wanted = f"{{{_NS['m']}}}{tag}", [], 0
    for event, node in ET.iterparse(part, ("start", "end")):
        if event == "start":
            open_nodes.append(node)
            wanted += node.tag == tag
            continue
        open_nodes.pop()
        if node.tag == tag:
            wanted -= 1
            yield node
        if open_nodes and not wanted:
            open_nodes[-1].remove(node)


def _cells(row: ET.Element, shared: list[str]) -> list[str]:
    cells: list[str] = []
    for cell in row.findall("m:c", _NS):
        position = _column_index(cell.get("r")) if cell.get("r") else len(cells)
        kind = cell.get("t")
        if kind == "inlineStr":
            value = _text(cell.find("m:is", _NS))
        else:
            v = cell.find("m:v", _NS)
            raw = v.text if v is not None and v.text is not None else ""
            value = shared[int(raw)] if kind == "s" and raw else raw
        cells.extend([""] * (position - len(cells)))
        cells.append(value)
    return cells


def decode_workbook(name: str, content: bytes, sheets: tuple[str, ...] | None = None) -> Iterator[tuple]:
    """Yield (workbook, sheet, row_num, cells) for every row of the wanted sheets (all if None), one row after the other.

    A row without a number follows the row before it. A wanted sheet that is not there raises MissingSheet.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}
        listed = ET.fromstring(book.read("xl/workbook.xml")).find("m:sheets", _NS).findall("m:sheet", _NS)
        absent = [s for s in sheets or () if s not in {sheet.get("name") for sheet in listed}]
        if absent:
            raise MissingSheet(f"no sheet {', '.join(absent)}")
        shared: list[str] = []
        if "xl/sharedStrings.xml" in book.namelist():
            with book.open("xl/sharedStrings.xml") as part:
                shared = [_text(si) for si in _elements(part, "si")]
        for sheet in listed:
            title = sheet.get("name")
            if sheets is not None and title not in sheets:
                continue
            target = targets[sheet.get(f"{{{_NS['r']}}}id")].lstrip("/")
            number = 0
            with book.open(target if target.startswith("xl/") else f"xl/{target}") as part:
                for row in _elements(part, "row"):
                    number = int(row.get("r") or number + 1)
                    yield name, title, number, _cells(row, shared)


def whole_workbook(name: str, content: bytes, sheets: tuple[str, ...] | None = None) -> Iterator[tuple]:
    """The rows of a workbook, the first of them only once the last has been read without an error.

    A workbook of more than HELD_ROWS rows is decoded twice for this, so that its rows need not be held.
    """
    rows = decode_workbook(name, content, sheets)
    held = list(islice(rows, HELD_ROWS))
    more = sum(1 for _ in rows)
    return decode_workbook(name, content, sheets) if more else iter(held)


def read_workbooks(spark: SparkSession, folder: str, sheets: tuple[str, ...] = ("Info", "TPR"),
                   relative_to: str | None = None) -> DataFrame:
    """Rows and status of every .xlsx file under ``folder``, decoded in parallel across files.

    Each file gives one row with its ``status`` (loaded, unreadable or missing_sheet) and the ``reason``, if it is not loaded. A
    loaded file also gives its sheet rows, whose status is null. A folder without such files gives no rows, and
    neither does a file of no bytes, which Spark's reader passes over.
    ``workbook`` is the file's path relative to ``relative_to`` (default: the folder).
    """
    base = (relative_to or folder).rstrip("/")
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))

    def decode(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                name = path.split(base + "/", 1)[-1] if base + "/" in path else path
                status, reason = LOADED, None
                try:
                    for rows in batched(whole_workbook(name, content, sheets), HELD_ROWS):
                        yield pd.DataFrame(rows, columns=_ROW).assign(status=None, reason=None)
                except MissingSheet as lack:
                    status, reason = MISSING_SHEET, str(lack)
                except _DAMAGE as damage:
                    status, reason = UNREADABLE, f"{type(damage).__name__}: {damage}"
                yield pd.DataFrame([(name, None, None, None, status, reason)], columns=[*_ROW, "status", "reason"])

    return files.mapInPandas(decode, "workbook string, sheet string, row_num int, cells array<string>, status string, reason string")


def scan_workbooks(spark: SparkSession, folder: str, sheets: tuple[str, ...] = ("Info", "TPR"),
                   relative_to: str | None = None) -> DataFrame:
    """Raw sheet rows of all files under ``folder`` that can be loaded; :func:`read_workbooks` also lists the others."""
    return read_workbooks(spark, folder, sheets, relative_to).where("status IS NULL").select(*_ROW)


# Tasks decode workbooks with this module's functions; ship them by value so
# executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
