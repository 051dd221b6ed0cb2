"""Workbook files: decoding row by row, and damaged files beside whole ones. All contents are made up for the test."""

from __future__ import annotations

import zipfile

import pytest

from vitalspark.plans.intake import load_report, load_workbooks
from vitalspark.sources import workbooks

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
INFO = ('<row r="1"><c t="s"><v>0</v></c></row>'
        '<row r="3"><c r="A3"><v>7</v></c><c r="B3"><v>1</v></c><c r="C3"><v>50.5</v></c><c r="F3" t="s"><v>1</v></c></row>'
        '<row><c t="inlineStr"><is><t>x</t></is></c></row>')
TPR = '<row r="1"/>' + "".join(f'<row r="{i}"><c><v>7</v></c><c><v>3{i % 10}</v></c></row>' for i in range(2, 12))


def _write(path, **sheets: str) -> None:
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as book:
        listed = "".join(f'<sheet name="{name}" r:id="r{i}"/>' for i, name in enumerate(sheets))
        book.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{LINKS}"><sheets>{listed}</sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                      + "".join(f'<Relationship Id="r{i}" Target="worksheets/{i}.xml"/>' for i in range(len(sheets))) + "</Relationships>")
        book.writestr("xl/sharedStrings.xml", f"<sst {MAIN}><si><t>No</t></si><si><r><t>E. </t></r><r><t>coli</t></r></si></sst>")
        for i, rows in enumerate(sheets.values()):
            book.writestr(f"xl/worksheets/{i}.xml", f'<worksheet {MAIN}><cols><col/></cols><sheetData>{rows}</sheetData><mergeCells/></worksheet>')


@pytest.mark.parametrize("held", [2, 5000])
def test_rows_of_a_workbook(tmp_path, monkeypatch, held):
    monkeypatch.setattr(workbooks, "HELD_ROWS", held)
    _write(tmp_path / "a.xlsx", Info=INFO, TPR=TPR)
    rows = list(workbooks.whole_workbook("a", (tmp_path / "a.xlsx").read_bytes()))
    assert rows[:3] == [("a", "Info", 1, ["No"]), ("a", "Info", 3, ["7", "1", "50.5", "", "", "E. coli"]), ("a", "Info", 4, ["x"])]
    assert [r[2] for r in rows[3:]] == list(range(1, 12)) and rows[-1][3] == ["7", "31"]


def test_damaged_files_do_not_stop_a_load(spark, tmp_path):
    for name in ("whole", "ward/cut", "late"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        _write(tmp_path / f"{name}.xlsx", Info=INFO, TPR=TPR if name != "late" else TPR + "<row r='12'><c t='s'><v>99</v></c></row>")
    cut = tmp_path / "ward/cut.xlsx"
    cut.write_bytes(cut.read_bytes()[:300])
    _write(tmp_path / "short.xlsx", Info=INFO)
    (tmp_path / "empty.xlsx").write_bytes(b"")
    loaded = load_workbooks(spark, str(tmp_path))
    report = {r["workbook"]: r for r in load_report(loaded).collect()}
    assert {name: r["status"] for name, r in report.items()} == {
        "whole.xlsx": "loaded", "ward/cut.xlsx": "unreadable", "late.xlsx": "unreadable", "short.xlsx": "missing_sheet"}
    assert all((r["reason"] is None) == (r["status"] == "loaded") for r in report.values())
    assert {name: (r["n_info"], r["n_tpr"], r["n_rejected"]) for name, r in report.items() if r["status"] != "loaded"} == dict.fromkeys(
        set(report) - {"whole.xlsx"}, (0, 0, 0))
    # The row with an x for a patient number is rejected.
    assert [report["whole.xlsx"][c] for c in ("n_info", "n_tpr", "n_rejected")] == [1, 10, 1]
    assert workbooks.scan_workbooks(spark, str(tmp_path)).count() == 14


def test_folder_without_workbooks(spark, tmp_path):
    (tmp_path / "note.txt").write_text("no workbook")
    assert load_report(load_workbooks(spark, str(tmp_path))).collect() == []
