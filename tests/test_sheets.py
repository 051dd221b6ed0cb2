"""Typed ingest of raw spreadsheet rows."""

from __future__ import annotations

from vitalspark.sources.sheets import ingest_info, ingest_tpr, rejects

BOOK = "intake/ward01/train_000_00001.xlsx"
SCORE = "intake/ward01/score_000_00001.xlsx"

# Made-up intake rows exercising padding, missing spellings, junk and short rows.
ROWS = [
    (BOOK, "Info", 1, ["no", "gender", "age", "Comorbidities", "Antibiotics", "Bacteria", "Target"]),
    (BOOK, "Info", 2, ["101", "1", " 54 ", "HTN, CKD", "N/A", "null", "0"]),
    (BOOK, "Info", 3, ["102.0", "0", "43", "CAD", "#VALUE!", "NA", "1"]),
    (BOOK, "Info", 4, ["103", "2", "40", "", "", "", "0"]),
    (BOOK, "Info", 5, ["104", "1", "40", "DM"]),
    (BOOK, "Info", 6, ["", " ", "na"]),
    (BOOK, "Info", 7, []),
    (SCORE, "Info", 2, ["105", "0", "61", " dm ", "", "E. coli"]),
    (SCORE, "Info", 3, ["106", "0", "61", "x", "", "y", "1"]),
    (BOOK, "TPR", 1, ["No", "T", "P", "R", "NBPS", "NBPD"]),
    (BOOK, "TPR", 2, ["101", "36.5", "87", "", "106", "68"]),
    (BOOK, "TPR", 3, ["101", "37,2", "87", "15", "106", "68"]),
    (BOOK, "TPR", 4, ["101", "37.2", "87"]),
    (BOOK, "TPR", 5, ["#N/A", "37.2", "87", "15", "106", "68"]),
    (BOOK, "TPR", 6, ["101", "37.2", "87", "15", "106", "68", "x"]),
]


def _rows(spark):
    return spark.createDataFrame(ROWS, "workbook string, sheet string, row_num int, cells array<string>")


def test_info_rows(spark):
    got = {r["row_num"] if r["workbook"] == BOOK else -r["row_num"]: r for r in ingest_info(_rows(spark)).accepted.collect()}
    assert set(got) == {2, 3, -2}
    assert (got[2]["No"], got[2]["Age"], got[2]["Antibiotics"], got[2]["Bacteria"], got[2]["Target"]) == (101, 54.0, None, None, 0)
    assert got[3]["No"] == 102 and got[3]["Antibiotics"] == "#VALUE!"
    assert got[-2]["Comorbidities"] == "dm" and got[-2]["Target"] is None


def test_tpr_rows(spark):
    got = {r["row_num"]: r for r in ingest_tpr(_rows(spark)).accepted.collect()}
    assert set(got) == {2, 4}
    assert got[2]["R"] is None and got[4]["NBPD"] is None and got[4]["P"] == 87.0


def test_every_data_row_lands_once(spark):
    raw = _rows(spark)
    bad = {(r["workbook"], r["sheet"], r["row_num"]): r["reason"] for r in rejects(raw).collect()}
    assert set(bad) == {(BOOK, "Info", 4), (BOOK, "Info", 5), (SCORE, "Info", 3),
                        (BOOK, "TPR", 3), (BOOK, "TPR", 5), (BOOK, "TPR", 6)}
    assert bad[(BOOK, "TPR", 6)] == "too many cells"


def _parse_int(text):
    body = text[1:] if text[:1] in "+-" else text
    head, _, tail = body.partition(".")
    if not head.isdigit() or (tail and not (set(tail) <= {"0"})) or (_ == "." and not tail):
        return None
    return int(text.split(".")[0])


def _parse_float(text):
    import re
    if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", text):
        return None
    return float(text)


def _clean(cells, i):
    if i >= len(cells) or cells[i] is None:
        return None
    text = cells[i].strip()
    return None if text.lower() in ("", "na", "n/a", "#n/a", "null") else text


def _expected(rows):
    info, tpr, bad = {}, {}, set()
    for book, sheet, row_num, cells in rows:
        cells = list(cells)
        if row_num <= 1 or all(_clean(cells, i) is None for i in range(len(cells))):
            continue
        key = (book, sheet, row_num)
        if sheet == "TPR":
            vals = [_clean(cells, i) for i in range(6)]
            no = _parse_int(vals[0]) if vals[0] is not None else None
            nums = [None if v is None else _parse_float(v) for v in vals[1:]]
            if len(cells) > 6 or no is None or any(v is not None and n is None for v, n in zip(vals[1:], nums)):
                bad.add(key)
            else:
                tpr[(book, row_num)] = (no, *nums)
        elif sheet == "Info":
            train = book.rsplit("/", 1)[-1].startswith("train_")
            vals = [_clean(cells, i) for i in range(7)]
            no, gender = (None if v is None else _parse_int(v) for v in vals[:2])
            age = None if vals[2] is None else _parse_float(vals[2])
            target = None if vals[6] is None else _parse_int(vals[6])
            ok = (len(cells) <= (7 if train else 6) and no is not None and gender in (0, 1) and age is not None
                  and (not train or target in (0, 1)))
            if ok:
                info[(book, row_num)] = (no, gender, age, vals[3], vals[4], vals[5], target if train else None)
            else:
                bad.add(key)
    return info, tpr, bad


def test_ingest_matches_row_by_row_rules(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/sheet_rows.parquet")
    info, tpr, bad = _expected([tuple(r) for r in raw.collect()])
    got_info = {(r[0], r[1]): tuple(r[2:]) for r in ingest_info(raw).accepted.collect()}
    got_tpr = {(r[0], r[1]): tuple(r[2:]) for r in ingest_tpr(raw).accepted.collect()}
    got_bad = {(r[0], r[1], r[2]) for r in rejects(raw).collect()}
    assert got_info == info
    assert got_tpr == tpr
    assert got_bad == bad
