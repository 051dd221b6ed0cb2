"""Category dictionaries and attribute encoding on small hand-made tables."""

from __future__ import annotations

from vitalspark.operators.encoding import category_codes, encode_attributes, split_tagged, tagged_union


def _codes(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "Comorbidities string")
    return {r["category"]: r["code"] for r in category_codes(df).collect()}


def _encoded(spark, cells, codes_from=None):
    df = spark.createDataFrame([(i, c, None, None) for i, c in enumerate(cells)],
                               "No long, Comorbidities string, Antibiotics string, Bacteria string")
    source = codes_from if codes_from is not None else df
    enc = encode_attributes(df, category_codes(source))
    return [r["Comorbidities"] for r in enc.orderBy("No").collect()]


def test_missing_first_then_binary_order(spark):
    assert _encoded(spark, ["b", None, "a", "B", "0"]) == [3, 0, 2, 1, 0]


def test_nothing_missing_starts_at_zero(spark):
    assert _encoded(spark, ["b", "a", "b"]) == [1, 0, 1]


def test_case_space_and_unicode_are_distinct(spark):
    # Made-up cells: the same word with case, edge space and an ideographic space.
    codes = _codes(spark, ["DM", "dm", "DM ", "DM　", None])
    assert codes[None] == 0
    assert sorted(codes.values()) == [0, 1, 2, 3, 4]
    assert codes["DM"] < codes["DM "] < codes["DM　"] < codes["dm"]


def test_shared_dictionary_shifts_training_codes(spark):
    train = spark.createDataFrame([(1, None, None, None, 1), (2, "b", None, None, 0)],
                                  "No long, Comorbidities string, Antibiotics string, Bacteria string, Target int")
    score = spark.createDataFrame([(3, "a", None, None)],
                                  "No long, Comorbidities string, Antibiotics string, Bacteria string")
    stacked = tagged_union(train, score)
    codes = category_codes(stacked)
    t = encode_attributes(split_tagged(stacked, "train"), codes).orderBy("No").collect()
    s = encode_attributes(split_tagged(stacked, "score"), codes).collect()
    assert [r["Comorbidities"] for r in t] == [0, 2]
    assert [r["Comorbidities"] for r in s] == [1]


def test_repeated_rows_do_not_change_codes(spark):
    assert _codes(spark, ["x", "y", "x", "x"]) == _codes(spark, ["y", "x"])
