"""Category dictionaries and attribute encoding.

A comorbidity cell is one category as written: case, white space and Unicode
all count. Codes are dense ranks in binary (UTF-8 byte) order, with the missing
category (null or the text '0') first whenever the column has one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.columns import is_missing_category, presence_flag
from vitalspark.operators.ranking import dense_codes

ORIGIN_TRAIN = "train"
ORIGIN_SCORE = "score"


def category_codes(rows: DataFrame, column: str = "Comorbidities") -> DataFrame:
    """Dictionary ``(category, code)`` of a category column.

    Only the set of distinct cells matters, so repeated rows change nothing. The
    missing category appears as a null ``category`` with code 0.
    """
    cells = rows.select(F.col(column).alias("category"))
    has_missing = cells.where(is_missing_category(F.col("category"))).limit(1).count() > 0
    present = cells.where(~is_missing_category(F.col("category")))
    codes = dense_codes(present, "category", "code", first_code=int(has_missing))
    if has_missing:
        missing = rows.sparkSession.createDataFrame([(None, 0)], "category string, code int")
        codes = missing.unionByName(codes)
    return codes


def encode_attributes(info: DataFrame, codes: DataFrame, column: str = "Comorbidities",
                      flags: tuple[str, ...] = ("Antibiotics", "Bacteria"), keep_unknown: bool = False,
                      missing_code: int | None = 0) -> DataFrame:
    """Replace the category column by its code and the flag columns by presence flags.

    The dictionary should have every category. For one made from other rows, ``keep_unknown``
    keeps rows whose category has no code, with a null, and ``missing_code`` is what missing cells get.

    Missing cells take code 0 without joining, so a column that is mostly empty
    does not pile its null keys into one join partition. Present cells join the
    dictionary on their exact text; adaptive execution broadcasts the dictionary
    when its measured size is small and splits hot categories otherwise.
    """
    cols = info.columns
    missing = is_missing_category(F.col(column))
    present = (info.where(~missing)
               .join(codes.where(F.col("category").isNotNull())
                     .withColumnRenamed("category", "_category"),
                     F.col(column) == F.col("_category"), "left" if keep_unknown else "inner")
               .withColumn(column, F.col("code").cast("int")))
    absent = info.where(missing).withColumn(column, F.lit(missing_code).cast("int"))
    encoded = present.select(*cols).unionByName(absent.select(*cols))
    for flag in flags:
        encoded = encoded.withColumn(flag, presence_flag(F.col(flag)))
    return encoded


def tagged_union(train_info: DataFrame, score_info: DataFrame) -> DataFrame:
    """Stack labelled and to-score attribute rows by name, tagged with their origin.

    Scoring rows get a null ``Target``. Filtering on ``origin`` gives back each
    input exactly, repeats included.
    """
    train = train_info.withColumn("origin", F.lit(ORIGIN_TRAIN))
    score = score_info.withColumn("origin", F.lit(ORIGIN_SCORE))
    if "Target" not in score_info.columns:
        score = score.withColumn("Target", F.lit(None).cast("int"))
    stacked = train.unionByName(score, allowMissingColumns=True)
    return stacked.select("origin", *[c for c in train_info.columns])


def split_tagged(stacked: DataFrame, origin: str) -> DataFrame:
    """The rows of one origin from a tagged union, without the tag."""
    return stacked.where(F.col("origin") == origin).drop("origin")
