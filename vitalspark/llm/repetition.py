"""Quality rules for texts, the strongest of which looks for repeated passages with a suffix array.

The suffix array of a text's words puts equal beginnings next to each other.
Where neighbours agree in at least a few words, the interval they form is a
repeated substring; the words that such substrings cover are united. A text fails if
they cover too much of it or if one of them is too long.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.suffixes import covered, repeat_lengths

SYMBOLS = "#*$%&|<>"
#: Words whose suffixes are sorted together.
BLOCK_WORDS = 1 << 18


@dataclass(frozen=True)
class RepetitionRule:
    """Repeats of ``least_words`` or more may cover ``most_covered`` of a text's words, and be ``longest_repeat`` words long."""

    least_words: int = 8
    most_covered: float = 0.4
    longest_repeat: int = 100


_FIELDS = {"n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
           "n_repeat_words": pa.int64(), "repeat_covered": pa.int64(), "longest_repeat": pa.int64()}


def _measure(texts: list[str], least_words: int) -> np.ndarray:
    split, rows = [], np.zeros((len(texts), len(_FIELDS)), np.int64)
    for row, text in zip(rows, texts, strict=True):
        words = text.encode().split()
        split.append(words)
        lines = [x for x in text.split("\n") if x.strip(" \t\n\r\x0b\x0c")] if "\n" in text else []
        row[:4] = (len(words), len(text) - sum(map(text.count, " \t\n\r\x0b\x0c")), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)))
    number: dict[bytes, int] = {}
    new = count()
    words = np.fromiter((number[w] if w in number else number.setdefault(w, next(new)) for part in split for w in part), np.int64)
    sizes = rows[:, 0]
    lengths = repeat_lengths(words, np.repeat(np.arange(len(texts)), sizes))
    ends = np.cumsum(sizes)
    windows = covered(np.minimum(lengths, 3), 3)
    passages = covered(lengths, least_words)
    for values, column in ((windows, 4), (passages, 5)):
        total = np.r_[0, np.cumsum(values)]
        rows[:, column] = total[ends] - total[ends - sizes]
    some = sizes > 0
    if some.any():
        rows[some, 6] = np.maximum.reduceat(lengths, (ends - sizes)[some])
    return rows


def text_measures(text: Column | str = "text", least_words: int = 8) -> Column:
    """Counts of a text for the rules; a null text has no words, and all its counts are 0."""
    @F.arrow_udf("struct<" + ",".join(f"{name}:long" for name in _FIELDS) + ">")
    def measures(texts: pa.Array) -> pa.Array:
        rows, held, size = [np.zeros((0, len(_FIELDS)), np.int64)], [], 0
        for text in texts:
            held.append(text.as_py() or "")
            size += len(held[-1])
            if size >= 6 * BLOCK_WORDS:
                rows.append(_measure(held, least_words))
                held, size = [], 0
        rows.append(_measure(held, least_words))
        return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(rows).T], names=list(_FIELDS))

    return measures(text)


def judge_texts(docs: DataFrame, rule: RepetitionRule = RepetitionRule()) -> DataFrame:
    """Add counts and the verdict of the rules to every row; columns of the same names are replaced.

    base_failed: under 50 words, or over half of the words in three-word
    windows that occur twice. kept: neither that nor too much repetition by ``rule``.
    """
    names = [*_FIELDS, "base_failed", "kept"]
    rows = docs.withColumn("measures", text_measures("text", rule.least_words)).select(*(c for c in docs.columns if c not in names), "measures.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    fine = (F.col("repeat_covered") <= rule.most_covered * F.col("n_words")) & (F.col("longest_repeat") <= rule.longest_repeat)
    return rows.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & fine)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge_texts(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).drop("text")
