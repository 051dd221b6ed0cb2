"""Removal of long repeats against a count of all windows."""

import hashlib
import random
from collections import Counter

import pytest

from vitalspark.llm.long_repeats import remove_long_repeats, repeat_digests

SCHEMA = "doc_id long, text string, repeated string, span_key int"


def expected(texts: list[str | None], least: int) -> list[tuple]:
    raw = [(t or "").encode() for t in texts]
    windows = Counter(t[i:i + least] for t in raw for i in range(len(t) - least + 1))
    out = []
    for t in raw:
        gone = [False] * len(t)
        for i in range(len(t) - least + 1):
            if windows[t[i:i + least]] > 1:
                gone[i:i + least] = [True] * least
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        left = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        out.append((len(t), sum(gone), spans, hashlib.sha256(left).hexdigest(), left.decode(errors="replace")))
    return out


@pytest.mark.parametrize("least", [40, 101])
def test_long_repeats(spark, least):
    rng = random.Random(least)
    def prose(n):
        return "".join(rng.choice("abcdefgh é\n") for _ in range(n))

    passages = [prose(rng.randint(20, 3 * least)) for _ in range(12)]
    texts: list[str | None] = [None, None, "", "a", "ab" * 500, "abc" * 40, "\0" * 300, prose(least), passages[0] * 3]
    for _ in range(150):
        text = "".join(rng.choice([prose(rng.randint(0, 2 * least)), rng.choice(passages)]) for _ in range(rng.randint(1, 8)))
        texts.append(text)
        if rng.random() < 0.3:
            at = rng.randrange(max(1, len(text)))
            texts.append(text[:at] + rng.choice(["", "X", "\0"]) + text[at + 1:])
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(6)
    found = {r.doc_id: tuple(r)[1:] for r in repeat_digests(docs, least).collect()}
    assert [found[i] for i in range(len(texts))] == expected(texts, least)


def test_odd_rows(spark):
    rows = [(None, "x" * 50, "a", None), (None, "x" * 50, "b", None), (1, None, None, 2), (1, "short", None, 2)]
    found = remove_long_repeats(spark.createDataFrame(rows, SCHEMA), 40)
    assert found.columns == ["doc_id", "text", "repeated", "span_key"]
    assert sorted(map(str, (r.text for r in found.collect()))) == ["", "", "None", "short"]
    assert remove_long_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
