"""Exact copies and similar documents against brute-force versions."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from vitalspark.llm import golomb
from vitalspark.llm.exact_dedup import exact_duplicates
from vitalspark.llm.minhash import near_duplicates
from vitalspark.llm.shingle_join import similar_documents

SCHEMA = "doc_id long, text string, component string, kept int"


def invented_texts(count: int) -> list[str | None]:
    """Texts made up for the test: copies, edited copies and odd ones."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(count // 8)]
    texts: list[str | None] = [None, "", " \n\t", "one", "ONE", "two words", "x " * 5000, "x " * 5000]
    while len(texts) < count:
        parts = rng.choice(base[: rng.choice([2, len(base)])]).split()
        for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
            parts[rng.randrange(len(parts))] = rng.choice(words)
        texts.append(" ".join(parts))
    return texts


def test_golomb_round_trip():
    rng = np.random.default_rng(1)
    for count, span in ((0, 10), (1, 1 << 48), (1000, 1 << 48), (1000, 1000), (5, 1 << 20)):
        values = np.sort(rng.choice(span, count, replace=False)) if span <= 1 << 20 else np.unique(rng.integers(0, span, count))
        assert (golomb.decode(*(lambda r, p: (r, len(values), p))(*golomb.encode(values, span))) == values).all()


def test_exact_duplicates(spark):
    rows = [(i, t, "c", 0) for i, t in enumerate(invented_texts(400))] + [(None, "one", None, None), (7, "x " * 5000, None, None)]
    groups = defaultdict(list)
    for key, text, *_ in rows:
        groups[text or ""].append(key)
    expected = sorted(
        (str(key), str(keep := max((k for k in groups[text or ""] if k is not None), default=None)), len(groups[text or ""]),
         key == keep, hashlib.sha256((text or "").encode()).hexdigest()) for key, text, *_ in rows)
    found = exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted((str(r[0]), str(r[1]), *r[2:]) for r in found) == expected
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def linked_groups(rows, words, percent):
    """doc_id, set size and smallest doc_id reached, from all pairs of sets."""
    sets = {}
    for key, text, *_ in rows:
        found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        sets[key] = {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    root = {k: k for k in sets}

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return sorted((k, len(s), top(k)) for k, s in sets.items())


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80), (2, 40)])
def test_similar_documents(spark, words, percent):
    rows = [(i + 10, t, "c", 0) for i, t in enumerate(invented_texts(500))]
    found = similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(5), words, percent).collect()
    assert sorted(map(tuple, found)) == linked_groups(rows, words, percent)
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize(("words", "percent"), [(5, 85), (3, 80)])
def test_near_duplicates(spark, words, percent):
    rows = [(i + 10, t, "c", 0) for i, t in enumerate(invented_texts(800))]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5), words, percent).collect()
    assert sorted(r[:3] for r in found) == linked_groups(rows, words, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_near_duplicates_of_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(3, text), (3, text), (3, "other words"), (None, text), (None, None), (None, "lone text"), (9, text + " end"), (1, None), (2, " ")]
    found = near_duplicates(spark.createDataFrame([(*r, "c", 0) for r in rows], SCHEMA))
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id), r.kept) for r in found.collect()) == [
        ("1", 0, "1", True), ("2", 0, "2", True), ("3", 1, "3", True), ("3", 46, "3", True), ("3", 46, "3", True), ("9", 47, "3", False),
        ("None", 0, "None", True), ("None", 1, "None", True), ("None", 46, "3", False)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
