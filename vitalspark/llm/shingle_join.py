"""Similarity join of documents on the Jaccard similarity of their word shingles.

The join is exact. It uses an inverted index of shingles and the relations
between sets:

* Equal sets are one set from the start, so any number of copies costs one entry.
* Shingles are ordered from rare to frequent. Two sets that are similar enough
  share one among the first few of each, so only those are indexed.
* Each index list is sorted by the place that its shingle has in a set. Sizes and places
  bound the overlap that is still possible, so each pair of entries is tested by them before any sets are compared.
* A list's sets are compared with their neighbours in it and with its first set, which
  stands closest to what they have in common. Sets that are then in one component
  are not compared again. Only sets of long lists that are still apart are compared further.

The frequency order comes from a table of counters of fixed size, which is all
that is sent to every task. Any order gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.components import connected_components
from vitalspark.llm.staging import few_or_shuffled, released, shuffle_partitions, staged

COUNTERS = 1 << 18
SLICES = 64
PART_POSTINGS = 1 << 21
NEIGHBOURS = 3
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=np.uint64)
_POSTING = np.dtype([("shingle", "<u8"), ("set", "<i8"), ("size", "<u4"), ("place", "<u4")])


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words, A-Z lower-cased; fewer words make one shingle."""
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    n = max(1, len(found) - words + 1)
    total = np.full(n, len(found) if len(found) < words else words, dtype=np.uint64)
    for i in range(min(words, len(found))):
        total = (total ^ (total >> np.uint64(29))) * _MIX[i % 8] + hashes[i:i + n]
    total ^= total >> np.uint64(32)
    return np.unique(total * _MIX[0])


def _set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _parities(shingles: np.ndarray) -> np.ndarray:
    """For each bit of a table of two to four bits a shingle: whether an odd number of shingles falls on it."""
    longs = 1 << max(0, (len(shingles) - 1) // 32).bit_length()
    odd = np.bincount((shingles % np.uint64(64 * longs)).astype(np.int64), minlength=64 * longs) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view("<i8")


def _texts(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1), strict=True):
            yield key.as_py(), shingle_set(text.as_py(), words)


def shingle_frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """How many documents have the shingles of each counter; a table of fixed size."""
    def count(batches):
        counters = np.zeros(COUNTERS, dtype=np.int64)
        for _, shingles in _texts(released(batches), words):
            np.add.at(counters, shingles & np.uint64(COUNTERS - 1), 1)
        if counters.any():
            yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(
                [part.astype("<u4").tobytes() for part in counters.reshape(SLICES, -1)], pa.binary())], names=["slice", "counts"])

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, counts in zip(batch["slice"].to_pylist(), batch["counts"], strict=True):
                part = np.frombuffer(counts.as_py(), "<u4").astype(np.int64)
                sums[key] = sums.get(key, 0) + part
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(
                [s.astype("<i8").tobytes() for s in sums.values()], pa.binary())], names=["slice", "counts"])

    schema = "slice int, counts binary"
    total = np.zeros((SLICES, COUNTERS // SLICES), dtype=np.int64)
    for key, counts in docs.mapInArrow(count, schema).repartition(SLICES, "slice").mapInArrow(add, schema).collect():
        total[key] = np.frombuffer(counts, "<i8")
    return total.ravel()


def _least_overlap(a, b, percent: int):
    """The fewest common shingles of linked sets with a and b shingles."""
    return -(-percent * (a + b) // (100 + percent))


def _postings(frequencies, parts: int, words: int, percent: int):
    """For each batch: its sets, and the index entries of their first shingles packed for each part of the index."""
    def pack(keys: list, sets: list, sizes: list, entries: list[np.ndarray]) -> pa.RecordBatch:
        entries = np.concatenate([np.empty(0, _POSTING), *entries])
        part = (entries["shingle"] >> np.uint64(32)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        entries, part = entries[order], part[order].astype(np.int64)
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        ends = [*cuts[1:], len(part)]
        none = [[]] * len(cuts)
        return pa.RecordBatch.from_arrays([
            pa.array([-1, *part[cuts]], pa.int32()),
            pa.array([None, *(entries[a:b].tobytes() for a, b in zip(cuts, ends, strict=False))], pa.binary()),
            *(pa.array([x, *none], pa.list_(pa.int64())) for x in (keys, sets, sizes))],
            names=["part", "entries", "doc_ids", "sets", "sizes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            keys, sets, sizes, entries, seen = [], [], [], [], set()
            for key, shingles in _texts([batch], words):
                size, name = len(shingles), _set_id(shingles)
                keys.append(key)
                sets.append(name if size else None)
                sizes.append(size)
                if not size or name in seen:
                    continue
                seen.add(name)
                first = size - -(-percent * size // 100) + 1
                common = np.minimum(frequencies.value[shingles & np.uint64(COUNTERS - 1)], 65535).astype(np.uint16)
                rare = shingles[np.argsort(common, kind="stable")[:first]]
                entry = np.empty(first, _POSTING)
                entry["shingle"], entry["set"], entry["size"], entry["place"] = rare, name, size, np.arange(first)
                entries.append(entry)
            yield pack(keys, sets, sizes, entries)
    return run


def _possible(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether two entries of one list can belong to linked sets, by sizes and places."""
    m, n = a["size"].astype(np.int64), b["size"].astype(np.int64)
    left = np.minimum(m - a["place"], n - b["place"])
    return (a["set"] != b["set"]) & (100 * np.minimum(m, n) >= percent * np.maximum(m, n)) & (left >= _least_overlap(m, n, percent))


def _candidates(percent: int):
    """Pairs to compare from one part of the index, and the entries of lists too long to be done with them."""
    def run(messages: pd.DataFrame) -> pd.DataFrame:
        entries = np.concatenate([np.frombuffer(m, _POSTING) for m in messages.entries])
        entries = entries[np.argsort(entries["shingle"], kind="stable")]
        edge = np.flatnonzero(np.diff(entries["shingle"]) != 0) + 1
        lengths = np.diff([0, *edge, len(entries)])
        entries = entries[np.repeat(lengths > 1, lengths)]
        entries = np.unique(entries)  # an equal set of another batch has equal entries
        entries = entries[np.lexsort((entries["set"], entries["size"], entries["place"], entries["shingle"]))]
        starts = np.flatnonzero(np.diff(entries["shingle"], prepend=entries["shingle"][:1] + np.uint64(1)) != 0)
        lengths = np.diff([*starts, len(entries)]) if len(starts) else np.empty(0, np.int64)
        found = []
        for step in range(1, NEIGHBOURS + 1):
            a, b = entries[:-step], entries[step:]
            near = np.flatnonzero(a["shingle"] == b["shingle"])
            if not len(near):
                break
            near = near[_possible(a[near], b[near], percent)]
            found.append(np.stack([a["set"][near], b["set"][near]]))
        first = np.repeat(starts, lengths)
        long = np.repeat(lengths > NEIGHBOURS + 1, lengths)
        a, b = entries[first[long]], entries[long]
        star = _possible(a, b, percent)
        found.append(np.stack([a["set"][star], b["set"][star]]))
        pairs = np.sort(np.concatenate(found, axis=1), axis=0)
        pairs = np.unique(pairs, axis=1)
        rest = entries[long]
        return pd.DataFrame({
            "a": np.concatenate([pairs[0], rest["set"]]), "b": np.concatenate([pairs[1], (rest["shingle"] >> np.uint64(1)).astype(np.int64)]),
            "size": np.concatenate([np.zeros(pairs.shape[1], np.int64), rest["size"]]),
            "place": np.concatenate([np.zeros(pairs.shape[1], np.int64), rest["place"]])})
    return run


def _contents(sets: DataFrame, docs: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """The shingles of the given sets and their parities, each taken from one document that has the set."""
    chosen = few_or_shuffled(staged(members.join(sets.distinct(), "set").groupBy("set").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id"))["doc_id"].alias("key")), "chosen"))

    def shingles(batches):
        for some in (batch.slice(i, 500) for batch in released(batches) for i in range(0, batch.num_rows, 500)):
            rows = [(name.as_py(), shingle_set(text.as_py(), words)) for name, text in zip(some["set"], some["text"], strict=True)]
            rows = [(name, s) for name, s in rows if len(s) and _set_id(s) == name]
            yield pa.RecordBatch.from_arrays([
                pa.array([name for name, _ in rows], pa.int64()), pa.array([len(s) for _, s in rows], pa.int64()),
                pa.array([_parities(s) for _, s in rows], pa.list_(pa.int64())),
                pa.array([s.view(np.int64) for _, s in rows], pa.list_(pa.int64()))], names=["set", "size", "parities", "shingles"])

    return staged(docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("key"))).select("set", "text")
                  .mapInArrow(shingles, "set long, size long, parities array<long>, shingles array<long>"), "candidate_sets")


def _close(pairs: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """Drop pairs whose parities differ in more places than linked sets can have shingles apart.

    Every parity that differs needs a shingle that only one of the sets has, so no linked pair is lost.
    The longer table is folded once to fit the other; pairs of sizes too different for that stay.
    """
    def folded(parities: str, longs):
        half = F.size(parities) / 2
        return F.when(F.size(parities) > longs, F.zip_with(
            F.slice(parities, 1, half.cast("int")), F.slice(parities, half.cast("int") + 1, half.cast("int")),
            lambda x, y: x.bitwiseXOR(y))).otherwise(F.col(parities))

    left = contents.select(F.col("set").alias("a"), F.col("size").alias("m"), F.col("parities").alias("p"))
    right = contents.select(F.col("set").alias("b"), F.col("size").alias("n"), F.col("parities").alias("q"))
    longs = F.least(F.size("p"), F.size("q"))
    apart = F.aggregate(F.zip_with(folded("p", longs), folded("q", longs), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                        F.lit(0), lambda total, bits: total + bits)
    both = F.col("m") + F.col("n")
    return pairs.join(left, "a").join(right, "b").where(
        F.coalesce(apart, F.lit(0)) <= both - 2 * F.ceil(percent * both / (100 + percent))).select("a", "b")


def _linked(pairs: DataFrame, docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs of sets whose similarity reaches the threshold, counted exactly."""
    contents = _contents(pairs.select(F.explode(F.array("a", "b")).alias("set")), docs, members, words)
    close = few_or_shuffled(staged(_close(pairs, contents, percent), "close_pairs"))
    left = contents.select(F.col("set").alias("a"), F.col("shingles").alias("left"))
    right = contents.select(F.col("set").alias("b"), F.col("shingles").alias("right")).join(close.select("b"), "b", "left_semi")
    common = F.size(F.array_intersect("left", "right"))
    return staged(close.join(left, "a").join(right, "b").where(
        100 * common >= percent * (F.size("left") + F.size("right") - common)).select("a", "b"), "similar_sets")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: doc_id, n_shingles, component_id. The last is the smallest doc_id that
    links reach. Words are what ASCII white space separates, with A-Z lower-cased.
    A text with fewer than ``words`` words is one shingle. A null or blank
    text has none and is linked with nothing, so component_id is its own
    doc_id. Rows without doc_id take part and get the component_id of the others.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = shingle_frequencies(docs, words)
    expected = int(counts.sum()) * (100 - percent) // 100
    parts = max(shuffle_partitions(docs), -(-expected // PART_POSTINGS))
    frequencies = docs.sparkSession.sparkContext.broadcast(counts)
    index = staged(docs.mapInArrow(_postings(frequencies, parts, words, percent),
                                   "part int, entries binary, doc_ids array<long>, sets array<long>, sizes array<long>"), "shingle_index")
    members = (index.where("part < 0").select(F.explode(F.arrays_zip("doc_ids", "sets", "sizes")).alias("m"))
               .select(F.col("m.doc_ids").alias("doc_id"), F.col("m.sets").alias("set"), F.col("m.sizes").alias("n_shingles")))
    found = staged(index.where("part >= 0").select("part", "entries").groupBy("part")
                   .applyInPandas(_candidates(percent), "a long, b long, size long, place long"), "candidates")
    pairs = found.where("size = 0").select("a", "b").distinct()
    links = _linked(pairs, docs, members, words, percent)
    groups = connected_components(links)
    rest = found.where("size > 0").select(F.col("a").alias("set"), F.col("b").alias("shingle"), "size", "place")
    apart = staged(_apart(rest, groups, pairs, percent), "candidates")
    if not apart.isEmpty():
        more = _linked(apart, docs, members, words, percent)
        if not more.isEmpty():
            groups = connected_components(links.union(more))
    known = members.join(groups, F.col("set") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set").alias("component"))
    smallest = known.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return known.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def _apart(entries: DataFrame, groups: DataFrame, done: DataFrame, percent: int) -> DataFrame:
    """Possible pairs of long lists whose sets are in different components so far and were not compared yet."""
    known = entries.join(groups, F.col("set") == F.col("node"), "left").select(
        "set", "shingle", "size", "place", F.coalesce("component", "set").alias("component"))
    mixed = known.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    known = known.join(mixed.select("shingle"), "shingle", "left_semi")
    x, y = known.alias("x"), known.alias("y")
    least = F.ceil(percent * (F.col("x.size") + F.col("y.size")) / (100 + percent))
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.set") < F.col("y.set"))
                   & (F.col("x.component") != F.col("y.component"))
                   & (100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size"))
                   & (F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place")) >= least))
    return pairs.select(F.col("x.set").alias("a"), F.col("y.set").alias("b")).distinct().join(done, ["a", "b"], "left_anti")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, similarity of 0.85 or more."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"), words=4, percent=85)
