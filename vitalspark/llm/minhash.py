"""Near-duplicate documents by one-permutation MinHash.

1. One hash for each shingle serves a whole signature: its range is cut into bins, and each bin keeps its smallest
   hash. An empty bin takes the value of another, found along an order of bins that is random but the same for all documents.
2. Signatures are cut into bands. Sets that agree in a band meet in a bucket.
3. In each bucket all sets are paired with one of them, its centre, so a bucket costs as many pairs as it has sets.
4. Pairs are confirmed on their full sets.
5. Where the sets of a bucket are then still in several components, those sets are joined exactly: similar ones share
   one of their rarest shingles, at places that leave room for the overlap they need. So no bucket is capped and no link in it is lost.

Documents with the same set are one set from the start, so any number of copies costs one entry.
A pair of sets shares no bucket with a probability of about one in a million at a similarity of 0.85, one in 14,000 at 0.8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.components import connected_components
from vitalspark.llm.shingle_join import shingle_set
from vitalspark.llm.staging import few_or_shuffled, staged

BANDS, ROWS = 24, 5
BINS = BANDS * ROWS
_EDGES = np.array([(i << 64) // BINS for i in range(BINS)] + [(1 << 64) - 1], dtype=np.uint64)
_ORDERS = np.argsort(np.random.default_rng(1).random((BINS, BINS)), axis=1)
_ODD = np.random.default_rng(2).integers(1 << 62, size=(BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCH = "row long, doc_id long, text_hash long, size int, low long, high long, bands array<long>"


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin; ``shingles`` are sorted, distinct and not empty."""
    at = np.searchsorted(shingles, _EDGES)
    at[-1] = len(shingles)
    filled = at[:-1] < at[1:]
    values = shingles[np.minimum(at[:-1], len(shingles) - 1)]
    empty = np.flatnonzero(~filled)
    order = _ORDERS[empty]
    values[empty] = values[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
    return values


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket key for each band of the signature."""
    mixed = signature(shingles).reshape(BANDS, ROWS)
    mixed = ((mixed ^ (mixed >> np.uint64(31))) * _ODD).sum(axis=1, dtype=np.uint64)
    return ((mixed ^ (mixed >> np.uint64(32))) * _ODD[:, 0]).view(np.int64)


def _sketches(words: int):
    """Size, name and bands of each document's set; bands only where a batch has the set for the first time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            sizes, names, bands, seen = [], [], [], set()
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), words)
                name = xxhash.xxh3_128_intdigest(shingles.tobytes())
                sizes.append(len(shingles))
                names.append(name)
                bands.append(band_keys(shingles) if len(shingles) and name not in seen else None)
                seen.add(name)
            names = np.array([(n & (1 << 64) - 1, n >> 64) for n in names], np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(row, row + batch.num_rows)), batch["doc_id"], batch["text_hash"], pa.array(sizes, pa.int32()),
                pa.array(names[:, 0]), pa.array(names[:, 1]), pa.array(bands, pa.list_(pa.int64()))],
                names=["row", "doc_id", "text_hash", "size", "low", "high", "bands"])
            row += batch.num_rows
    return run


def _least_overlap(both: str, percent: int):
    """The fewest common shingles of linked sets with so many shingles in both."""
    return F.ceil(percent * F.expr(both) / (100 + percent))


def _full_sets(nodes: DataFrame, docs: DataFrame, sets: DataFrame, words: int) -> DataFrame:
    """The shingles of the given sets, each from a document that has it."""
    chosen = few_or_shuffled(staged(sets.join(nodes.distinct(), "node").select(
        "node", F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")), "chosen_sets"))

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in (batch.slice(i, 500) for batch in batches for i in range(0, batch.num_rows, 500)):
            yield pa.RecordBatch.from_arrays([some["node"], pa.array(
                [shingle_set(t.as_py(), words).view(np.int64) for t in some["text"]], pa.list_(pa.int64()))], names=["node", "shingles"])

    texts = docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))).select("node", "text")
    # A row that repeats gives its set several times.
    return staged(texts.mapInArrow(shingles, "node long, shingles array<long>").groupBy("node").agg(
        F.any_value("shingles").alias("shingles")), "full_sets")


def _confirmed(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose similarity reaches the threshold, counted on their full sets."""
    common = F.size(F.array_intersect("left", "right"))
    return staged(pairs.join(full.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
                  .join(full.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
                  .where(100 * common >= percent * (F.size("left") + F.size("right") - common)).select("a", "b"), "near_links")


def _star_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Each set of a bucket with the bucket's first one."""
    centres = entries.groupBy("bucket").agg(F.min(F.struct("node", "size")).alias("centre"))
    return (entries.join(centres, "bucket").select(F.col("centre.node").alias("a"), F.col("node").alias("b"), F.col("centre.size").alias("m"), "size")
            .where((F.col("a") < F.col("b")) & (F.least("m", "size") >= _least_overlap("m + size", percent))).select("a", "b").distinct())


def _pairs_left(entries: DataFrame, groups: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The possible pairs among sets that share a bucket with a set of another component."""
    known = entries.join(groups, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    open_buckets = known.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = staged(known.join(open_buckets, "bucket").select("node", "component").distinct(), "sets_apart")
    shingles = full.join(apart, "node").select("node", "component", F.size("shingles").alias("m"), F.explode("shingles").alias("shingle"))
    common = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    index = staged(shingles.join(common, "shingle").groupBy("node", "component", "m").agg(F.collect_list(F.struct("n", "shingle")).alias("all"))
                   .select("node", "component", "m", F.posexplode(F.slice(F.sort_array("all"), 1, F.expr(
                       f"m - cast(ceil({percent} * m / 100) AS int) + 1"))).alias("place", "entry"))
                   .where("entry.n > 1").select("entry.shingle", "node", "component", "m", "place"), "rarest_shingles")
    lists = index.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("m").alias("least")).where("low < high")
    index = index.join(lists, "shingle").where(F.col("m") - F.col("place") >= _least_overlap("m + least", percent)).select(
        "shingle", "node", "component", "m", "place")
    other = index.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("node", "component", "m", "place")))
    return (index.join(other, "shingle").where("node < other_node AND component <> other_component").where(
        F.expr("least(m - place, other_m - other_place)") >= _least_overlap("m + other_m", percent))
        .select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct())


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by links between sets of word shingles with a Jaccard similarity of ``percent`` or more.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row: doc_id, n_shingles, component_id
    (the smallest doc_id that links reach) and kept (whether that is its own). Words are what ASCII white space separates, with A-Z
    lower-cased. A text with fewer than ``words`` words is one shingle. A null or blank text has none and is linked with nothing.
    Rows without doc_id take part; alone among themselves they have no component_id and all are kept. No rows give no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    sketches = staged(docs.mapInArrow(_sketches(words), _SKETCH), "sketches")
    first = sketches.where("size > 0").groupBy("low", "high").agg(F.min("row").alias("node"))
    members = staged(sketches.join(first, ["low", "high"], "left").select(
        "doc_id", "text_hash", "size", F.when(F.col("size") > 0, F.col("node")).alias("node"),
        F.when(F.col("row") == F.col("node"), F.col("bands")).alias("bands")), "set_members")
    sets = members.where("bands IS NOT NULL")
    buckets = sets.select("node", "size", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    entries = staged(buckets.join(shared, "bucket"), "bucket_entries")
    full = _full_sets(entries.select("node"), docs, sets, words)
    links = _confirmed(_star_pairs(entries, percent), full, percent)
    groups = connected_components(links)
    more = _confirmed(_pairs_left(entries, groups, full, percent), full, percent)
    if not more.isEmpty():
        groups = connected_components(links.union(more))
    known = members.join(groups, "node", "left").select("doc_id", "size", F.coalesce("component", "node").alias("component"))
    smallest = known.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    found = known.join(smallest, "component", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all documents: five-word shingles, similarity of 0.85 or more."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), percent=85)
