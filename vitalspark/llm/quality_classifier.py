"""Quality scores by a vote of the nearest labelled documents in a latent-semantic space.

Documents are described by how often each pair of neighbouring bytes occurs
in them and how often a word follows itself, weighted by how telling that is. A truncated singular value
decomposition of the labelled examples gives the latent space. The examples' vectors are few and
of fixed size, so every task gets them all, and the similarity of a document to
each example is computed exactly, in blocks of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes by kind: each letter a-z, capitals, digits, space, line break, ASCII marks in groups, other bytes by their high bits.
_KINDS = np.full(256, 63, dtype=np.int64)
_KINDS[ord("a"):ord("z") + 1] = np.arange(26)
_KINDS[ord("A"):ord("Z") + 1] = 26
_KINDS[ord("0"):ord("9") + 1] = 27
for _i, _group in enumerate((b" \t", b"\n\r", b".,;:", b"!?", b"'\"-()", b"#$%&*+=@^~", b"|<>[]{}/\\_`")):
    _KINDS[list(_group)] = 28 + _i
_KINDS[128:] = 35 + (np.arange(128) >> 3)
PAIRS = 64 * 64
#: One more count: bytes in words that are the same as the word before.
TERMS = PAIRS + 1
#: Documents whose similarities to all examples are held at once.
BLOCK = 256


def term_counts(text: str | None) -> np.ndarray:
    """How often each pair of neighbouring kinds of byte occurs in a text, and about how many bytes are in words that repeat the word before."""
    raw = (text or "").encode()
    kinds = _KINDS[np.frombuffer(raw, np.uint8)]
    counts = np.bincount(kinds[:-1] * 64 + kinds[1:], minlength=TERMS)
    words = raw.split()
    counts[PAIRS] = sum(map(eq, words, islice(words, 1, None))) * len(raw) // max(1, len(words))
    return counts


def _weigh(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Square roots of the pairs' shares, so that text length does not matter, times their rarity."""
    shares = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)
    return shares * rarity


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _main_axes(rows: np.ndarray, dimensions: int, passes: int = 6) -> np.ndarray:
    """The leading right singular vectors of a matrix, by subspace iteration from a fixed start."""
    axes = np.random.default_rng(0).standard_normal((rows.shape[1], dimensions + 16)).astype(np.float32)
    for _ in range(passes):
        axes, _ = np.linalg.qr(rows.T @ (rows @ axes))
    _, _, turn = np.linalg.svd(rows @ axes, full_matrices=False)
    return np.ascontiguousarray((axes @ turn.T)[:, :dimensions])


@dataclass
class NeighbourVote:
    """Labelled examples in latent space, and what takes a text there."""

    rarity: np.ndarray
    axes: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: float
    prior: float

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray, dimensions: int = 32, neighbours: int = 15,
            sharpness: float = 20.0) -> NeighbourVote:
        """Fit the latent space to the pair counts of labelled texts."""
        rarity = np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)) + 1).astype(np.float32)
        rows = _weigh(counts, rarity)
        axes = _main_axes(rows, dimensions)
        return cls(rarity, axes, _unit(rows @ axes), labels.astype(np.float32), min(neighbours, len(labels)), sharpness,
                   float(labels.mean()))

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest examples, each weighted by its similarity."""
        near = _unit(_weigh(counts, self.rarity) @ self.axes) @ self.examples.T
        at = np.argpartition(near, -self.neighbours, axis=1)[:, -self.neighbours:]
        weights = np.exp(self.sharpness * (np.take_along_axis(near, at, axis=1) - 1))
        scores = (weights * self.labels[at]).sum(axis=1) / weights.sum(axis=1)
        return np.where(counts.sum(axis=1) > 0, scores, self.prior).astype(float)


def fit_quality(docs: DataFrame, labels: DataFrame, max_examples: int = 4000) -> NeighbourVote:
    """Fit on documents with a label whose crc32(doc_id) is not divisible by 5; the others are held out.

    At most ``max_examples`` are used, chosen by a hash of doc_id. If there are more labels, the rest is left out.
    Rows without doc_id, text or label are no examples. Without any example, fitting fails.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [np.minimum(term_counts(t.as_py()), 1 << 30).astype("<i4").tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(counts, pa.binary())], names=["label", "counts"])

    marked = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL AND NOT " + HELD_OUT)
              .groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))
    rows = (docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(marked), "doc_id")
            .select("label", "text").mapInArrow(describe, "label double, counts binary").collect())
    if not rows:
        raise ValueError("no labelled documents to learn from")
    order = sorted(rows)  # the same model however the rows arrive
    return NeighbourVote.fit(np.stack([np.frombuffer(r.counts, "<i4") for r in order]), np.array([r.label for r in order]))


#: Documents that are never learned from.
HELD_OUT = "crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 5 = 0"


def quality_score(text, model: NeighbourVote, spark: SparkSession):
    """Column with a score from 0 to 1 for each text; a null or empty text gets the share of label 1 among the examples."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [shared.value.score(np.stack([term_counts(t.as_py()) for t in texts[i:i + BLOCK]]))
                 for i in range(0, len(texts), BLOCK)]
        del texts
        pa.default_memory_pool().release_unused()
        return pa.array(np.concatenate([np.empty(0), *found]))

    return score(text)


def good_documents(spark: SparkSession, docs: DataFrame, folder: str, threshold: float = 0.3) -> DataFrame:
    """The documents whose quality score reaches the threshold, with all their columns; labels are in ``folder``."""
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality_score("text", model, spark) >= threshold)


def document_quality(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document: doc_id, held_out, score, predicted."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.select("doc_id", F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out"),
                       quality_score("text", model, spark).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
