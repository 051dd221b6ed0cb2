"""Exact duplicates by an exchange of compressed fingerprints.

Only fingerprints travel for all documents; whole texts are shuffled for
suspects alone:

1. Each block of rows sends every owner of a fingerprint range its sorted,
   distinct fingerprints as one Rice-Golomb coded message.
2. The owner answers each message with a bitmap of the fingerprints that some
   other block has sent too.
3. Blocks turn bitmaps, and repeats of their own, into suspect documents.
4. Suspects are compared byte by byte, by grouping on the text itself.

A text with any number of copies counts once in each block's message, so a
very frequent text is no larger for its owner than a rare one. Grouping on
the text adds up copies before the shuffle, and the final join on the digest is
left to adaptive execution, which splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm import golomb
from vitalspark.llm.staging import shuffle_partitions, staged

FINGERPRINT_BITS = 48
BLOCK_ROWS = 1 << 17
OWNER_ROWS = 1 << 20

_BLOCKS = "block long, owner int, rice int, n_distinct int, message binary, n_rows int, firsts binary, doc_ids array<long>"


def _blocks(owners: int):
    """Code the fingerprints of each block of rows, one message for each owner."""
    def messages(block: int, ids: pa.Array, prints: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(prints, kind="stable")
        prints = prints[order]
        owner = ((prints >> 24) * owners) >> (FINGERPRINT_BITS - 24)
        cuts = np.flatnonzero(np.diff(owner, prepend=-1))
        rows = []
        for start, stop in zip(cuts, [*cuts[1:], len(prints)], strict=True):
            part = prints[start:stop]
            firsts = np.diff(part, prepend=-1) != 0
            distinct = part[firsts]
            rice, message = golomb.encode(distinct, (1 << FINGERPRINT_BITS) // owners)
            rows.append((block, int(owner[start]), rice, len(distinct), message, len(part), np.packbits(firsts).tobytes()))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
            pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.int32(), pa.binary()), strict=True)]
        lists = pa.ListArray.from_arrays(pa.array([*cuts, len(prints)], pa.int32()), ids.take(pa.array(order)))
        return pa.RecordBatch.from_arrays([*columns, lists], names=[
            "block", "owner", "rice", "n_distinct", "message", "n_rows", "firsts", "doc_ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        held: list[pa.RecordBatch] = []

        def flush() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            ids = table.column(0).combine_chunks()
            ids = ids.combine_chunks() if isinstance(ids, pa.ChunkedArray) else ids
            return messages(block, ids, table.column(1).to_numpy())

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.num_rows for b in held) >= BLOCK_ROWS:
                yield flush()
                held, block = [], block + 1
        if held:
            yield flush()
    return run


def _answer(messages: pd.DataFrame) -> pd.DataFrame:
    """For each message of one owner, mark the fingerprints that another block has sent too."""
    sets = [golomb.decode(*m) for m in zip(messages.rice, messages.n_distinct, messages.message, strict=True)]
    values, counts = np.unique(np.concatenate(sets), return_counts=True)
    shared = values[counts > 1]
    marks = [np.packbits(np.isin(s, shared, assume_unique=True)).tobytes() for s in sets]
    return pd.DataFrame({"block": messages.block, "owner": messages.owner, "shared": marks})


def _suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents behind marked fingerprints and behind repeats within a block."""
    for batch in batches:
        for row in range(batch.num_rows):
            n_rows, n_distinct = batch["n_rows"][row].as_py(), batch["n_distinct"][row].as_py()
            firsts = np.unpackbits(np.frombuffer(batch["firsts"][row].as_py(), np.uint8))[:n_rows]
            shared = np.unpackbits(np.frombuffer(batch["shared"][row].as_py(), np.uint8))[:n_distinct]
            group = np.cumsum(firsts) - 1
            marked = (shared.astype(bool) | (np.bincount(group) > 1))[group]
            yield pa.RecordBatch.from_arrays([batch["doc_ids"][row].values.filter(pa.array(marked))], names=["doc_id"])


def duplicate_suspects(docs: DataFrame) -> DataFrame:
    """doc_id of every document whose text may have a copy; documents with a copy are never missing."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.shiftrightunsigned(
        F.xxhash64(F.coalesce("text", F.lit(""))), 64 - FINGERPRINT_BITS).alias("print"))
    owners = max(shuffle_partitions(docs), -(-docs.count() // OWNER_ROWS))
    blocks = staged(rows.mapInArrow(_blocks(owners), _BLOCKS), "fingerprints")
    answers = (blocks.select("block", "owner", "rice", "n_distinct", "message")
               .groupBy("owner").applyInPandas(_answer, "block long, owner int, shared binary"))
    return (blocks.select("block", "owner", "n_rows", "n_distinct", "firsts", "doc_ids")
            .join(answers, ["block", "owner"]).mapInArrow(_suspects, "doc_id long"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents with identical texts and keep the one with the largest doc_id.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: doc_id, keep_id, group_size, kept, text_sha256. A null text
    counts as empty, and empty texts are copies of each other. A doc_id that
    repeats with the same text is marked alike on each of its rows; rows without doc_id
    are kept only if no row of their group has one. No rows give no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    suspects = staged(duplicate_suspects(docs), "duplicate_suspects").withColumnRenamed("doc_id", "suspect_id")
    groups = (texts.join(suspects, F.col("doc_id").eqNullSafe(F.col("suspect_id")), "left_semi")
              .groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1")
              .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size", F.lit(True).alias("grouped")))
    return (texts.select("doc_id", F.sha2("text", 256).alias("text_sha256")).join(groups, "text_sha256", "left")
            .select("doc_id", F.when(F.col("grouped"), F.col("keep_id")).otherwise(F.col("doc_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), "text_sha256", "grouped")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Copies among all documents: which one stays and how large its group is."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
