"""Prepare a text corpus for training: filter, deduplicate, mix and tokenise.

``run(spark, folder)`` takes the documents table of a folder through all
stages. Each stage takes (spark, docs, folder), works on all that the stage before kept, and is
written and read again before the next.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.byte_bpe import encode_texts
from vitalspark.llm.exact_dedup import exact_duplicates
from vitalspark.llm.mixing import in_mix_order, mixed_documents
from vitalspark.llm.quality_classifier import good_documents
from vitalspark.llm.shingle_join import similar_documents
from vitalspark.llm.staging import few_or_shuffled, staged


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(spark, docs, folder)


def _numbered(docs: DataFrame, key: str) -> DataFrame:
    """Add a unique number to every row, made of its file's number and its place in the file.

    It stays the same however often the rows are read, so documents that lie in files are not written again to
    fix it. Documents that are not just read from files are written first.
    """
    if not docs._jdf.queryExecution().analyzed().children().isEmpty() or not docs.inputFiles():
        docs = staged(docs, "documents")
    place = docs.metadataColumn("_metadata")
    files = staged(docs.select(place["file_path"].alias(f"{key}_file")).distinct().coalesce(1)
                   .withColumn(f"{key}_number", F.monotonically_increasing_id()), "document_files")
    rows = docs.select("*", place["file_path"].alias(f"{key}_file"), place["row_index"].alias(f"{key}_row"))
    return rows.join(F.broadcast(files), f"{key}_file").select(
        *docs.columns, (F.shiftleft(f"{key}_number", 36) + F.col(f"{key}_row")).alias(key))


def _one_of_each(docs: DataFrame, groups_of: Callable[[DataFrame], DataFrame], survivor: Callable[[Column, Column], Column]) -> DataFrame:
    """Keep one row of each group.

    Rows are told apart by a number of their own, since a doc_id may be missing or occur more than once. ``groups_of``
    gets rows with that key as ``doc_id`` and returns them with a ``group``; ``survivor`` chooses a key by doc_id and key.
    """
    key = next(f"row_key{'_' * i}" for i in range(len(docs.columns) + 1) if f"row_key{'_' * i}" not in docs.columns)
    keyed = _numbered(docs, key)
    groups = groups_of(keyed.select(F.col(key).alias("doc_id"), "text")).select(F.col("doc_id").alias(key), "group")
    members = staged(groups.join(keyed.select(key, "doc_id"), key), "group_members")
    kept = members.groupBy("group").agg(survivor(F.col("doc_id"), F.col(key)).alias(key)).select(key)
    dropped = few_or_shuffled(staged(members.select(key).join(kept, key, "left_anti"), "dropped"))
    return keyed.join(dropped, key, "left_anti").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with identical texts, the one with the largest doc_id."""
    return _one_of_each(docs, lambda rows: exact_duplicates(rows).withColumnRenamed("keep_id", "group"),
                        lambda doc_id, key: F.max(F.struct(doc_id.alias("id"), key.alias("key")))["key"])


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest doc_id: five-word shingles, similarity of 0.8 or more."""
    return _one_of_each(docs, lambda rows: similar_documents(rows).withColumnRenamed("component_id", "group"),
                        lambda doc_id, key: F.min(F.struct(doc_id.isNull().alias("none"), doc_id.alias("id"), key.alias("key")))["key"])


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources to even out the mix, and put all in its order; none is lost."""
    return mixed_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, in the order of the mix if there is one; the rank file is in the folder TOKENIZER_DIR."""
    order = [c for c in ("epoch", "block", "place") if c in docs.columns]
    docs = in_mix_order(docs) if {"block", "place"} <= set(order) else docs
    encoded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", "source", "ids", F.size("ids").alias("n_tokens"), *order)


STAGES = [
    ("quality", keep_good),
    ("exact_copies", drop_copies),
    ("near_duplicates", drop_similar),
    ("mix", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents of ``folder`` through all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
