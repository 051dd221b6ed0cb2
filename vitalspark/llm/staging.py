"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.session import fresh_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table once and read it back, so that a lost executor costs no recomputation of its input."""
    path = fresh_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions, the least number of parts to deal work into."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def few_or_shuffled(keys: DataFrame, most: int = 1_000_000) -> DataFrame:
    """A written table of keys to select rows with: sent to every task if it has ``most`` rows or fewer, else joined by a shuffle."""
    return F.broadcast(keys) if keys.count() <= most else keys


def released[T: (pa.RecordBatch, pa.Array)](batches: Iterator[T]) -> Iterator[T]:
    """Hand on Arrow batches and give the memory of those done back to the system, which a reused worker would else keep."""
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()
