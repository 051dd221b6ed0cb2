"""Token ids in flat binary files that can be mapped into memory.

The documents are written in the order of doc_id. Each partition makes three files:

* ``N.ids``: token ids, one after the other, as little-endian unsigned 16-bit
  integers, or 32-bit ones if the vocabulary needs them;
* ``N.offsets``: where each document starts in ``N.ids``, and the end of the
  last, as little-endian unsigned 64-bit integers;
* ``N.docs``: doc_id of each document, as little-endian signed 64-bit integers.

A manifest table lists the files in order with ``base``, the number of ids
before each; bases are prefix sums over partitions.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from vitalspark.llm.pieces import PieceCache
from vitalspark.llm.staging import shuffle_partitions, staged
from vitalspark.session import fresh_path

_MANIFEST = pa.schema([("part", pa.int32()), ("file", pa.string()), ("n_docs", pa.int64()), ("n_ids", pa.int64())])
#: What a missing doc_id is in a file.
NO_ID = -(1 << 63)
#: Texts to a file, about.
FILE_TEXTS = 1 << 16


@lru_cache(maxsize=2)
def _cache(definition: str) -> PieceCache:
    """A tokenizer that drops white space, so that words between ASCII white space can be encoded one by one."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)

    def encode(words: list[bytes]) -> Iterator[list[int]]:
        for i in range(0, len(words), 10_000):
            some = [w.decode() for w in words[i:i + 10_000]]
            yield from (e.ids for e in tokenizer.encode_batch_fast(some, add_special_tokens=False))

    return PieceCache(lambda text: text.encode().split(), encode)


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def _write(folder: str, definition, end_id: int | None, width: str):
    """Encode a partition and write its files; a repeated attempt writes files of its own, and the manifest names those that count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex[:8]}"
        store, base = _store(folder)
        ends, keys, total = [0], [], 0
        tail = np.array([] if end_id is None else [end_id], dtype=width)
        with store.open_output_stream(f"{base}/{name}.ids") as out:
            for batch in batches:
                keys += [NO_ID if k is None else k for k in batch["doc_id"].to_pylist()]
                for ids in _cache(definition.value).texts(t.as_py() or "" for t in batch["text"]):
                    out.write(ids.astype(width).tobytes() + tail.tobytes())
                    total += len(ids) + len(tail)
                    ends.append(total)
        for kind, values in (("offsets", np.array(ends, "<u8")), ("docs", np.array(keys, "<i8"))):
            with store.open_output_stream(f"{base}/{name}.{kind}") as out:
                out.write(values.tobytes())
        yield pa.RecordBatch.from_pylist([{"part": part, "file": f"{folder}/{name}", "n_docs": len(keys), "n_ids": total}], _MANIFEST)
    return run


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int | None = None) -> DataFrame:
    """Encode the text of every row and write the ids to ``folder``, which all executors must reach.

    ``definition`` is the JSON text of a tokenizer that drops white space.
    ``end_id`` is appended to each document. A null or empty text has no other ids. Rows without doc_id come
    first; equal doc_ids follow each other. Other columns are ignored. Returns the manifest: part, file, n_docs,
    n_ids, base. An empty table gives an empty manifest or files without documents.
    """
    from tokenizers import Tokenizer

    width = "<u2" if max(Tokenizer.from_str(definition).get_vocab_size(), end_id or 0) < 1 << 16 else "<u4"
    parts = max(shuffle_partitions(docs), -(-docs.count() // FILE_TEXTS))
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    _store(folder)[0].create_dir(_store(folder)[1], recursive=True)
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    manifest = staged(ordered.mapInArrow(_write(folder, shared, end_id, width), "part int, file string, n_docs long, n_ids long"), "token_manifest")
    return manifest.withColumn("base", F.coalesce(
        F.sum("n_ids").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).cast("long"))


def _map(path: str, kind: str) -> np.ndarray:
    """A file's numbers, mapped into memory where the file system allows it."""
    store, path = _store(path)
    size = store.get_file_info(path).size
    if not size:
        return np.empty(0, kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype=kind, mode="r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), kind)


def read_token_files(manifest: DataFrame) -> DataFrame:
    """One row for each document in the files: doc_id, start (ids before it in all files), ids."""
    return _read(manifest, "ids array<long>", lambda ids: ids.astype(np.int64), pa.list_(pa.int64()))


def _read(manifest: DataFrame, column: str, value, kind: pa.DataType) -> DataFrame:
    name = column.split()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                offsets, keys = _map(f"{file['file']}.offsets", "<u8").astype(np.int64), _map(f"{file['file']}.docs", "<i8")
                size = _store(f"{file['file']}.ids")
                wide = size[0].get_file_info(size[1]).size > 2 * file["n_ids"]
                ids = _map(f"{file['file']}.ids", "<u4" if wide else "<u2")
                for i in range(0, len(keys), 1000):
                    ends = offsets[i:i + 1001]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([None if k == NO_ID else k for k in keys[i:i + 1000].tolist()], pa.int64()),
                        pa.array(ends[:-1] + file["base"]), pa.array(np.diff(ends)),
                        pa.array([value(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], kind)],
                        names=["doc_id", "start", "n_tokens", name])

    parts = shuffle_partitions(manifest)
    return manifest.repartition(parts, "part").mapInArrow(run, f"doc_id long, start long, n_tokens long, {column}")


def token_file_digests(manifest: DataFrame) -> DataFrame:
    """For each document in the files its place, length and the CRC-32 of its ids as unsigned 32-bit integers."""
    return _read(manifest, "ids_crc32 long", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), pa.int64())


def document_token_files(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the tokens of all documents, each closed with id 2, and report what the files hold."""
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return token_file_digests(write_token_files(docs, fresh_path(spark, "llm", "tokens"), definition, end_id=2))
