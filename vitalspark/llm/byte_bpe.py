"""Byte-level BPE: encoding with a queue of merge ranks, and decoding.

The queue serves many pre-tokens at once, or one very long one. A bucket for
each merge rank holds positions of a linked list of symbols. A bitmap in levels says which
buckets have entries, so the lowest rank is found with a few find-first-set
steps. Entries whose pair has changed since are skipped when they come up.
The work for a pre-token of n bytes is O(n log n).
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.pieces import PieceCache
from vitalspark.llm.staging import released

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Coarser than PATTERN: every match of it is a whole number of matches of PATTERN.
_COARSE = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

#: A worker forgets merged words when it has so many.
WORDS = 300_000


class RankQueue:
    """Positions in one bucket for each rank, and a bitmap in levels of the buckets in use."""

    def __init__(self, ranks: int) -> None:
        self.buckets: list[list[int]] = [[] for _ in range(ranks)]
        self.levels = [[0] * (-(-ranks // 64))]
        while len(self.levels[-1]) > 1:
            self.levels.append([0] * (-(-len(self.levels[-1]) // 64)))

    def fill(self, rank: int) -> None:
        """Note that the bucket of this rank is in use."""
        for level in self.levels:
            rank, bit = rank >> 6, 1 << (rank & 63)
            level[rank] |= bit

    def clear(self, rank: int) -> None:
        """Note that the bucket of this rank is empty."""
        for level in self.levels:
            rank, bit = rank >> 6, 1 << (rank & 63)
            level[rank] &= ~bit
            if level[rank]:
                break

    def lowest(self) -> int | None:
        """The lowest rank whose bucket is in use."""
        rank = 0
        for level in reversed(self.levels):
            word = level[rank]
            if not word:
                return None
            rank = rank << 6 | (word & -word).bit_length() - 1
        return rank


class ByteBPE:
    """A vocabulary of byte strings with merge ranks; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.size = max(ranks.values()) + 1
        self.bytes = [b""] * self.size
        for token, rank in ranks.items():
            self.bytes[rank] = token
        self.single = [ranks[bytes([b])] for b in range(256)]
        self.pairs = {(ranks[t[:i]] * self.size + ranks[t[i:]]): rank for t, rank in ranks.items()
                      for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.queue = RankQueue(self.size)
        self.pattern = regex.compile(PATTERN)
        self.words: dict[str, list[int]] = {}
        self.cache = PieceCache(_COARSE.findall, self._pieces)

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """Ids of each word by itself: the lowest rank merges first, the leftmost pair of it before others."""
        size, queue, single, get = self.size, self.queue, self.single, self.pairs.get
        buckets, fill = queue.buckets, queue.fill
        symbols: list[int] = []
        starts = []
        for word in words:
            starts.append(len(symbols))
            symbols += map(single.__getitem__, word)
            symbols.append(-size * size)  # no pair crosses it
        count = len(symbols)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        rank_at = [get(a * size + b, -1) for a, b in pairwise(symbols)] + [-1]
        for i, rank in enumerate(rank_at):
            if rank >= 0:
                if not buckets[rank]:
                    fill(rank)
                buckets[rank].append(i)
        while (rank := queue.lowest()) is not None:
            bucket = buckets[rank]
            bucket.sort(reverse=True)  # the leftmost pair comes off the end first
            lower = False
            while bucket and not lower:
                i = bucket.pop()
                if rank_at[i] != rank:
                    continue
                j = after[i]
                k = after[j]
                symbols[i], after[i], before[k], rank_at[j] = rank, k, i, -1
                new = rank_at[i] = get(rank * size + symbols[k], -1)
                if new >= 0:
                    if not buckets[new]:
                        fill(new)
                    buckets[new].append(i)
                    lower = new < rank
                h = before[i]
                if h >= 0:
                    new = rank_at[h] = get(symbols[h] * size + rank, -1)
                    if new >= 0:
                        if not buckets[new]:
                            fill(new)
                        buckets[new].append(h)
                        lower = lower or new < rank
            if not bucket:
                queue.clear(rank)
        out = []
        for i in starts:
            ids = []
            while symbols[i] >= 0:
                ids.append(symbols[i])
                i = after[i]
            out.append(ids)
        return out

    def _pieces(self, pieces: list[str]) -> list[list[int]]:
        split = [self.pattern.findall(piece) for piece in pieces]
        if len(self.words) >= WORDS:
            self.words.clear()
        ids = self.words
        new = [word for word in dict.fromkeys(word for part in split for word in part) if word not in ids]
        ids.update(zip(new, self.merge([w.encode() for w in new]), strict=True))
        return [[i for word in part for i in ids[word]] for part in split]

    def encode(self, texts: list[str]):
        """The ids of each text."""
        return self.cache.texts(texts)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def load_ranks(lines: bytes) -> ByteBPE:
    """A vocabulary from the lines of a rank file: base64 of a token, a space, its rank."""
    return ByteBPE({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())})


@lru_cache(maxsize=1)
def _counter(lines: bytes) -> tiktoken.Encoding:
    """The same vocabulary for counts alone, for which a compiled tokenizer is cheaper."""
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
    return tiktoken.Encoding("counter", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode_digests(text, ranks_file: str, spark: SparkSession):
    """Column with the token count and digests of the ids and of the bytes decoded from them."""
    with open(ranks_file, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load_ranks(ranks.value)
        kinds = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
        for texts in released(batches):
            found = [(len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest())
                     for ids in bpe.encode(t.as_py() or "" for t in texts)]
            yield pa.StructArray.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate(kinds.values())], names=list(kinds))

    return digests(text)


def count_tokens(text, ranks_file: str, spark: SparkSession):
    """Column with the number of tokens of each text, one at least."""
    with open(ranks_file, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _counter(ranks.value)
        for texts in released(batches):
            yield pa.array([max(1, len(encoding.encode_ordinary(t.as_py() or ""))) for t in texts], pa.int64())

    return counts(text)


def encode_texts(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Encode the text of every row: adds ``ids``, an array of token ids.

    A null text counts as empty and gets no ids. A column named ids is
    replaced; all others, null or repeated keys included, pass through.
    """
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load_ranks(ranks.value)
        for texts in released(batches):
            ids = list(bpe.encode(t.as_py() or "" for t in texts))
            flat = np.concatenate([np.empty(0, np.uint32), *ids]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(flat))

    return docs.withColumn("ids", encoded("text"))


def decode_texts(tokens: DataFrame, ranks_file: str) -> DataFrame:
    """Turn the token ids of every row back into text: adds ``text``; null ids give a null text."""
    with open(ranks_file, "rb") as file:
        ranks = tokens.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        bpe = load_ranks(ranks.value)
        return pa.array([bpe.decode(x.values.to_numpy()).decode(errors="replace") if x.is_valid else None for x in ids], pa.string())

    return tokens.withColumn("text", decoded("ids"))


def document_byte_tokens(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select("doc_id", encode_digests("text", ranks_file, spark).alias("encoded")).select("doc_id", "encoded.*")
