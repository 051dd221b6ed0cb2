"""Align the tokens of two tokenizers by the bytes that they cover.

Tokenizer A is a byte-level BPE, B a sentencepiece model. Two tokens are linked where their bytes overlap; where tokens of both end
at the same byte, the text is cut into groups.

The documents of a batch are merged in lockstep: the token ends of all of them lie in two NumPy arrays, and one state vector
holds a pointer into each array for every stretch of a document. Each step emits a link for every stretch, and a cut where both tokens end,
then moves on the pointers of the tokens that end first and drops the stretches that are done. Documents start in many stretches of equal
length, so a long one takes no more steps than a short one.

To count in how many documents a pair of ids is linked, documents are written in blocks, followed by the pairs of each block. Pairs are
added up over blocks, and each block gets back the counts of its own. Documents and pairs are rows of their own, and a task holds one block at
a time, so the memory that it takes does not depend on the number of documents.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.byte_bpe import PATTERN
from vitalspark.llm.staging import released, shuffle_partitions, staged

STRETCH = 128
CHUNK_CHARS = 1 << 20
BLOCK_PAIRS = 1 << 20
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
SENT_ROWS = 1 << 16
#: Rows of documents have no pair, and rows of pairs no document.
_BLOCKS = ("block long, doc_id long, " + ", ".join(f"{c} long" for c in _COUNTS)
           + ", groups_sha256 string, codes array<int>, times array<int>, at int, pair long, holders int")
_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class TokenizerPair:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, ranks: bytes, model: bytes) -> None:
        by_bytes = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=by_bytes, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_a = [b""] * (max(by_bytes.values()) + 1)
        for token, rank in by_bytes.items():
            self.bytes_a[rank] = token
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes_a, self.sizes_b = (np.array(list(map(len, t)), np.int64) for t in (self.bytes_a, self.bytes_b))
        # What stands for a token in a document's groups: its id and the sign after it.
        self.written = [b"%d%s" % (i, sign) for count, signs in ((len(self.bytes_a), (b",", b"|")), (len(self.bytes_b), (b",", b";")))
                        for i in range(count) for sign in signs]

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both; none if the text is empty or the tokens of one don't spell it after a space."""
        if text:
            a, b, spelt = self.a.encode_ordinary(f" {text}"), self.b.encode(text), f" {text}".encode()
            if b"".join(map(self.bytes_a.__getitem__, a)) == spelt == b"".join(map(self.bytes_b.__getitem__, b)):
                return a, b
        return [], []


@lru_cache(maxsize=1)
def _tokenizers(ranks: bytes, model: bytes) -> TokenizerPair:
    return TokenizerPair(ranks, model)


def merge_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links and cuts of two rows of tokens over the same bytes, given where each token ends: places in A and B of both."""
    i = np.arange(0, len(ends_a), STRETCH)
    stop = np.minimum(i + STRETCH, len(ends_a))
    j = np.searchsorted(ends_b, np.concatenate([[0], ends_a])[i], side="right")
    links, cuts = [(i[:0], j[:0])], [(i[:0], j[:0])]
    while len(i):
        links.append((i, j))
        a, b = ends_a[i], ends_b[j]
        both = a == b
        cuts.append((i[both], j[both]))
        i, j = i + (a <= b), j + (b <= a)
        going = i < stop
        if not going.all():
            i, j, stop = i[going], j[going], stop[going]
    (link_a, link_b), (cut_a, cut_b) = (map(np.concatenate, zip(*found, strict=True)) for found in (links, cuts))
    return link_a, link_b, np.sort(cut_a), np.sort(cut_b)


def _aligned(texts: list[str | None], pair: TokenizerPair) -> tuple[list[np.ndarray], list[str], np.ndarray, np.ndarray, np.ndarray]:
    """For each text its counts and the digest of its groups; for each pair of ids in a text: the text, the pair, how many links."""
    encoded = [pair.encode(text) for text in texts]
    n_a, n_b = (np.array([len(ids[k]) for ids in encoded], np.int64) for k in (0, 1))
    ids_a, ids_b = (np.fromiter((i for ids in encoded for i in ids[k]), np.int64) for k in (0, 1))
    link_a, link_b, cut_a, cut_b = merge_ends(np.cumsum(pair.sizes_a[ids_a]), np.cumsum(pair.sizes_b[ids_b]))

    # Groups in order: the A tokens of each, then its B tokens. A token's place counts all tokens written before it.
    last_a, last_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
    last_a[cut_a] = last_b[cut_b] = 1
    written = np.empty(len(ids_a) + len(ids_b), np.int64)
    written[np.arange(len(ids_a)) + np.concatenate([[0], cut_b + 1])[np.cumsum(last_a) - last_a]] = 2 * ids_a + last_a
    written[np.arange(len(ids_b)) + (cut_a + 1)[np.cumsum(last_b) - last_b]] = 2 * (len(pair.bytes_a) + ids_b) + last_b
    ends = np.cumsum(n_a + n_b).tolist()
    groups = (b"".join(map(pair.written.__getitem__, written[a:b].tolist()))[:-1] for a, b in zip([0, *ends], ends, strict=False))
    digests = [hashlib.sha256(g).hexdigest() if g else "" for g in groups]

    text_of = np.repeat(np.arange(len(texts)), n_a)
    ids = ids_a[link_a] * len(pair.bytes_b) + ids_b[link_b]
    span = len(pair.bytes_a) * len(pair.bytes_b)
    keys, times = np.unique(text_of[link_a] * span + ids, return_counts=True)
    counts = [n_a, n_b, np.bincount(text_of[cut_a], minlength=len(texts)), np.bincount(text_of[link_a], minlength=len(texts))]
    return counts, digests, keys // span, keys % span, times


def _blocks(ranks, model):
    """Align documents and write them in blocks, each followed by its pairs of ids."""
    schema = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()), *((c, pa.int64()) for c in _COUNTS), ("groups_sha256", pa.string()),
                        ("codes", pa.list_(pa.int32())), ("times", pa.list_(pa.int32())), ("at", pa.int32()), ("pair", pa.int64()), ("holders", pa.int32())])

    def rows(block: int, size: int, **columns) -> Iterator[pa.RecordBatch]:
        for start in range(0, size, SENT_ROWS):
            n = min(SENT_ROWS, size - start)
            some = {name: column[start:start + n] for name, column in columns.items()} | {"block": np.full(n, block)}
            yield pa.RecordBatch.from_arrays([pa.array(some[f.name], f.type) if f.name in some else pa.nulls(n, f.type) for f in schema], schema=schema)

    def packed(block: int, parts: list[tuple]) -> Iterator[pa.RecordBatch]:
        doc_ids, counts, digests, sizes, pairs, times = zip(*parts, strict=True)
        found, codes, holders = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
        order = np.argsort(-holders, kind="stable")  # small codes for frequent pairs are stored in fewer bits
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
        lists = {name: pa.ListArray.from_arrays(ends, pa.array(v, pa.int32())) for name, v in (("codes", place[codes]), ("times", np.concatenate(times)))}
        yield from rows(block, len(ends) - 1, doc_id=pa.concat_arrays(doc_ids), groups_sha256=[d for some in digests for d in some], **lists,
                        **{name: np.concatenate(c) for name, c in zip(_COUNTS, zip(*counts, strict=True), strict=True)})
        yield from rows(block, len(found), at=np.arange(len(found)), pair=found[order], holders=holders[order])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block, held, size = TaskContext.get().partitionId() << 33, [], 0
        tokenizers = _tokenizers(ranks.value, model.value)
        for batch in released(batches):
            texts, start, chars = [], 0, 0
            for at, text in enumerate(batch["text"], 1):
                texts.append(text.as_py())
                chars += len(texts[-1] or "")
                if chars < CHUNK_CHARS and at < batch.num_rows:
                    continue
                counts, digests, text_of, pairs, times = _aligned(texts, tokenizers)
                held.append((batch["doc_id"].slice(start, len(texts)), counts, digests, np.bincount(text_of, minlength=len(texts)), pairs, times))
                size += len(pairs)
                texts, start, chars = [], at, 0
                if size >= BLOCK_PAIRS:
                    yield from packed(block, held)
                    block, held, size = block + 1, [], 0
        if held:
            yield from packed(block, held)
    return run


def _summed(docs: pa.Table, told: pa.Table) -> pa.Table:
    """Documents of a block with the counts of its pairs; an answer is twice the count, plus one if no other pair of its A id has more."""
    answers = np.zeros(told.num_rows, np.int64)
    answers[told["at"].to_numpy()] = told["answer"].to_numpy()
    answers = answers[pc.list_flatten(docs["codes"]).to_numpy()]
    times = pc.list_flatten(docs["times"]).to_numpy().astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(docs["codes"]).to_numpy())]).astype(np.int64)
    n_best, count_sum = (np.diff(np.concatenate([[0], np.cumsum(times * x)])[ends]) for x in (answers & 1, answers >> 1))
    return pa.table({"doc_id": docs["doc_id"], **{c: docs[c] for c in _COUNTS}, "n_best": n_best, "count_sum": count_sum,
                     "groups_sha256": docs["groups_sha256"]})


def align_tokens(docs: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """Align the tokens of each text under two tokenizers, and count linked pairs of ids over all documents.

    Takes ``doc_id`` and ``text``; other columns are ignored. ``ranks_file`` is a byte-level BPE rank file (A), which encodes the text after a space;
    ``model_file`` a sentencepiece model (B), which adds that space itself. Returns one row per input row: doc_id, n_a and n_b (tokens), n_groups,
    n_links, n_best (links of pairs that no other pair of the same A id exceeds in documents), count_sum (over all links, the documents that link the same pair) and groups_sha256,
    the digest of the groups written as ``a1,a2|b1;a3|b2,b3``. A text that is null or empty, or that the tokens of one side don't spell, has
    no tokens: zeros and an empty digest. Repeated rows count as documents of their own. No rows give no rows.
    """
    context = docs.sparkSession.sparkContext
    files = []
    for path in (ranks_file, model_file):
        with open(path, "rb") as file:
            files.append(file.read())
    size_b = TokenizerPair(*files).b.get_piece_size()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = staged(docs.mapInArrow(_blocks(*map(context.broadcast, files)), _BLOCKS), "aligned_blocks")
    listed, aligned = blocks.where("pair IS NOT NULL").select("block", "at", "pair", "holders"), blocks.where("pair IS NULL").drop("at", "pair", "holders")
    counts = staged(listed.groupBy("pair").agg(F.sum("holders").alias("n")), "pair_counts").withColumn("id_a", F.floor(F.col("pair") / size_b))
    most = counts.groupBy("id_a").agg(F.max("n").alias("most"))  # one row for each token of A at most
    answers = counts.join(F.broadcast(most), "id_a").select("pair", (2 * F.col("n") + (F.col("n") == F.col("most")).cast("long")).alias("answer"))
    told = listed.join(answers, "pair").select(F.col("block").alias("told"), "at", "answer")
    parts = max(shuffle_partitions(docs), aligned.select("block").distinct().count())
    return (aligned.repartition(parts, "block").groupBy("block").cogroup(told.repartition(parts, "told").groupBy("told"))
            .applyInArrow(_summed, _ALIGNED))


def document_alignment(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Align the tokens of all documents under a byte-level BPE and a sentencepiece model."""
    files = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return align_tokens(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(files, "byte_bpe_50k.tiktoken"), os.path.join(files, "piece_bpe_32k.model"))
