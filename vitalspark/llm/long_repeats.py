"""Remove long passages that occur more than once in a corpus, found by exact matches of bytes.

Every string of ``least`` bytes (a window) has an anchor, its substring of half that length
with the smallest hash. Equal windows have equal anchors at the same place in them. So a
text is cut into segments, each the windows with one anchor, and all
windows equal to one of them lie in segments whose anchors are equal.

1. Blocks of documents send the hashes of their distinct segments to the owners of anchor
   ranges. The owner answers for each: unique, repeated as a whole, or
   possibly repeated in part.
2. Only segments of the last kind, with one sample of others that have the same anchor, are sent as text.
   A run-length index of them gives, for each position, the longest match that starts
   elsewhere: the Burrows-Wheeler transform in runs, matches compared at the ends of runs, and
   counted down from there along the text.
3. Each document gets the spans of both kinds, which are united and removed.

A passage counts once in each block however many documents of it have it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.staging import shuffle_partitions, staged
from vitalspark.llm.suffixes import covered, longest_matches, sort_suffixes

#: Bytes of text that are hashed at once; a longer text is hashed by itself.
CHUNK = 1 << 21
PART_SEGMENTS = 1 << 18
#: Bytes of pieces that are indexed together.
INDEX_BYTES = 1 << 20
_UNIQUE, _WHOLE, _SEND = 0, 1, 2
_SEGMENT = np.dtype([("anchor", "<u8"), ("hash", "<u8")])
_PLACE = np.dtype([("segment", "<u4"), ("text", "<u4"), ("start", "<u8"), ("length", "<u4")])
_SPAN = np.dtype([("start", "<u8"), ("stop", "<u8")])
_WANTED = np.dtype([("start", "<u8"), ("stop", "<u8"), ("anchor", "<u8")])
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.concatenate([values, np.full(-len(values) % width + width, np.iinfo(values.dtype).max, values.dtype)]).reshape(-1, width)
    forward = np.minimum.accumulate(padded, axis=1).ravel()
    backward = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1:width - 1 + n])


def segments(raw: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segments of texts that lie one after the other in ``raw``, each ending at one of ``ends``.

    Returns (anchor and content hashes, start in raw, length in bytes).
    """
    gram = least // 2
    if len(raw) < least:
        return np.empty(0, _SEGMENT), np.empty(0, np.int64), np.empty(0, np.int64)
    inverse = _powers(_INVERSE, len(raw))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[raw] * _powers(_BASE, len(raw)), dtype=np.uint64)])
    grams = _mixed((sums[gram:] - sums[:-gram]) * inverse[:len(raw) - gram + 1])
    keyed = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)  # the leftmost of equal ones
    anchor = (_sliding_minimum(keyed, least - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    del keyed
    sizes = np.diff(ends, prepend=0)
    inside = np.repeat(ends, sizes)[:len(anchor)] - np.arange(len(anchor)) >= least  # windows that end within their text
    first = inside & np.r_[True, (anchor[1:] != anchor[:-1]) | ~inside[:-1]]
    start = np.flatnonzero(first)
    last = np.flatnonzero(inside & np.r_[first[1:] | ~inside[1:], True])
    length = last - start + least
    found = np.empty(len(start), _SEGMENT)
    found["anchor"] = _mixed(grams[anchor[start]])  # the smallest hashes would crowd the first parts
    found["hash"] = _mixed((sums[start + length] - sums[start]) * inverse[start] + length.astype(np.uint64))
    return found, start, length


def _blocks(least: int, parts: int):
    """Hash the segments of each batch; one row for each part of the anchor range."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts: dict[int, bytes] = {}
            copies: set[int] = set()
            for key, text in zip(batch["key"].to_pylist(), batch["text"], strict=True):
                if key in texts:
                    copies.add(key)
                else:
                    texts[key] = (text.as_py() or "").encode()
            keys = np.array(list(texts), np.int64)
            found, places = [np.empty(0, _SEGMENT)], [np.empty(0, _PLACE)]
            held: list[int] = []
            size = 0
            for i, key in enumerate([*texts, None]):
                if held and (key is None or size + len(texts[key]) > CHUNK):
                    raw = np.frombuffer(b"".join(texts[keys[j]] for j in held), np.uint8)
                    ends = np.cumsum([len(texts[keys[j]]) for j in held])
                    names, start, length = segments(raw, ends, least)
                    of = np.searchsorted(ends, start, side="right")
                    place = np.zeros(len(start), _PLACE)
                    place["text"], place["length"] = np.array(held)[of], length
                    place["start"] = start - np.r_[0, ends][of]
                    found.append(names)
                    places.append(place)
                    held, size = [], 0
                if key is not None and len(texts[key]) >= least:
                    held.append(i)
                    size += len(texts[key])
            names, places = np.concatenate(found), np.concatenate(places)
            if not len(names):
                continue
            order = np.lexsort((names["hash"], names["anchor"]))
            names, places = names[order], places[order]
            new = np.r_[True, names[1:] != names[:-1]]
            distinct, number = names[new], np.cumsum(new) - 1
            many = np.bincount(number) > 1
            many |= np.bincount(number, weights=np.isin(keys[places["text"]], list(copies))) > 0
            part = (distinct["anchor"] >> np.uint64(32)).astype(np.int64) * parts >> 32
            cuts = np.flatnonzero(np.diff(part, prepend=-1))
            edges = np.r_[np.flatnonzero(new), len(names)]
            rows = []
            for a, b in zip(cuts, [*cuts[1:], len(distinct)], strict=True):
                here = places[edges[a]:edges[b]].copy()
                here["segment"] = number[edges[a]:edges[b]] - a
                used, here["text"] = np.unique(here["text"], return_inverse=True)
                rows.append((block, int(part[a]), distinct[a:b].tobytes(), many[a:b].tobytes(), here.tobytes(), keys[used].tolist()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64())), strict=True)],
                names=["block", "part", "segments", "many", "places", "keys"])
            block += 1
    return run


def _answer(messages: pd.DataFrame) -> pd.DataFrame:
    """Say of each block's segments whether they repeat as a whole, and which to send as text."""
    messages = messages.sort_values("block")
    sizes = [len(m) for m in messages.many]
    names = np.concatenate([np.frombuffer(s, _SEGMENT) for s in messages.segments])
    many = np.concatenate([np.frombuffer(m, bool) for m in messages.many])
    order = np.lexsort((names["hash"], names["anchor"]))
    names = names[order]
    new = np.r_[True, names[1:] != names[:-1]]
    group = np.cumsum(new) - 1
    whole = (np.bincount(group) > 1) | (np.bincount(group, weights=many[order]) > 0)
    anchors = names["anchor"][new]
    kin = np.cumsum(np.r_[True, anchors[1:] != anchors[:-1]]) - 1
    # Segments with equal anchors can share windows; if all of them repeat as a whole, that adds nothing.
    send = (np.bincount(kin) > 1)[kin] & (np.bincount(kin, weights=~whole) > 0)[kin]
    marks = np.zeros(len(names), np.uint8)
    marks[order] = whole[group] * _WHOLE + (send[group] & new) * _SEND
    return pd.DataFrame({"block": messages.block, "part": messages.part,
                         "marks": [m.tobytes() for m in np.split(marks, np.cumsum(sizes)[:-1])]})


def _united(spans: np.ndarray) -> np.ndarray:
    """Spans that overlap or touch, as one."""
    spans = np.sort(spans, order="start")
    reach = np.maximum.accumulate(spans["stop"])
    new = np.r_[True, spans["start"][1:] > reach[:-1]][: len(spans)]
    out = spans[new].copy()
    out["stop"] = reach[np.r_[np.flatnonzero(new)[1:] - 1, len(spans) - 1]] if len(spans) else out["stop"]
    return out


def _spans(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    out = np.empty(len(start), _SPAN)
    out["start"], out["stop"] = start, start + length
    return out


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text of a block: its repeated spans, and the segments to send."""
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            places, marks = np.frombuffer(row["places"], _PLACE), np.frombuffer(row["marks"], np.uint8)
            anchors = np.frombuffer(row["segments"], _SEGMENT)["anchor"]
            mark = marks[places["segment"]]
            first = np.r_[True, places["segment"][1:] != places["segment"][:-1]]
            places, mark, first = places[mark > 0], mark[mark > 0], first[mark > 0]
            order = np.argsort(places["text"], kind="stable")
            places, mark, first = places[order], mark[order], first[order]
            cuts = np.flatnonzero(np.diff(places["text"].astype(np.int64), prepend=-1, append=-1))
            for a, b in pairwise(cuts if len(places) else []):
                spans = _spans(places["start"][a:b], places["length"][a:b])
                send = (mark[a:b] & _SEND > 0) & first[a:b]
                wanted = np.empty(np.count_nonzero(send), _WANTED)
                wanted["start"], wanted["stop"] = spans["start"][send], spans["stop"][send]
                wanted["anchor"] = anchors[places["segment"][a:b][send]]
                rows.append((row["keys"][places["text"][a]], _united(spans[mark[a:b] & _WHOLE > 0]).tobytes(), wanted.tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.binary(), pa.binary()))],
                                         names=["key", "spans", "send"])


def _sent(parts: int):
    """Cut the wanted segments out of their texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                raw = row["text"].encode()
                for a, b, anchor in np.unique(np.frombuffer(b"".join(row["send"]), _WANTED)).tolist():
                    rows.append(((anchor >> 32) * parts >> 32, anchor >> 1, row["key"], a, raw[a:b]))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(
                (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))], names=["part", "anchor", "key", "start", "piece"])
    return run


def _partial(least: int):
    """Spans of the pieces of one part that start a match of ``least`` bytes with another place."""
    def run(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.drop_duplicates(["key", "start"]).sort_values("anchor", kind="stable")
        # Matches never join pieces with different anchors, so an index may end wherever the anchor changes.
        before = np.cumsum(pieces.piece.map(len).to_numpy()) // INDEX_BYTES
        index = pd.Series(before, pieces.index).groupby(pieces.anchor).transform("first")
        return pd.concat([_matches(some, least) for _, some in pieces.groupby(index)])
    return run


def _matches(pieces: pd.DataFrame, least: int) -> pd.DataFrame:
    """Index some pieces together and list the spans that repeat among them."""
    sizes = np.array([len(p) for p in pieces.piece]) + 1
    ends = np.cumsum(sizes)
    raw = np.frombuffer(b"\0".join(pieces.piece) + b"\0", np.uint8)
    symbols = raw.astype(np.int64)
    symbols[ends - 1] = 256 + np.arange(len(ends))  # an end of its own, which no match crosses
    stop = np.repeat(ends - 1, sizes)
    at, first = np.arange(len(raw)), np.zeros(len(raw), np.int64)
    for i in range(7):  # seven symbols of nine bits; an end sorts before any byte
        next_ = np.minimum(at + i, stop)
        first = first << 9 | np.where(next_ < stop, raw[next_].astype(np.int64) + 1, 0)
    inside = covered(longest_matches(symbols, np.zeros(len(raw), np.int64), sort_suffixes(first, stop, 7)), least)
    edge = np.diff(np.r_[False, inside, False].astype(np.int8))
    start, stop = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    of = np.searchsorted(ends, start, side="right")
    offset = pieces.start.to_numpy()[of] - (ends - sizes)[of]
    return pd.DataFrame({"key": pieces.key.to_numpy()[of], "spans": [s.tobytes() for s in _spans(start + offset, stop - start)[:, None]]})


def repeated_spans(docs: DataFrame, least: int) -> DataFrame:
    """Packed spans of repeated bytes by ``key``, the xxhash64 of a text; texts without any are missing."""
    texts = docs.select(F.xxhash64("text").alias("key"), "text")
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(shuffle_partitions(docs), -(-size * 4 // (least * PART_SEGMENTS)))
    blocks = staged(texts.mapInArrow(_blocks(least, parts),
                                     "block long, part int, segments binary, many binary, places binary, keys array<long>"), "segments")
    answers = (blocks.select("block", "part", "segments", "many").groupBy("part")
               .applyInPandas(_answer, "block long, part int, marks binary"))
    found = staged(blocks.select("block", "part", "segments", "places", "keys").join(answers, ["block", "part"])
                   .mapInArrow(_found, "key long, spans binary, send binary"), "repeats")
    wanted = found.where("length(send) > 0").groupBy("key").agg(F.collect_set("send").alias("send"))
    sent = texts.join(wanted, "key").mapInArrow(_sent(parts), "part int, anchor long, key long, start long, piece binary")
    partial = sent.groupBy("part").applyInPandas(_partial(least), "key long, spans binary")
    return (found.where("length(spans) > 0").select("key", "spans").union(partial)
            .groupBy("key").agg(F.collect_set("spans").alias("spans")))


def _cut(text: str | None, spans: list[bytes] | None) -> tuple[bytes, np.ndarray, int]:
    """What is left of a text, the united spans that go, and its size in bytes."""
    raw = (text or "").encode()
    gone = _united(np.frombuffer(b"".join(spans or []), _SPAN))
    edges = [0, *gone.view(np.uint64).tolist(), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)), gone, len(raw)


def _with_spans(docs: DataFrame, least: int) -> DataFrame:
    spans = staged(repeated_spans(docs.select(F.coalesce("text", F.lit("")).alias("text")), least), "repeated_spans")
    found = spans.select(F.col("key").alias("span_key"), F.col("spans").alias("repeated"))
    return docs.join(found, F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("span_key"), "left").drop("span_key")


def remove_long_repeats(docs: DataFrame, least: int = 400) -> DataFrame:
    """Remove from every text the bytes covered by a string of ``least`` bytes that also starts elsewhere.

    Strings are compared as they stand in the input, within and across texts, and never reach from one text into
    another; all copies go. Takes ``text``; other columns, null or repeated keys included, pass through. A null text
    stays null. If a cut goes through a character, what is left of it becomes a replacement character.
    """
    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([None if not t.is_valid else _cut(t.as_py(), s.as_py())[0].decode(errors="replace")
                         for t, s in zip(texts, spans, strict=True)], pa.string())

    whole = _with_spans(docs.select(F.struct(*docs.columns).alias("row"), "text"), least)
    return whole.select(*(cut("text", "repeated").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def repeat_digests(docs: DataFrame, least: int = 400) -> DataFrame:
    """Per row: doc_id, n_bytes, n_removed, n_spans, the SHA-256 of the bytes that are left, and the text they make."""
    kinds = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept_sha256": pa.string(), "text": pa.string()}

    @F.arrow_udf("struct<n_bytes:long,n_removed:long,n_spans:long,kept_sha256:string,text:string>")
    def digests(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts, spans, strict=True):
            left, gone, size = _cut(text.as_py(), found.as_py())
            rows.append((size, size - len(left), len(gone), hashlib.sha256(left).hexdigest(), left.decode(errors="replace")))
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds.values())], names=list(kinds))

    return _with_spans(docs.select("doc_id", "text"), least).select("doc_id", digests("text", "repeated").alias("d")).select("doc_id", "d.*")


def document_long_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without passages of 400 bytes or more that occur elsewhere too."""
    return repeat_digests(spark.read.parquet(f"{folder}/documents.parquet"))
