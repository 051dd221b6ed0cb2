"""Aligned tokens against a direct comparison of byte ranges, with the tokenizers' own libraries."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from vitalspark.llm.token_alignment import _BLOCKS, _blocks, align_tokens

SCHEMA = "doc_id long, text string, n_a string, block int"


def byte_alphabet():
    """The printable characters that stand for bytes in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def direct(texts):
    folder, alphabet = os.environ["TOKENIZER_DIR"], byte_alphabet()
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    found, count = [], Counter()
    for text in texts:
        left = [(i, bytes(alphabet[c] for c in a.id_to_token(i))) for i in a.encode(f" {text}", add_special_tokens=False).ids] if text else []
        right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                 for i in (b.encode(text) if text else [])]
        if not text or any(b"".join(t for _, t in side) != f" {text}".encode() for side in (left, right)):
            found.append(None)
            continue
        ranges = []
        for side in (left, right):
            at, own = 0, []
            for i, token in side:
                own.append((i, at, at := at + len(token)))
            ranges.append(own)
        links = [(x, y) for x, s, e in ranges[0] for y, t, f in ranges[1] if s < f and t < e]
        cuts = sorted({e for *_, e in ranges[0]} & {e for *_, e in ranges[1]})
        groups = ";".join("|".join(",".join(str(i) for i, _, e in side if s < e <= c) for side in ranges) for s, c in zip([0, *cuts], cuts))
        found.append((len(left), len(right), len(cuts), links, hashlib.sha256(groups.encode()).hexdigest()))
        count.update(set(links))
    most = defaultdict(int)
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    return [(0,) * 6 + ("",) if f is None else (*f[:3], len(f[3]), sum(count[p] == most[p[0]] for p in f[3]), sum(count[p] for p in f[3]), f[4]) for f in found]


def test_alignment_equals_direct_comparison(spark):
    rng = random.Random(8)
    words = ["the", "Alignment", "naïve", "日本語", "😀", "  ", "\n", "\t", "1234", "<|endoftext|>", "<s>", "<0x41>", "it's", "é", "unbelievable", "\x00"]
    texts = [None, "", " ", "a", "odd ▁ sign", "zoë " * 500, "x" * 3000]
    texts += ["".join(rng.choice(words) + rng.choice(["", " "]) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    texts += texts[10:14]
    table = spark.createDataFrame([(i, t, "c", 0) for i, t in enumerate(texts)], SCHEMA)
    folder = os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")
    expected = direct(texts)
    assert {r.doc_id: tuple(r[1:]) for r in align_tokens(table.repartition(5), *files).collect()} == dict(enumerate(expected))
    assert expected[4] == (0,) * 6 + ("",)
    odd = spark.createDataFrame([(None, "a", "c", 0), (3, "a", "c", 0), (3, "a", "c", 0), (4, None, "c", 0)], SCHEMA)
    assert sorted((str(r.doc_id), r.n_links, r.count_sum) for r in align_tokens(odd, *files).collect()) == [
        ("3", 1, 3), ("3", 1, 3), ("4", 0, 0), ("None", 1, 3)]
    assert align_tokens(table.limit(0), *files).count() == 0


def test_no_row_holds_more_than_one_document(spark):
    texts = [f"word{i} and some more words {i * 7}" for i in range(200)]
    table = spark.createDataFrame([(i, t, "c", 0) for i, t in enumerate(texts)], SCHEMA).select("doc_id", "text").coalesce(1)
    files = []
    for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            files.append(spark.sparkContext.broadcast(file.read()))
    rows = table.mapInArrow(_blocks(*files), _BLOCKS).collect()
    assert sorted(r.doc_id for r in rows if r.pair is None) == list(range(200))
    assert max(len(value) for r in rows for value in r if isinstance(value, list)) < 50
    holders = {r["at"]: r.holders for r in rows if r.pair is not None}
    assert sum(holders.values()) == sum(len(r.codes) for r in rows if r.pair is None)
