"""Token files and repetition rules against direct versions."""

import os
import random
import re
import struct
import zlib

import numpy as np
from tokenizers import Tokenizer

from vitalspark.llm.repetition import judge_texts, repeat_lengths
from vitalspark.llm.token_files import read_token_files, token_file_digests, write_token_files
from vitalspark.session import fresh_path

SCHEMA = "doc_id long, text string, n_words string, start int"


def test_token_files_equal_direct_encoding(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    tokenizer, rng = Tokenizer.from_str(definition), random.Random(5)
    texts = [None, "", " \n", "It's ΑΣ 42<|endoftext|> x", "a\x85b\xa0c\x1cd é", "É日本 😀" * 3000]
    texts += ["".join(rng.choice("ab C\n's1.é́\xa0") for _ in range(rng.randint(1, 200))) for _ in range(2000)]
    keys = rng.sample(range(10**6), len(texts))
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in zip(keys, texts, strict=True)], SCHEMA).repartition(4)
    manifest = write_token_files(docs, fresh_path(spark, "tokens"), definition, end_id=2)
    start, expected = 0, {}
    for key, text in sorted(zip(keys, texts, strict=True)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected[key] = (start, len(ids), ids, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids) for r in read_token_files(manifest).collect()} == {k: v[:3] for k, v in expected.items()}
    assert {r.doc_id: r.ids_crc32 for r in token_file_digests(manifest).collect()} == {k: v[3] for k, v in expected.items()}
    odd = spark.createDataFrame([(None, "a"), (3, "b"), (3, "b")], "doc_id long, text string")
    assert [r.doc_id for r in read_token_files(write_token_files(odd, fresh_path(spark, "tokens"), definition)).orderBy("start").collect()] == [None, 3, 3]
    assert read_token_files(write_token_files(odd.limit(0), fresh_path(spark, "tokens"), definition)).count() == 0


def longest_elsewhere(words, i):
    """The longest run from word i that also starts at another word."""
    best = 0
    for j in range(len(words)):
        k = 0
        while j != i and max(i, j) + k < len(words) and words[i + k] == words[j + k]:
            k += 1
        best = max(best, k)
    return best


def test_repeat_lengths():
    rng = random.Random(3)
    for _ in range(200):
        texts = [[rng.randrange(rng.choice([1, 2, 3, 20])) for _ in range(rng.choice([0, 5, 40, 90]))] for _ in range(rng.randrange(1, 5))]
        found = repeat_lengths(np.array([w for t in texts for w in t], np.int64), np.array([i for i, t in enumerate(texts) for _ in t], np.int64))
        assert found.tolist() == [longest_elsewhere(t, i) for t in texts for i in range(len(t))]


def test_judge_texts(spark):
    rng = random.Random(6)
    words = ["the", "of", "é#", "x y", "<b>", *(f"w{i}" for i in range(60))]
    texts = [None, "", " \n \n", "a " * 70_000, "\n".join(["same line here"] * 3)]
    texts += ["".join(rng.choice(words) + rng.choice(" \n\t\x0b ") for _ in range(rng.randint(1, 300))) for _ in range(200)]
    passage = " ".join(f"p{i}" for i in range(60))
    texts += [f"{passage} " + " ".join(f"q{i}" for i in range(400)) + f" {passage}", " ".join(f"u{i}" for i in range(60))]
    found = judge_texts(spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)).collect()
    for row in found:
        text = texts[row.doc_id] or ""
        split = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(split[i:i + 3]) for i in range(len(split) - 2)]
        seen = {w: windows.count(w) for w in set(windows)} if len(split) < 1000 else {w: 2 for w in set(windows)}
        inside = {i + k for i, w in enumerate(windows) for k in range(3) if seen[w] > 1}
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(split), sum(map(len, split)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(inside))
        assert row.base_failed == (len(split) < 50 or 100 * len(inside) > 50 * len(split))
        assert not (row.base_failed and row.kept)
    kept = {r.doc_id: r.kept for r in found}
    assert kept[len(texts) - 2] and kept[len(texts) - 1] and not kept[3]
    assert judge_texts(spark.createDataFrame([], SCHEMA)).count() == 0
