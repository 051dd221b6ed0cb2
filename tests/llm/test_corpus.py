"""Quality classifier, mixing, byte-level BPE and the pipeline."""

import base64
import itertools
import math
import os
import random
import zlib
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from vitalspark.llm.byte_bpe import PATTERN, count_tokens, decode_texts, document_byte_tokens, encode_texts
from vitalspark.llm.mixing import document_mix, mix_sources
from vitalspark.llm.quality_classifier import document_quality, fit_quality, quality_score

SCHEMA = "doc_id long, text string, source string, epoch string, ids string"


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_bpe_equals_tiktoken(spark, ranks_file):
    with open(ranks_file, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    texts = [None, "", "  ", "a\n b", "a  b \n", "it's 'll<|endoftext|>", "a" * 3000, "\x1c a\x85b　 c", "日本語 émoji 😀"]
    texts += ["".join(rng.choice("ab \n'st.1é　\x1c") for _ in range(rng.randint(1, 60))) for _ in range(3000)]
    texts.append("".join(rng.choice("abcdeinrst") for _ in range(20000)))
    rows = [(i if i else None, t, "s", "x", "y") for i, t in enumerate(texts)]
    encoded = encode_texts(spark.createDataFrame(rows, SCHEMA), ranks_file)
    for row in decode_texts(encoded.withColumnRenamed("text", "was"), ranks_file).collect():
        assert row.ids == own.encode_ordinary(row.was or "")
        assert row.text == (row.was or "")
    assert encode_texts(spark.createDataFrame([], SCHEMA), ranks_file).count() == 0


def test_bpe_digests(spark, data_dir):
    rows = document_byte_tokens(spark, f"{data_dir}/sf0.001").collect()
    assert len(rows) == len({r.doc_id for r in rows}) == 200
    import hashlib
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()}
    assert all(r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in rows)


def test_quality_on_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    found = document_quality(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = found.join(labels, "doc_id").where("held_out").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in rows)
    assert sum(r.predicted == r.quality for r in rows) >= 0.98 * len(rows)
    model = fit_quality(spark.read.parquet(f"{folder}/documents.parquet"), labels, max_examples=50)
    odd = spark.createDataFrame([(None, None), (1, ""), (1, " "), (2, "x" * 100_000)], "doc_id long, text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(quality_score("text", model, spark)).collect())
    with pytest.raises(ValueError, match="no labelled documents"):
        fit_quality(odd, labels.limit(0))


def expected_epochs(tokens, most):
    """Epochs of each source in the mix whose entropy is nine tenths of the way from the sources as found to the most even mix."""
    def epochs(exponent):
        return {s: min(most, (max(tokens.values()) / n) ** (1 - exponent)) for s, n in tokens.items()}

    def entropy(exponent):
        weights = [n * epochs(exponent)[s] for s, n in tokens.items()]
        return -sum(w / sum(weights) * math.log(w / sum(weights)) for w in weights)

    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if entropy(middle) >= 0.9 * entropy(0) + 0.1 * entropy(1) else (low, middle)
    return epochs(low)


def test_mixing(spark):
    rng = random.Random(2)
    sizes = {"big": 6000, "small": 1500, None: 1500, "tiny": 800}
    rows = [(i, "x" * rng.randint(0, 400), s, "old", "y") for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(docs, max_epochs=2.5, block_tokens=50_000, cell_tokens=20_000).collect()
    tokens, read, blocks = {}, {}, {}
    for _, text, source, *_ in rows:
        tokens[source] = tokens.get(source, 0) + max(1, math.ceil(len(text) / 4))
    for r in mixed:
        size = max(1, math.ceil(len(r.text) / 4))
        read[r.source] = read.get(r.source, 0) + size
        blocks[r.block, r.source] = blocks.get((r.block, r.source), 0) + size
    epochs = {s: read[s] / tokens[s] for s in tokens}
    assert {(r.doc_id, r.source) for r in mixed} == {(r[0], r[2]) for r in rows}
    expected = expected_epochs(tokens, 2.5)
    assert abs(epochs["big"] - 1) < 1e-9 and max(epochs.values()) < 2.51
    for s in tokens:
        assert abs(epochs[s] - expected[s]) < 0.01
        shares = [blocks[b, s] / sum(blocks[b, t] for t in tokens) for b in {b for b, _ in blocks}]
        assert max(shares) - min(shares) < 0.02
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    even = mix_sources(docs, max_epochs=1.0).collect()
    assert len(even) == len(rows)


def test_stray_source_leaves_others_alone(spark):
    sizes = {"a": 300_000_000, "b": 250_000_000, "c": 200_000_000, "d": 10_000_000}

    def read(tokens):
        rows = [(i, s, n // 500) for s, n in tokens.items() for i in range(500)]
        mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"), F.col("size")).collect()
        return {s: sum(r["size"] for r in mixed if r.source == s) / n for s, n in tokens.items()}

    alone, strayed = read(sizes), read(sizes | {"stray": 500})
    assert abs(strayed["stray"] - 1.5) < 0.01 and alone["d"] > 1.4
    assert all(abs(alone[s] - strayed[s]) < 0.01 for s in sizes)


def test_mix_counts_tokens(spark, ranks_file, tmp_path):
    rows = [(i, text, source) for source, text in (("en", "the words of the day " * 50), ("ja", "日本語の文章を読む" * 60)) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    counted = docs.select("source", count_tokens("text", ranks_file, spark).alias("n"), "text")
    assert all(r.n == r.size for r in encode_texts(counted, ranks_file).select("n", F.size("ids").alias("size")).collect())
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    # By characters, the Japanese texts would be the smaller source.
    assert {r.source for r in document_mix(spark, str(tmp_path), ranks_file).where("epoch > 0").collect()} == {"en"}


def test_mix_order(spark):
    rows = [(i, "some words " * 20, s) for s in "abc" for i in range(ord(s) * 1000, ord(s) * 1000 + 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix(spark, docs, "")
    for found in (mixed.collect(), corpus_pipeline.tokenise(spark, mixed.repartition(7), "").collect()):
        assert len(found) >= len(rows)
        assert [(r.block, r.place) for r in found] == sorted((r.block, r.place) for r in found)
        assert sum(a.source != b.source for a, b in itertools.pairwise(found)) > len(found) / 2


def test_one_row_of_each_group_stays(spark):
    # Texts made up for the test.
    long, other = " ".join(f"w{i}" for i in range(100)), " ".join(f"v{i}" for i in range(100))
    rows = [(1, long), (2, long), (2, other), (None, "no id"), (None, "no id"), (5, "twice"), (5, "twice"), (None, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.drop_copies(spark, docs, "").collect()
    assert Counter(map(tuple, found)) == Counter([(2, long), (2, other), (None, "no id"), (5, "twice"), (8, "")])
    near = [(1, long), (2, long + " x"), (2, other), (None, other + " y"), (None, "a b c d e f"), (None, "A b c d e f"), (None, None), (None, "")]
    found = corpus_pipeline.drop_similar(spark, spark.createDataFrame(near, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id or 0, (r.text or "").lower()) for r in found) == [(0, ""), (0, ""), (0, "a b c d e f"), (1, long), (2, other)]


def test_pipeline(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder)
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    kept = {r.doc_id for r in found.collect()}
    assert len({texts[k] for k in kept}) == len(kept)
    assert not [k for k in kept if labels.get(k) == 0]
    assert found.where("n_tokens = 0").isEmpty()
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0) if name != "quality" else docs, folder).count() == 0 or name == "quality"
