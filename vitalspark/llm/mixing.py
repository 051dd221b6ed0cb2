"""Mix sources by temperature and lay the result out in shuffled blocks that each meet the target weights.

A source's weight is its share of all tokens, raised to an exponent between 1
(as found) and 0 (all sources alike). Each source by itself is held to a largest number of
epochs. The exponent is found by bisection as the one at which the mix has a target entropy.
Both ends of the target's range are entropies of whole mixes, in which a tiny source has next to no part, so
it doesn't change how often the others are read. Sources are then read in a random order, the small ones
several times, and dealt into blocks in proportion to their weights.

No source is handled as a whole: its random order is cut into cells of
bounded size, and only the cells' token sums are added up along a source.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from vitalspark.llm.byte_bpe import count_tokens
from vitalspark.llm.staging import few_or_shuffled, staged

_KEY_BITS = 31


def estimated_tokens(text: str = "text") -> Column:
    """About four characters make a token; a null or empty text counts as one token."""
    return F.greatest(F.lit(1), F.ceil(F.coalesce(F.length(text), F.lit(0)) / 4)).cast("long")


def source_epochs(share: Column, most: Column | float, exponent: Column | float, max_epochs: float) -> Column:
    """How often a source is read if the largest, with a share of ``most``, is read once."""
    return F.least(F.lit(float(max_epochs)), F.pow(most / share, 1 - exponent))


def temperature_exponent(sources: DataFrame, max_epochs: float, evenness: float = 0.9, passes: int = 4, points: int = 64) -> float:
    """The exponent at which the mix has the target entropy.

    ``sources`` has one row per source with ``share`` (of all tokens). The target lies between the entropy of the
    sources as found (``evenness`` 0) and that of the most even mix that ``max_epochs`` permits (1).
    Each pass over the sources tests many exponents and narrows the interval to the gap between two.
    """
    most = sources.agg(F.max("share")).first()[0]

    def entropies(grid: list[float]) -> list[float]:
        weight = F.col("share") * source_epochs(F.col("share"), F.lit(most), F.col("exponent"), max_epochs)
        found = (sources.select("share", F.explode(F.array(*map(F.lit, grid))).alias("exponent")).withColumn("weight", weight)
                 .groupBy("exponent").agg((F.log(F.sum("weight")) - F.sum(F.col("weight") * F.log("weight")) / F.sum("weight")).alias("entropy")))
        by_exponent = {r.exponent: r.entropy for r in found.collect()}
        return [by_exponent[x] for x in grid]

    even, found = entropies([0.0, 1.0])
    if even - found < 1e-12:
        return 1.0 if evenness < 1 else 0.0
    target = found + evenness * (even - found)
    low, high = 0.0, 1.0
    for _ in range(passes):
        grid = [low + (high - low) * i / points for i in range(points)] + [high]
        at = max((i for i, entropy in enumerate(entropies(grid)) if entropy >= target - 1e-12), default=0)
        low, high = grid[at], grid[min(at + 1, points)]
    return low


def mix_sources(docs: DataFrame, tokens: Column | None = None, max_epochs: float = 1.5, evenness: float = 0.9,
                block_tokens: int = 1 << 20, cell_tokens: int = 1 << 20) -> DataFrame:
    """Repeat documents of small sources and deal all into blocks with the same mix.

    Takes ``doc_id``, ``source`` and, unless ``tokens`` is given, ``text``.
    Returns a row for each time that a document is read, with all its columns and
    ``epoch`` (0 for the first time), ``block`` and ``place`` (the order within
    a block); input columns of these names are replaced. No source is read more than ``max_epochs`` times;
    ``evenness`` sets the target entropy (see temperature_exponent). Every document is read at least once. A null source is a
    source of its own. Rows may repeat or lack a doc_id; each counts by itself.
    """
    kept = [c for c in docs.columns if c not in ("epoch", "block", "place")]
    rows = docs.select(F.struct(*kept).alias("row"), F.col("source").alias("part_of"),
                       (estimated_tokens() if tokens is None else tokens).alias("size"),
                       F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id"), 64 - _KEY_BITS).alias("key"))
    sums = staged(rows.groupBy("part_of").agg(F.sum("size").alias("source_size")), "sources")
    total = sums.agg(F.sum("source_size")).first()[0]
    if total is None:
        return docs.select(*kept, *(F.lit(0).cast(t).alias(c) for c, t in (("epoch", "int"), ("block", "long"), ("place", "long"))))
    sources = sums.withColumn("share", F.col("source_size") / total)
    exponent = temperature_exponent(sources, max_epochs, evenness)
    most = sources.agg(F.max("share")).first()[0]
    plan = staged(sources.select(
        F.col("part_of").alias("source_key"), "source_size", source_epochs(F.col("share"), F.lit(most), F.lit(exponent), max_epochs).alias("epochs"),
        F.ceil(F.col("source_size") / cell_tokens).alias("cells")), "source_plan")
    budget = plan.agg(F.sum(F.col("epochs") * F.col("source_size"))).first()[0]
    blocks = max(1, round(budget / block_tokens))

    dealt = rows.join(plan, F.col("part_of").eqNullSafe(F.col("source_key"))).withColumn(
        "cell", F.shiftright(F.col("key") * F.col("cells"), _KEY_BITS))
    cells = (dealt.groupBy("part_of", "cell").agg(F.sum("size").alias("cell_size"))
             .select(F.col("part_of").alias("cell_source"), F.col("cell").alias("cell_key"),
                     (F.sum("cell_size").over(W.partitionBy("part_of").orderBy("cell")) - F.col("cell_size")).alias("before")))
    cells = staged(cells, "source_cells")
    within = W.partitionBy("part_of", "cell").orderBy("key").rowsBetween(W.unboundedPreceding, W.currentRow)
    placed = (dealt.withColumn("through", F.sum("size").over(within))
              .join(cells, F.col("part_of").eqNullSafe(F.col("cell_source")) & (F.col("cell") == F.col("cell_key")))
              .withColumn("start", F.col("before") + F.col("through") - F.col("size")))
    times = F.greatest(F.lit(1), F.ceil(F.col("epochs") - F.col("start") / F.col("source_size") - 1e-9)).cast("int")
    at = (F.col("epoch") + F.col("start") / F.col("source_size")) / F.col("epochs")
    return (placed.withColumn("epoch", F.explode(F.sequence(F.lit(0), times - 1)))
            .select("row.*", "epoch", F.least(F.floor(at * blocks), F.lit(blocks - 1)).cast("long").alias("block"),
                    F.xxhash64(F.lit("place"), "key", "epoch").alias("place")))


def in_mix_order(mixed: DataFrame) -> DataFrame:
    """Rows sorted by block and place, over all partitions."""
    return mixed.orderBy("block", "place")


def _counted(docs: DataFrame, ranks_file: str | None) -> Column:
    return count_tokens("text", ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), docs.sparkSession)


def mixed_documents(docs: DataFrame, max_epochs: float = 1.5, ranks_file: str | None = None) -> DataFrame:
    """The documents in the order of the mix, with their own columns and epoch, block and place.

    Places are worked out from narrow rows: a digest of the whole row, its source and its tokens. Texts move into
    the order and, where there are too many places to send to every task, once before that to meet them.
    Rows that are equal in every column get the same places, side by side.
    Files may be read again in another order; in_mix_order restores it.
    """
    kept = [c for c in docs.columns if c not in ("epoch", "block", "place")]
    key = F.xxhash64(*(c for c, kind in docs.dtypes if c in kept and "map<" not in kind))
    rows = docs.select(key.alias("doc_id"), "source", _counted(docs, ranks_file).alias("tokens"))
    narrow = staged(rows.groupBy("doc_id").agg(F.min("source").alias("source"), F.sum("tokens").alias("tokens")), "token_counts")
    places = staged(mix_sources(narrow, F.col("tokens"), max_epochs).select(F.col("doc_id").alias("row_digest"), "epoch", "block", "place"), "mix_places")
    moved = docs.select(F.struct(*kept).alias("row"), key.alias("digest")).join(few_or_shuffled(places), F.col("digest") == F.col("row_digest"))
    return in_mix_order(moved.select("row.*", "epoch", "block", "place"))


def document_mix(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Where each document is read in the mix of all sources: doc_id, source, epoch, block, place."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counted = staged(docs.select("doc_id", "source", _counted(docs, ranks_file).alias("tokens")), "token_counts")
    return mix_sources(counted, F.col("tokens")).drop("tokens")
