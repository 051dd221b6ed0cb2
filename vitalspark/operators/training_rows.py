"""Training rows of many models, each row held once on the executors.

Iterative solvers need a full pass over the rows for each step. The rows are packed
into NumPy blocks once and kept in executor memory (spilling to disk if needed); each
pass is one Spark job that sums partial results of all blocks for all models.

Rows are dealt to partitions by a hash of their values and sorted there, and partial results are added
in the order of partitions. So sums, and with them fitted weights, do not depend on how the input was laid out.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.operators import row_kernels as kernels

# Ship the NumPy kernels with each task instead of importing the package there.
cloudpickle.register_pickle_by_value(kernels)

#: Small inputs are spread over partitions of this many rows, up to SPREAD partitions; beyond that, partitions grow up to MOST_ROWS.
FEWEST_ROWS = 128
SPREAD = 32
MOST_ROWS = 20_000


@dataclass
class Run:
    """One model to fit: which rows train it, and which features it may use (all if None)."""

    keys: dict = field(default_factory=dict)
    tag: int = 0
    value: int = 0
    equal: bool = True
    features: Sequence[str] | None = None


def check_rows(rows: DataFrame, features: Sequence[str], label: str) -> int:
    """How many rows there are; an error if there are none, or if some lack their label or a feature."""
    missing = F.count_if(F.greatest(*(F.col(c).isNull().cast("int") for c in (label, *features)), F.lit(0)) > 0)
    n_rows, n_missing = rows.agg(F.count(F.lit(1)), missing).first()
    if n_missing:
        raise ValueError(f"{n_missing} training rows lack {label} or a feature; drop or fill them before fitting")
    if not n_rows:
        raise ValueError("no training rows")
    return n_rows


class TrainingRows:
    """Every row once, as ``(design matrix, labels, tags)`` blocks; ``tags`` names an array column, such as a row's fold in each repeat."""

    def __init__(self, rows: DataFrame, features: Sequence[str], label: str = "Target", tags: str | None = None, rows_per_block: int = 4096,
                 spread: int = SPREAD, most_rows: int = MOST_ROWS):
        n_rows = check_rows(rows, features, label)
        self.features = list(features)
        frame = rows.select(F.col(label).cast("double").alias("y"), (F.col(tags) if tags else F.array().cast("array<int>")).alias("tags"),
                            *[F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(self.features)])
        parts = max(min(-(-n_rows // FEWEST_ROWS), spread), -(-n_rows // most_rows))
        dealt = frame.repartition(parts, F.xxhash64(*frame.columns)).sortWithinPartitions(*frame.columns)
        self.rdd = dealt.rdd.mapPartitions(kernels.to_blocks(rows_per_block)).persist(StorageLevel.MEMORY_AND_DISK)
        self.parts = parts

    def __enter__(self) -> TrainingRows:
        return self

    def __exit__(self, *_) -> None:
        self.rdd.unpersist()

    def total(self, fn, *params, results: int = 64):
        """Sum ``fn(block, *params)`` over all blocks in one Spark job.

        The parameters are model-sized arrays and travel with the task. Partitions are first
        added up in groups on the executors, so that the driver gets ``results`` sums at most.
        """
        width = -(-self.parts // results)
        sums = self.rdd.mapPartitionsWithIndex(kernels.partial_sum(fn, params)).map(lambda x: (x[0] // width, x))
        if width > 1:
            return kernels.in_order(sums.groupByKey(results).mapValues(kernels.in_order).collect())
        return kernels.in_order(sums.values().collect())


def run_table(runs: Sequence[Run]) -> np.ndarray:
    """The runs' tags as the kernels take them."""
    return np.array([(r.tag, r.value, r.equal) for r in runs], dtype=np.int64).reshape(-1, 3)


def run_masks(runs: Sequence[Run], features: Sequence[str]) -> np.ndarray:
    """One where a run may use a term, the intercept first."""
    return np.array([[1.0, *(float(r.features is None or f in r.features) for f in features)] for r in runs])
