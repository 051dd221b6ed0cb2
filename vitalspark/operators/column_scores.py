"""Executor-side NumPy kernel that scores one feature column for many runs.

The column's rows are held once and sorted by value, so each run only has to put near ties in order.

This module only imports NumPy and Arrow and is shipped to the executors by value, so
tasks do not need the package installed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FAR = 1 << 61


def digamma(n):
    """Digamma of whole numbers from 1, as ``functions.columns.digamma`` computes it."""
    x = np.asarray(n, dtype=float)
    inv = 1.0 / (x + 6.0)
    inv2 = inv * inv
    series = np.log(x + 6.0) - 0.5 * inv - inv2 * (1 / 12 - inv2 * (1 / 120 - inv2 * (1 / 252 - inv2 * (1 / 240 - inv2 / 132))))
    return series - sum(1.0 / (x + i) for i in range(6))


def radius(v, k):
    """Distance from each of the sorted values to its k-th nearest other value."""
    below, above = [np.zeros_like(v)], [np.zeros_like(v)]
    for i in range(1, k + 1):
        gap = v[i:] - v[:-i]
        rest = np.full(min(i, len(v)), FAR)
        below.append(np.concatenate([rest, gap]))
        above.append(np.concatenate([gap, rest]))
    # The k nearest are some of the values below and the rest of those above.
    return np.minimum.reduce([np.maximum(below[i], above[k - i]) for i in range(k + 1)])


def information(x, jitter, y, keys, neighbours, scale, jitter_bits):
    """Mutual information of values, best given in sorted order, with their classes; None if there is nothing to score.

    Missing values are NaN. ``keys`` numbers the rows' keys: rows that share one share the sum of their counts, and those
    without one (-1) are neighbours only.
    """
    classes, sizes = np.unique(y, return_counts=True)
    if (sizes < 2).any():
        kept = np.isin(y, classes[sizes >= 2])
        x, jitter, y, keys = x[kept], jitter[kept], y[kept], keys[kept]
        classes, sizes = classes[sizes >= 2], sizes[sizes >= 2]
    if not len(classes):
        return None
    known = ~np.isnan(x)
    values = x if known.all() else x[known]
    if not len(values) or values.min() == values.max():
        return 0.0
    z = (x - values.mean()) / values.std() * scale
    v = np.where(known, np.copysign(np.floor(np.abs(z) + 0.5), z), 0).astype(np.int64) * (1 << jitter_bits) + jitter
    rows = [np.flatnonzero((y == c) & known) for c in classes]
    rows = [r[np.argsort(v[r], kind="stable")] for r in rows]
    merged = np.sort(np.concatenate([v[r] for r in rows]), kind="stable")
    within = np.full(len(x), len(values) - len(x))
    sized = np.empty(len(x))
    for c, size, r in zip(classes, sizes, rows, strict=True):
        k = min(neighbours, int(size) - 1)
        part, d = v[r], radius(v[r], k)
        within[r] = np.searchsorted(merged, part + d, side="left") - np.searchsorted(merged, part - d, side="right")
        sized[y == c] = digamma(size) - digamma(k)
    keyed = keys >= 0
    if not keyed.any():
        return None
    keys = keys[keyed]
    shared = np.bincount(keys, weights=within[keyed])[keys]
    return max(0.0, float(digamma(len(x)) - (digamma(np.maximum(shared, 1)) + sized[keyed]).mean()))


def scorer(by, features, n_folds, neighbours, scale, jitter_bits):
    """A function that scores the rows of one feature: once, or with folds for the rows outside each fold of each repeat."""
    def score(key: tuple[pa.Scalar, ...], column: pa.Table) -> pa.Table:
        x, jitter, y = (column[c].to_numpy() for c in ("x", "jitter", "label"))
        keys = column["key"].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()
        order = np.lexsort((jitter, x))
        x, jitter, y, keys = x[order].astype(float), jitter[order].astype(np.int64), y[order], keys[order]
        if n_folds:
            held = pc.list_flatten(column["folds"]).to_numpy().reshape(len(x), -1)[order]
            runs = [(r, f, held[:, r] != f) for r in range(held.shape[1]) for f in range(n_folds)]
        else:
            runs = [(0, 0, slice(None))]
        found = [(r, f, information(x[rows], jitter[rows], y[rows], keys[rows], neighbours, scale, jitter_bits)) for r, f, rows in runs]
        found = [row for row in found if row[2] is not None]
        position = key[-1].as_py()
        out = {c: pa.array([value.as_py()] * len(found), value.type) for c, value in zip(by, key, strict=False)}
        if n_folds:
            out |= {"repeat": pa.array([r for r, *_ in found], pa.int32()), "fold": pa.array([f for _, f, _ in found], pa.int32())}
        return pa.table(out | {"feature": pa.array([features[position - 1]] * len(found), pa.string()),
                               "position": pa.array([position] * len(found), pa.int32()), "score": pa.array([s for *_, s in found], pa.float64())})
    return score
