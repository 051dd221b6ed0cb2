"""Suffix arrays and the longest repeats that they show."""

from __future__ import annotations

import numpy as np


def sort_suffixes(rank: np.ndarray, end: np.ndarray, step: int) -> np.ndarray:
    """Ranks of all suffixes, by prefix doubling.

    ``rank`` orders suffixes by their first ``step`` symbols, with equal values for ties;
    ``end`` is the last position of each one's text. Each pass sorts only what still ties,
    by the rank of what follows. A suffix that ends ties with none.
    """
    n = len(rank)
    order = np.argsort(rank, kind="stable")
    first = np.flatnonzero(np.diff(rank[order], prepend=-1))
    rank = np.empty(n, np.int64)
    rank[order] = np.repeat(first, np.diff([*first, n]))  # a rank is the place of the first that ties
    tied = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
    while len(tied):
        after = np.where(tied + step <= end[tied], n + rank[np.minimum(tied + step, n - 1)], tied)
        both = rank[tied] * (2 * n) + after
        by = np.argsort(both)
        tied, both = tied[by], both[by]
        old = rank[tied]
        at = np.arange(len(tied))
        group, new = np.r_[True, old[1:] != old[:-1]], np.r_[True, both[1:] != both[:-1]]
        rank[tied] = old + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
        sizes = np.diff([*np.flatnonzero(new), len(tied)])
        tied = np.sort(tied[np.repeat(sizes > 1, sizes)])
        step *= 2
    return rank


def text_ends(text: np.ndarray) -> np.ndarray:
    """For each position the last one of its text."""
    last = np.flatnonzero(np.r_[text[1:] != text[:-1], True][: len(text)])
    return np.repeat(last, np.diff(np.r_[-1, last]))


def repeat_lengths(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word, how many words from it on also start elsewhere in its text.

    ``words`` and ``text`` are the word's number and its text's; texts lie one after the other.
    """
    rank = np.unique(text.astype(np.int64) * (int(words.max(initial=0)) + 1) + words, return_inverse=True)[1]
    return longest_matches(words, text, sort_suffixes(rank.astype(np.int64), text_ends(text), 1))


def longest_matches(words: np.ndarray, text: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The longer of each suffix's common prefixes with its two neighbours in the suffix array.

    Runs of the Burrows-Wheeler transform keep this short. Where a suffix and its neighbour follow the
    same symbol, their match is one shorter than the match before them. So
    symbols are compared only at the ends of runs, and the rest is counted down in text order.
    """
    n = len(words)
    if not n:
        return np.empty(0, np.int64)
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    lcp = np.zeros(n, np.int64)
    # Whole prefixes are compared at once where they do not follow from the suffix before.
    reducible = np.zeros(n, bool)
    i = np.arange(1, n)
    reducible[1:] = (before[1:] > 0) & (before[:-1] >= 0) & (text[1:] == text[:-1])
    reducible[1:] &= (words[i - 1] == words[np.maximum(before[1:], 1) - 1]) & (text[np.maximum(before[1:], 1) - 1] == text[i])
    open_ = np.flatnonzero(~reducible & (before >= 0))
    for _ in range(64):
        a, b = open_ + lcp[open_], before[open_] + lcp[open_]
        same = (np.maximum(a, b) < n) & (text[np.minimum(a, n - 1)] == text[open_]) & (text[np.minimum(b, n - 1)] == text[open_])
        same &= words[np.minimum(a, n - 1)] == words[np.minimum(b, n - 1)]
        open_ = open_[same]
        lcp[open_] += 1
    ends = np.searchsorted(text, text[open_], side="right")
    for i, end in zip(open_, ends, strict=True):  # few repeats are this long, and they are compared in one go
        a, b = words[i + lcp[i]:end], words[before[i] + lcp[i]:end]
        m = min(len(a), len(b))
        differs = a[:m] != b[:m]
        lcp[i] += int(differs.argmax()) if differs.any() else m
    head = np.maximum.accumulate(np.where(~reducible, np.arange(n), 0))
    lcp = lcp[head] - (np.arange(n) - head)
    longest = lcp.copy()
    np.maximum.at(longest, before[before >= 0], lcp[before >= 0])
    return longest


def covered(lengths: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a repeated substring of at least ``least`` words."""
    at = np.flatnonzero(lengths >= least)
    marks = np.zeros(len(lengths) + 1, np.int64)
    np.add.at(marks, at, 1)
    np.add.at(marks, at + lengths[at], -1)
    return np.cumsum(marks[:-1]) > 0
