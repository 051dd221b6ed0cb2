"""Rice-Golomb codes for sorted sets of distinct unsigned integers, coded and decoded with array operations."""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray, span: int) -> tuple[int, bytes]:
    """Code sorted distinct values that were drawn from a range of ``span`` numbers.

    Gaps are split into a quotient, written in unary, and ``rice`` low bits.
    The result is (rice, payload); the payload holds the unary part, padded to
    whole bytes, then the low bits.
    """
    if not len(values):
        return 0, b""
    gaps = np.diff(values.astype(np.int64), prepend=np.int64(0))
    gaps[0] = 0  # the first value is written whole
    rice = max(0, int(span // len(values)).bit_length() - 1)
    ends = np.cumsum((gaps >> rice) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1, dtype=np.uint8)
    unary[ends] = 1
    low = ((gaps[:, None] >> np.arange(rice)) & 1).astype(np.uint8)
    return rice, int(values[0]).to_bytes(8, "little") + np.packbits(unary).tobytes() + np.packbits(low).tobytes()


def decode(rice: int, count: int, payload: bytes) -> np.ndarray:
    """The sorted values of a payload that holds ``count`` of them."""
    if not count:
        return np.empty(0, dtype=np.int64)
    low_bytes = (count * rice + 7) // 8
    unary = np.unpackbits(np.frombuffer(payload, np.uint8, len(payload) - 8 - low_bytes, 8))
    quotients = np.diff(np.flatnonzero(unary)[:count], prepend=-1) - 1
    low = np.unpackbits(np.frombuffer(payload, np.uint8, low_bytes, len(payload) - low_bytes))
    low = low[: count * rice].reshape(count, rice).astype(np.int64)
    gaps = (quotients << rice) + (low << np.arange(rice)).sum(axis=1, dtype=np.int64)
    return np.cumsum(gaps) + int.from_bytes(payload[:8], "little")
