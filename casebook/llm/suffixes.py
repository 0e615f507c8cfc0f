"""Suffix order of integer sequences, to a given depth."""

from __future__ import annotations

import numpy as np


def suffix_ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of all suffixes by their first ``depth`` tokens.

    Prefix doubling: ranks by n tokens, taken at two places, give the ranks by
    up to 2n.  Suffixes equal to that depth have equal ranks.
    """
    n = len(text)
    if text.dtype == np.uint8:  # eight bytes make one number
        padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
        packed = np.zeros(n, np.uint64)
        for i in range(8):
            packed = (packed << np.uint64(8)) | padded[i : i + n]
        rank, known = np.unique(packed, return_inverse=True)[1], 8
    else:
        rank, known = text.astype(np.int64), 1
    while known < depth:
        step = min(known, depth - known)
        after = np.zeros(n, np.int64)
        after[: n - step] = rank[step:] + 1
        rank = np.unique(rank * (n + 1 + int(rank.max())) + after, return_inverse=True)[1]
        known += step
    return rank
