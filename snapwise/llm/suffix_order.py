"""Suffix sorting with a difference cover, one bucket at a time.

The cover {0, 1, 3} modulo 7 holds two members at every distance modulo 7, so for
any two positions some shift below 7 brings both onto sampled positions. Only
those are ranked over the full depth; suffixes that agree on their first seven
bytes are then ordered by the rank at that shift, without reading further.
"""

from __future__ import annotations

import numpy as np

PERIOD, COVER = 7, (0, 1, 3)
SHIFT = np.array([[next(d for d in range(7) if (a + d) % 7 in COVER and (b + d) % 7 in COVER) for b in range(7)] for a in range(7)])
BUCKET = 1 << 18


def leading_bytes(text: np.ndarray) -> np.ndarray:
    """The seven bytes from each position as one number; zeros follow the end."""
    padded = np.concatenate([text, np.zeros(PERIOD, np.uint8)]).astype(np.int64)
    key = np.zeros(len(text), np.int64)
    for i in range(PERIOD):
        key = (key << 8) | padded[i : i + len(text)]
    return key


def dense_rank(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1] + 1


def cover_ranks(key: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of the sampled suffixes over at least ``depth`` bytes; 0 elsewhere."""
    at = np.flatnonzero(np.isin(np.arange(len(key)) % PERIOD, COVER))
    rank = np.zeros(len(key) + 2 * max(depth, PERIOD) + PERIOD, np.int64)
    rank[at] = dense_rank(key[at])
    known = PERIOD
    while known < depth:
        rank[at] = dense_rank(rank[at] * (len(key) + 2) + rank[at + known])
        known *= 2
    return rank


def sorted_suffixes(text: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` in the order of their suffixes over ``depth`` bytes, and for
    each whether its first ``depth`` bytes equal those of the one before."""
    key = leading_bytes(text)
    rank = cover_ranks(key, depth + PERIOD)
    starts = starts[np.argsort(key[starts], kind="stable")]
    changes = np.flatnonzero(np.diff(key[starts])) + 1
    edges = np.concatenate([[0], changes[np.flatnonzero(np.diff(changes // BUCKET)) + 1] if len(changes) > 1 else [], [len(starts)]]).astype(np.int64)
    for start, stop in zip(edges, edges[1:]):
        bucket = starts[start:stop]
        tie = dense_rank(key[bucket]) * np.int64(len(rank) + 1)
        smaller = np.zeros(len(bucket), np.int64)
        members = [np.flatnonzero(bucket % PERIOD == a) for a in range(PERIOD)]
        for a, own in enumerate(members):
            for b, other in enumerate(members):
                if len(own) and len(other):
                    there = np.sort(tie[other] + rank[bucket[other] + SHIFT[a, b]])
                    smaller[own] += np.searchsorted(there, tie[own] + rank[bucket[own] + SHIFT[a, b]])
        starts[start:stop] = bucket[np.argsort(smaller, kind="stable")]
    same = np.zeros(len(starts), bool)
    padded = np.concatenate([key, np.zeros(depth, np.int64)])
    same[1:] = True
    for offset in [*range(0, depth - PERIOD, PERIOD), depth - PERIOD]:
        same[1:] &= padded[starts[1:] + offset] == padded[starts[:-1] + offset]
    return starts, same
