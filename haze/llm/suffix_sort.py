"""Sorting suffixes with a difference cover, one bucket at a time, in bounded memory.

The set COVER has the property that for any two positions there is a distance
below MODULUS after which both fall on covered positions. So only covered
positions, four in thirteen, are ranked in advance. All other suffixes are
sorted by their first bytes, a bucket at a time; where two agree, however long
they do, the ranks of the covered positions that follow them decide.
"""

from __future__ import annotations

import numpy as np

MODULUS = 13
COVER = (0, 1, 3, 9)
BUCKET_SUFFIXES = 1 << 19
DEPTH = MODULUS << 3  # bytes that ranks compare

_COVERED = np.isin(np.arange(MODULUS), COVER)
# For two positions' remainders, how far on both are covered.
_SHIFT = np.array([[next(d for d in range(MODULUS) if _COVERED[(a + d) % MODULUS] and _COVERED[(b + d) % MODULUS])
                    for b in range(MODULUS)] for a in range(MODULUS)])


def _heads(text: np.ndarray) -> np.ndarray:
    """The eight bytes at every position as one number that orders like them."""
    windows = np.lib.stride_tricks.sliding_window_view(text, 8)
    return np.ascontiguousarray(windows).view(">u8").ravel().astype(np.uint64)


def _ranks(*keys: np.ndarray) -> np.ndarray:
    """Dense ranks by the first key, then the next; equal keys share a rank."""
    ranks = np.zeros(len(keys[0]), np.int64)
    for i, key in enumerate(keys):
        if i:  # within the rank so far
            key = ranks << 32 | _ranks(key)
        order = np.argsort(key)
        ordered = key[order]
        ranks = np.empty(len(key), np.int64)
        ranks[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1])[:len(key)])
    return ranks


def cover_ranks(heads: np.ndarray) -> np.ndarray:
    """At covered positions the rank of the DEPTH bytes from there; 0 elsewhere and near the end."""
    end = len(heads) - 5
    at = np.flatnonzero(_COVERED[np.arange(end) % MODULUS])
    ranks = np.zeros(len(heads) + DEPTH, np.int32)
    ranks[at] = _ranks(heads[at], heads[at + 5]) + 1  # bytes 0 to 7 and 5 to 12
    size = MODULUS
    while size < DEPTH:
        ranks[at] = _ranks(ranks[at].astype(np.int64) << 32 | ranks[at + size]) + 1
        size *= 2
    return ranks


def _settle(items: np.ndarray, at: np.ndarray, group: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Order ``items``, whose suffixes are ``at[item]`` and whose ``group`` (first bytes) is sorted.

    Every group is split around one of its suffixes into smaller, equal and
    larger, all groups at once, until only equal ones are together.
    """
    out = items.copy()
    place = np.arange(len(items))
    while len(place):
        edge = np.flatnonzero(np.diff(group, prepend=group[0] - 1))
        size = np.diff(np.append(edge, len(group)))
        pivot = np.repeat(at[out[place[edge + size // 2]]], size)
        mine = at[out[place]]
        shift = _SHIFT[mine % MODULUS, pivot % MODULUS]
        side = np.sign(ranks[mine + shift].astype(np.int64) - ranks[pivot + shift])
        key = group * 3 + side
        if (np.diff(key) < 0).any():
            order = np.argsort(key)
            out[place] = out[place][order]
            key, side = key[order], side[order]
        alone = np.diff(key, prepend=key[0] - 1) != 0
        alone &= np.append(alone[1:], True)
        go_on = (side != 0) & ~alone
        place, group = place[go_on], key[go_on]
        if len(group):
            group = np.cumsum(np.diff(group, prepend=group[0]) != 0)
    return out


def repeated(text: np.ndarray, suffixes: np.ndarray, age: np.ndarray, width: int) -> np.ndarray:
    """For each suffix, whether an older one starts with the same ``width`` bytes.

    ``age``: a number for each suffix, smaller if older; suffixes of equal age
    count as one. ``width`` is at most DEPTH and at least 16, and ``text`` must
    reach ``width`` bytes beyond every suffix's start.
    """
    out = np.zeros(len(suffixes), bool)
    if len(suffixes) < 2:
        return out
    heads = _heads(np.append(text, np.zeros(DEPTH + 2 * MODULUS, np.uint8)))
    ranks = cover_ranks(heads)
    first = heads[suffixes]
    by_head = np.argsort(first)
    first = first[by_head]
    begin = 0
    while begin < len(by_head):
        end = min(begin + BUCKET_SUFFIXES, len(by_head))
        end = int(np.searchsorted(first, first[end - 1], "right"))
        bucket = by_head[begin:end]
        group = _ranks(first[begin:end], heads[suffixes[bucket] + 5])
        order = np.argsort(group)
        bucket = _settle(bucket[order], suffixes, group[order], ranks)
        at = suffixes[bucket]
        new = np.zeros(len(at), bool)
        new[0] = True
        for step in [*range(0, width - 8, 8), width - 8]:
            some = heads[at + step]
            new[1:] |= some[1:] != some[:-1]
        edges = np.flatnonzero(new)
        ages = age[bucket]
        oldest = np.minimum.reduceat(ages, edges)
        out[bucket] = ages > np.repeat(oldest, np.diff(np.append(edges, len(at))))
        begin = end
    return out
