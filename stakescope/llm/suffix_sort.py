"""Suffix arrays by two-stage sorting, and the repeated windows they show.

A suffix is "rising" if it is smaller than the one that starts a byte later,
else "falling".  Only rising suffixes are sorted directly.  A falling one has
its successor in an earlier bucket (buckets go by first byte) or earlier in
its own, so one scan over the buckets puts all of them in order.
"""

from __future__ import annotations

import numpy as np


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one number that sorts like them; 0 behind the end."""
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.zeros(len(data) + 1, np.uint64)
    for i in range(8):
        words <<= np.uint64(8)
        words[:-1] |= padded[i : i + len(data)]
    return words


def _sorted_to_depth(words: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Positions ``at`` in the order of the ``depth`` bytes that follow them."""
    at = at[np.argsort(words[at], kind="stable")]
    key = words[at]
    open_ = np.arange(len(at))
    # A group of equal suffixes is named by the place of its first one.
    group = np.maximum.accumulate(np.where(np.append(True, key[1:] != key[:-1])[: len(at)], open_, 0))
    for d in range(8, depth, 8):
        # Only suffixes that are still equal to a neighbour need more bytes.
        same = group[open_][1:] == group[open_][:-1]
        open_ = open_[np.append(False, same)[: len(open_)] | np.append(same, False)[: len(open_)]]
        if not len(open_):
            break
        own, key = group[open_], words[np.minimum(at[open_] + d, len(words) - 1)]
        order = np.argsort(key, kind="stable")
        order = order[np.argsort(own[order], kind="stable")]
        at[open_], key = at[open_[order]], key[order]
        new = np.append(True, (own[1:] != own[:-1]) | (key[1:] != key[:-1]))
        group[open_] = open_[np.maximum.accumulate(np.where(new, np.arange(len(open_)), 0))]
    return at


def suffix_order(data: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The wanted positions in the order of the ``depth`` bytes from them on (ties in any order)."""
    n = len(data)
    later = np.append(data[1:], np.uint8(0))
    differs = later != data
    differs[-1] = True
    # The next place where the byte changes decides; bytes behind the end count as smallest.
    change = np.minimum.accumulate(np.where(differs, np.arange(n), n)[::-1])[::-1]
    rising = later[change] > data[change]
    rising[change == n - 1] = False
    # A falling suffix is placed by its successor, so all up to the next rising one take part.
    next_rising = np.minimum.accumulate(np.where(rising, np.arange(n), n - 1)[::-1])[::-1]
    reach = np.zeros(n + 1, np.int32)
    runs = np.flatnonzero(np.diff(np.concatenate([[False], wanted, [False]]).astype(np.int8)))
    np.add.at(reach, runs[::2], 1)
    np.add.at(reach, next_rising[runs[1::2] - 1] + 1, -1)
    part = np.cumsum(reach[:-1]) > 0
    direct = _sorted_to_depth(_words(data), np.flatnonzero(part & rising), depth)
    bounds = np.searchsorted(data[direct], np.arange(257))
    falls = part & ~rising
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    if falls[n - 1]:
        induced[data[n - 1]].append(np.array([n - 1]))  # its successor is the empty suffix
    found = []
    for byte in range(256):
        rows = induced[byte]
        new = np.concatenate(rows) if rows else np.empty(0, np.int64)
        rows = [new]
        while len(new):  # stretches of one byte induce each other inside their bucket
            before = new[new > 0] - 1
            new = before[falls[before] & (data[before] == byte)]
            rows.append(new)
        bucket = np.concatenate([*rows, direct[bounds[byte] : bounds[byte + 1]]])
        found.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[falls[before] & (data[before] > byte)]
        before = before[np.argsort(data[before], kind="stable")]
        first = data[before]
        cuts = np.flatnonzero(np.append(True, first[1:] != first[:-1])[: len(first)])
        for rows in np.split(before, cuts[1:]) if len(before) else []:
            induced[data[rows[0]]].append(rows)
    order = np.concatenate(found)
    return order[wanted[order]]


def common_prefixes(data: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """How many bytes, up to ``most``, the suffixes at ``a`` and ``b`` have in common."""
    words = _words(data)
    length = np.zeros(len(a), np.int64)
    open_ = np.arange(len(a))
    for d in range(0, most, 8):
        differ = words[np.minimum(a[open_] + d, len(words) - 1)] ^ words[np.minimum(b[open_] + d, len(words) - 1)]
        ended = np.flatnonzero(differ)
        bits = np.frexp(differ[ended].astype(np.float64))[1]  # may round up to the next power of two
        bits -= (differ[ended] >> np.minimum(bits - 1, 63).astype(np.uint64)) == 0
        length[open_[ended]] = d + (64 - bits) // 8
        open_ = open_[differ == 0]
    length[open_] = most
    return np.minimum(length, most)


def repeated_windows(spans: list[bytes], length: int) -> list[np.ndarray]:
    """For every span, which of its windows of ``length`` bytes also start elsewhere in these spans."""
    data = np.frombuffer(b"".join(spans), np.uint8)
    sizes = np.array([len(s) for s in spans])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    mark = np.zeros(len(data) + 1, np.int32)
    np.add.at(mark, starts, 1)
    np.add.at(mark, np.maximum(ends - length + 1, starts), -1)
    order = suffix_order(data, np.cumsum(mark[:-1]) > 0, length)
    same = common_prefixes(data, order[:-1], order[1:], length) >= length
    found = np.zeros(len(data), bool)
    found[order[:-1][same]] = True
    found[order[1:][same]] = True
    return [found[s : max(s, e - length + 1)] for s, e in zip(starts.tolist(), ends.tolist())]
