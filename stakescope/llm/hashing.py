"""Hashes of words, word windows and byte windows of many texts at once.

All functions work on one flat byte array that holds the texts of an Arrow
batch one after another.  The hash of a stretch of bytes is a difference of
two running sums, so its cost doesn't depend on its length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15 | 1
#: Odd numbers by which the words of a window are told apart by position.
STEP = 0xD6E8FEB86659FD93 | 1
#: Blanks between words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = b" \t\n\x0b\x0c\r"
UPPER_TO_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the power 0, 1 ... n - 1 modulo 2**64; longer tables are kept for reuse."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = 1 << (max(n, 1024) - 1).bit_length()
        table = np.full(size, base, np.uint64)
        table[0] = 1
        known = _powers[base] = np.multiply.accumulate(table)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; distinct numbers stay distinct."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary array, and the offsets of its rows; a null row is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if len(texts) else np.empty(0, np.uint8)
    return data, offsets - offsets[0] if len(texts) else np.zeros(1, np.int64)


def slices(batch: pa.RecordBatch, column: str, most_rows: int, most_bytes: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about ``most_bytes`` in ``column``; a single row stays whole."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(batch):
        before = ends[at - 1] if at else 0
        end = min(at + most_rows, max(at + 1, int(np.searchsorted(ends, before + most_bytes, "right"))))
        yield batch.slice(at, end - at)
        at = end


def stretch_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for every pair; equal bytes have equal hashes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    back = powers(pow(BASE, -1, 1 << 64), len(data) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts])


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word of every row, and the number of words before each row.

    Words are the longest stretches without a blank; none reaches across rows.
    """
    blank = np.zeros(256, bool)
    blank[list(BLANKS)] = True
    inside = np.concatenate([[False], ~blank[data], [False]])
    change = inside[1:] != inside[:-1]
    starts, ends = np.flatnonzero(change & inside[1:]), np.flatnonzero(change & inside[:-1])
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # rows that meet inside a stretch
    if len(cuts):
        starts, ends = np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
    return starts, ends, np.searchsorted(starts, offsets)


def shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word windows of every row as sorted 52-bit hashes, and the offsets of the rows in them.

    Takes at most 4096 rows at a time.  Letters A-Z count as a-z.  A row with
    fewer words than ``n_words`` has its whole sequence as one shingle; a row
    without words has none.
    """
    data, offsets = flat_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(UPPER_TO_LOWER), np.uint8)
    starts, ends, first = word_bounds(data, offsets)
    words = stretch_hashes(data, starts, ends)
    count = np.diff(first)
    factors = np.array([pow(STEP, i + 1, 1 << 64) for i in range(n_words)], np.uint64)
    # Windows that start at every word, also those that reach into the next row; those are left out.
    padded = np.append(words, np.zeros(n_words, np.uint64))
    found = sum(padded[i : len(words) + i] * f for i, f in enumerate(factors))
    row = np.repeat(np.arange(len(count), dtype=np.uint64), count)
    last = np.repeat(first[1:], count) - n_words
    whole = np.arange(len(words)) <= last
    for r in np.flatnonzero((count > 0) & (count < n_words)):
        own = words[first[r] : first[r + 1]]
        found[first[r]] = (own * factors[: len(own)]).sum() ^ np.uint64(count[r])
        whole[first[r]] = True
    keys = np.sort((row[whole] << np.uint64(52)) | (mix(found[whole]) >> np.uint64(12)))
    keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
    at = np.searchsorted(keys, np.arange(len(count) + 1, dtype=np.uint64) << np.uint64(52))
    if len(count) == 4096:  # the bound behind the last row doesn't fit in 64 bits
        at[-1] = len(keys)
    return keys & np.uint64((1 << 52) - 1), at


class Memory:
    """Numbers byte stretches in order of first sight, so that each is worked on once.

    ``learn`` gets the new stretches; ``forget`` is called before the memory,
    which keeps at most ``most`` stretches, starts anew.
    """

    def __init__(self, learn: Callable[[list[bytes]], None], forget: Callable[[], None], most: int):
        self.learn, self.forget, self.most = learn, forget, most
        self.hashes, self.numbers = np.empty(0, np.uint64), np.empty(0, np.int64)

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of every ``data[start:end]``."""
        distinct, first, back = np.unique(stretch_hashes(data, starts, ends), return_index=True, return_inverse=True)
        new = self._new(distinct)
        if len(self.hashes) + new.sum() > self.most:
            self.hashes, self.numbers = self.hashes[:0], self.numbers[:0]
            self.forget()
            new[:] = True
        if new.any():
            raw, at = data.tobytes(), first[new]
            self.learn([raw[s:e] for s, e in zip(starts[at].tolist(), ends[at].tolist())])
            hashes = np.append(self.hashes, distinct[new])
            numbers = np.append(self.numbers, len(self.numbers) + np.arange(new.sum()))
            order = np.argsort(hashes, kind="stable")
            self.hashes, self.numbers = hashes[order], numbers[order]
        return self.numbers[np.searchsorted(self.hashes, distinct)][back]

    def _new(self, distinct: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.ones(len(distinct), bool)
        return self.hashes[np.minimum(np.searchsorted(self.hashes, distinct), len(self.hashes) - 1)] != distinct
