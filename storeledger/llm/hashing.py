"""Vectorised hashing of words, lines and runs of words inside Spark tasks.

All texts of a slice are laid into one byte buffer and hashed with NumPy, so
the cost per word doesn't involve a Python object. The hash of a byte range is
a polynomial modulo 2**64 read off a prefix sum and then mixed. Runs of words
are hashed the same way from the hashes of their words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about this many bytes, to bound a task's memory.
SLICE_BYTES = 1 << 20
_KEPT_POWERS = 4 << 20

_BYTE_BASE = 0x9E3779B97F4A7C15 | 1
_WORD_BASE = 0xD6E8FEB86659FD93 | 1
_MASK = (1 << 64) - 1

#: The six white-space characters that part words: space, tab, line feed, vertical tab, form feed, return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


def _power_table(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i below n or more."""
    held = _powers.get(base)
    if held is None or len(held[0]) < n:
        size = 1 << n.bit_length()
        up, down = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        held = (np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64))
        if size <= _KEPT_POWERS:
            _powers[base] = held
    return held


def _range_hashes(values: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _power_table(base, len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class Words:
    """The words of several texts: hashes, byte ranges in ``buffer``, and each text's first word."""

    def __init__(self, texts: list[bytes], lower: bool = False):
        self.buffer = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        if lower:
            self.buffer = _LOWER[self.buffer]
        lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
        self.text_starts = np.concatenate([[0], np.cumsum(lengths)])
        space = SPACE[self.buffer]
        inside = np.concatenate([[False], ~space, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.hashes = self.hash_bytes(self.starts, self.ends)
        self.first = np.searchsorted(self.starts, self.text_starts)

    def hash_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _range_hashes(_BYTE_VALUE[self.buffer], _BYTE_BASE, starts, ends)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def of_text(self, i: int) -> np.ndarray:
        return self.hashes[self.first[i] : self.first[i + 1]]


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive words; empty with fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    starts = np.arange(n)
    return _range_hashes(words, _WORD_BASE, starts, starts + size)


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return x.view(np.int64)


def each_text(column: pa.Array) -> Iterator[bytes | None]:
    """The UTF-8 bytes of a column of strings, one at a time, as a batch may hold very much text."""
    return (text.as_py() for text in column.cast(pa.binary()))


def slices(texts: Iterable[bytes | None], slice_bytes: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """Lists of consecutive texts of about ``slice_bytes`` together; a null text counts as empty."""
    held, size = [], 0
    for text in texts:
        held.append(text or b"")
        size += len(held[-1])
        if size >= slice_bytes:
            yield held
            held, size = [], 0
    if held:
        yield held
