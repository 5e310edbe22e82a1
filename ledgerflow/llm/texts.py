"""Reading batches of texts inside tasks, with words hashed by whole arrays instead of one by one."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Rows, and about as many bytes, that are worked on at a time.
SLICE = 256
GROUP_BYTES = 1 << 20
ASCII_SPACE = b" \t\n\v\f\r"
_BASE = 0x9E3779B97F4A7C15
_U64 = (1 << 64) - 1


def utf8(batch: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of a batch; NULL counts as empty."""
    for start in range(0, len(batch), SLICE):
        for value in batch.slice(start, SLICE).cast(pa.binary()).to_pylist():
            yield value or b""


def groups(texts: Iterator[bytes], size: int = GROUP_BYTES) -> Iterator[list[bytes]]:
    """Consecutive texts in lists of about ``size`` bytes; a longer text is a list of its own."""
    held: list[bytes] = []
    total = 0
    for text in texts:
        if held and total + len(text) > size:
            yield held
            held, total = [], 0
        held.append(text)
        total += len(text) + 1
    if held:
        yield held


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base modulo 2 ** 64, and of its inverse."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(max(GROUP_BYTES + 4096, 1 << (size - 1).bit_length()))


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection that spreads differences over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def rolling(values: np.ndarray) -> np.ndarray:
    """Sums from which ``spans`` takes the hash of any stretch of ``values``."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values) + 1)[0][: len(values)], dtype=np.uint64, out=sums[1:])
    return sums


def spans(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches from starts to ends; equal stretches have equal hashes wherever they lie."""
    return mixed((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def windows(sums: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all stretches of ``size`` values."""
    n = max(0, len(sums) - size)
    return mixed((sums[size:] - sums[:n]) * powers(len(sums))[1][:n])


#: A random number for each byte.
BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def lower_case(table: np.ndarray) -> np.ndarray:
    """``table`` by byte, with A-Z treated as a-z."""
    table = table.copy()
    table[65:91] = table[97:123]
    return table


FOLDED_BYTES = lower_case(BYTES)


class Words:
    """All words of some texts: where each starts and ends in ``raw``, its text's number, and its hash."""

    def __init__(self, texts: list[bytes], is_word: np.ndarray, values: np.ndarray = BYTES):
        self.raw = b"\n".join(texts) + b"\n"
        data = np.frombuffer(self.raw, np.uint8)
        inside = np.zeros(len(data) + 1, np.int8)
        inside[1:] = is_word[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.hashes = spans(rolling(values[data]), self.starts, self.ends)
        self.firsts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        #: bounds[k]:bounds[k + 1] are the words of text k.
        self.bounds = np.searchsorted(self.starts, self.firsts)
        self.counts = np.diff(self.bounds)
        self.texts = np.repeat(np.arange(len(texts)), self.counts)


def word_table(separators: bytes) -> np.ndarray:
    """Which bytes belong to words, when words are runs without ``separators``; a line end always is one."""
    table = np.ones(256, np.int8)
    table[list(separators + b"\n")] = 0
    return table


VISIBLE = word_table(ASCII_SPACE)
