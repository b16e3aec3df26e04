"""Vectorised text helpers shared by the jobs of this package (numpy, used inside Spark tasks)."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at once inside a task; a longer single text is handled on its own.
SLICE_BYTES = 2_000_000
# The white space that separates words: space and 0x09-0x0D.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# Lower-cases A-Z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_random = np.random.default_rng(20240304)
_BYTE_CODE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODE[SPACE] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)


def release_memory() -> None:
    """Give memory that earlier tasks of this Python worker have freed back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries keep freed memory, and have this
    if trim is not None:
        trim(0)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs give unrelated outputs."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def as_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The UTF-8 bytes of each text, empty for null."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [x or b"" for x in column.cast(kind).to_pylist()]


def slices(texts: list[bytes], most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about `most` bytes each, so that work arrays stay small."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def word_hashes(texts: list[bytes], gap: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words (A-Z lower-cased) in order, and where each text's words begin.

    `gap` marks the bytes that separate words. The second array has one more entry than there are texts.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    space = gap[data]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE))
    codes = np.where(gap, np.uint64(0), _BYTE_CODE)[LOWER[data[starts[0]:]]] * powers[place]
    return mix(np.add.reduceat(codes, starts - starts[0])), np.searchsorted(starts, begins)


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of `words` words.

    A text of fewer words has its whole word sequence as its one shingle; one without words has none.
    """
    out = []
    for a, b in slices(texts):
        hashes, bounds = word_hashes(texts[a:b])
        runs = np.zeros(len(hashes), np.uint64)
        for k in range(words):
            runs[: len(hashes) - k] = mix(runs[: len(hashes) - k] + hashes[k:])
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            if hi - lo >= words:
                out.append(np.unique(runs[lo:hi - words + 1]))
            elif hi > lo:
                short = np.uint64(0)
                for h in hashes[lo:hi]:
                    short = mix(np.array([short]) + h)[0]
                out.append(np.array([short], np.uint64))
            else:
                out.append(np.empty(0, np.uint64))
    return out
