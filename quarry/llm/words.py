"""Word streams of whole text columns as arrays of 64-bit word hashes.

Texts arrive as Arrow string arrays.  Words are found on the UTF-8 bytes, all
texts of a batch at once, so no Python object is made per word.  ASCII letters
compare without case; other letters are taken as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; the working arrays take about 40 bytes for each.
CHUNK_BYTES = 1_000_000

_FACTOR = 0x9E3779B97F4A7C15


def byte_class(*separators: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags: True for bytes of words, False inside the given ranges."""
    table = np.ones(256, dtype=bool)
    for first, last in separators:
        table[first : last + 1] = False
    return table


#: Words are everything between ASCII white space.
SPACED_WORDS = byte_class((0x09, 0x0D), (0x20, 0x20))
#: Words are runs of ASCII letters, digits and all non-ASCII characters.
ALNUM_WORDS = byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
ALNUM_WORDS[ord("A") : ord("Z") + 1] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))
_CASELESS = _VALUES.copy()
_CASELESS[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]


def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_cached: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash factor and of its inverse modulo 2**64."""
    if "up" not in _cached or len(_cached["up"]) < n:
        size = max(n, CHUNK_BYTES + 1)
        _cached["up"] = _powers(_FACTOR, size)
        _cached["down"] = _powers(pow(_FACTOR, -1, 1 << 64), size)
    return _cached["up"], _cached["down"]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array and the n + 1 bounds of its texts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


@dataclass(frozen=True)
class WordRun:
    """Words of a run of whole texts: text ``first + i`` owns words ``bounds[i]`` to ``bounds[i + 1]``."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def _find_words(first: int, data: np.ndarray, bounds: np.ndarray, word: np.ndarray, values: np.ndarray) -> WordRun:
    inside = word[data]
    breaks = np.zeros(len(data) + 1, dtype=bool)
    breaks[bounds] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | breaks[1:-1]
    ends = inside
    ends[:-1] &= ~inside[1:] | breaks[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return WordRun(first, data, starts, ends, hashes, np.searchsorted(starts, bounds))


def word_runs(
    texts: pa.Array, word: np.ndarray = SPACED_WORDS, ignore_case: bool = True, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[WordRun]:
    """Words of all texts in runs of about ``chunk_bytes`` bytes, or of one longer text."""
    data, bounds = text_bytes(texts)
    values = _CASELESS if ignore_case else _VALUES
    first, n = 0, len(bounds) - 1
    while first < n:
        last = int(np.searchsorted(bounds, bounds[first] + chunk_bytes, side="right")) - 1
        last = min(n, max(last, first + 1))
        part = bounds[first : last + 1]
        yield _find_words(first, data[part[0] : part[-1]], part - part[0], word, values)
        first = last


def hashed_words(
    texts: pa.Array, word: np.ndarray = SPACED_WORDS, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first text, word hashes, bounds of the texts' words) for runs of whole texts."""
    for run in word_runs(texts, word, chunk_bytes=chunk_bytes):
        yield run.first, run.hashes, run.bounds


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` neighbouring words; empty if there are fewer."""
    n = len(hashes) - width + 1
    if n < 1:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, width):
        out = out * np.uint64(_FACTOR) + hashes[k : k + n]
    return mix(out)
