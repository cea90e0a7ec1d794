"""Whole texts as flat NumPy arrays, for work inside Spark tasks.

Python workers receive texts as Arrow columns.  The helpers here look at the
UTF-8 bytes of many texts at once: they find words, hash them and hash runs of
words without a Python loop over words.  Every text is handled whole.  Texts
are taken in blocks of a few megabytes, so memory does not follow the batch;
only a single text longer than a block makes a larger block of its own."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLANK = np.zeros(256, dtype=bool)
BLANK[[32, 9, 10, 11, 12, 13]] = True


@dataclass
class TextBlock:
    """Some consecutive texts of a column: their bytes, back to back."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a block: byte range, index of the text, 64-bit hash."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The texts of an Arrow column in blocks.  NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    rows = len(column)
    if not rows:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + rows + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), rows)
        begin = offsets[first]
        yield TextBlock(first, data[begin:offsets[last]], offsets[first:last + 1] - begin)
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (invertible, so distinct stays distinct)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(32)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_POWERS: dict[str, np.ndarray] = {}


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < count:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(count, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def find_words(block: TextBlock, blank: np.ndarray = BLANK) -> Words:
    """Lower-case (A-Z) words between ``blank`` bytes.  A word's hash depends
    on its bytes alone, wherever it stands."""
    size = len(block.data)
    if not size:
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none, np.zeros(0, dtype=np.uint64))
    inside = ~blank[block.data]
    edges = np.zeros(size + 1, dtype=bool)
    edges[block.offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edges[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edges[1:-1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    up, down = _powers(size)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[LOWER[block.data]] * up[:size], out=sums[1:])
    hashed = mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))
    return Words(start, end, np.searchsorted(block.offsets, start, side="right") - 1, hashed)


def shingles(words: Words, texts: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of every run of ``width`` words.  A text with fewer
    words, but at least one, has a single shingle of all its words."""
    count = len(words.hash)
    factors = mix(np.arange(1000, 1000 + width, dtype=np.uint64)) | np.uint64(1)
    runs = max(count - width + 1, 0)
    hashed = np.zeros(runs, dtype=np.uint64)
    for k in range(width):
        hashed += words.hash[k:k + runs] * factors[k]
    whole = words.text[:runs] == words.text[width - 1:] if runs else np.zeros(0, dtype=bool)
    text, hashed = words.text[:runs][whole], mix(hashed[whole])
    per_text = np.bincount(words.text, minlength=texts)
    short = np.flatnonzero((per_text > 0) & (per_text < width))
    if len(short):
        first = np.searchsorted(words.text, short)
        extra = np.zeros(len(short), dtype=np.uint64)
        for k in range(width - 1):
            held = per_text[short] > k
            extra[held] += words.hash[first[held] + k] * factors[k]
        text = np.concatenate([text, short])
        hashed = np.concatenate([hashed, mix(extra ^ per_text[short].astype(np.uint64))])
        order = np.argsort(text, kind="stable")
        text, hashed = text[order], hashed[order]
    return text, hashed


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


def counted(text: np.ndarray, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, hash) pairs, ordered by both, and how often each occurs."""
    order = np.lexsort((hashed, text))
    text, hashed = text[order], hashed[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (hashed[1:] != hashed[:-1])
    first = np.flatnonzero(new)
    return text[first], hashed[first], np.diff(np.append(first, len(text)))
