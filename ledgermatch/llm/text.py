"""Whole-batch word splitting and hashing over Arrow text columns.

Words are the runs of bytes other than ASCII white space (space, tab to carriage
return). All work is vectorized over the bytes of a batch, in blocks of about a
megabyte, so memory stays bounded however long a single text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
_BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_WORD = (1 << 64) - 1

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# One fixed random number for each byte value; upper-case ASCII shares the lower-case one.
_BYTE_VALUE = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[65:91] = _BYTE_VALUE[97:123]


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_POWER = _powers(_BASE, 2 * _BLOCK_BYTES)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), 2 * _BLOCK_BYTES)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts, offsets) of a string or binary column; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def runs(data: np.ndarray, with_space: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word. `with_space` starts each one at the white space
    before it, and keeps trailing white space as a run of its own."""
    space = _SPACE[data]
    change = np.flatnonzero(space[1:] != space[:-1]) + 1
    first_is_space = bool(len(data)) and bool(space[0])
    edges = np.concatenate([[0], change, [len(data)]]) if len(data) else np.zeros(1, np.int64)
    starts, ends = edges[:-1], edges[1:]
    if not with_space:
        pick = slice(1 if first_is_space else 0, None, 2)
        return starts[pick], ends[pick]
    if first_is_space:
        cuts = edges[::2]
    else:
        cuts = np.concatenate([edges[:1], edges[1::2]])
    if len(data) and cuts[-1] != len(data):
        cuts = np.append(cuts, len(data))
    cuts = cuts[~_after_wide_space(data, cuts)]
    return cuts[:-1], cuts[1:]


# UTF-8 forms of the white-space characters outside ASCII.
_WIDE_SPACES = [int.from_bytes(chr(c).encode()) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def _after_wide_space(data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Which cuts lie inside a run of white space, right after a character outside ASCII."""
    found = np.zeros(len(cuts), bool)
    maybe = np.flatnonzero((cuts > 2) & (cuts < len(data)))
    maybe = maybe[data[cuts[maybe] - 1] >= 0x80]
    at = cuts[maybe]
    two = data[at - 2].astype(np.int64) << 8 | data[at - 1]
    found[maybe] = np.isin(two, _WIDE_SPACES) | np.isin(data[at - 3].astype(np.int64) << 16 | two, _WIDE_SPACES)
    return found


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hash of the bytes of each span."""
    global _POWER, _INVERSE
    if len(data) >= len(_POWER):  # a single word longer than a block
        _POWER, _INVERSE = _powers(_BASE, 2 * len(data)), _powers(pow(_BASE, -1, 1 << 64), 2 * len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED_VALUE if fold_case else _BYTE_VALUE)[data] * _POWER[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _INVERSE[starts] + (ends - starts).astype(np.uint64))


def cuts_of(data: np.ndarray, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Pieces of one long text of about a block each, cut where white space begins."""
    while end - start > _BLOCK_BYTES:
        cut = start + _BLOCK_BYTES
        while cut < end:
            near = data[cut - 1:cut + 4096]
            found = np.flatnonzero(_SPACE[near[1:]] & ~_SPACE[near[:-1]] & (near[:-1] < 0x80))
            if len(found):
                cut += int(found[0])
                break
            cut += 4096
        cut = min(cut, end)
        yield start, cut
        start = cut
    if start < end:
        yield start, end


def word_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of the case-folded words of a text column, block by block.

    Yields (index of the first text, word hashes, word offsets of the texts).
    A text is never split over two blocks.
    """
    data, offsets = text_bytes(column)
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + _BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        begin, end = int(offsets[first]), int(offsets[last])
        if last == first + 1:
            parts = [np.zeros(0, np.uint64)]
            for a, b in cuts_of(data, begin, end):
                starts, ends = runs(data[a:b])
                parts.append(span_hashes(data[a:b], starts, ends, fold_case=True))
            hashes = np.concatenate(parts)
            bounds = np.array([0, len(hashes)])
        else:
            block = data[begin:end]
            starts, ends = runs(block)
            edges = offsets[first:last + 1] - begin
            starts, ends = split_at(starts, ends, edges[1:-1])
            hashes = span_hashes(block, starts, ends, fold_case=True)
            bounds = np.searchsorted(starts, edges)
        yield first, hashes, bounds
        first = last


def split_at(starts: np.ndarray, ends: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut the words that run over the edge between two texts."""
    holder = np.searchsorted(starts, edges, "left") - 1
    inside = (holder >= 0) & (edges < ends[np.maximum(holder, 0)]) if len(ends) else np.zeros(len(edges), bool)
    cut = np.unique(edges[inside])
    return np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of every run of `size` words; of a shorter text, one hash of all its words."""
    if not len(words):
        return words
    width = min(size, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total *= np.uint64(_BASE)
        total += words[i:len(words) - width + 1 + i]
    return mix(total + np.uint64(width))


def shingle_set(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles of one text, sorted."""
    return np.unique(shingles(words, size))
