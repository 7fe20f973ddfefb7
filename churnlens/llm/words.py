"""Words of whole texts as flat numpy arrays of 64-bit hashes.

A word is a run of bytes other than white space (0x20 and 0x09-0x0D) with A-Z lower-cased.
Hashes stand for the words everywhere a corpus is counted or compared: two different words
share one with a chance of about 1 in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_MASKS = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)
_MIX_A, _MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)

#: Texts are worked on in slices of about this many bytes, so temporary arrays stay small.
SLICE_BYTES = 1_000_000


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> _SHIFT)) * _MIX_B
    h = (h ^ (h >> _SHIFT)) * _MIX_B
    return h ^ (h >> _SHIFT)


def hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash the words of texts lying end to end in ``data`` (bytes), cut at ``bounds``.

    Returns the hashes in text order and, for each text, where its words begin (one more
    entry than texts). Empty texts have no words.
    """
    base, end = int(bounds[0]), int(bounds[-1])
    text = np.zeros(end - base + 8, np.uint8)  # eight zero bytes let the last word be read whole
    text[:-8] = _LOWER[data[base:end]]
    cuts = bounds - base
    inside = ~_SPACE[text[:-8]]
    starts_here, ends_here = inside.copy(), inside.copy()
    starts_here[1:] &= ~inside[:-1]
    ends_here[:-1] &= ~inside[1:]
    inner = cuts[(cuts > 0) & (cuts < end - base)]
    starts_here[inner] |= inside[inner]
    ends_here[inner - 1] |= inside[inner - 1]
    starts, stops = np.flatnonzero(starts_here), np.flatnonzero(ends_here) + 1
    length = stops - starts
    eight = np.ndarray(max(len(text) - 7, 0), "<u8", text, strides=(1,))
    hashes = length.astype(np.uint64) * _MIX_A
    active = np.arange(len(starts))
    at = 0
    while len(active):
        chunk = eight[starts[active] + at] & _MASKS[np.minimum(length[active] - at, 8)]
        hashes[active] = mix(hashes[active] * _MIX_A + chunk)
        at += 8
        active = active[length[active] > at]
    return hashes, np.searchsorted(starts, cuts)


def text_slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Word hashes of an Arrow string column, slice by slice; nulls count as empty.

    Yields the rows' range and what :func:`hash_words` returns for them.
    """
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.fill_null("") if column.null_count else column
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    bounds = np.frombuffer(offsets, width)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1)
        yield first, last, *hash_words(data, bounds[first : last + 1])
        first = last


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``size`` words; a shorter text is one run."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    rows = len(hashes) - size + 1
    runs = np.full(rows, size, np.uint64)
    for k in range(size):
        runs = mix(runs * _MIX_A + hashes[k : k + rows])
    return np.unique(runs)


def distinct_shingles(hashes: np.ndarray, begins: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """:func:`shingles` of many texts at once: the hashes end to end, and where each text's begin."""
    n = len(hashes)
    if not n:
        return hashes, np.zeros(len(begins), np.int64)
    runs = np.full(n, size, np.uint64)
    for k in range(size):
        runs[: n - k] = mix(runs[: n - k] * _MIX_A + hashes[k:])
    keep = np.zeros(n, bool)
    for first, last in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True):
        if last - first >= size:
            last -= size - 1
            runs[first:last].sort()
        elif last > first:
            runs[first] = shingles(hashes[first:last], size)[0]
            last = first + 1
        else:
            continue
        keep[first] = True
        keep[first + 1 : last] = runs[first + 1 : last] != runs[first : last - 1]
    return runs[keep], np.concatenate([[0], np.cumsum(keep)])[begins]
