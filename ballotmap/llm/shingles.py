"""Word shingles of Arrow text columns as 64-bit hashes, computed with numpy over whole batches.

A word is a run of bytes other than space and the control characters 9 to 13; only A-Z are
lower-cased. A word's hash is a polynomial over its bytes, read off a running sum, so no Python
string is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
_BASE, _JOIN, _MIX = 0x9E3779B97F4A7C15, U(0xC2B2AE3D27D4EB4F), U(0xD6E8FEB86659FD93)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_POWERS = [np.ones(1, U), np.ones(1, U)]
#: Texts are hashed in slices of about this many bytes, which stay in the processor's cache.
SLICE_BYTES = 1 << 18


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> U(32))) * _MIX
    h = (h ^ (h >> U(32))) * _MIX
    return h ^ (h >> U(32))


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the polynomial's base and of its inverse, at least ``n`` of each."""
    if len(_POWERS[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, U)
            steps[0] = 1
            _POWERS[i] = np.multiply.accumulate(steps)
    return _POWERS


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the offsets between them; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def word_hashes(data: np.ndarray, cuts: np.ndarray, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and how many words lie before each cut (texts run from cut to cut).

    ``gaps`` tells for each of the 256 byte values whether it separates words.
    """
    word = ~gaps[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    inner = cuts[(cuts > 0) & (cuts < len(data))]
    first[inner] = word[inner]
    last[inner - 1] = word[inner - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, U)
    np.cumsum(_BYTE[data] * up[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(U)), np.searchsorted(start, cuts)


def _slice_sets(data: np.ndarray, cuts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    words, before = word_hashes(data, cuts)
    counts = np.diff(before)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    ends = np.cumsum(sizes)
    n = max(len(words) - width + 1, 0)
    joined = np.full(n, width, U)
    for k in range(width):
        joined = joined * _JOIN + words[k : k + n]
    out = np.empty(int(ends[-1]) if len(ends) else 0, U)
    for count, size, end, at in zip(counts.tolist(), sizes.tolist(), ends.tolist(), before.tolist(), strict=False):
        if count >= width:
            out[end - size : end] = joined[at : at + size]
        elif count:
            whole = np.full(1, count, U)
            for k in range(count):
                whole = whole * _JOIN + words[at + k : at + k + 1]
            out[end - 1 : end] = whole
    out = mix(out)
    for size, end in zip(sizes.tolist(), ends.tolist(), strict=True):
        out[end - size : end].sort()
    new = np.ones(len(out), bool)
    new[1:] = out[1:] != out[:-1]
    new[(ends - sizes)[sizes > 0]] = True
    return out[new], np.diff(np.concatenate([[0], np.cumsum(new)])[np.concatenate([[0], ends])])


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, hashes, sizes) for slices of the column.

    ``hashes`` holds each text's distinct ``width``-word shingles in ascending order, one text after
    the other, and ``sizes`` their number. A text with fewer words gives one shingle of them all.
    """
    data, offsets = text_buffers(column)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        stop = min(stop, len(column))
        base = offsets[row]
        yield row, *_slice_sets(data[base : offsets[stop]], offsets[row : stop + 1] - base, width)
        row = stop
