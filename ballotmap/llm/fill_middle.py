"""Fill-in-the-middle training texts: a span is cut out and put at the end, behind markers.

A text is cut after two token positions drawn from its doc_id. All texts of a batch are rearranged at
once: difference arrays mark at each cut by how much the output place of the following bytes shifts,
their running sum gives every byte its place, and one scatter writes the output. Restoring computes the
same places from the markers found in an output, and gathers the bytes from there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotmap.llm.shingles import text_buffers

MARKERS = ("<P>", "<S>", "<M>")
PLAIN, PSM, SPM = 0, 1, 2
FORMS = ("plain", "psm", "spm")
#: Order of prefix (0), middle (1) and suffix (2) in the outputs of the two forms, each behind its marker.
ORDERS = {PSM: (0, 2, 1), SPM: (2, 0, 1)}
#: Texts are rearranged in slices of about this many bytes.
SLICE_BYTES = 1 << 20
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
ARRANGED = "struct<n: bigint, form: string, prefix_chars: bigint, middle_chars: bigint, output: string>"


def _slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``SLICE_BYTES`` bytes; a longer text has its own."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = min(rows, max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1))
        yield row, stop
        row = stop


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def _token_ends(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each token ends, and how many tokens end before each text's start (and the last text's end).

    A token is a word with the white space before it, or white space at the end of a text.
    """
    space = _SPACE[data]
    last = np.zeros(len(data), bool)
    last[:-1] = ~space[:-1] & space[1:]
    ends = starts[1:][starts[1:] > starts[:-1]]
    last[ends - 1] = True
    at = np.flatnonzero(last) + 1
    return at, np.searchsorted(at, starts, "right")


def _places(starts: np.ndarray, cuts: np.ndarray, form: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Output place of each byte, places of the three markers of each text, and each output's start.

    ``cuts`` holds the two cuts of each text as positions in the batch; ``marks`` the markers' lengths.
    """
    parts = np.stack([cuts[:, 0] - starts[:-1], cuts[:, 1] - cuts[:, 0], starts[1:] - cuts[:, 1]], axis=1)
    moved = form != PLAIN
    sizes = parts.sum(axis=1) + np.where(moved, marks.sum(), 0)
    out = np.concatenate([[0], np.cumsum(sizes)])
    target = np.stack([out[:-1], out[:-1] + parts[:, 0], out[:-1] + parts[:, 0] + parts[:, 1]], axis=1)
    markers = np.zeros((len(form), 3), np.int64)
    for kind, order in ORDERS.items():
        rows, at = form == kind, out[:-1][form == kind].copy()
        for part in order:
            markers[rows, part] = at
            target[rows, part] = at = at + marks[part]
            at = at + parts[rows, part]
    shift = (target - np.concatenate([starts[:-1, None], cuts], axis=1)).ravel()
    change = np.zeros(int(starts[-1]) + 1, np.int64)
    np.add.at(change, np.concatenate([starts[:-1, None], cuts], axis=1).ravel(), np.diff(shift, prepend=0))
    return np.cumsum(change[:-1]) + np.arange(int(starts[-1])), markers, out


def _rearrange(texts: pa.Array, draws: np.ndarray, fim_percent: int, spm_percent: int, markers: tuple[str, ...]) -> pa.Array:
    """One struct of ``ARRANGED`` for each text; ``draws`` has four random numbers for each."""
    marks = [np.frombuffer(m.encode(), np.uint8) for m in markers]
    marked = np.zeros(len(texts), bool)
    for m in markers:
        marked |= pc.fill_null(pc.match_substring(texts, m), False).to_numpy(zero_copy_only=False)
    data, offsets = text_buffers(texts)
    out = []
    for row, stop in _slices(offsets):
        own, starts = data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        h = draws[row:stop]
        ends, before = _token_ends(own, starts)
        n = np.diff(before)
        form = np.where(h[:, 3] % 100 < spm_percent, SPM, PSM)
        form[(n == 0) | marked[row:stop] | (h[:, 2] % 100 >= fim_percent)] = PLAIN
        units = np.sort(h[:, :2] % (n + 1)[:, None], axis=1)
        edge = np.concatenate([[0], ends])[before[:-1, None] + units]
        cuts = np.where((units == 0) | (form == PLAIN)[:, None], starts[:-1, None], edge)
        place, marker_places, out_starts = _places(starts, cuts, form, np.array([len(m) for m in marks]))
        moved = np.empty(int(out_starts[-1]), np.uint8)
        moved[place] = own
        for k, m in enumerate(marks):
            moved[marker_places[form != PLAIN, k][:, None] + np.arange(len(m))] = m
        chars = np.concatenate([[0], np.cumsum((own & 0xC0) != 0x80)])
        plain = form == PLAIN
        out.append(pa.StructArray.from_arrays([
            pa.array(n.astype(np.int64)), pa.array(np.array(FORMS)[form]),
            pa.array(chars[cuts[:, 0]] - chars[starts[:-1]], pa.int64(), mask=plain), pa.array(chars[cuts[:, 1]] - chars[cuts[:, 0]], pa.int64(), mask=plain),
            _strings(moved, out_starts).cast(pa.string()),
        ], ["n", "form", "prefix_chars", "middle_chars", "output"]))
    return pa.concat_arrays(out) if out else pa.array([], _ARRANGED)


_ARRANGED = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])


def _restore(outputs: pa.Array, forms: pa.Array, markers: tuple[str, ...]) -> pa.Array:
    """The texts that the outputs were made of."""
    form = pc.index_in(forms, pa.array(FORMS)).to_numpy(zero_copy_only=False).astype(np.int64)
    lengths = np.array([len(m.encode()) for m in markers])
    found = np.stack([pc.fill_null(pc.find_substring(outputs, m), -1).to_numpy(zero_copy_only=False).astype(np.int64) for m in markers], axis=1)
    data, offsets = text_buffers(outputs)
    out = []
    for row, stop in _slices(offsets):
        own, starts = data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        kind, at, size = form[row:stop], found[row:stop], np.diff(starts)
        parts = np.zeros((stop - row, 3), np.int64)
        parts[:, 2] = size
        for k, order in ORDERS.items():
            rows = kind == k
            for part, following in zip(order, [*order[1:], None]):
                end = size[rows] if following is None else at[rows, following]
                parts[rows, part] = end - at[rows, part] - lengths[part]
        text_starts = np.concatenate([[0], np.cumsum(parts.sum(axis=1))])
        cuts = text_starts[:-1, None] + np.cumsum(parts[:, :2], axis=1)
        place, _, _ = _places(text_starts, cuts, kind, lengths)
        out.append(_strings(own[place], text_starts).cast(pa.string()))
    return pa.concat_arrays(out) if out else pa.array([], pa.string())


def _check(markers: tuple[str, ...]) -> None:
    if len(markers) != 3 or any(not m or any(m[0] in other[1:] for other in markers) for m in markers) or len(set(markers)) < 3:
        raise ValueError("three different markers are needed, whose first characters occur nowhere else in them")


def fill_in_middle(
    docs: DataFrame, seed: int = 42, fim_percent: int = 50, spm_percent: int = 80, markers: tuple[str, str, str] = MARKERS
) -> DataFrame:
    """Add ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` to every row of ``docs`` (doc_id, text, ...).

    ``fim_percent`` of the texts are rearranged, ``spm_percent`` of those with the suffix first
    (``spm``: suffix, prefix, middle), the others with the prefix first (``psm``: prefix, suffix,
    middle), each part behind its marker (``markers``: of prefix, suffix, middle). The cuts lie between
    two of the ``n`` tokens, so that no word is cut. Lengths are in characters.

    Everything random follows from ``seed`` and doc_id, so reruns agree. A null text counts as empty.
    Empty texts and texts that hold a marker stay as they are (``plain``, with null lengths). Rows without
    doc_id share their random numbers, as do rows that repeat a doc_id. Columns of the added names are
    replaced; an empty table stays empty.
    """
    _check(markers)
    kept = [c for c in docs.columns if c not in ("n", "form", "prefix_chars", "middle_chars", "output")]
    prefix, suffix, middle = markers

    @F.arrow_udf(ARRANGED)
    def rearrange(texts: pa.Array, *draws: pa.Array) -> pa.Array:
        numbers = np.stack([d.to_numpy(zero_copy_only=False) for d in draws], axis=1)
        return _rearrange(texts, numbers, fim_percent, spm_percent, (prefix, middle, suffix))

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]
    return docs.select(F.struct(*kept).alias("row"), rearrange(F.coalesce(F.col("text"), F.lit("")), *draws).alias("arranged")).select("row.*", "arranged.*")


def restored_text(output: str = "output", form: str = "form", markers: tuple[str, str, str] = MARKERS) -> Column:
    """The original text of each rearranged one, from its output and form alone. A null output gives an empty text."""
    _check(markers)
    prefix, suffix, middle = markers

    @F.arrow_udf("string")
    def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return _restore(outputs, forms, (prefix, middle, suffix))

    return restore(F.coalesce(F.col(output), F.lit("")), F.coalesce(F.col(form), F.lit(FORMS[PLAIN])))
