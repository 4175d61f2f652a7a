"""Words of many texts at once: boundaries and 64-bit hashes computed with numpy on Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 1 << 20
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection, so equal outputs mean equal inputs)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=_U) * _U(0x9E3779B97F4A7C15))
_BYTE_VALUE[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]  # A-Z count as a-z
_FACTOR = _U(0x5851F42D4C957F2D)

#: Bytes that belong to a word: everything but ASCII white space.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes that belong to a word: ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the offsets between them; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    filled = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(filled, pa.ChunkedArray):
        filled = filled.combine_chunks()
    _, offsets, data = filled.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[filled.offset:filled.offset + len(filled) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw, at


def _slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + _SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def word_hashes(column: pa.Array | pa.ChunkedArray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of every text, A-Z read as a-z.

    ``in_word`` says which bytes belong to words. Returns the hashes of all words in order and
    the offsets of each text's words among them. Works through slices of about a megabyte, so
    memory follows the slice or the longest single text.
    """
    raw, offsets = text_buffer(column)
    found, counts = [np.empty(0, _U)], np.zeros(len(offsets), np.int64)
    for first, last in _slices(offsets):
        data = raw[offsets[first]:offsets[last]]
        if not len(data):
            continue
        inside = in_word[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = offsets[first:last] - offsets[first]
        edges = edges[edges < len(data)]
        begins[edges] = inside[edges]  # a word never runs from one text into the next
        kept = np.flatnonzero(inside)
        if not len(kept):
            continue
        start_at = np.flatnonzero(begins)
        start_of = np.searchsorted(kept, start_at)
        lengths = np.diff(np.append(start_of, len(kept)))
        powers = np.multiply.accumulate(np.full(int(lengths.max()), _FACTOR, _U))
        place = np.arange(len(kept)) - np.repeat(start_of, lengths)
        found.append(mix(np.add.reduceat(_BYTE_VALUE[data[kept]] * powers[place], start_of)))
        owner = np.searchsorted(offsets[first:last + 1], start_at + offsets[first], side="right") - 1
        counts[first + 1:last + 1] = np.bincount(owner, minlength=last - first)
    return np.concatenate(found), np.cumsum(counts)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` consecutive words beginning at each position of one text."""
    if len(words) < n:
        return np.empty(0, _U)
    size = len(words) - n + 1
    out = words[:size]
    for i in range(1, n):
        out = mix(out * _U(3) + words[i:i + size])
    return out


def column_runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut a partition that is sorted by ``keys`` into one table per run of equal keys."""
    waiting: list[pa.RecordBatch] = []
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changed = np.zeros(batch.num_rows, bool)
        for c in columns:
            changed[1:] |= c[1:] != c[:-1]
        cuts = [0, *np.flatnonzero(changed).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            key = tuple(c[a] for c in columns)
            if waiting and key != held:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(a, b - a))
            held = key
    if waiting:
        yield pa.Table.from_batches(waiting)
