"""Splits Arrow text batches into hashed words with numpy, without a Python object per word.

Word patterns made of ASCII classes never split a UTF-8 sequence, so the
bytes of a batch can be scanned as one array. A word's 64-bit hash is a
polynomial over its bytes; two texts compare equal when all their word
hashes do.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a single longer text is handled alone.
CHUNK_BYTES = 2_000_000

_MULT = 0x9E3779B97F4A7C15
_BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def byte_class(pattern_bytes: Iterable[int]) -> np.ndarray:
    """A 256-entry table that is True for every byte outside ``pattern_bytes`` (the separators)."""
    table = np.ones(256, bool)
    table[list(pattern_bytes)] = False
    return table


#: Words are runs without ASCII white space: [^\x20\x09-\x0D]+
SPACED = byte_class([0x20, *range(0x09, 0x0E)])
#: Words are runs of digits, lower-case ASCII letters and non-ASCII characters, after lower-casing A-Z.
ALPHANUMERIC = byte_class([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Words:
    """Words of some rows: byte range in ``data``, hash, and row; ``first[r]:first[r+1]`` are row r's words."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    row: np.ndarray
    first: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(_MULT)
    return h ^ (h >> np.uint64(29))


def split_words(texts: pa.Array, inside: np.ndarray, lower: bool = False) -> Words:
    """The words of ``texts`` (null: none), where ``inside`` tells which bytes belong to words."""
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0] : bounds[-1]] if raw is not None else np.empty(0, np.uint8)
    bounds = bounds - bounds[0]
    if texts.null_count:  # the bytes behind a null are not text
        lengths = np.where(texts.is_null().to_numpy(zero_copy_only=False), 0, np.diff(bounds))
        if (lengths != np.diff(bounds)).any():
            return split_words(pa.array(texts.to_pylist(), pa.large_binary()).fill_null(b""), inside, lower)
    if lower:
        data = _LOWER[data]
    mask = inside[data]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    begins, ends = mask.copy(), mask.copy()
    begins[1:] &= ~mask[:-1]
    ends[:-1] &= ~mask[1:]
    begins[cuts] = mask[cuts]
    ends[cuts - 1] = mask[cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, bounds)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(data, start, end, _hashes(data, start, end), row, first)


def _pieces(size: np.ndarray) -> Iterator[slice]:
    """Runs of words with about 500 KB together, so that arrays with a value per byte stay small."""
    cuts = np.append(0, np.flatnonzero(np.diff(np.cumsum(size) // 500_000)) + 1)
    for a, b in zip(cuts, np.append(cuts[1:], len(size))):
        if b > a:
            yield slice(a, b)


def _bytes_of(start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte's place in its word, and where the words' bytes begin in that array."""
    before = np.cumsum(size) - size
    return np.arange(int(size.sum())) - np.repeat(before, size), before


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    size = end - start
    out = np.empty(len(start), np.uint64)
    power = np.cumprod(np.full(int(size.max(initial=0)), _MULT, np.uint64))
    for part in _pieces(size):
        place, before = _bytes_of(start[part], size[part])
        value = _BYTE_VALUE[data[place + np.repeat(start[part], size[part])]] * power[place]
        out[part] = mix(np.add.reduceat(value, before))
    return out


def chunks(batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of whole rows with about ``limit`` bytes of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def packed(w: Words, keep: np.ndarray | None = None) -> tuple[bytes, np.ndarray]:
    """The (kept) words of all rows, each followed by one space, and where each row's words begin."""
    chosen = np.ones(len(w.start), bool) if keep is None else keep
    start, size = w.start[chosen], (w.end - w.start)[chosen]
    out = np.full(int(size.sum()) + len(size), 32, np.uint8)
    word_at = np.append(0, np.cumsum(size + 1))
    for part in _pieces(size):
        place, _ = _bytes_of(start[part], size[part])
        out[place + np.repeat(word_at[:-1][part], size[part])] = w.data[place + np.repeat(start[part], size[part])]
    return out.tobytes(), word_at[np.append(0, np.cumsum(chosen))[w.first]]


def run_hash(h: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive values of ``h`` (rows are not told apart)."""
    out, have, power, span = None, 0, h, 1
    while length:
        if length & span:
            if out is None:
                out = power
            else:
                n = len(power) - have
                out = mix(out[: max(n, 0)] * np.uint64(0xD6E8FEB86659FD93) + power[have:])
            have += span
            length -= span
        n = max(len(power) - span, 0)
        power = mix(power[:n] * np.uint64(0xA0761D6478BD642F) + power[span:])
        span *= 2
    return out


def run_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Word positions where ``length`` words of one row begin."""
    n = np.maximum(np.diff(first) - length + 1, 0)
    return np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[:-1], n)
