"""Words of whole Arrow text columns as numpy arrays.

A word is a maximal run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return.  All of these are single bytes in UTF-8, so the
bytes of a column can be split without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

_RANDOM = np.random.default_rng(20_011)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]

_BASE = 0x9E3779B97F4A7C15
_powers = {True: np.ones(1, np.uint64), False: np.ones(1, np.uint64)}


class Words(NamedTuple):
    """Words of several texts; text t has words ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_slices(texts: pa.Array, most_bytes: int = 500_000) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column into runs of whole texts of about ``most_bytes``; yields (first row, texts).

    A text longer than that forms a run of its own.  Nulls become empty texts.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + most_bytes, side="right")))
        yield at, texts.slice(at, end - at)
        at = end


def split_words(texts: pa.Array) -> Words:
    """Find the words of a column without nulls."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
    bounds = offsets - offsets[0]
    solid = ~_IS_SPACE[data]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]  # texts lie side by side
    opens[inner] = solid[inner]
    closes[inner - 1] = solid[inner - 1]
    starts = np.flatnonzero(opens)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; sorting first is faster here than numpy's own way."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def _power_table(length: int, inverse: bool) -> np.ndarray:
    table = _powers[inverse]
    if len(table) < length:
        step = pow(_BASE, -1, 2**64) if inverse else _BASE
        table = np.full(1 << (length - 1).bit_length(), step, np.uint64)
        table[0] = 1
        _powers[inverse] = table = np.cumprod(table, dtype=np.uint64)
    return table[:length]


def _span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``codes[start:end]`` for each span: a polynomial from running sums."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power_table(len(codes), False), dtype=np.uint64, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power_table(len(codes) + 1, True)[starts])


def word_hashes(words: Words, fold_case: bool = False) -> np.ndarray:
    """One 64-bit hash a word; ``fold_case`` reads A to Z as a to z."""
    codes = (_FOLDED_CODES if fold_case else _BYTE_CODES)[words.data]
    return _span_hashes(codes, words.starts, words.ends)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive words, whatever texts they lie in."""
    starts = np.arange(max(0, len(hashes) - width + 1))
    return _span_hashes(hashes, starts, starts + width)


def inside_one_text(first: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` words, whether all its words belong to one text."""
    n = int(first[-1])
    valid = np.zeros(n + 1, np.int64)
    ends = np.maximum(first[1:] - width + 1, first[:-1])
    np.add.at(valid, first[:-1], 1)
    np.add.at(valid, ends, -1)
    return np.cumsum(valid)[: max(0, n - width + 1)] > 0
