"""Vectorised word and shingle hashes over Arrow string columns.

A column's bytes are hashed in one numpy pass: every word gets a 64-bit
polynomial hash from prefix sums, and a shingle's hash combines those of its
words.  Equal word sequences always hash alike; different ones collide with
probability about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes hashed per numpy pass; a longer text makes a longer pass.
PASS_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    out = values ^ (values >> np.uint64(30))
    out *= _MIX_1
    out ^= out >> np.uint64(27)
    out *= _MIX_2
    out ^= out >> np.uint64(31)
    return out


#: White space that separates words: space, tab, newline, vertical tab, form feed, return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])


def whitespace_classes() -> np.ndarray:
    """Byte table: the byte itself with A-Z lower-cased, 0 for white space.

    A zero byte is part of a word, so it gets a value that UTF-8 never has.
    """
    table = np.arange(256, dtype=np.uint8)
    table[0] = 0xFF
    table[ord("A") : ord("Z") + 1] += 32
    table[list(WHITE_SPACE)] = 0
    return table


def letter_classes() -> np.ndarray:
    """As ``whitespace_classes``, but every ASCII byte except letters and digits separates words."""
    table = whitespace_classes()
    for b in range(128):
        if not chr(b).isalnum():
            table[b] = 0
    return table


_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        steps = np.full(n, _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps)
        steps[1:] = np.uint64(_BASE_INVERSE)
        _inverses = np.cumprod(steps)
    return _powers, _inverses


@dataclass
class Words:
    """Words of several texts: hashes, byte spans and the first word of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # text i has words bounds[i] up to bounds[i + 1]


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary column and its offsets; null counts as empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw, bounds


def hash_words(raw: np.ndarray, bounds: np.ndarray, classes: np.ndarray) -> Words:
    """Hash every word of the texts ``raw[bounds[i]:bounds[i + 1]]``."""
    first = int(bounds[0])
    data = classes[raw[first : int(bounds[-1])]]
    edges = bounds - first
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.not_equal(data, 0, out=inside[1:-1])
    begins = inside[1:] & ~inside[:-1]
    finish = inside[:-1] & ~inside[1:]
    cuts = edges[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a word touching the next text's first word
    begins[cuts] = True
    finish[cuts] = True
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(finish)
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(mix(np.arange(256, dtype=np.uint64) * _WORD_STEP)[data] * powers[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
    return Words(hashes, starts + first, ends + first, np.searchsorted(starts, edges))


def passes(bounds: np.ndarray, limit: int = PASS_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts together hold about ``limit`` bytes, one text at least."""
    row, rows = 0, len(bounds) - 1
    while row < rows:
        end = int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end
        row = end


def shingle_hashes(words: Words, size: int, short_texts: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, text by text, and the bounds of each text's run.

    With ``short_texts`` a text of fewer words counts as one shingle of all
    its words; a text without words never has one.
    """
    counts = np.diff(words.bounds)
    n = len(words.hashes)
    rolled = np.zeros(n, dtype=np.uint64)
    factor = np.uint64(1)
    for k in range(size):
        if n > k:
            rolled[: n - k] += words.hashes[k:] * factor
        factor = np.uint64((int(factor) * int(_WORD_STEP)) & 0xFFFFFFFFFFFFFFFF)
    runs = np.maximum(counts - size + 1, 0)
    short = (counts > 0) & (counts < size) if short_texts else np.zeros(len(counts), dtype=bool)
    runs[short] = 1
    bounds = np.concatenate([[0], np.cumsum(runs)])
    index = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], runs)
    out = rolled[index]
    for i in np.flatnonzero(short):
        total = 0
        for k, h in enumerate(words.hashes[words.bounds[i] : words.bounds[i + 1]].tolist()):
            total += h * pow(int(_WORD_STEP), k, 1 << 64)
        # The word count keeps a short text apart from a run that starts alike.
        out[bounds[i]] = np.uint64((total + (int(counts[i]) << 57) + 1) & 0xFFFFFFFFFFFFFFFF)
    return mix(out), bounds


def text_shingles(column: pa.Array, size: int, classes: np.ndarray, short_texts: bool = False) -> Iterator[np.ndarray]:
    """Per text of a column, in order, the hashes of its runs of ``size`` words."""
    raw, offsets = string_bytes(column)
    for low, high in passes(offsets):
        words = hash_words(raw, offsets[low : high + 1], classes)
        hashes, bounds = shingle_hashes(words, size, short_texts)
        for i in range(high - low):
            yield hashes[bounds[i] : bounds[i + 1]]
