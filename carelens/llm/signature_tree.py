"""Signature trees: find similar sets in memory without comparing all pairs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

LEAF = 64
FAN_OUT = 8
#: Bitmaps have at least one bit per element, and this many at the least.
LEAST_BITS = 256


def bitmap(tokens: np.ndarray, bits_per_token: int = 1) -> np.ndarray:
    """The tokens' low bits as positions in a bitmap of a power of two of bits."""
    size = LEAST_BITS
    while size < bits_per_token * len(tokens):
        size *= 2
    marks = np.zeros(size, dtype=bool)
    marks[(tokens & np.uint64(size - 1)).astype(np.int64)] = True
    return np.packbits(marks, bitorder="little").view(np.uint64)


def _fold(bits: np.ndarray, words: int) -> np.ndarray:
    """The bitmap that the same tokens have at a smaller power of two."""
    return np.bitwise_or.reduce(bits.reshape(-1, words), axis=0)


def similar_forest(sizes: np.ndarray, bitmaps: list[np.ndarray], percent: int, linked: Callable[[int, int], bool] | None = None) -> list[tuple[int, int]]:
    """Links that join the same sets as all links of at least ``percent`` % Jaccard similarity would.

    Without ``linked``, every pair counts whose bitmaps allow that
    similarity; with it, ``linked(i, j)`` decides on those pairs.  Pairs that
    are joined already are never tested.
    """
    labels = np.arange(len(sizes))
    edges: list[tuple[int, int]] = []
    widths = np.array([len(b) for b in bitmaps])
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        # Somewhat larger sets have the next wider bitmap and still may be similar.
        guests = np.flatnonzero((widths > width) & (sizes * percent <= sizes[own].max() * 100))
        rows = np.concatenate([own, guests])
        if len(rows) > 1:
            rows = rows[np.argsort(sizes[rows], kind="stable")]
            matrix = np.stack([bitmaps[i] if len(bitmaps[i]) == width else _fold(bitmaps[i], width) for i in rows])
            _join_similar(rows, sizes[rows], matrix, percent, labels, edges, linked)
    return edges


def _join_similar(rows, sizes, matrix, percent, labels, edges, linked) -> None:
    """Walk the tree over sorted ``sizes`` with itself and join similar rows."""
    hidden = sizes - np.bitwise_count(matrix).sum(axis=1, dtype=np.int64)  # tokens that share a bit with another one
    # Per level: combined bitmaps, smallest and largest size, most hidden tokens; leaves first.
    levels = [_nodes(matrix, sizes, sizes, hidden, LEAF)]
    while len(levels[-1][1]) > 1:
        levels.append(_nodes(*levels[-1], FAN_OUT))
    todo = [(len(levels) - 1, 0, 0)]
    while todo:
        level, i, j = todo.pop()
        bits, low, high, most = levels[level]
        if i != j:
            if low[j] * percent > high[i] * 100:
                continue
            common = int(np.bitwise_count(bits[i] & bits[j]).sum()) + min(most[i], most[j])
            if (100 + percent) * common < percent * (low[i] + low[j]):
                continue
        if level:
            end = len(levels[level - 1][1])
            below = [range(k * FAN_OUT, min((k + 1) * FAN_OUT, end)) for k in (i, j)]
            todo += [(level - 1, a, b) for a in below[0] for b in below[1] if a <= b]
            continue
        a, b = (slice(k * LEAF, min((k + 1) * LEAF, len(rows))) for k in (i, j))
        apart = labels[rows[a]][:, None] != labels[rows[b]][None, :]
        if not apart.any():
            continue
        common = np.bitwise_count(matrix[a][:, None, :] & matrix[b][None, :, :]).sum(axis=2, dtype=np.int64)
        common += np.minimum(hidden[a][:, None], hidden[b][None, :])
        spare = (100 + percent) * common - percent * (sizes[a][:, None] + sizes[b][None, :])
        open_pairs = apart & (spare >= 0)
        if i == j:
            open_pairs = np.triu(open_pairs, 1)
        while open_pairs.any():
            x, y = np.unravel_index(np.where(open_pairs, spare, -1).argmax(), spare.shape)
            p, q = int(rows[a][x]), int(rows[b][y])
            open_pairs[x, y] = False
            if linked is None or linked(p, q):
                edges.append((p, q))
                labels[labels == labels[q]] = labels[p]
                open_pairs &= labels[rows[a]][:, None] != labels[rows[b]][None, :]


def _nodes(bits, low, high, most, count):
    starts = np.arange(0, len(low), count)
    return np.bitwise_or.reduceat(bits, starts, axis=0), np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts), np.maximum.reduceat(most, starts)
