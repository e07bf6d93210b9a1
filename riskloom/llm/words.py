"""Vectorised word splitting and hashing over Arrow text columns.

Texts are handled as UTF-8 bytes.  A batch is cut into blocks of whole texts, and every step runs
over a whole block at once, so the cost per word is a few array operations.  Memory follows the
block size, or the longest single text where that is larger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

# Bytes that belong to a word.  Every byte of a non-ASCII character does in both classes.
BETWEEN_SPACES = np.ones(256, dtype=bool)
BETWEEN_SPACES[[0x20, *range(0x09, 0x0E)]] = False
LETTERS_AND_DIGITS = np.zeros(256, dtype=bool)
for _low, _high in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
    LETTERS_AND_DIGITS[_low:_high] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15  # odd, so powers have inverses modulo 2**64
_SEGMENT = 1 << 20
_powers: list[np.ndarray] = []


def _power_tables() -> list[np.ndarray]:
    if not _powers:
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(_SEGMENT, base, dtype=np.uint64)
            table[0] = 1
            _powers.append(np.multiply.accumulate(table))
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    v = values ^ (values >> np.uint64(33))
    v = v * np.uint64(0xFF51AFD7ED558CCD)
    v ^= v >> np.uint64(33)
    v *= np.uint64(0xC4CEB9FE1A85EC53)
    v ^= v >> np.uint64(33)
    return v


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans in ascending order of start; equal bytes hash alike anywhere."""
    out = np.empty(len(starts), dtype=np.uint64)
    powers, inverses = _power_tables()
    done = 0
    while done < len(starts):
        base = starts[done]
        if ends[done] - base > _SEGMENT // 2:
            # A very long span is folded piece by piece.
            value = 0
            for at in range(int(base), int(ends[done]), _SEGMENT // 2):
                piece = data[at:min(at + _SEGMENT // 2, int(ends[done]))]
                part = int((_BYTE_VALUES[piece] * powers[:len(piece)]).sum(dtype=np.uint64))
                value = (value * 0x2545F4914F6CDD1D + part + 1) % (1 << 64)
            out[done] = value
            done += 1
            continue
        upto = int(np.searchsorted(starts, base + _SEGMENT // 2, side="left"))
        long = np.flatnonzero(ends[done:upto] - starts[done:upto] > _SEGMENT // 2)
        upto = done + int(long[0]) if len(long) else upto
        last = int(ends[done:upto].max())
        sums = np.zeros(last - base + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data[base:last]] * powers[:last - base], out=sums[1:])
        s, e = starts[done:upto] - base, ends[done:upto] - base
        out[done:upto] = (sums[e] - sums[s]) * inverses[s]
        done = upto
    return mix(out)


class TextBlock:
    """The words of some consecutive texts of a batch.

    ``data`` holds the bytes of all texts, ``offsets`` their limits, ``starts`` and ``ends`` the
    words' limits in ``data``, and ``first`` the position of each text's first word (one more at
    the end).
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, row: int, word_bytes: np.ndarray):
        self.data, self.offsets, self.row = data, offsets, row
        inside = word_bytes[data]
        before = np.zeros(len(data), dtype=bool)
        before[1:] = inside[:-1]
        before[offsets[:-1][offsets[:-1] < len(data)]] = False
        self.starts = np.flatnonzero(inside & ~before)
        after = np.zeros(len(data), dtype=bool)
        after[:-1] = inside[1:]
        after[offsets[1:][offsets[1:] > 0] - 1] = False
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.starts, offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def word_rows(self) -> np.ndarray:
        """For each word, its text's position in the block."""
        return np.repeat(np.arange(len(self)), np.diff(self.first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and limits of a text column; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_blocks(column: pa.Array, word_bytes: np.ndarray, lower: bool = False,
                block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Split a text column into blocks of whole texts with their words; ``lower`` maps A-Z only."""
    data, offsets = text_bytes(column)
    row = 0
    while row < len(offsets) - 1:
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        part = data[offsets[row]:offsets[upto]]
        yield TextBlock(_LOWER[part] if lower else part, offsets[row:upto + 1] - offsets[row], row,
                        word_bytes)
        row = upto


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of ``width`` consecutive word hashes, for each start that has room for them.

    Windows that run over the end of a text are included; callers leave them out.
    """
    n = max(0, len(hashes) - width + 1)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(0x9FB21C651E98DF25) + hashes[k:k + n]
    return mix(total)


def starts_with_room(first: np.ndarray, width: int) -> np.ndarray:
    """Positions of the words that begin a window of ``width`` words inside their own text."""
    if first[-1] == 0:
        return np.empty(0, np.int64)
    limit = np.repeat(first[1:], np.diff(first))
    return np.flatnonzero(np.arange(first[-1]) + width <= limit)


def cover(length: int, starts: np.ndarray, widths) -> np.ndarray:
    """Mark the positions that any of the spans covers."""
    edges = np.bincount(starts, minlength=length + 1).astype(np.int64)
    edges[:length + 1] -= np.bincount(starts + widths, minlength=length + 1)[:length + 1]
    return np.cumsum(edges[:length]) > 0
