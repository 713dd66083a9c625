"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

Arrow hands a task its texts as one byte buffer with offsets. The functions here find
words, lines and their 64-bit hashes in that buffer without a Python object per word,
so a task's cost stays near that of reading the text. Long inputs are cut into blocks
of whole texts to bound memory.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BYTES = np.arange(256)
#: Word bytes where white space (space, tab to carriage return) ends a word.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Word bytes where all ASCII but digits and lower-case letters ends a word.
ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs give unrelated outputs."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def give_back() -> None:
    """Return freed memory to the system.

    Python workers live on from stage to stage, and Arrow and the C library would keep the largest
    amount that any of them ever used. Not every C library has a call for it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers; those that a usual block needs are kept."""
    if base not in _POWERS or len(_POWERS[base]) < n:
        factors = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        powers = np.multiply.accumulate(factors)
        if len(powers) > BLOCK_BYTES + 1:
            return powers[:n]
        _POWERS[base] = powers
    return _POWERS[base][:n]


@dataclass
class TextBlock:
    """Consecutive texts: their bytes and where each starts (one more offset than texts)."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __post_init__(self):
        self._prefix = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> TextBlock:
        """The same texts with A-Z in lower case."""
        return TextBlock(self.first_row, _LOWER[self.data], self.offsets)

    def spans(self, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all maximal runs of ``word_bytes``, and each text's first run."""
        inside = word_bytes[self.data]
        full = self.offsets[:-1] < self.offsets[1:]
        firsts, lasts = self.offsets[:-1][full], self.offsets[1:][full] - 1
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        opens[firsts], closes[lasts] = inside[firsts], inside[lasts]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range; equal bytes give equal hashes."""
        if self._prefix is None:
            n = len(self.data)
            self._prefix = np.zeros(n + 1, dtype=np.uint64)
            np.cumsum(_BYTE_CODES[self.data] * _powers(_BASE, n), out=self._prefix[1:])
        return mix((self._prefix[ends] - self._prefix[starts]) * _powers(_BASE_INVERSE, len(self.data) + 1)[starts])

    def counts(self, byte_class: np.ndarray) -> np.ndarray:
        """How many bytes of a class each text has."""
        running = np.concatenate(([0], np.cumsum(byte_class[self.data], dtype=np.int64)))
        return np.diff(running[self.offsets])


def text_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut an Arrow array of texts into blocks of at most ``max_bytes``, or of one longer text.

    A null counts as an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[binary.offset:binary.offset + len(binary) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(binary):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1)
        end = min(end, len(binary))
        yield TextBlock(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end
    give_back()


def batch_slices(batches: Iterator[pa.RecordBatch], column: int, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a text column has at most ``max_bytes`` in each, or one longer text."""
    for batch in batches:
        for block in text_blocks(batch.column(column), max_bytes):
            yield batch.slice(block.first_row, len(block))


def owners(first: np.ndarray) -> np.ndarray:
    """For each item the number of its text, given each text's first item."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def window_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words that lies within one text."""
    text = owners(first)
    at = np.flatnonzero(text[:max(len(text) - size + 1, 0)] == text[size - 1:])
    return at, run_hashes(hashes, at, size)


def run_hashes(hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words that start at the words ``at``."""
    total = hashes[at]
    for k in range(1, size):
        total = total * np.uint64(_BASE) + hashes[at + k]
    return mix(total)


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two masks over ``keys``: those that occur more than once, and those that occurred earlier."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, earlier = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    earlier[order[1:][same]] = True
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    return again, earlier


def covered(starts: np.ndarray, size: int | np.ndarray, n: int) -> np.ndarray:
    """Mask of the n positions that lie in any of the runs [start, start + size)."""
    change = np.zeros(n + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return np.cumsum(change[:-1]) > 0
