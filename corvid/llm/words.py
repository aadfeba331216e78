"""Word hashes of whole Arrow batches of texts, without a Python loop per word.

A word is a longest run of bytes other than the space and the ASCII controls 9
to 13; UTF-8 never uses those bytes inside a character, so texts are read as
bytes.  Words become 64-bit hashes and word sequences are compared by them.  With n
different sequences the chance that any two share a hash is about n^2 / 2^65.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on in pieces of about this many bytes; a longer text is one piece.
PIECE_BYTES = 200_000

_POSITIONS = 1024
_rng = np.random.default_rng(20_240_229)
_BYTE_CODES = _rng.integers(1, 2**64, 256, dtype=np.uint64)
_POSITION_CODES = _rng.integers(0, 2**63, _POSITIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_MARK = np.zeros(256, bool)
_MARK[[b for b in range(33, 127) if not chr(b).isalnum()]] = True


def byte_codes(fold_case: bool = False) -> np.ndarray:
    """A random code per byte; separators count as nothing, and with ``fold_case`` A-Z
    count as a-z."""
    codes = _BYTE_CODES.copy()
    if fold_case:
        codes[65:91] = codes[97:123]
    codes[_SEPARATOR] = 0
    return codes


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xD1B54A32D192ED03)
    x ^= x >> np.uint64(32)
    return x


def text_pieces(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, UTF-8 bytes, offsets of the rows in them) per piece."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + PIECE_BYTES, "right")) - 1)
        end = min(end, len(texts))
        yield row, end, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words start, and each row's first word in that list
    (with the number of words appended)."""
    inside = ~_SEPARATOR[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    return starts, np.searchsorted(starts, offsets)


def without_marks(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes without ASCII punctuation, and where the words start in them.  Words of
    nothing else, such as operators in code, keep it."""
    if not len(starts):
        return data, starts
    keep = ~_MARK[data]
    only_marks = np.add.reduceat((keep & ~_SEPARATOR[data]).astype(np.int64), starts) == 0
    keep[starts[0] :] |= np.repeat(only_marks, np.diff(starts, append=len(data)))
    return data[keep], (np.cumsum(keep) - keep)[starts]


def hash_words(data: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    values = codes[data[starts[0] :]] * _POSITION_CODES[place & (_POSITIONS - 1)]
    if lengths.max() > _POSITIONS:
        values *= (2 * (place // _POSITIONS) + 1).astype(np.uint64)
    return mix(np.add.reduceat(values, starts - starts[0]))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` neighbours; the last ``width`` - 1 places
    have none.  Windows of doubled width are made from two halves, and the last
    step lets the halves overlap."""
    size = 1
    while size < width:
        step = min(size, width - size)
        if len(hashes) <= step:
            return hashes[:0]
        hashes = mix(hashes[:-step] * np.uint64(0xA0761D6478BD642F) + (hashes[step:] ^ np.uint64(size + step)))
        size += step
    return hashes


def slide_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Where the least of each run of ``width`` neighbours stands, the first if tied."""
    size, place = 1, np.arange(len(values))
    while size < width:
        step = min(size, width - size)
        if len(values) <= step:
            return place[:0]
        later = values[step:] < values[:-step]
        values = np.where(later, values[step:], values[:-step])
        place = np.where(later, place[step:], place[:-step])
        size += step
    return place


def window_rows(row_words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of the windows that lie within one row, and their rows."""
    counts = np.maximum(np.diff(row_words) - width + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    ahead = np.cumsum(counts) - counts
    return np.arange(counts.sum()) - np.repeat(ahead, counts) + np.repeat(row_words[:-1], counts), rows
