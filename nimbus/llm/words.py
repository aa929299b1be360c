"""Words and rolling hashes of many texts at once, as numpy arrays over one shared byte buffer.

A buffer holds the UTF-8 bytes of several texts end to end. Words are runs of bytes of a given
set; UTF-8 never uses an ASCII byte inside a longer character, so cutting at ASCII bytes is
cutting at characters.
"""

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of words that end at ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Bytes of lower-case letters, digits and every non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[list(b"0123456789abcdefghijklmnopqrstuvwxyz")] = True
ALPHANUMERIC[128:] = True

#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LOWER_TABLE = LOWER.tobytes()

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
#: Bytes or words that are hashed at once; hashing takes some 40 bytes of memory for each.
SLICE = 1 << 17


def batches_of_text(batches: Iterable[pa.RecordBatch], column: int, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``limit`` bytes; one longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes.astype(np.int64)) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins (one more entry than texts); null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, places, content = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of the first word of each text (one more entry)."""
    inside = word_bytes[data]
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    before, after = np.roll(inside, 1), np.roll(inside, -1)
    before[0] = after[-1] = False
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


@cache
def _powers(base: int) -> np.ndarray:
    steps = np.full(2 * SLICE + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (one value for each input)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomials modulo 2**64 of the runs ``values[start:end]``, from one prefix sum."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE)[: len(values)], out=sums[1:])
    return (sums[ends] - sums[starts]) * _powers(_INVERSE)[starts]


def rolling_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hashes of the runs ``values[start:end]``, which rise and have at most ``SLICE`` values."""
    out = np.empty(len(starts), np.uint64)
    cuts = np.searchsorted(starts, np.arange(0, len(values) + SLICE, SLICE)).tolist()
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            low = int(starts[a])
            out[a:b] = mixed(_sums(values[low : int(ends[b - 1])], starts[a:b] - low, ends[a:b] - low))
    return out


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes. Memory does not grow with the length of a word."""
    out = np.zeros(len(starts), np.uint64)
    for low in range(0, len(data), SLICE):
        high = min(low + SLICE, len(data))
        a, b = np.searchsorted(ends, low, side="right"), np.searchsorted(starts, high)
        if b > a:
            sums = _sums(_BYTE_VALUES[data[low:high]], np.maximum(starts[a:b] - low, 0), np.minimum(ends[a:b], high) - low)
            # Only the first word can have begun before this slice.
            sums[0] = int(sums[0]) * pow(_BASE, max(low - int(starts[a]), 0), 1 << 64) % (1 << 64)
            out[a:b] += sums
    return mixed(out)


def window_starts(first_words: np.ndarray, width: int) -> np.ndarray:
    """Numbers of the words at which a window of ``width`` words of one text starts."""
    total = int(first_words[-1])
    last_start = np.repeat(first_words[1:] - width, np.diff(first_words))
    return np.flatnonzero(np.arange(total) <= last_start)
