"""Word boundaries and 64-bit word hashes of a whole Arrow batch of texts, by numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Bytes of UTF-8 that separate words: space, and tab to carriage return.
BLANKS = b" \t\n\x0b\x0c\r"

_BLOCK = 1 << 19
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def byte_class(separators: bytes) -> np.ndarray:
    """For each byte, whether it belongs to a word."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


BLANK_SEPARATED = byte_class(BLANKS)
#: Letters a-z, digits and everything beyond ASCII, once A-Z are lower-cased.
ALPHANUMERIC = byte_class(bytes(b for b in range(128) if not (48 <= b <= 57 or 97 <= b <= 122)))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value over all its bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i`` below ``n``."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, _BLOCK + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the offsets of each; null texts are empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, dtype=np.int64, count=texts.offset + len(texts) + 1)[texts.offset :]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def hashed_words(texts: pa.Array, word_bytes: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of every text, and the offsets of each text's words.

    Memory follows the batch: hashes are made over blocks of about half a
    megabyte, cut between words, so one very long text needs no more.
    """
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = word_bytes[data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[edges[edges > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _BLOCK, side="right")))
        lo, hi = int(starts[i]), int(ends[j - 1])
        sums = np.zeros(hi - lo + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data[lo:hi]] * power_table(FACTOR, hi - lo), out=sums[1:])
        first = starts[i:j] - lo
        hashes[i:j] = (sums[ends[i:j] - lo] - sums[first]) * power_table(INVERSE, hi - lo)[first]
        i = j
    return mixed(hashes), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """A hash of each ``k`` consecutive words; one for the whole sequence where it is shorter."""
    k = min(k, len(words))
    if not k:
        return words[:0]
    n = len(words) - k + 1
    out = np.full(n, k, dtype=np.uint64)
    for i in range(k):
        out = mixed(out * np.uint64(FACTOR) + words[i : i + n])
    return out
