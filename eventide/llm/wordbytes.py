"""Words, word hashes and shingles of many texts at once, as numpy arrays.

Texts are taken as one run of UTF-8 bytes, as Arrow holds them, and worked
through in parts of about a megabyte, so memory follows the longest text and
not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

PART_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15 | 3


def byte_table(separators: bytes) -> np.ndarray:
    """For each byte whether it belongs to a word, given the bytes that don't."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


# Words end at white space: the space and U+0009 to U+000D.
SPACED = byte_table(b" \t\n\x0b\x0c\r")
# Words are ASCII letters and digits, and everything beyond ASCII.
ALPHANUMERIC = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and where each text starts, with the end; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    starts = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def parts(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts in parts of about PART_BYTES: the first text's number, bytes and starts."""
    first, n = 0, len(starts) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + PART_BYTES, "right")) - 1)
        last = min(last, n)
        yield first, data[starts[first] : starts[last]], starts[first : last + 1] - starts[first]
        first = last


def word_spans(data: np.ndarray, starts: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and text number of every word; words never run across texts."""
    inside = is_word[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    full = np.flatnonzero(np.diff(starts))
    before[starts[full]] = False
    after[starts[full + 1] - 1] = False
    begin, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    counts = np.diff(np.searchsorted(begin, starts))
    return begin, end, np.repeat(np.arange(len(counts)), counts)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _MULTIPLIER, np.uint64), np.full(size, pow(_MULTIPLIER, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.random.Generator(np.random.PCG64(20)).integers(0, 2**64, 256, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the SplitMix64 finaliser)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; for many numbers, sorting them takes a fraction of the time of ``np.unique``."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


def word_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, from running sums of weighted bytes."""
    size = 1 << max(PART_BYTES.bit_length(), int(len(data)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_letters()[data] * up[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[begin]) * down[begin])


def pieces(data: np.ndarray, is_word: np.ndarray) -> Iterator[np.ndarray]:
    """A text's bytes in pieces of about PART_BYTES, cut between words."""
    first = 0
    while first < len(data):
        last = min(first + PART_BYTES, len(data))
        while last < len(data):
            gap = np.flatnonzero(~is_word[data[last : last + PART_BYTES]])
            last = min(last + (int(gap[0]) if len(gap) else PART_BYTES), len(data))
            if len(gap):
                break
        yield data[first:last]
        first = last


def hashed_words(data: np.ndarray, starts: np.ndarray, is_word: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Hashes of the words, lower-cased in ASCII, for some texts at a time.

    Gives the first text's number, how many texts there are, the hashes and
    the number of each one's text.  A long text is hashed piece by piece, so it
    costs eight bytes or so for each word besides its own bytes.
    """
    for first, some, own in parts(data, starts):
        n = len(own) - 1
        if len(some) <= 2 * PART_BYTES:
            some = LOWER[some]
            begin, end, text = word_spans(some, own, is_word)
            yield first, n, word_hashes(some, begin, end), text
            continue
        found = []
        for piece in pieces(some, is_word):
            piece = LOWER[piece]
            begin, end, _ = word_spans(piece, np.array([0, len(piece)]), is_word)
            found.append(word_hashes(piece, begin, end))
        words = np.concatenate(found)
        yield first, n, words, np.zeros(len(words), np.int64)  # a part of this size is a single text


def shingles(words: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of ``size`` words in one text, and its text's number.

    A text with fewer words has its whole word sequence as the only shingle.
    """
    n = max(0, len(words) - size + 1)
    value = np.zeros(n, np.uint64)
    for k in range(size):
        value = mix(value * np.uint64(_MULTIPLIER) + words[k : k + n])
    inside = text[:n] == text[size - 1 : size - 1 + n]
    value, owner = value[inside], text[:n][inside]
    counts = np.bincount(text) if len(text) else np.zeros(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        first = np.searchsorted(text, short)
        whole = np.full(len(short), 1, np.uint64) + counts[short].astype(np.uint64)
        for k in range(size - 1):
            more = counts[short] > k
            whole[more] = mix(whole[more] * np.uint64(_MULTIPLIER) + words[first[more] + k])
        value, owner = np.concatenate([value, whole]), np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        value, owner = value[order], owner[order]
    return value, owner
