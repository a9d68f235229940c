"""Words, word hashes and shingles of whole columns of texts, as numpy arrays.

Tasks receive texts as Arrow batches.  These helpers work on a batch's bytes at
once instead of text by text: a word is a run of bytes from a given set, so a
set that treats every byte above 0x7F alike never splits a UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 1 << 20
_LONG_WORD = 256
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))

#: Masks of the first 0 to 8 bytes of a 64-bit value.
_FIRST_BYTES = np.array([(1 << 8 * i) - 1 for i in range(9)], np.uint64)

_bytes = np.arange(256)
LOWER = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint8)
#: Bytes of words that white space separates.
NOT_SPACE = ~((_bytes == 32) | ((_bytes >= 9) & (_bytes <= 13)))
#: Bytes of lower-cased words of letters and digits.
ALPHANUMERIC = ((_bytes >= 48) & (_bytes <= 57)) | ((_bytes >= 97) & (_bytes <= 122)) | (_bytes >= 128)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that any of their bits can be used."""
    x = (x ^ (x >> np.uint64(30))) * _B
    x = (x ^ (x >> np.uint64(27))) * _C
    return x ^ (x >> np.uint64(31))


def blocks(batches: Iterable[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices whose texts hold about ``size`` bytes; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text begins (and the last ends). Null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(offsets) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


class Words:
    """The words of a block of texts, in order.

    ``start`` and ``end`` are byte positions in ``data``, ``row`` is each word's
    text, ``first[i]:first[i + 1]`` are the words of text ``i`` and ``hash``
    identifies a word's bytes.
    """

    def __init__(self, texts: pa.Array, inside: np.ndarray, lower: bool = True):
        raw, self.offsets = text_bytes(texts)
        self.raw = raw
        self.data = LOWER[raw] if lower else raw
        mask = np.zeros(len(raw) + 2, bool)
        mask[1:-1] = inside[self.data]
        begins, ends = mask[1:-1] & ~mask[:-2], mask[1:-1] & ~mask[2:]
        cuts = self.offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(raw))]
        begins[cuts] = mask[1:-1][cuts]
        ends[cuts - 1] = mask[1:-1][cuts - 1]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self.count = np.diff(self.first)
        self.row = np.repeat(np.arange(len(texts)), self.count)
        self.hash = hash_slices(self.data, self.start, self.end)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words, and the position of each run's first word."""
        at = np.arange(max(0, len(self.hash) - n + 1))
        at = at[at + n <= self.first[1:][self.row[at]]]
        return gram_hashes(self.hash, n)[at], at


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of ``n`` values in a row, at each place where they begin."""
    size = max(0, len(words) - n + 1)
    out = np.full(size, n, np.uint64)
    for i in range(n):
        out = out * _A + words[i : i + size]
    return mix(out)


def hash_slices(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of many byte ranges, eight bytes of all ranges at a time."""
    out = (end - start).astype(np.uint64) * _A
    if not len(start):
        return out
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    eights = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    left = end - start
    long = np.flatnonzero(left > _LONG_WORD)
    # Most words end within their first eight bytes, so all are hashed so far without choosing any.
    out = mix(out ^ (eights[start] & _FIRST_BYTES[np.minimum(left, 8)])) * _A
    live = np.flatnonzero((left > 8) & (left <= _LONG_WORD))
    at, left = start[live] + 8, left[live] - 8
    while len(live):
        out[live] = mix(out[live] ^ (eights[at] & _FIRST_BYTES[np.minimum(left, 8)])) * _A
        more = np.flatnonzero(left > 8)
        live, at, left = live[more], at[more] + 8, left[more] - 8
    for i in long:
        out[i] = xxhash.xxh64_intdigest(data[start[i] : end[i]].tobytes())
    return out


def spread(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The indexes of many ranges in a row: ``first[i] ... first[i] + size[i] - 1`` for each i."""
    ends = np.cumsum(size)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(first - (ends - size), size)
