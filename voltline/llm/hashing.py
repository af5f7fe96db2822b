"""Vectorised scanning of text: words, lower case and 64-bit hashes over the raw UTF-8 bytes of many documents.

Words are runs of bytes outside `[\\x20\\x09-\\x0D]`, with A-Z lower-cased. A word's hash depends only on its bytes, so it
is the same in every task. Hashes are unsigned 64-bit numbers; `signed` gives the form Spark stores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20  # text scanned at once; bounds a task's working memory

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def powers(n: int, sign: int = 1) -> np.ndarray:
    """The first n powers of the hash base, or of its inverse modulo 2^64."""
    if len(_powers[sign]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), _BASE if sign > 0 else _BASE_INVERSE, np.uint64)
        steps[0] = 1
        _powers[sign] = np.multiply.accumulate(steps)
    return _powers[sign][:n]


def signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


class Prefix:
    """Hashes of any slice of a byte string, from one running sum."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers(len(codes)), out=self.sums[1:])
        self.inverse = powers(len(codes) + 1, -1)

    def slices(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an Arrow text column into runs of whole texts of about `limit` bytes.

    Yields the first row's index, the bytes, and the rows' bounds in them. A null text counts as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        end = min(end, len(texts))
        yield row, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each document the index of its first word (one more entry at the end)."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(SPACE[data], out=inside[:-1])
    edge = np.empty(len(data) + 1, bool)
    edge[0] = inside[0]
    np.not_equal(inside[1:], inside[:-1], out=edge[1:])
    edges = np.flatnonzero(edge)
    starts, ends = edges[::2], edges[1::2]
    # A document's end also ends a word that would run on into the next document.
    cut = np.unique(bounds[1:-1])
    cut = cut[(cut > 0) & (cut < len(data))]
    cut = cut[inside[cut] & inside[cut - 1]]
    if len(cut):
        starts = np.sort(np.concatenate([starts, cut]))
        ends = np.sort(np.concatenate([ends, cut]))
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and each document's first word as in `word_spans`."""
    starts, ends, first = word_spans(data, bounds)
    return Prefix(BYTE_CODE[LOWER[data]]).slices(starts, ends), first


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of `length` words; run i starts at word i.

    Runs are put together from runs of one, two, four and more words, so long runs cost little more than short ones.
    """
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    power = lambda size: np.uint64(pow(int(_BASE), size, 1 << 64))
    total, done, part, size = np.full(n, length, np.uint64), 0, words, 1
    while True:
        if length & size:
            total = total * power(size) + part[done : done + n]
            done += size
        if done == length:
            return mix(total)
        part = part[:-size] * power(size) + part[size:]
        size *= 2
