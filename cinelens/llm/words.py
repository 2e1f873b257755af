"""Words of whole text columns as numpy arrays, without a Python loop over words."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

# Text taken at once from a batch; bounds the memory of the arrays built for it.
SLICE_BYTES = 1 << 20

_LONG_WORD = 256
_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)

# Bytes that belong to words, after lower-casing: everything but white space,
# or letters, digits and all of non-ASCII.
SPACED = ~np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
ALPHANUMERIC = (_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def release_memory() -> None:
    """Return freed memory to the system, where the C library offers it.

    Workers outlive their tasks. What the arrays of one batch took would else stay
    with each of them, beside whatever the executor does next.
    """
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(0)


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each.

    NULL texts become empty ones. A longer single text is a slice of its own.
    Memory that the work on the slices freed is returned after the last.
    """
    at = batch.schema.get_field_index(column)
    texts = batch.column(at).cast(pa.large_string()).fill_null("")
    batch = batch.set_column(at, column, texts)
    ends = _offsets(texts)[1:]
    start = 0
    while start < batch.num_rows:
        taken = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, taken + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
    release_memory()


def _offsets(texts: pa.Array) -> np.ndarray:
    if not len(texts):
        return np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return offsets - offsets[0]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column from :func:`text_slices`, and where each row starts."""
    offsets = _offsets(texts)
    if not offsets[-1]:
        return np.zeros(0, np.uint8), offsets
    first = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset]
    return np.frombuffer(texts.buffers()[2], np.uint8, int(offsets[-1]), int(first)), offsets


def word_places(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word and the byte after its last; no word crosses a row's end."""
    member = inside[data]
    edges = np.zeros(len(data) + 1, bool)
    edges[1:] = member
    edges[offsets] = False
    starts = np.flatnonzero(member & ~edges[:-1])
    edges[:-1], edges[-1] = member, False
    edges[offsets] = False
    return starts, np.flatnonzero(member & ~edges[1:]) + 1


class Words:
    """The words of a text column: one 64-bit hash each, in text order.

    ``hashes[bounds[i]:bounds[i + 1]]`` are the words of row ``i``. A-Z count
    as lower case. Two different words share a hash with probability 2**-64.
    """

    def __init__(self, texts: pa.Array, inside: np.ndarray = SPACED):
        raw, offsets = text_bytes(texts)
        data = np.zeros(len(raw) + 8, np.uint8)
        data[: len(raw)] = _LOWER[raw]
        self.starts, ends = word_places(data[: len(raw)], offsets, inside)
        self.bounds = np.searchsorted(self.starts, offsets)
        self.lengths = ends - self.starts
        self.hashes = _hash(data, self.starts, self.lengths)


def hash_ranges(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of bytes, as they are."""
    return _hash(np.concatenate([data, np.zeros(8, np.uint8)]), starts, lengths)


def _hash(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    hashes = mix(lengths.astype(np.uint64) ^ (eight[starts] & _MASKS[np.minimum(lengths, 8)]) * np.uint64(0x9E3779B97F4A7C15))
    rest, done = np.flatnonzero((lengths > 8) & (lengths <= _LONG_WORD)), 8
    while len(rest):
        more = eight[starts[rest] + done] & _MASKS[np.minimum(lengths[rest] - done, 8)]
        hashes[rest] = mix(hashes[rest] * np.uint64(0x9E3779B97F4A7C15) + more)
        done += 8
        rest = rest[lengths[rest] > done]
    for i in np.flatnonzero(lengths > _LONG_WORD):
        word = data[starts[i] : starts[i] + lengths[i]].tobytes()
        hashes[i] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
    return hashes
