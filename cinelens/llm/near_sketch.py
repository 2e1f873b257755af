"""Word shingles of whole texts and their MinHash signatures, in numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cinelens.llm.words import Words, mix

SHINGLE_WORDS = 5
N_HASHES = 128
ROWS_PER_BAND = 4
N_BANDS = N_HASHES // ROWS_PER_BAND

_ODD = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
_FACTORS = (mix(np.arange(1000, 1000 + N_HASHES, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (mix(np.arange(5000, 5000 + N_HASHES, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each row as sorted 64-bit hashes, and where each row starts.

    A shingle is five consecutive white-space separated words with A-Z lower
    case. A text of fewer words is one shingle; one without words has none.
    """
    words = Words(texts)
    n = np.diff(words.bounds)
    h = words.hashes
    size = max(len(h) - SHINGLE_WORDS + 1, 0)
    runs = np.zeros(size, np.uint64)
    for k in range(SHINGLE_WORDS):
        runs += h[k : k + size] * _ODD[k]
    runs = mix(runs)
    sets = []
    for start, count in zip(words.bounds[:-1].tolist(), n.tolist()):
        if count >= SHINGLE_WORDS:
            found = np.sort(runs[start : start + count - SHINGLE_WORDS + 1])
            keep = np.ones(len(found), bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            sets.append(found[keep])
        elif count:
            sets.append(mix(np.array([(h[start : start + count] * _ODD[:count]).sum() + np.uint64(count)], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.cumsum([0, *map(len, sets)])


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The minimum of each hash function over each non-empty set, one row per set."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    out = np.zeros((len(starts), N_HASHES), np.uint32)
    if len(starts):
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        for k in range(N_HASHES):
            out[:, k] = np.minimum.reduceat(short * _FACTORS[k] + _SHIFTS[k], starts)
    return out


def band_keys(found: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of a signature; equal keys mean equal bands."""
    bands = found.reshape(len(found), N_BANDS, ROWS_PER_BAND).astype(np.uint64)
    keys = np.broadcast_to(mix(np.arange(1, N_BANDS + 1, dtype=np.uint64)), bands.shape[:2])
    for row in range(ROWS_PER_BAND):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, row])
    return keys


def fingerprints(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 128-bit fingerprint of each set, as two integers."""
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(x, dtype=np.uint64)])[bounds] for x in (mix(shingles), mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)))]
    return np.stack([np.diff(s) for s in sums], 1)
