"""Token ids of whole text columns; each distinct piece of text is encoded once.

Byte-level BPE never looks across certain places in a text. Texts are cut
there into pieces, which are mostly single words, and a piece's ids are looked
up or encoded once and then copied to wherever it stands.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cinelens.llm.words import hash_ranges, text_bytes

# Pieces that one worker remembers from one slice of text to the next.
REMEMBERED_PIECES = 500_000

_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) & (_BYTES < 128)
_PUNCTUATION = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & ~((_BYTES >= 48) & (_BYTES <= 57))
_WIDE_SPACES = [c.encode() for c in "\x85\xa0                　"]


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut so that both sides are encoded independently.

    Such places are the start of a text, both sides of a single white-space
    character between two visible ones (a space belongs to what follows it),
    and where an ASCII letter meets an ASCII punctuation mark.
    """
    space = np.zeros(len(data) + 2, bool)
    space[1:-1] = _SPACE[data]
    raw = data.tobytes()
    for wide in _WIDE_SPACES:
        at = raw.find(wide)
        while at >= 0:
            space[at + 1 : at + 1 + len(wide)] = True
            at = raw.find(wide, at + len(wide))
    cut = np.zeros(len(data) + 1, bool)
    single = space[1:-1] & ~space[:-2] & ~space[2:] & (data < 128)
    single[offsets[:-1][offsets[:-1] < len(data)]] = False
    single[offsets[1:][offsets[1:] > 0] - 1] = False
    cut[:-1] = single
    cut[1:] |= single & (data != 32)
    cut[1:-1] |= _LETTER[data[:-1]] & _PUNCTUATION[data[1:]]
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


@dataclass
class EncodedTexts:
    """Ids of some texts one after another.

    Text ``i`` has the ids ``bounds[i]`` to ``bounds[i + 1]``. Its pieces start
    at ``starts`` (bytes of all texts) and have ``lengths`` ids each.
    """

    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer file.

    The ids equal those of ``Tokenizer.encode(text, add_special_tokens=False)``.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._special = [token.content.encode() for token in self._tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        # Remembered pieces in the order of their hashes, and where their ids lie in the pool.
        self._hashes = np.zeros(0, np.uint64)
        self._first = self._size = np.zeros(0, np.int64)
        self._pool = np.zeros(0, self.dtype)

    def encode(self, texts: pa.Array) -> EncodedTexts:
        """Encode a column from :func:`cinelens.llm.words.text_slices`."""
        data, offsets = text_bytes(texts)
        starts = piece_starts(data, offsets) if len(data) else np.zeros(0, np.int64)
        starts = self._whole_if_special(data, offsets, starts)
        ends = np.append(starts[1:], len(data))
        hashes, index, inverse = np.unique(hash_ranges(data, starts, ends - starts), return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self._hashes, hashes), max(len(self._hashes) - 1, 0))
        known = self._hashes[at] == hashes if len(self._hashes) else np.zeros(len(hashes), bool)
        new = [data[a:b].tobytes().decode() for a, b in zip(starts[index[~known]], ends[index[~known]])]
        sizes, ids = self._encode_pieces(new)
        pool = np.concatenate([self._pool, ids])
        first, size = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        if len(self._hashes):
            first[known], size[known] = self._first[at[known]], self._size[at[known]]
        first[~known], size[~known] = len(self._pool) + np.cumsum(sizes) - sizes, sizes
        if len(self._hashes) < REMEMBERED_PIECES:
            place = np.searchsorted(self._hashes, hashes[~known])
            self._first, self._size = np.insert(self._first, place, first[~known]), np.insert(self._size, place, sizes)
            self._hashes, self._pool = np.insert(self._hashes, place, hashes[~known]), pool
        lengths = size[inverse]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        ids = pool[np.repeat(first[inverse] - upto[:-1], lengths) + np.arange(upto[-1])]
        return EncodedTexts(ids, upto[np.searchsorted(starts, offsets)], starts, lengths)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each piece, and all ids; in steps, as encodings are large objects."""
        sizes, ids = [], [np.zeros(0, self.dtype)]
        for start in range(0, len(pieces), 2000):
            found = [x.ids for x in self._tokenizer.encode_batch_fast(pieces[start : start + 2000], add_special_tokens=False)]
            sizes += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), self.dtype))
        return np.array(sizes, np.int64), np.concatenate(ids)

    def _whole_if_special(self, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Leave texts that spell out a special token in one piece."""
        raw = data.tobytes()
        for token in self._special:
            at = raw.find(token)
            while at >= 0:
                text = int(np.searchsorted(offsets, at, "right")) - 1
                starts = starts[(starts <= offsets[text]) | (starts >= offsets[text + 1])]
                at = raw.find(token, int(offsets[text + 1]))
        return starts

    def count(self, text: str) -> int:
        """Number of tokens of one text."""
        return int(self.encode(pa.array([text], pa.large_string())).bounds[-1])


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per tokenizer file and worker process.

    A task has one core, so the tokenizer starts no threads of its own unless the
    environment asks for them; each would also keep memory.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return PieceEncoder(path)
