"""Fill-in-middle samples: documents cut at line ends, with the middle moved to the end.

A rolling hash cuts texts into chunks at places that depend on the text around
them only, so passages that documents share become the same chunks. What a
chunk adds to its document (lines, characters and the sentinels in it) is
worked out once and looked up by the chunk's content after that. The lines of
the chunks add up to those of the document and lead to the chunk that holds a
cut, which alone is searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import pairwise
from struct import unpack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelens.llm.words import text_bytes, text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# A chunk has about this many bytes, and at least the smaller number unless it ends its text.
CHUNK_BYTES = 1024
LEAST_BYTES = 64
# Chunks that one worker remembers, in bytes of their content.
REMEMBERED_BYTES = 1 << 26

_COLUMNS = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.binary()}
_SENTINELS = [s.encode() for s in (PREFIX, SUFFIX, MIDDLE)]
_EDGE = max(map(len, _SENTINELS)) - 1
_CONTINUATION = bytes(range(0x80, 0xC0))


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks end; every text ends one."""
    # Doubling the window four times makes it 16 bytes long.
    rolling = data.astype(np.uint32) * np.uint32(0x9E3779B1) ^ np.uint32(0x85EBCA6B)
    factor = 0x01000193
    for shift in (1, 2, 4, 8):
        rolling[shift:] = rolling[shift:] + rolling[:-shift] * np.uint32(factor)
        factor = factor * factor & 0xFFFFFFFF
    found = np.flatnonzero((rolling >> np.uint32(7)) % CHUNK_BYTES == 0) + 1
    # In a run of one character every place may qualify; only its first counts.
    found = found[np.diff(found, prepend=-LEAST_BYTES) >= LEAST_BYTES]
    found = found[found - offsets[np.searchsorted(offsets, found, side="right") - 1] >= LEAST_BYTES]
    return np.union1d(found, offsets[1:])


@dataclass(slots=True)
class Summary:
    """What a chunk adds to its text, and the bytes at its edges."""

    lines: int
    chars: int
    marked: bool
    head: bytes
    tail: bytes


def _chars(content: bytes) -> int:
    return len(content.translate(None, _CONTINUATION))


def _marked(content: bytes) -> bool:
    return any(s in content for s in _SENTINELS)


@dataclass
class ChunkMemory:
    """Summaries of chunks by content; forgets all when full."""

    known: dict[bytes, Summary] = field(default_factory=dict)
    size: int = 0

    def summary(self, chunk: bytes) -> Summary:
        found = self.known.get(chunk)
        if found is None:
            if self.size > REMEMBERED_BYTES:
                self.known.clear()
                self.size = 0
            found = Summary(chunk.count(b"\n"), _chars(chunk), _marked(chunk), chunk[:_EDGE], chunk[-_EDGE:])
            self.known[chunk] = found
            self.size += len(chunk)
        return found


class ChunkedText:
    """A text as its chunks and their summaries."""

    def __init__(self, chunks: list[bytes], memory: ChunkMemory):
        self.chunks = chunks
        self.parts = [memory.summary(c) for c in chunks]
        self.line_ends = sum(p.lines for p in self.parts)
        self.lines = self.line_ends + bool(chunks and not chunks[-1].endswith(b"\n"))
        self.marked = any(p.marked for p in self.parts) or any(_marked(a.tail + b.head) for a, b in pairwise(self.parts))

    def cut(self, lines: int) -> tuple[int, int]:
        """Bytes and characters of the first ``lines`` lines."""
        size = chars = 0
        for chunk, part in zip(self.chunks, self.parts):
            if lines <= 0:
                break
            if lines <= part.lines:
                end = int(np.flatnonzero(np.frombuffer(chunk, np.uint8) == 10)[lines - 1]) + 1
                return size + end, chars + _chars(chunk[:end])
            lines, size, chars = lines - part.lines, size + len(chunk), chars + part.chars
        return size, chars


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """Cut every document at two line ends and write it as a fill-in-middle sample.

    Returns ``doc_id``, ``n`` (lines), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``. ``percent`` of the documents are cut, and
    ``suffix_first`` percent of those put the suffix before the prefix (form
    ``spm``, else ``psm``). Numbers drawn from seed and id decide, so documents
    with one id are cut by the same numbers, as are those without an id. An
    empty or NULL text, and one that holds a sentinel itself, stays ``plain``.
    """

    def samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = ChunkMemory()
        for batch in batches:
            for rows in text_slices(batch):
                data, offsets = text_bytes(rows.column("text"))
                content, ends = data.tobytes(), chunk_ends(data, offsets)
                first = np.searchsorted(ends, offsets, side="right")
                out = []
                for i, doc_id in enumerate(rows.column("doc_id").to_pylist()):
                    start, stop = int(offsets[i]), int(offsets[i + 1])
                    places = [start, *ends[first[i] : first[i + 1]].tolist()]
                    text = ChunkedText([content[a:b] for a, b in pairwise(places)], memory)
                    out.append(_sample(content[start:stop], text, doc_id))
                columns = [pa.array(values, kind) for values, kind in zip(zip(*out), _COLUMNS.values())]
                yield pa.record_batch([rows.column("doc_id"), *columns], names=["doc_id", *_COLUMNS])

    def _sample(content: bytes, text: ChunkedText, doc_id: int | None) -> tuple:
        name = f"{seed}:{'' if doc_id is None else doc_id}".encode()
        h1, h2, h3, h4 = unpack(">4I", sha256(name).digest()[:16])
        if not content or text.marked or h3 % 100 >= percent:
            return text.lines, "plain", None, None, content
        (a, chars), (b, upto) = (text.cut(n) for n in sorted((h1 % (text.lines + 1), h2 % (text.lines + 1))))
        p, s, m = _SENTINELS
        prefix, suffix, middle = p + content[:a], s + content[b:], m + content[a:b]
        form, parts = ("spm", (suffix, prefix, middle)) if h4 % 100 < suffix_first else ("psm", (prefix, suffix, middle))
        return text.lines, form, chars, upto - chars, b"".join(parts)

    return (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(samples, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary")
        .withColumn("output", F.col("output").cast("string"))
    )


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that a sample was made from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    start, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    between = {"psm": SUFFIX, "spm": PREFIX}
    one, two = ({k: F.substring_index(start, s, n) for k, s in between.items()} for n in (1, -1))
    cut = lambda part: F.substr(part, F.lit(len(PREFIX) + 1))
    return (
        F.when(form == "psm", F.concat(cut(one["psm"]), middle, two["psm"]))
        .when(form == "spm", F.concat(two["spm"], middle, cut(one["spm"])))
        .otherwise(output)
    )
