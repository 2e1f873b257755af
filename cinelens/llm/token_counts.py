"""Token counts that follow edits without encoding a document again.

A document's tree has leaves of some consecutive pre-tokens each, and sums of
tokens above them. An edit re-encodes the leaves it touches, with a neighbour
where the edit reaches the border between two, and updates the sums above.
Leaves meet only at places that encoding cannot reach across, so the total is
that of encoding the edited text anew.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelens.llm.encoding import piece_encoder
from cinelens.llm.words import text_bytes, text_slices

LEAF_PIECES = 32
_TREE = "struct<ends: array<int>, sums: array<int>>"
_ARROW_TREE = pa.struct([("ends", pa.list_(pa.int32())), ("sums", pa.list_(pa.int32()))])


def _sums(counts: list[int]) -> list[int]:
    """A segment tree as an array: the total first, node i above 2i+1 and 2i+2, leaves last."""
    level = np.zeros(1 << max(len(counts) - 1, 0).bit_length(), np.int64)
    level[: len(counts)] = counts
    levels = [level]
    while len(level) > 1:
        level = level[0::2] + level[1::2]
        levels.append(level)
    return np.concatenate(levels[::-1]).tolist()


def _set_leaf(sums: list[int], leaf: int, count: int) -> None:
    node = len(sums) // 2 + leaf
    change = count - sums[node]
    while True:
        sums[node] += change
        if not node:
            return
        node = (node - 1) // 2


def total(tree: Column | str) -> Column:
    """Tokens of a whole document."""
    sums = F.col(tree)["sums"] if isinstance(tree, str) else tree["sums"]
    return F.get(sums, F.lit(0)).cast("long")


def token_tree(text: Column | str, tokenizer_path: str) -> Column:
    """Count the tokens of whole texts; NULL counts as empty.

    ``ends`` are the leaves' ends in code points, ``sums`` the tree.
    """

    @F.arrow_udf(_TREE)
    def build(texts: pa.Array) -> pa.Array:
        encoder = piece_encoder(tokenizer_path)
        trees = []
        for rows in text_slices(pa.record_batch({"text": texts})):
            data, offsets = text_bytes(rows.column("text"))
            found = encoder.encode(rows.column("text"))
            # Code points before each byte: all bytes but those that continue a character.
            points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            bounds = np.searchsorted(found.starts, offsets)
            for start, stop, first, last in zip(bounds[:-1], bounds[1:], offsets[:-1], offsets[1:]):
                leaves = np.arange(start, max(stop, start + 1), LEAF_PIECES)
                ends = np.append(found.starts[leaves[1:]], last)
                tokens = np.add.reduceat(found.lengths, leaves) if stop > start else np.zeros(1, int)
                if stop > start:
                    tokens[-1] = found.lengths[leaves[-1] : stop].sum()
                trees.append({"ends": (points[ends] - points[first]).tolist(), "sums": _sums(tokens.tolist())})
        return pa.array(trees, _ARROW_TREE)

    return build(text)


def edit_tree(text: str, tree: dict, edits: list[dict], encoder) -> tuple[dict, str, int]:
    """Apply edits that do not overlap; returns the new tree, text, and characters encoded."""
    starts, sums = [0, *tree["ends"][:-1]], list(tree["sums"])
    leaves = [text[a:b] for a, b in zip(starts, tree["ends"])]
    encoded = 0
    for edit in sorted(edits, key=lambda e: (e["start"], e["end"]), reverse=True):
        # A border is safe from an edit that leaves the characters on both its sides alone.
        first = int(max(np.searchsorted(starts, edit["start"] - 2, "right") - 1, 0))
        last = int(min(np.searchsorted(tree["ends"], edit["end"] + 1), len(leaves) - 1))
        region, base = "".join(leaves[first : last + 1]), starts[first]
        region = region[: edit["start"] - base] + edit["replacement"] + region[edit["end"] - base :]
        leaves[first : last + 1] = [region] + [""] * (last - first)
        _set_leaf(sums, first, encoder.count(region))
        for leaf in range(first + 1, last + 1):
            _set_leaf(sums, leaf, 0)
        encoded += len(region)
    return {"ends": np.cumsum([len(x) for x in leaves]).tolist(), "sums": sums}, "".join(leaves), encoded


def apply_edits(text: Column | str, tree: Column | str, edits: Column | str, tokenizer_path: str) -> Column:
    """Update trees after edits (``start``, ``end`` in code points of the old text, ``replacement``).

    Returns the new tree, the new text and the number of characters encoded
    again; all NULL where there is nothing to edit.
    """

    @F.arrow_udf(f"struct<tree: {_TREE}, text: string, n_encoded: long>")
    def apply(texts: pa.Array, trees: pa.Array, changes: pa.Array) -> pa.Array:
        encoder = piece_encoder(tokenizer_path)
        some = np.flatnonzero(changes.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        out = [{"tree": None, "text": None, "n_encoded": None}] * len(texts)
        for i in some.tolist():
            tree, text, n = edit_tree(texts[i].as_py() or "", trees[i].as_py(), changes[i].as_py(), encoder)
            out[i] = {"tree": tree, "text": text, "n_encoded": n}
        return pa.array(out, pa.struct([("tree", _ARROW_TREE), ("text", pa.string()), ("n_encoded", pa.int64())]))

    return apply(text, tree, edits)
