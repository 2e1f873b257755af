"""Token files and edit-aware counts against the tokenizer itself."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinelens.llm.encoding import PieceEncoder
from cinelens.llm.token_counts import apply_edits, token_tree, total
from cinelens.llm.token_files import read_manifest, token_ids, write_token_files
from made_up import make_docs, odd_texts, words

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def test_pieces_encode_like_whole_texts(tokenizer):
    pick = random.Random(5)
    parts = ["a", "Bc", "é", " ", "  ", "\n", "\t", "\r\n", ".", ",", "'s", "'", "12", "²", "_", "<|endoftext|>", " ", "　", "\x85", "\x1f", "€", "x́", "%%"]
    texts = ["", *("".join(pick.choices(parts, k=pick.randint(1, 12))) for _ in range(3000))]
    encoder = PieceEncoder(PATH)
    found = encoder.encode(pa.array(texts, pa.large_string()))
    for i, text in enumerate(texts):
        assert found.ids[found.bounds[i] : found.bounds[i + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_token_files_round_trip(spark, make_docs, odd_texts, scratch, tokenizer):
    docs = make_docs(odd_texts, ids=[5, 3, 9, None, 1, 7, 2, 2, 0, 4])
    write_token_files(docs, f"{scratch}/tokens", PATH, 2)
    found = sorted(token_ids(read_manifest(spark, f"{scratch}/tokens")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, 0, 1, 2, 2, 3, 4, 5, 7, 9]
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    start = 0
    for r in found:
        assert r.start == start and list(r.ids) == [*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 2]
        start += r.n_tokens
    assert token_ids(write_token_files(make_docs([]), f"{scratch}/none", PATH, 2)).collect() == []


def test_parts_are_read_by_tasks_of_their_own(spark, make_docs, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lowest = -(2**63)
    docs = make_docs([words(50, i) for i in range(60)], ids=[None, lowest, *range(58)]).repartition(4)
    manifest = write_token_files(docs, f"{scratch}/tokens", PATH, 2)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    n = manifest.count()
    readers = token_ids(manifest).select("doc_id", F.spark_partition_id().alias("task")).collect()
    assert n > 1 and len({r.task for r in readers}) == n
    assert {r.doc_id for r in readers} == {None, lowest, *range(58)}


def test_edited_counts_equal_encoding_anew(spark, tokenizer):
    pick = random.Random(9)
    rows = []
    for i in range(60):
        text = words(pick.randint(0, 300), i).replace("a b", "a  \nb")
        cuts = sorted(pick.sample(range(len(text) + 1), k=min(len(text), 2 * pick.randint(0, 4))))
        edits = [(a, b, pick.choice(["", " ", "x", "new words, here", "\n"])) for a, b in zip(cuts[::2], cuts[1::2])]
        rows.append((text, edits))
    rows.append((None, []))
    df = (
        spark.createDataFrame(rows, "text string, edits array<struct<start: int, end: int, replacement: string>>")
        .withColumn("tree", token_tree("text", PATH))
        .withColumn("edited", apply_edits("text", "tree", "edits", PATH))
        .select("text", "edits", total("tree").alias("n"), total("edited.tree").alias("n_after"), F.col("edited.text").alias("new"))
    )
    size = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    for r in df.collect():
        new = r.text or ""
        assert r.n == size(new)
        for start, end, replacement in reversed(r.edits):
            new = new[:start] + replacement + new[end:]
        assert (r.new, r.n_after) == ((new, size(new)) if r.edits else (None, None))
