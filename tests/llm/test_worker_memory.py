"""What a worker process keeps after it has worked through a batch of texts; the texts are made up."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

SETUP = """
import os, re
import pyarrow as pa
from cinelens.llm.encoding import piece_encoder
from cinelens.llm.words import text_slices
from made_up import words

def kept_mb():
    return int(re.search(r"Anonymous:\\s+(\\d+)", open("/proc/self/smaps_rollup").read())[1]) / 1024

batch = pa.record_batch({"text": [words(500, i) for i in range(50)] * 80})
"""


def in_new_process(code: str) -> float:
    here = Path(__file__).resolve().parent
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"} | {"PYTHONPATH": f"{here.parents[1]}:{here}"}
    return float(subprocess.run([sys.executable, "-c", SETUP + code], env=env, capture_output=True, text=True, check=True).stdout)


def test_memory_of_a_batch_is_returned():
    more = in_new_process("""
before, results = kept_mb(), []
for rows in text_slices(batch):
    work = [bytes(1000) for _ in range(50_000)]
    results.append(work[-1])  # lies behind what is freed
    del work
print(kept_mb() - before)
""")
    assert more < 25


def test_a_task_encodes_without_further_threads():
    more = in_new_process("""
encoder = piece_encoder(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
before = len(os.listdir("/proc/self/task"))
for rows in text_slices(batch):
    encoder.encode(rows.column("text"))
print(len(os.listdir("/proc/self/task")) - before)
""")
    assert more == 0
