"""Exact and near duplicates, and repeated lines, against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np

from cinelens.llm import components, near_dedup
from cinelens.llm.components import connected_components
from cinelens.llm.exact_dedup import exact_groups
from cinelens.llm.line_dedup import remove_repeated_runs
from cinelens.llm.near_dedup import least_matches, near_duplicates
from cinelens.llm.storage import stored
from made_up import make_docs, odd_texts, words


def near_copies(seed: int, n: int, size: int = 120) -> list[str]:
    """Texts at growing distance from one another."""
    base = words(size, seed).split()
    out = [" ".join(base)]
    for i in range(n):
        base[(i * 37) % size] = f"x{seed}y{i}"
        out.append(" ".join(base))
    return out


def brute_components(rows: list[tuple[int, str | None]]) -> dict[int, int]:
    def shingles(text):
        w = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {i: low if x == high else x for i, x in label.items()}
    return label


def test_near_duplicates_match_brute_force(make_docs, odd_texts):
    texts = odd_texts + near_copies(3, 25) + near_copies(4, 10, 40) + [words(80, s) for s in range(50, 70)]
    found = near_duplicates(make_docs(texts)).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_components(list(enumerate(texts)))
    assert all(r.kept == (r.doc_id == r.component_id) for r in found) and len(found) == len(texts)


def test_large_buckets_are_split_without_losing_links(make_docs, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 3)
    texts = near_copies(5, 30)
    found = near_duplicates(make_docs(texts)).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_components(list(enumerate(texts)))


def test_outsiders_of_a_large_bucket_meet_all_members(make_docs, monkeypatch):
    """Every text falls into the same buckets, so that blocks alone decide who is compared."""
    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    monkeypatch.setattr(near_dedup, "band_keys", lambda found: np.tile(np.arange(2, dtype=np.uint64), (len(found), 1)))
    texts = near_copies(5, 30) + [x for seed in range(200, 208) for x in near_copies(seed, 2)] + [words(80, s) for s in range(50, 60)]
    random.Random(1).shuffle(texts)
    found = near_duplicates(make_docs(texts)).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_components(list(enumerate(texts)))


def test_near_duplicates_of_an_empty_table(make_docs):
    assert near_duplicates(make_docs([])).collect() == []


def test_rows_without_id_name_no_group(make_docs):
    found = near_duplicates(make_docs([words(30, 1)] * 3, ids=[None, 5, 5])).collect()
    assert [r.component_id for r in found] == [5, 5, 5]


def test_bounds_rarely_drop_a_similar_pair():
    draws = np.random.default_rng(1).random((20_000, 128)) < 0.75
    missed = np.zeros(len(draws), bool)
    for k, least in enumerate(least_matches(0.75, 1e-3)):
        missed |= draws[:, : 32 * (k + 1)].sum(1) < least
    assert missed.mean() < 5e-3


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_components_of_links_that_no_task_holds_together(spark):
    """Pieces of two links leave the chains to the passes over the whole graph."""
    pick = random.Random(4)
    ids = pick.sample(range(1000), 90)
    links = [(ids[i], ids[i + 1]) for i in range(89) if i % 30 != 29] * 2 + [(2000, i) for i in range(2001, 2040)]
    pick.shuffle(links)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), piece=2).collect()}
    chains = {i: min(ids[k : k + 30]) for k in (0, 30, 60) for i in ids[k : k + 30]}
    assert found == chains | {i: 2000 for i in range(2000, 2040)}


def test_a_dense_group_takes_one_pass(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "stored", lambda df, job: written.append(job) or stored(df, job))
    links = list(combinations(range(50), 2))
    random.Random(5).shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(50)}
    assert written.count("least-neighbours") <= 1


def test_groups_are_joined_once_if_no_links_lead_out_of_a_large_bucket(make_docs, monkeypatch):
    joined = []
    monkeypatch.setattr(near_dedup, "BLOCK", 3)
    monkeypatch.setattr(near_dedup, "connected_components", lambda links: joined.append(1) or connected_components(links))
    base = words(200, 7)
    found = near_duplicates(make_docs([f"{base} end{i}" for i in range(20)])).collect()
    assert {r.component_id for r in found} == {0} and len(joined) == 1


def test_exact_groups(make_docs, odd_texts):
    found = {r.doc_id: r for r in exact_groups(make_docs(odd_texts)).collect()}
    keys = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in odd_texts]
    for i, key in enumerate(keys):
        same = [j for j, other in enumerate(keys) if other == key]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(same), len(same), i == max(same))
    assert exact_groups(make_docs([])).collect() == []


def test_equal_digests_never_merge_different_texts(make_docs):
    found = exact_groups(make_docs(["a", "b", "a", "c"]), digest=lambda content: b"same").collect()
    assert {r.doc_id: r.keep_id for r in found} == {0: 2, 1: 1, 2: 2, 3: 3}


def test_repeated_runs_are_deleted_once(make_docs, odd_texts):
    passage = "\n".join(words(12, s) for s in range(6))
    short = words(20, 99)
    texts = [f"first\n{passage}\n{short}", f"{passage}\nnew line", f"{short}\nother", f"a\n{passage}\nb\n{passage}", *odd_texts]
    found = {r.doc_id: r for r in remove_repeated_runs(make_docs(texts)).collect()}
    assert [found[i].text for i in range(4)] == [texts[0], "new line", texts[2], "a\nb"]
    assert found[1].n_removed == 6 and found[4].text == "" and len(found) == len(texts)
    assert found[10].text and not found[11].text  # a repeated text stays once
    assert remove_repeated_runs(make_docs([])).collect() == []


def test_runs_are_found_behind_shorter_first_matches(make_docs):
    a, b = words(25, 1), words(25, 2)
    found = {r.doc_id: r.text for r in remove_repeated_runs(make_docs([a, b, *[f"{a}\n{b}"] * 4])).collect()}
    assert found == {0: a, 1: b, 2: f"{a}\n{b}", 3: "", 4: "", 5: ""}


def test_repeated_runs_match_brute_force(make_docs):
    pick = random.Random(3)
    lines = ["", *[words(n, n) for n in (1, 2, 3, 5, 8, 13)]]
    texts = [[pick.choice(lines) for _ in range(pick.randint(1, 12))] for _ in range(60)]
    seen, expected = set(), []
    for text in texts:
        gone = set()
        for end in range(1, len(text) + 1):
            # Runs that end further up in the same text are known by now, as are those that start there.
            for start in range(end):
                run = tuple(text[start:end])
                if sum(len(x.split()) for x in run) >= 12:
                    if run in seen:
                        gone |= set(range(start, end))
                    seen.add(run)
        expected.append("\n".join(x for i, x in enumerate(text) if i not in gone))
    found = {r.doc_id: r.text for r in remove_repeated_runs(make_docs(["\n".join(t) for t in texts]), 12).collect()}
    assert [found[i] for i in range(len(texts))] == expected
