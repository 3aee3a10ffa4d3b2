import itertools
import random
import re

import pytest

from slotflow.llm.components import components
from slotflow.llm.near_duplicates import Signatures, near_duplicates
from tests.llm.samples import documents, odd_texts, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    words = ["".join(c.lower() if c.isascii() else c for c in w) for w in WORD.findall(text or "")]
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1)))


def smallest_reachable(nodes, edges):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_components_equal_a_plain_search(spark):
    rng = random.Random(1)
    edges = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(170)] + [(k, k + 1) for k in range(400, 460)]
    want = smallest_reachable({x for e in edges for x in e}, edges)
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert {n: got.get(n, n) for n in want} == want
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


@pytest.mark.parametrize("size, block", [(2, 300_000), (5, 300_000), (2, 900)])
def test_groups_equal_brute_force(spark, size, block):
    rng = random.Random(size)
    vocabulary = [f"w{k}" for k in range(400)] + ["Ähre", "Été"]
    texts = odd_texts()
    for _ in range(12):
        words = sentence(rng, rng.randint(20, 120), vocabulary).split()
        for _ in range(rng.randint(1, 25)):
            copy = list(words)
            for _ in range(rng.randint(0, len(words) // 12)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n"]).join(copy).upper() if rng.random() < .1 else " ".join(copy))
    texts += ["short text", "Short  text", "short"]
    sets = [shingles(t, size) for t in texts]
    edges = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = smallest_reachable(range(len(texts)), edges)
    rows = near_duplicates(documents(spark, texts), Signatures(shingle=size, block=block)).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        k: (len(sets[k]), want[k], want[k] == k) for k in range(len(texts))}


def test_empty_table_null_and_repeated_ids(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
    rows = near_duplicates(spark.createDataFrame([(None, "a b c"), (None, None), (4, "a b c"), (4, "a b c"), (9, "a b c")],
                                                 "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or -1, r.component_id, r.kept) for r in rows if r.doc_id) == [(4, 4, True)] * 2 + [(9, 4, False)]
    assert [r.kept for r in rows if r.doc_id is None] == [True, True]
