import random

import numpy as np
import pytest

from factorlab.llm import components, similarity_join


def by_hand(texts):
    """(n_shingles, component) by comparing all pairs."""
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    parent = list(range(len(texts)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                x, y = find(i), find(j)
                parent[max(x, y)] = min(x, y)
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def families(seed):
    """Made-up texts: copies with a few words changed, of short and long originals, that share a passage."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(3000)}"
    passage, texts = [word() for _ in range(60)], []
    for size in (1, 3, 5, 8, 12, 25, 60, 150, 400):
        base = [word() for _ in range(size)] + passage * rng.randrange(2)
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(0, 2 + len(copy) // 60)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy[:len(copy) - rng.randrange(0, 1 + len(copy) // 12)]))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("seed, block", [(1, 4_000_000), (2, 900), (3, 300)])
def test_matches_all_pairs(make_docs, odd_rows, seed, block):
    texts = odd_rows + families(seed) + ["One Two three", "one two THREE", "one\ttwo three "]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.near_duplicates(make_docs(texts), block_shingles=block).collect()}
    assert got == by_hand(texts)


def test_a_large_family_connects_through_its_members(make_docs):
    """Each made-up text slides on from the one before, so only neighbours link."""
    words = [f"w{i}" for i in range(700)]
    texts = [" ".join(words[i:i + 100]) for i in range(0, 600, 9)]
    got = similarity_join.near_duplicates(make_docs(texts), block_shingles=1000).collect()
    assert {r.component_id for r in got} == {0}


def test_one_of_each_group_stays(make_docs):
    texts = ["a b c d e f g h i j"] * 5 + ["other words here now ok then", None, ""]
    assert sorted(r.doc_id for r in similarity_join.drop_near_duplicates(make_docs(texts)).collect()) == [0, 5, 6, 7]
    assert similarity_join.near_duplicates(make_docs(["x"]).limit(0)).count() == 0


def test_links_connect_known_groups():
    sets = [np.array([1, 2, 3, 4, 5]), np.array([1, 2, 3, 4, 5, 6]), np.array([50, 51]), np.array([7, 8])]
    assert similarity_join.link_sets(sets, np.arange(4), 80) == [(0, 1)]
    assert similarity_join.link_sets(sets, np.array([0, 0, 1, 2]), 80) == []


def test_components_of_a_long_path_and_a_star(spark, scratch_dir):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 199)]
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long"), scratch_dir)
    want = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {199: 199, 200: 199}
    assert {r.node: r.component for r in got.collect()} == want
