import random
from itertools import combinations

import numpy as np
import pytest

from panelspark.llm.components import components
from panelspark.llm.near_dedup import Block, keep_one_of_each, near_duplicates


def sets_of(text):
    words = (text or "").encode().lower().split()
    if not words:
        return set()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def brute(rows):
    found = {i: sets_of(t) for i, t in rows}
    root = {i: i for i in found}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(found, 2):
        x, y = found[a], found[b]
        if x and y and 100 * len(x & y) >= 75 * len(x | y):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {(i, len(found[i]), find(i), find(i) == i) for i in found}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    passage = [word() for _ in range(60)]
    rows = [(i, " ".join(word() for _ in range(rng.randint(3, 150)))) for i in range(60)]
    rows += [(100 + i, " ".join(passage + [word() for _ in range(90)])) for i in range(40)]
    base = [word() for _ in range(200)]
    for i in range(120):  # copies of one text with up to a few words changed
        copy = list(base)
        for _ in range(rng.randint(0, 7)):
            copy[rng.randrange(200)] = word()
        rows.append((300 + i, " ".join(copy)))
    rows += [(500, None), (501, ""), (502, " \n"), (503, "One two"), (504, "one  TWO"), (505, "É x y z"), (506, "é x y z"),
             (507, " ".join(base * 40)), (508, rows[5][1]), (509, rows[5][1].upper())]
    return rows


def test_matches_all_pairs(spark, rows):
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], "doc_id bigint, text string, node int, band int")
    got = near_duplicates(docs)
    assert {tuple(r) for r in got.collect()} == brute(rows)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _, c, _ in brute(rows) if i == c}


def test_large_group_among_documents_near_the_threshold(spark):
    """Links at the threshold are found although hundreds of documents share a bucket without being linked."""
    rng = random.Random(12)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    base = [word() for _ in range(150)]
    rows = []
    for i in range(420):
        # the first are close copies, the others lie around 75 % similarity, each with changes of its own
        changes = rng.randint(0, 2) if i < 260 else rng.randint(4, 7)
        copy = list(base)
        for at in rng.sample(range(150), changes):
            copy[at] = word()
        rows.append((1 + i * 7919 % 1009, " ".join(copy)))
    want = brute(rows)
    assert len({c for _, _, c, _ in want}) > 20
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {tuple(r) for r in near_duplicates(docs).collect()} == want


def test_a_block_finds_one_link_per_component():
    rng = np.random.default_rng(1)
    base = np.unique(rng.integers(0, 2 ** 63, 400).astype(np.uint64))
    members = [(i, i % 3, np.sort(np.concatenate([base[i:], np.arange(i, dtype=np.uint64)]))) for i in range(0, 200, 4)]
    block = Block(members)
    for drop in (0, 30, 60, 100, 150, 390):
        own = base[drop:]
        near = {c for _, c, m in members if c != 1 and 100 * len(np.intersect1d(m, own)) >= 75 * len(np.union1d(m, own))}
        found = block.links(1, own)
        assert len(found) == len(near) and {dict((i, c) for i, c, _ in members)[i] for i in found} == near


def test_empty_table_and_null_ids(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
    docs = spark.createDataFrame([(None, "a b"), (7, "a b"), (7, "a b")], "doc_id bigint, text string")
    got = [tuple(r) for r in near_duplicates(docs).collect()]
    assert sorted(r[2] for r in got if r[0] is not None) == [7, 7]
    assert [r for r in got if r[0] is None] == [(None, 1, None, True)]


def test_different_texts_under_one_id_are_judged_apart(spark):
    docs = spark.createDataFrame([(3, "one two"), (7, "One two"), (7, "other words"), (None, "x"), (None, "y")], "doc_id bigint, text string")
    kept = {(r.doc_id, r.text) for r in keep_one_of_each(docs).collect()}
    assert kept == {(3, "one two"), (7, "other words"), (None, "x"), (None, "y")}


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(200, 100), (200, 150), (300, 300)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 150: 100, 200: 100}
