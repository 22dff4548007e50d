import hashlib
import re

import numpy as np
import pytest

from panelspark.llm import exact_dedup
from panelspark.llm.exact_dedup import deduplicate, find_slots, keep_first_copies, perfect_hash

TEXTS = ["a  b", "a b", "a\tb", None, "", " ", "x" * 50_000, "x" * 50_000, "A b", " ", "a b"]


def brute(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    return {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}


def frame(spark, rows):
    return spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id bigint, text string, digest int, shard int")


def test_matches_grouping_by_text(spark):
    rows = list(enumerate(TEXTS, 5))
    assert {tuple(r) for r in deduplicate(frame(spark, rows)).collect()} == brute(rows)


def test_later_rows_are_looked_up_in_earlier_ones(spark, monkeypatch):
    # small shards and pieces, so that copies of one text meet several of both
    monkeypatch.setattr(exact_dedup, "SHARD_DIGESTS", 5)
    monkeypatch.setattr(exact_dedup, "LOOKUP_ROWS", 7)
    looked_up = []
    real = exact_dedup.look_up

    def watched(rows, index, shards):
        found = real(rows, index, shards)
        looked_up.append({r.doc_id: r.known for r in found.collect()})
        return found

    monkeypatch.setattr(exact_dedup, "look_up", watched)
    rows = [(i, "common" if i % 3 == 0 else f"early {i % 7}" if i < 50 or i % 2 else f"late {i % 5}") for i in range(100)]
    assert {tuple(r) for r in deduplicate(frame(spark, rows)).collect()} == brute(rows)
    later = looked_up[0]
    assert min(later) == 50 and max(later) == 99
    assert later[99] and {t.split()[0] for i, t in rows if i in later and not later[i]} == {"late"}


def test_history_wins_and_new_texts_group_separately(spark):
    got = {r.doc_id: (r.keep_id, r.kept) for r in
           deduplicate(frame(spark, [(1, "old"), (2, "new"), (3, "new")]), frame(spark, [(90, "old"), (91, "other")])).collect()}
    assert got == {1: (90, False), 2: (2, True), 3: (2, False)}


def test_empty_table_null_ids_and_kept_rows(spark):
    assert deduplicate(frame(spark, [])).count() == 0
    docs = frame(spark, [(None, "a"), (4, "a"), (4, "a"), (None, "b")])
    assert len(deduplicate(docs).collect()) == 4
    kept = keep_first_copies(docs)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.filter("doc_id is not null").collect()} == {(4, "a")}


def test_different_texts_stay_under_null_and_repeated_ids(spark):
    large = 2 ** 60 + 1
    docs = frame(spark, [(None, "a"), (None, "b"), (None, "b"), (7, "c"), (7, "d"), (7, "d "), (7, "d"), (large, "e"), (large + 2, "e")])
    got = sorted((r.doc_id or 0, r.text) for r in keep_first_copies(docs).collect())
    assert got[:3] == [(0, "a"), (0, "b"), (7, "c")] and got[-1] == (large, "e")
    assert len(got) == 6 and {t for i, t in got if i == 7} == {"c", "d", "d "}


@pytest.mark.parametrize("n", [0, 1, 5_000])
def test_perfect_hash_is_minimal(n):
    digests = np.array([list(hashlib.sha256(str(i).encode()).digest()) for i in range(n)], np.uint8).reshape(-1, 32)
    sizes, taken, slot = perfect_hash(digests)
    assert sorted(slot) == list(range(n))
    if n:
        assert (find_slots(digests, sizes, taken) == slot).all()
