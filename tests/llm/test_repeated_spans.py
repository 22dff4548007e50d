import hashlib
import random
from collections import Counter

import pytest

from panelspark.llm.repeated_spans import WIDTH, remove_repeats


def brute(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + WIDTH] for d in data for i in range(len(d) - WIDTH + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - WIDTH + 1):
            if seen[d[i:i + WIDTH]] > 1:
                gone[i:i + WIDTH] = b"\x01" * WIDTH
        kept = bytes(c for c, g in zip(d, gone) if not g)
        yield len(d), sum(gone), len(bytes(gone).replace(b"\x00", b" ").split()), hashlib.sha256(kept).hexdigest()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    write = lambda n: "".join(rng.choices("abcdeé fgh\n", k=n))
    passage, other = write(400), write(230)
    texts = [write(rng.randint(0, 900)) for _ in range(40)]
    texts += [write(rng.randint(0, 300)) + passage[rng.randint(0, 90):400 - rng.randint(0, 120)] + write(rng.randint(0, 300)) for _ in range(60)]
    copy = write(1_500)
    for _ in range(30):  # copies with single characters changed
        letters = list(copy)
        for _ in range(rng.randint(0, 6)):
            letters[rng.randrange(len(letters))] = rng.choice("xyz")
        texts.append("".join(letters))
    return texts + [None, "", "a" * 700, "xy " * 300, other * 2, other[:199], other[:200], copy, copy, "a" * 199 + "b"]


@pytest.mark.parametrize("hot_spans", [50_000, 8])
def test_equals_brute_force(spark, texts, hot_spans):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, doc int").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(docs, hot_spans).collect()}
    assert [got[i] for i in range(len(texts))] == list(brute(texts))


def test_rows_without_or_with_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "q" * 150), (1, "short"), (1, "other")], "doc_id bigint, text string")
    assert sorted((r.n_bytes, r.n_removed) for r in remove_repeats(docs).collect()) == [(5, 0), (5, 0), (150, 0)]
    assert remove_repeats(docs.limit(0)).count() == 0
