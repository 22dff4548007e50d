import numpy as np
from pyspark.sql import functions as F

from panelspark.llm.neighbours import nearest, nearest_in_tile


def brute(rows, k):
    good = {i: np.array(v, float) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    out = {}
    for q in (i for i in good if i % 50 == 0):
        score = {i: (good[q] * v).sum() / (np.sqrt((good[q] ** 2).sum()) * np.sqrt((v * v).sum()))
                 for i, v in good.items() if i != q and len(v) == len(good[q])}
        out[q] = sorted(score.items(), key=lambda x: (-round(x[1], 12), x[0]))[:k]
    return out


def test_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=16).tolist()) for i in range(400)]
    rows += [(400, rows[3][1]), (401, rows[3][1]), (450, None), (451, [0.0] * 16), (452, [None] + [1.0] * 15),
             (453, [float("nan")] * 16), (454, [float("inf")] * 16), (455, []), (500, [1.0, 2.0]), (501, [2.0, 1.0])]
    df = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id bigint, embedding array<float>, size int, tile int")
    got = {}
    for r in nearest(df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    rows = [(i, v and [x if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    want = brute(rows, 5)
    assert {q: [i for i, _ in v] for q, v in got.items()} == {q: [i for i, _ in v] for q, v in want.items()}
    assert all(abs(a[1] - b[1]) < 1e-12 for q in want for a, b in zip(got[q], want[q]))
    assert nearest(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_rounding_never_loses_a_neighbour():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(500, 32)) * 1e-3 + rng.normal(size=32)  # all within a hair of each other
    ids = np.arange(500)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    cosine = unit @ unit.T
    np.fill_diagonal(cosine, -2)
    found = nearest_in_tile(ids[:20], vectors[:20], ids, vectors, 5)
    for q in range(20):
        assert {i for a, i, _ in found if a == q} == set(np.argsort(-cosine[q])[:5])
