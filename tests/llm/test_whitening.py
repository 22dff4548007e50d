import numpy as np
import pytest

from panelspark.llm.whitening import count_below, principal_axes, whiten


def matrices():
    rng = np.random.default_rng(3)
    plain = rng.normal(size=(40, 12)) * np.arange(1, 13)
    twins = np.diag([5.0, 5.0, 5.0, 2.0, 1.0, 1.0])
    turn = np.linalg.qr(rng.normal(size=(6, 6)))[0]
    return [np.cov(plain.T), twins, turn @ twins @ turn.T, np.eye(1), np.array([[2.0, 1.0], [1.0, 2.0]]),
            np.ones((5, 5)), np.diag([1e8, 1.0, 1e-2])]


@pytest.mark.parametrize("case", range(7))
def test_axes_are_eigenvectors(case):
    matrix = matrices()[case]
    values, axes = principal_axes(matrix, 4)
    want = np.sort(np.linalg.eigvalsh(matrix))[::-1][:4]
    assert np.allclose(values, want, atol=1e-13 * want[0])
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ axes, axes * values, atol=1e-12 * want[0])


def test_sturm_count():
    diagonal, off = np.array([2.0, 2.0, 2.0]), np.array([1.0, 1.0])  # eigenvalues 2 - sqrt 2, 2, 2 + sqrt 2
    assert count_below(diagonal, off, np.array([0.0, 1.0, 2.5, 4.0])).tolist() == [0, 1, 2, 3]


def brute(rows):
    """Each row's grid vector, the distinct ones' mean and covariance, in exact integers until the last division."""
    grid = {i: [int(np.floor(64 * float(np.float32(c)))) + 1_000_000 for c in v] for i, v in rows}
    fit = sorted(set(map(tuple, grid.values())))
    n, sums = len(fit), [sum(column) for column in zip(*fit)]
    centred = np.array(fit, float) - np.array(sums) / n
    return grid, n, sums, centred.T @ centred / n


def test_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    spread = np.linspace(3, 0.5, 20)
    rows = [(i, (rng.normal(size=20) * spread).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(200)]  # a pile of copies counts once in the fit
    odd = [(-1, None), (-2, [None] + [1.0] * 19), (-3, [float("nan")] * 20), (-4, [float("inf")] * 20), (-5, []), (-6, [1e30] * 20)]
    df = spark.createDataFrame([(i, v, 1, "x") for i, v in rows + odd],
                               "vec_id bigint, embedding array<float>, n int, component string").repartition(5)
    got = {}
    for r in whiten(df).collect():
        got.setdefault(r.vec_id, {})[r.component] = r
    grid, n, sums, covariance = brute(rows)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    assert set(got) == set(grid)
    signs = None
    for i, x in grid.items():
        assert sorted(got[i]) == list(range(1, 17))
        found = [got[i][c] for c in range(1, 17)]
        want = (np.array(x) - np.array(sums) / n) @ axes / np.sqrt(values)
        whitened = np.array([r.whitened for r in found])
        signs = np.sign(whitened * want) if signs is None else signs
        assert np.allclose(whitened, want * signs, atol=1e-9)
        assert {r.deviation for r in found} == {sum((n * a - s) ** 2 for a, s in zip(x, sums))}
        assert {r.n for r in found} == {n}
    assert np.allclose([got[0][c].explained for c in range(1, 17)], values / np.trace(covariance), rtol=1e-9)
    assert got[0][1].identity_error < 1e-9


def test_odd_tables(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0  # nothing varies
    rows = [(None, [1.0, 2.0]), (None, [1.0, 2.0]), (5, [3.0, 1.0]), (6, [0.0, 0.0, 1.0]), (7, [1.0, 5.0, 2.0]), (7, [2.0, 0.0, 0.5])]
    found = whiten(spark.createDataFrame(rows, schema)).collect()
    # two distinct vectors vary in one direction, three in two; each length has its own fit
    assert sorted((r.vec_id or 0, r.component, r.n) for r in found) == [
        (0, 1, 2), (0, 1, 2), (5, 1, 2), (6, 1, 3), (6, 2, 3), (7, 1, 3), (7, 1, 3), (7, 2, 3), (7, 2, 3)]
    assert all(r.identity_error < 1e-9 for r in found)


def test_deviation_beyond_64_bits_is_null(spark):
    rows = [(i, [1e9 * i, float(i % 7)]) for i in (-1, 0, 1)] + [(i, [0.0, float(i)]) for i in range(5, 9)]
    found = {r.vec_id: r.deviation for r in whiten(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    assert found[1] is None and found[5] is not None
