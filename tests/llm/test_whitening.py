import numpy as np
import pytest

from waybill.llm.whitening import Spectrum, rank_one_update, whiten

SCHEMA = "vec_id long, embedding array<float>, n string, x int"


def scatter(spectrum: Spectrum) -> np.ndarray:
    return spectrum.vectors * spectrum.values @ spectrum.vectors.T


@pytest.mark.parametrize("added", [[3.0, 0, 0, 0], [1.0, 2, -1, 0.5], [0.0, 0, 0, 0], [1e-9, 1, 0, 1e9]])
def test_rank_one_update_equals_a_full_decomposition(added):
    added = np.array(added)
    start = np.diag([0.0, 2, 2, 7])
    values, vectors = rank_one_update(np.diag(start).copy(), np.eye(4), added)
    whole = start + np.outer(added, added)
    assert np.allclose(values, np.linalg.eigvalsh(whole), rtol=1e-12, atol=1e-13 * np.abs(whole).max())
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-12)
    assert np.allclose(vectors * values @ vectors.T, whole, atol=1e-13 * np.abs(whole).max())


def test_combined_spectra_equal_the_spectrum_of_all_vectors():
    rng = np.random.default_rng(3)
    parts = [rng.integers(-50, 50, (n, 6)) + shift for n, shift in ((40, 0), (1, 30), (7, -90))]
    found = Spectrum.of(parts[0])
    for part in parts[1:]:
        found = found.combined(Spectrum.of(part))
    centred = np.vstack(parts) - np.vstack(parts).mean(axis=0)
    assert found.n == 48 and (found.sums == np.vstack(parts).sum(axis=0)).all()
    assert np.allclose(scatter(found), centred.T @ centred, rtol=1e-11, atol=1e-7)


def test_whitened_vectors_equal_a_direct_computation(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 8)) * [4, 3, 2, 1.5, 1, 1, 1, 1]).astype(np.float32)
    rows = [(i, v.tolist(), "own", 1) for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[7].tolist(), None, None) for i in range(200)]  # copies carry no weight
    rows += [(2000, None, "", 0), (2001, [1.0, None] + [0.0] * 6, "", 0), (2002, [float("nan")] * 8, "", 0),
             (2003, [float("inf")] * 8, "", 0), (2004, [], "", 0), (2005, [1.0], "", 0), (None, vectors[0].tolist(), "", 0)]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()

    x = np.floor(vectors.astype(float) * 256).astype(int)
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    direct = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(got) == 4 * (300 + 200 + 1)
    signs = {}
    for r in got:
        i = 0 if r["vec_id"] is None else 7 if r["vec_id"] >= 1000 else r["vec_id"]
        k = r["component"] - 1
        sign = signs.setdefault(k, np.sign(r["whitened"] * direct[i, k]))
        assert r["whitened"] == pytest.approx(sign * direct[i, k], abs=1e-9)
        assert r["n"] == 300
        assert r["deviation"] == int(((300 * x[i] - x.sum(axis=0)) ** 2).sum())
        assert r["explained"] == pytest.approx(values[::-1][k] / values.sum(), rel=1e-10)
        assert r["identity_error"] < 1e-9


def test_vectors_without_variance_give_no_rows(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], "", 0)] * 3, SCHEMA)).count() == 0
    flat = [(i, [float(i), 2.0, -float(i)], "", 0) for i in range(4)]
    assert {r["component"] for r in whiten(spark.createDataFrame(flat, SCHEMA)).collect()} == {1}
