"""Whitened components against a direct version, on vectors made up for the tests."""

import numpy as np
import pytest

from tabulon.llm import whitening

SCHEMA = "vec_id bigint, vector array<bigint>, n int, weight string"


def made_up_rows(large=1):
    rng = np.random.default_rng(7)
    vectors = (rng.integers(-90, 90, (40, 6)) * large).tolist()
    vectors += [vectors[0]] * 300 + [vectors[1]] * 3  # one vector holds most rows
    rows = [(i, v, 5, "x") for i, v in enumerate(vectors)]
    return rows, rows + [(None, vectors[2], 5, "x"), (900, None, 5, "x"), (901, [], 5, "x"), (902, [1, None, 3, 4, 5, 6], 5, "x"), (903, [1, 2], 5, "x")]


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_components_match_a_direct_version(spark, weigh_copies):
    usable, rows = made_up_rows()
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA), weigh_copies=weigh_copies).collect()
    every = np.array([v for _, v, *_ in usable] + [usable[2][1]])
    fit = every if weigh_copies else np.unique(every, axis=0)
    n, sums = len(fit), fit.sum(0)
    covariance = np.cov(fit.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    assert len(found) == 4 * len(every)
    vectors = {i: np.array(v) for i, v, *_ in usable} | {None: np.array(usable[2][1])}
    for r in found:
        x, value, direction = vectors[r["vec_id"]], values[-r["component"]], directions[:, -r["component"]]
        assert r["n"] == n and r["deviation"] == ((n * x - sums) ** 2).sum()
        assert abs(abs(r["whitened"]) - abs((x - sums / n) @ direction) / value ** 0.5) < 1e-9
        assert abs(r["explained"] - value / np.trace(covariance)) < 1e-12 and r["identity_error"] < 1e-9


def test_deviations_beyond_64_bits_are_null(spark):
    usable, _ = made_up_rows(large=10 ** 9)
    found = whitening.whiten(spark.createDataFrame(usable, SCHEMA)).collect()
    assert len(found) == 4 * len(usable) and all(r["deviation"] is None and r["identity_error"] < 1e-6 for r in found)


def test_vectors_without_variance_have_no_components(spark):
    for rows in ([], [(1, [3, 4], 1, ""), (2, [3, 4], 1, "")], [(1, None, 1, "")]):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []
    found = whitening.whiten(spark.createDataFrame([(1, [3, 4], 1, ""), (2, [3, 6], 1, "")], SCHEMA)).collect()
    assert [(r["component"], abs(r["whitened"]), r["explained"]) for r in found] == [(1, 1, 1), (1, 1, 1)]
