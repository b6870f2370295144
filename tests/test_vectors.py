"""Tiled vector scoring against DuckDB, hand cases and a brute-force check."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cinemetric.operators import neighbour_index
from tests.conftest import data_root, duck


@pytest.fixture(params=["sf0.01", "odd"])
def data(request):
    d = os.path.join(data_root(), request.param)
    return d, duck(d)


def _vecs(spark, rows):
    return spark.createDataFrame(rows, "id bigint, vec array<double>").withColumn(
        "dim", F.size("vec"))


@pytest.mark.parametrize("n, block_rows", [(20_000, 2048), (1_500, 40)])
def test_index_finds_most_neighbours_with_few_comparisons(spark, n, block_rows):
    """Clustered vectors, made up for the test."""
    rng = np.random.default_rng(5)
    made = rng.normal(size=(n // 100, 32))[rng.integers(0, n // 100, n)] + 0.6 * rng.normal(size=(n, 32))
    unit = made / np.linalg.norm(made, axis=1, keepdims=True)
    v = _vecs(spark, [(i, x.tolist()) for i, x in enumerate(made)])
    found = neighbour_index.approx_similar_pairs(v, 0.6, block_rows=block_rows).where("mid % 20 = 0").toPandas()
    asked = np.arange(0, n, 20)
    scores = np.round(unit[asked] @ unit.T, 6)
    scores[np.arange(len(asked)), asked] = 0
    exact = {(int(asked[i]), int(j)) for i, j in zip(*np.nonzero(scores > 0.6))}
    pairs = set(zip(found["mid"], found["other_mid"]))
    assert len(pairs) == len(found) and pairs <= exact and len(pairs) >= 0.9 * len(exact)
    centres = neighbour_index.train_cells(v)
    # A fifth of all comparisons at most.
    assert neighbour_index.probes_needed(unit[:3000], centres, 0.6, 0.97) <= 0.2 * len(centres)
