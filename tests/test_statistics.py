"""Statistics queries against their DuckDB statements and hand-computed cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from cinemetric.sources.tables import read_table
from tests.conftest import duck


@pytest.fixture(params=["sf0.01", "odd"])
def data(request, spark):
    import os
    from tests.conftest import data_root
    d = os.path.join(data_root(), request.param)
    return d, duck(d)


MOVIES = [  # small made-up catalog
    (1, " Alpha ", "Action|Adventure"), (2, "Beta", "action|Science Fiction"),
    (3, "Gamma", "Sci-Fi|Musical"), (4, "Delta", "Drama"), (5, "Epsilon", "None"),
]
RATINGS = [
    (1, 1, 4.0, 1422748799), (2, 1, 5.0, 1422748800), (1, 2, 4.5, 1422748800),
    (2, 3, 2.0, 1420070400), (2, 3, 3.0, 1425168000), (3, 5, 0.5, 1425168000),
    (3, 99, 5.0, 1425168000),
]


@pytest.fixture
def small(spark):
    movies = spark.createDataFrame(MOVIES, "mid bigint, name string, genres string")
    ratings = spark.createDataFrame(RATINGS, "uid bigint, mid bigint, score double, timestamp bigint")
    return movies, ratings


def test_global_rank_many_partitions(spark):
    from cinemetric.operators.ranking import global_rank
    df = spark.range(0, 5000, numPartitions=13).select(
        (F.col("id") % 97).alias("g"), F.col("id"))
    ranked = global_rank(df, [F.desc("g"), F.asc("id")]).collect()
    expect = sorted(((r.g, r.id) for r in ranked), key=lambda t: (-t[0], t[1]))
    assert [(r.g, r.id) for r in sorted(ranked, key=lambda r: r["rank"])] == expect
    assert sorted(r["rank"] for r in ranked) == list(range(1, 5001))
