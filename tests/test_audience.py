"""Lists from shared viewers and demographic groups, and their evaluation."""

from __future__ import annotations

import pytest

from cinemetric.operators import audience

from tests.conftest import  rows_of


def test_someone_who_likes_everything_is_split(spark):
    everyone = [(1, m, 5.0) for m in range(60)] + [(u, m, 4.0) for u in range(2, 7) for m in range(u, u + 8)]
    liked = audience.fans(spark.createDataFrame(everyone, "uid long, mid long, score double"))
    whole = rows_of(audience.shared_fans(liked, 2))
    assert len(whole) > 20 and rows_of(audience.shared_fans(liked, 2, piece=7)) == whole


def test_only_the_best_of_each_movie_leave_a_block(spark, capsys):
    # Forty movies with the same six fans: 1,560 ordered pairs, all alike.
    ratings = spark.createDataFrame([(u, m, 5.0) for u in range(6) for m in range(40)], "uid long, mid long, score double")
    result = audience.co_liked_movies(ratings, k=3)
    assert rows_of(result.where("mid = 1")) == [(1, 1, 0, 6, 1.0), (1, 2, 2, 6, 1.0), (1, 3, 3, 6, 1.0)]
    result.explain()
    assert "Join" not in capsys.readouterr().out  # no rows for pairs


def test_scores_that_are_no_numbers_like_nothing(spark):
    ratings = spark.createDataFrame([(1, 1, float("nan")), (1, 2, 3.5), (1, 2, 1.0)], "uid long, mid long, score double")
    assert rows_of(audience.fans(ratings)) == [(1, 2)]


def test_a_member_who_saw_the_head_of_the_list_gets_the_next_movies(spark):
    profiles = spark.createDataFrame([(u, " Female ", 1984) for u in range(4)] + [(9, None, 1984)],
                                     "uid long, gender string, birth_year long")
    movies = spark.createDataFrame([(m,) for m in range(100)], "mid long")
    ratings = spark.createDataFrame([(0, m, 5.0) for m in range(100)] + [(1, m, 1.0) for m in range(70)],
                                    "uid long, mid long, score double")
    rows = rows_of(audience.demographic_recs(profiles, movies, ratings))
    lists = {uid: [r[2] for r in sorted(rows) if r[0] == uid] for uid in (0, 1, 2, 3, 9)}
    assert lists == {0: [], 1: list(range(70, 90)), 2: list(range(20)), 3: list(range(20)), 9: []}
