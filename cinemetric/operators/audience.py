"""Recommendations from what other viewers liked, without a trained model.

A user is a fan of a movie after rating it ``LIKED_FROM`` or higher at least
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.functions.text import strip_controls
from cinemetric.operators.ranking import first_unseen, top_k
from cinemetric.operators.sparse_similarity import RIGHT_ROWS, best_products
from cinemetric.session import checkpoint_root

LIKED_FROM = 3.5


def fans(ratings: DataFrame) -> DataFrame:
    """Distinct ``uid, mid`` of fans; a score that is not a number likes nothing."""
    liked = (F.col("score") >= LIKED_FROM) & ~F.isnan("score")
    return ratings.where(liked).select("uid", "mid").distinct()


def fan_vectors(fans: DataFrame, min_fans: int) -> DataFrame:
    """``id, term, weight, size``: each fan of the movies with at least ``min_fans``."""
    sizes = fans.groupBy("mid").agg(F.count("*").alias("size")).where(F.col("size") >= min_fans)
    return fans.join(sizes, "mid").select(F.col("mid").alias("id"), F.col("uid").alias("term"), F.lit(1.0).alias("weight"), "size")


def shared_fans(fans: DataFrame, min_shared: int, piece: int = RIGHT_ROWS) -> DataFrame:
    """``a, b, shared`` for all pairs of movies ``a < b`` with at least
    ``min_shared`` fans in common, compared in blocks of ``piece`` movies."""
    pairs = best_products(fan_vectors(fans, min_shared), None, None, -1.0, min_shared, block_rows=piece)
    return pairs.where("a < b").select("a", "b", F.col("product").cast("long").alias("shared"))


def co_liked_movies(ratings: DataFrame, min_shared: int = 5, k: int = 20) -> DataFrame:
    """``mid, rank, other_mid, shared, score``: movies that share most fans with
    a movie, in relation to the fans of both (cosine of the two fan sets)."""
    checkpoint_root(ratings.sparkSession)
    liked = fans(ratings).checkpoint()
    # Any pair with enough shared fans counts, even if its score is rounded to 0.
    best = best_products(fan_vectors(liked, min_shared), None, k, min_score=-1.0, min_product=min_shared)
    return best.select(F.col("a").alias("mid"), "rank", F.col("b").alias("other_mid"),
                       F.col("product").cast("long").alias("shared"), "score")


def demographic_groups(profiles: DataFrame) -> DataFrame:
    """``uid, list``: the gender and birth decade of users who told both."""
    gender = F.lower(strip_controls("gender"))
    decade = F.floor(F.col("birth_year") / 10)
    return (profiles.select("uid", F.struct(gender.alias("gender"), decade.alias("decade")).alias("list"))
            .where("list.gender is not null and list.decade is not null").distinct())


def demographic_recs(profiles: DataFrame, movies: DataFrame, ratings: DataFrame, k: int = 20) -> DataFrame:
    """``uid, rank, mid, fans``: catalog movies with most fans in the user's
    demographic group that the user hasn't rated.

    Each group has one ranked list, which all its members read.
    """
    members = demographic_groups(profiles)
    catalog = movies.select("mid").distinct()
    liked = (fans(ratings).join(members, "uid").groupBy("list", "mid").agg(F.count("*").alias("fans"))
             .join(catalog, "mid", "left_semi"))
    lists = top_k(liked, ["list"], [F.desc("fans"), F.asc("mid")], None, "position")
    return first_unseen(lists.select("list", "position", "mid", "fans"), members, ratings, k)
