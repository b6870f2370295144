"""Ranking building blocks: per-key top-k, a distributed global rank, nesting.

Lists travel between operators flat, as ``(key, rank, item, score)`` rows, and
are nested into ``array<struct<mid, score>>`` only when a table is published.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int | None,
          rank_col: str = "rank") -> DataFrame:
    """Keep the ``k`` first rows per key in ``order`` and number them from 1.

    ``row_number() <= k`` is planned as a WindowGroupLimit, which also runs
    before the shuffle, so a hot key sends at most k rows per map partition.
    ``k=None`` ranks without a limit.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked if k is None else ranked.where(F.col(rank_col) <= k)


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                rank_type: str = "int") -> DataFrame:
    """Number all rows 1..n in ``order`` without moving them to one task.

    A window without PARTITION BY would pull the whole table into a single
    task.  Instead the rows are range-partitioned and sorted (a distributed
    sort), each partition's size is counted, and a row's rank is its
    partition's offset plus its position inside the partition.  The sorted
    table is checkpointed so that both passes see the same partitioning.
    """
    spark = df.sparkSession
    from cinemetric.session import checkpoint_root
    checkpoint_root(spark)
    sorted_df = (df.orderBy(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mono", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    sizes = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so this window and broadcast are bounded by the
    # partition count, not by the data.
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    pos = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (sorted_df.join(F.broadcast(offsets), "_pid")
            .withColumn(rank_col, (F.coalesce(F.col("_off"), F.lit(0)) + pos + 1).cast(rank_type))
            .drop("_pid", "_mono", "_off"))


def first_unseen(lists: DataFrame, readers: DataFrame, seen: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` first entries of a shared list that each reader hasn't seen.

    ``lists`` holds ``list, position, mid`` (positions from 1, without gaps)
    and further columns, ``readers`` holds ``uid, list`` and ``seen`` holds
    ``uid, mid``.  Returns ``uid, rank`` and the columns of ``lists`` but for
    the first two.

    A reader's places follow from the positions of the movies seen: they are
    the ``k`` first positions that are left.  So the rows handled are the seen
    movies and the result, not readers times movies, even for someone who has
    seen the whole head of a list.
    """
    met = (readers.join(seen.select("uid", "mid").distinct(), "uid")
           .join(lists.select("list", "mid", "position"), ["list", "mid"])
           .withColumn("nth", F.row_number().over(Window.partitionBy("uid", "list").orderBy("position")))
           # With k unseen ones before it, a seen movie no longer matters.
           .where(F.col("position") - F.col("nth") < k)
           .groupBy("uid", "list").agg(F.collect_list(F.col("position").cast("int")).alias("skipped")))
    skipped = F.coalesce("skipped", F.array().cast("array<int>"))
    left = F.slice(F.array_except(F.sequence(F.lit(1), F.size(skipped) + k), skipped), 1, k)
    places = (readers.join(met, ["uid", "list"], "left")
              .select("uid", "list", F.posexplode(left).alias("rank", "position")))
    return (places.join(lists, ["list", "position"]).withColumn("rank", F.col("rank") + 1)
            .select("uid", "rank", *[c for c in lists.columns if c not in ("list", "position")]))


def nest_recs(flat: DataFrame, key: str, item: str = "mid", score: str = "score",
              rank_col: str = "rank", out: str = "recs") -> DataFrame:
    """Collect ranked rows into one ``array<struct<mid, score>>`` per key, in
    rank order.  Keys without rows get no row (never an empty list)."""
    collected = flat.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col(rank_col).alias("r"),
                                             F.col(item).alias("mid"),
                                             F.col(score).alias("score")))).alias("_l"))
    return collected.select(
        key, F.transform("_l", lambda e: F.struct(e["mid"].alias("mid"),
                                                  e["score"].alias("score"))).alias(out))
