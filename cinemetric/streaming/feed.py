"""Structured Streaming jobs over the live rating message feed.

Messages are ``seq, arrived, line`` with ``line = uid|mid|score|timestamp``.
Parsing follows the delivered-file rules (at least four '|' fields, 32-bit
integer ids and timestamp, finite score, blanks around fields allowed).

Exactly-once publishing uses ``foreachBatch`` with writes keyed by the batch
id (dynamic partition overwrite), so a micro-batch replayed after a restart
rewrites its own partition instead of adding rows twice.  All state lives in
Spark's state store under the query's checkpoint; nothing is collected to the
driver except single progress numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from cinemetric.functions.text import parse_finite_double, parse_int32
from cinemetric.functions.time import year_month
from cinemetric.sources.tables import RATING_LOG
from cinemetric.session import RECOMMENDED_CONF, ship_by_value

ship_by_value(__name__)

RATING_KEY = ["uid", "mid", "score", "timestamp"]
_DYNAMIC = {"partitionOverwriteMode": "dynamic"}


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The message feed as a streaming DataFrame from Parquet files under
    ``path`` (a folder or a glob), oldest files first."""
    r = spark.readStream.schema(RATING_LOG)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Messages with ``uid, mid, score, timestamp`` (null when rejected) and
    ``reason`` ('too_few_fields', 'bad_number' or null when accepted).

    Fields are parsed once in one projection; the checks in the next one
    refer to those columns instead of parsing again.
    """
    f = F.split(F.col("line"), r"\|", -1)
    typed = messages.select(
        "seq", "arrived", "line", (F.size(f) >= 4).alias("_enough"),
        parse_int32(F.get(f, 0)).alias("_uid"), parse_int32(F.get(f, 1)).alias("_mid"),
        parse_finite_double(F.get(f, 2)).alias("_score"),
        parse_int32(F.get(f, 3)).alias("_timestamp"))
    ok = F.col("_enough")
    for c in ("_uid", "_mid", "_score", "_timestamp"):
        ok = ok & F.col(c).isNotNull()
    reason = F.when(~F.col("_enough"), F.lit("too_few_fields")).when(~ok, F.lit("bad_number"))
    return typed.select("seq", "arrived", "line",
                        *[F.when(ok, F.col(f"_{n}")).alias(n) for n in RATING_KEY],
                        reason.alias("reason"))


def accepted_messages(messages: DataFrame) -> DataFrame:
    return parse_messages(messages).where(F.col("reason").isNull()).drop("reason", "line")


def rejected_messages(messages: DataFrame) -> DataFrame:
    return parse_messages(messages).where(F.col("reason").isNotNull()) \
        .select("seq", "arrived", "line", "reason")


def distinct_ratings(messages: DataFrame) -> DataFrame:
    """Accepted ratings with redeliveries removed (any one delivery kept), for
    aggregates that do not depend on which delivery is kept.  On a stream the
    seen keys are kept in the state store."""
    return accepted_messages(messages).dropDuplicates(RATING_KEY)


# -- batch forms (the streaming jobs must end equal to these) -------------------------------

def first_deliveries(messages: DataFrame) -> DataFrame:
    """``seq, arrived, uid, mid, score, timestamp``: one row per distinct
    accepted rating with its first delivery."""
    return _first_of(accepted_messages(messages))


def _first_of(deliveries: DataFrame) -> DataFrame:
    return (deliveries.groupBy(*RATING_KEY).agg(F.min(F.struct("seq", "arrived")).alias("first"))
            .select(F.col("first.seq").alias("seq"), F.col("first.arrived").alias("arrived"),
                    *RATING_KEY))


def recent_ratings(ratings: DataFrame, k: int = 20) -> DataFrame:
    """``uid, rank, mid, score, timestamp``: each user's k newest ratings,
    timestamp descending, then mid ascending, then score descending."""
    from cinemetric.operators.ranking import top_k
    return top_k(ratings.select("uid", "mid", "score", "timestamp"), ["uid"],
                 [F.desc("timestamp"), F.asc("mid"), F.desc("score")], k).select(
        "uid", "rank", "mid", "score", "timestamp")


# -- streaming jobs ---------------------------------------------------------------------------

def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _writer(df: DataFrame, checkpoint: str, once: bool):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if once else w


def ingest_feed(messages: DataFrame, out: str, once: bool = True) -> StreamingQuery:
    """Append each distinct accepted rating once, with its first delivery, to
    ``{out}/ratings`` (partitioned by batch id).

    State per rating key: its first delivery with the time of the batch that
    had it, and the time of the latest batch with the key.  A row is published
    when the two times are equal: the key is new, or files came out of order and
    an earlier delivery turned up.  ``published_ratings`` reads the first one.
    Spark keeps a batch's time in its log, so a replayed batch publishes the same
    rows again, under the same batch id.
    """
    acc = accepted_messages(messages).withColumn("batch_time", F.current_timestamp())
    state = acc.groupBy(*RATING_KEY).agg(F.min(F.struct("seq", "arrived", "batch_time")).alias("first"),
                                         F.max("batch_time").alias("last_time"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.where("first.batch_time = last_time")
         .select(F.col("first.seq").alias("seq"), F.col("first.arrived").alias("arrived"),
                 *RATING_KEY, F.lit(batch_id).alias("batch"))
         .write.options(**_DYNAMIC).mode("overwrite").partitionBy("batch")
         .parquet(f"{out}/ratings"))

    return (_writer(state, f"{out}/_checkpoints/ratings", once).outputMode("update")
            .foreachBatch(publish).start())


def published_ratings(spark: SparkSession, out: str) -> DataFrame:
    """The ratings that ``ingest_feed`` wrote to ``out``, one row each with the
    first of its published deliveries."""
    return _first_of(spark.read.parquet(f"{out}/ratings"))


def quarantine_feed(messages: DataFrame, out: str, once: bool = True) -> StreamingQuery:
    """Write rejected messages with their reason to ``{out}/rejected``; the
    file sink's log makes the output exactly once across restarts."""
    return (_writer(rejected_messages(messages), f"{out}/_checkpoints/rejected", once)
            .format("parquet").option("path", f"{out}/rejected").outputMode("append").start())


def _complete_to_table(df: DataFrame, out: str, name: str, once: bool) -> StreamingQuery:
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/{name}")
    return (_writer(df, f"{out}/_checkpoints/{name}", once).outputMode("complete")
            .foreachBatch(publish).start())


def average_scores_feed(messages: DataFrame, out: str, once: bool = True) -> StreamingQuery:
    """Running ``mid, count, avgScore`` over distinct accepted ratings,
    republished to ``{out}/average_scores`` after every batch."""
    agg = distinct_ratings(messages).groupBy("mid").agg(
        F.count(F.lit(1)).alias("count"), F.avg("score").alias("avgScore"))
    return _complete_to_table(agg, out, "average_scores", once)


def monthly_popularity_feed(messages: DataFrame, out: str, once: bool = True) -> StreamingQuery:
    """Running ``yearMonth, mid, count`` by event-time month (UTC) of distinct
    accepted ratings; late messages count in their own month."""
    agg = (distinct_ratings(messages)
           .select(year_month(F.col("timestamp")).alias("yearMonth"), "mid")
           .groupBy("yearMonth", "mid").agg(F.count(F.lit(1)).alias("count")))
    return _complete_to_table(agg, out, "monthly_popularity", once)


def windowed_counts_feed(messages: DataFrame, out: str, window: str = "1 hour",
                         lateness: str = "1 hour", once: bool = True) -> StreamingQuery:
    """Ratings per movie in tumbling event-time windows, appended once per
    window after the watermark (max event time minus ``lateness``) passes its
    end.  Redeliveries are dropped within the watermark, so all state is
    bounded; messages later than the allowed lateness are not counted.  A time
    after the message's arrival counts as its arrival, because one such message
    would move the watermark past all others."""
    ev = (accepted_messages(messages)
          .withColumn("event_time", F.least(F.timestamp_seconds("timestamp"), F.col("arrived")))
          .withWatermark("event_time", lateness)
          .dropDuplicatesWithinWatermark(RATING_KEY))
    counts = (ev.groupBy(F.window("event_time", window), "mid")
              .agg(F.count(F.lit(1)).alias("count"))
              .select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "mid", "count"))
    return (_writer(counts, f"{out}/_checkpoints/windowed_counts", once)
            .format("parquet").option("path", f"{out}/windowed_counts")
            .outputMode("append").start())


def _newest(rows: Iterable, k: int) -> list:
    """The k newest of ``(mid, score, timestamp)`` rows."""
    return sorted(rows, key=lambda r: (-r[2], r[0], -r[1]))[:k]


def _recent_state_fn(k: int) -> Callable:
    def keep_newest(key, pdfs, state):
        # Cut to k after each Arrow batch, so a busy user's rows never pile up.
        # Plain tuples are cheaper than pandas operations for groups this small.
        rows = {tuple(r) for r in state.get[0]} if state.exists else set()
        for pdf in pdfs:
            rows.update(zip(pdf["mid"].tolist(), pdf["score"].tolist(),
                            pdf["timestamp"].tolist()))
            rows = set(_newest(rows, k))
        top = _newest(rows, k)
        state.update((top,))
        yield pd.DataFrame({"uid": [key[0]] * len(top), "rank": list(range(1, len(top) + 1)),
                            "mid": [r[0] for r in top], "score": [r[1] for r in top],
                            "timestamp": [r[2] for r in top]})
    return keep_newest


class LiveHistory(StatefulProcessor):
    """Per user: the ``k`` newest stored ratings, the ``k`` newest distinct ones
    of the feed, and every movie rated in either.

    The state starts with the stored history, one row a user.  For users with
    new messages it gives out their ``k`` newest ratings and the rated movies.
    """

    OUTPUT = "uid bigint, kind string, rank int, mid bigint, score double, timestamp bigint"

    def __init__(self, k: int):
        self.k = k

    def init(self, handle) -> None:
        ratings = "array<struct<mid:bigint,score:double,timestamp:bigint>>"
        self.history = handle.getValueState("history", f"stored {ratings}, fed {ratings}, seen array<bigint>")

    def handleInitialState(self, key, initialState, timerValues) -> None:
        row = initialState.iloc[0]
        self.history.update(([tuple(r.values()) if isinstance(r, dict) else tuple(r) for r in row["stored"]], [],
                             [int(mid) for mid in row["seen"]]))

    def handleInputRows(self, key, rows, timerValues):
        stored, fed, seen = self.history.get() or ([], [], [])
        stored, fed, seen = [tuple(r) for r in stored], {tuple(r) for r in fed}, set(seen)
        for batch in rows:
            fed.update(zip(batch["mid"].tolist(), batch["score"].tolist(), batch["timestamp"].tolist()))
            seen.update(batch["mid"].tolist())
            fed = set(_newest(fed, self.k))
        self.history.update((stored, list(fed), sorted(seen)))
        top = _newest([*stored, *fed], self.k)
        n, m = len(top), len(seen)
        yield pd.DataFrame({
            "uid": [key[0]] * (n + m), "kind": ["recent"] * n + ["seen"] * m,
            "rank": [*range(1, n + 1)] + [None] * m, "mid": [r[0] for r in top] + sorted(seen),
            "score": [r[1] for r in top] + [None] * m, "timestamp": [r[2] for r in top] + [None] * m})

    def close(self) -> None:
        pass


def recent_ratings_feed(messages: DataFrame, out: str, k: int = 20,
                        once: bool = True) -> StreamingQuery:
    """Keep each user's k newest ratings (by event time, so arrival order does
    not matter) in the state store, holding at most k rows per user, and
    publish the lists of users changed in each batch to ``{out}/recent``
    (partitioned by batch; a user's latest list wins)."""
    from pyspark.sql.streaming.state import GroupStateTimeout
    state_schema = "held array<struct<mid:bigint,score:double,timestamp:bigint>>"
    out_schema = "uid bigint, rank int, mid bigint, score double, timestamp bigint"
    # Redeliveries need no separate de-duplication: the state function drops
    # rows equal to held ones, and an old redelivery sorts below k newer ones.
    lists = (accepted_messages(messages).select("uid", "mid", "score", "timestamp")
             .groupBy("uid")
             .applyInPandasWithState(_recent_state_fn(k), out_schema, state_schema, "update",
                                     GroupStateTimeout.NoTimeout))

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch", F.lit(batch_id))
         .write.options(**_DYNAMIC).mode("overwrite").partitionBy("batch")
         .parquet(f"{out}/recent"))
    return (_writer(lists, f"{out}/_checkpoints/recent", once).outputMode("update")
            .foreachBatch(publish).start())


def latest_lists(spark: SparkSession, path: str, key: str = "uid") -> DataFrame:
    """The newest list per key from a table partitioned by batch id."""
    lists = spark.read.parquet(path)
    newest = lists.groupBy(key).agg(F.max("batch").alias("batch"))
    return lists.join(newest, [key, "batch"]).drop("batch")


def rating_partials(ratings: DataFrame) -> DataFrame:
    """``mid, count, total``: per-movie partial sums that add across sources."""
    return ratings.groupBy("mid").agg(F.count(F.lit(1)).alias("count"),
                                      F.sum("score").alias("total"))


def genre_leaderboard_feed(messages: DataFrame, movies: DataFrame, ratings: DataFrame, out: str,
                           k: int = 10, once: bool = True) -> StreamingQuery:
    """Keep GenresTopMovies current with the feed.

    The stored ratings are reduced once to per-movie partial sums and the
    catalog to its genre membership (written under ``out``).  The stream keeps
    running partial sums of distinct accepted messages per movie; after every
    batch those are added to the stored partials and the leaderboards are
    recomputed from per-movie rows only, never from raw ratings.
    """
    from cinemetric.operators.ranking import nest_recs, top_k
    from cinemetric.operators.statistics import genre_membership
    spark = messages.sparkSession
    rating_partials(ratings).write.mode("overwrite").parquet(f"{out}/base_partials")
    genre_membership(movies).write.mode("overwrite").parquet(f"{out}/membership")
    live = rating_partials(distinct_ratings(messages))

    def publish(batch: DataFrame, batch_id: int) -> None:
        base = spark.read.parquet(f"{out}/base_partials")
        totals = (base.unionByName(batch).groupBy("mid")
                  .agg((F.sum("total") / F.sum("count")).alias("score")))
        members = spark.read.parquet(f"{out}/membership")
        board = top_k(members.join(totals, "mid"), ["genre"], [F.desc("score"), F.asc("mid")], k)
        board = board.select("genre", "rank", "mid", "score").checkpoint(eager=True)
        board.write.mode("overwrite").parquet(f"{out}/genre_top")
        nest_recs(board, "genre").withColumnRenamed("genre", "genres") \
            .write.mode("overwrite").parquet(f"{out}/GenresTopMovies")
    return (_writer(live, f"{out}/_checkpoints/genre_top", once).outputMode("complete")
            .foreachBatch(publish).start())


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def stream_recs_feed(messages: DataFrame, ratings: DataFrame, neighbours: DataFrame | None = None,
                     out: str = "", k: int = 20, recent_k: int = 20, once: bool = True,
                     items: DataFrame | None = None) -> StreamingQuery:
    """Live per-user lists (StreamRecs) for users with new ratings.

    The state store starts with the stored history of every user (see
    ``LiveHistory``) and goes on with the feed's, so a batch reads neither the
    stored ratings nor earlier messages, only the state of the users it touches.
    Lists go to ``{out}/stream_recs`` under the batch id; a user's latest list
    wins.

    Neighbours are either a table ``mid, other_mid, score`` or, with
    ``items`` (movie factor vectors ``id, vec, dim``), every movie whose
    cosine is above 0.6, scored in tiles without materialising the lists.
    """
    from cinemetric.operators.recommend import realtime_priority, realtime_priority_from_factors
    spark = messages.sparkSession
    if items is not None:
        items.write.mode("overwrite").parquet(f"{out}/items")
    else:
        neighbours.write.mode("overwrite").parquet(f"{out}/neighbours")
    newest = recent_ratings(ratings, recent_k).groupBy("uid").agg(
        F.collect_list(F.struct("mid", "score", "timestamp")).alias("stored"))
    seen = ratings.groupBy("uid").agg(F.collect_set("mid").alias("seen"))
    live = (accepted_messages(messages).select(*RATING_KEY).groupBy("uid")
            .transformWithStateInPandas(LiveHistory(recent_k), LiveHistory.OUTPUT, "Update", "None",
                                        initialState=newest.join(seen, "uid").groupBy("uid")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.checkpoint(eager=True)
        recent, seen = (batch.where(F.col("kind") == kind) for kind in ("recent", "seen"))
        recent, seen = recent.select("uid", "rank", "mid", "score", "timestamp"), seen.select("uid", "mid")
        if items is not None:
            recs = realtime_priority_from_factors(recent, spark.read.parquet(f"{out}/items"), seen, k)
        else:
            recs = realtime_priority(recent, spark.read.parquet(f"{out}/neighbours"), seen, k)
        # Users whose list became empty get a marker row so the old list is replaced.
        lists = recent.select("uid").distinct().join(recs, "uid", "left").withColumn("batch", F.lit(batch_id))
        lists.write.options(**_DYNAMIC).mode("overwrite").partitionBy("batch") \
            .parquet(f"{out}/stream_recs")

    # This kind of state needs the RocksDB store.  A query keeps the settings
    # that it started with, so other queries of the session are not affected.
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])
    try:
        return (_writer(live, f"{out}/_checkpoints/stream_recs", once).outputMode("update")
                .foreachBatch(publish).start())
    finally:
        spark.conf.set(STATE_STORE, before)
