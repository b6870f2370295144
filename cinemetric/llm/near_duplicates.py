"""Near-duplicate documents: groups linked by the likeness of their word shingles.

Min-max hashing finds the candidates: every hash function gives two values of
a signature, the least and the greatest over a document's shingles.  Values go
into bands, and documents that share a band are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.llm.workers import Words, blocks, limit_batches, mix
from cinemetric.session import checkpoint_root, ship_by_value

ship_by_value(__name__)

# 20 bands of 4 values from 40 hash functions: two documents with a likeness
# of exactly 0.8 share no band with a probability of 3 in 100,000.
BANDS, BAND_VALUES = 20, 4
# Members of a large band, on average, that all its others are compared with.
PIVOTS = 4
# Numbers of 64 bits in a parity sketch.
SKETCH_LONGS = 8


def shingle_sets(texts, size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, hashed and sorted.

    Words are runs of characters other than white space, with A-Z in lower
    case.  A text with fewer than ``size`` words is one shingle; a text
    without words has none.
    """
    for block in blocks(texts):
        words = Words([text.lower() for text in block])
        for a, b in zip(words.bounds, words.bounds[1:]):
            n = min(size, b - a)
            shingles = np.full(max(0, b - a - n + 1) if n else 0, n, np.uint64)
            for i in range(n):
                shingles = mix(shingles * np.uint64(3) + words.hashes[a + i:a + i + len(shingles)])
            yield np.unique(shingles)


def set_key(shingles: np.ndarray) -> int | None:
    """One hash for a whole set; None for an empty one."""
    return int(np.bitwise_xor.reduce(mix(shingles)).view(np.int64)) if len(shingles) else None


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Bits that say whether an odd number of shingles falls on them.

    Each shingle that only one of two sets has changes one bit, so the sketches
    of two sets differ in no more bits than the sets have such shingles.
    """
    bits = 64 * SKETCH_LONGS
    counts = np.bincount((mix(shingles) % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def band_hashes(shingles: np.ndarray, factors: np.ndarray) -> list[int]:
    """One hash for each band of the min-max signature."""
    low, high = np.full(len(factors), 2**64 - 1, np.uint64), np.zeros(len(factors), np.uint64)
    for i in range(0, len(shingles), 4096):
        hashed = shingles[i:i + 4096] * factors[:, None]
        low, high = np.minimum(low, hashed.min(axis=1)), np.maximum(high, hashed.max(axis=1))
    values = np.concatenate([low, high]).reshape(BAND_VALUES, BANDS)
    bands = np.arange(BANDS, dtype=np.uint64)
    for row in values:
        bands = mix(bands * np.uint64(5) + row)
    return bands.view(np.int64).tolist()


def _features(size: int):
    @F.pandas_udf("n long, key long, bands array<long>")
    def features(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        factors = np.random.default_rng(11).integers(1, 2**63, BANDS * BAND_VALUES // 2, dtype=np.uint64) * 2 + 1
        for batch in texts:
            rows = [(len(s), set_key(s), band_hashes(s, factors) if len(s) else None)
                    for s in shingle_sets(batch, size)]
            yield pd.DataFrame({"n": [r[0] for r in rows], "key": pd.array([r[1] for r in rows], "Int64"),
                                "bands": [r[2] for r in rows]})

    return features


def _sets(size: int):
    @F.pandas_udf("key long, shingles array<long>, sketch array<long>")
    def sets(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found = list(shingle_sets(batch, size))
            yield pd.DataFrame({"key": pd.array([set_key(s) for s in found], "Int64"),
                                "shingles": [s.view(np.int64) for s in found],
                                "sketch": [parity_sketch(s) for s in found]})

    return sets


def near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each document.

    Documents are linked if their sets of ``size``-word shingles share at least
    ``percent`` of their union.  ``component_id`` is the smallest id that can be
    reached over links, and the document with this id is kept.  Texts without
    words are linked with nothing.  A null id never names a group; such rows
    are kept only if they are linked with nothing.  Repeated rows of a document
    get the same answer.
    """
    checkpoint_root(docs.sparkSession)
    limit_batches(docs.sparkSession)
    rows = (docs.select("doc_id", _features(size)("text").alias("f"))
            .select("doc_id", "f.n", "f.key", "f.bands").checkpoint())
    # Equal sets are one node from here on, however many documents have them.
    nodes = rows.where("key is not null").dropDuplicates(["key"])
    members = nodes.select("key", "n", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = members.join(shared, "band").checkpoint()
    links = _find_links(docs, rows, members, percent, size)
    groups = rows.join(links, "key", "left").withColumn("group", F.coalesce("group", "key"))
    firsts = groups.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("first"),
                                                                   F.count("*").alias("rows"))
    groups = groups.join(firsts, "group", "left")
    component = F.coalesce("first", "doc_id")
    return groups.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, F.coalesce("rows", F.lit(1)) == 1).alias("kept"))


def _find_links(docs: DataFrame, rows: DataFrame, members: DataFrame, percent: int, size: int) -> DataFrame:
    """``key, group`` of all nodes with a link; ``members``: ``band, key, n, size``.

    A large band isn't compared pair by pair.  First a few pivots of each band,
    chosen by hash, are compared with its other members; this settles small
    bands and joins most copies of a text.  Members of bands that are still in
    several groups then meet over their rarest shingles.
    """
    candidates = members.select("key").distinct().join(rows.groupBy("key").agg(F.min("doc_id").alias("doc_id")), "key")
    sets = (docs.select("doc_id", "text").join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
            .select(_sets(size)("text").alias("s")).select("s.*")
            .where("key is not null").dropDuplicates(["key"]).checkpoint())
    chosen = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) * F.col("size") < PIVOTS << 30
    pairs = (members.alias("x").join(members.where(chosen).alias("y"), "band").where("x.key <> y.key")
             .where(_sizes_fit("x.n", "y.n", percent))
             .select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct())
    links = _confirm(pairs, sets, percent).checkpoint()
    grouped = (members.where(F.col("size") > PIVOTS).join(connected_components(links), "key", "left")
               .withColumn("group", F.coalesce("group", "key")))
    mixed = grouped.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    open_ = grouped.join(mixed.select("band"), "band", "left_semi").select("key", "group").distinct()
    more = _confirm(_rare_shingle_pairs(sets.join(open_, "key"), percent), sets, percent)
    return connected_components(links.union(more))


def _sizes_fit(x: str, y: str, percent: int) -> Column:
    """Whether sets of these sizes can share ``percent`` of their union."""
    return F.least(x, y) * 100 >= F.greatest(x, y) * percent


def _sketches_fit(percent: int) -> Column:
    """Whether the sketches of ``x`` and ``y`` allow them to share ``percent`` of their union."""
    apart = [F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i])) for i in range(SKETCH_LONGS)]
    return sum(apart[1:], apart[0]) * (100 + percent) <= (F.col("x.n") + F.col("y.n")) * (100 - percent)


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets share at least ``percent`` of their union."""
    shared = F.size(F.array_intersect("x.shingles", "y.shingles"))
    return (pairs.join(sets.alias("x"), F.col("a") == F.col("x.key")).join(sets.alias("y"), F.col("b") == F.col("y.key"))
            .where(100 * shared >= percent * (F.size("x.shingles") + F.size("y.shingles") - shared)).select("a", "b"))


def _rare_shingle_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups that can be linked; ``sets``: ``key, group, shingles, sketch``.

    Two linked sets miss at most a fixed part of each other, so they share one
    of that many of their rarest shingles.  An edited copy has its edits among
    these: it meets only the copies with the same edits.  Sketches rule out most
    pairs that are too different before the join gives them out.
    """
    n = F.size("shingles")
    tokens = sets.select("key", "group", n.alias("n"), F.explode("shingles").alias("shingle"))
    counts = tokens.groupBy("shingle").agg(F.count("*").alias("sets"))
    rarest = Window.partitionBy("key").orderBy("sets", "shingle")
    rare = (tokens.join(counts, "shingle").withColumn("rank", F.row_number().over(rarest))
            .where(F.col("rank") <= F.col("n") - F.ceil(F.col("n") * percent / 100 - 1e-6) + 1)
            .select("shingle", "key", "group", "n"))
    across = rare.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    rare = (rare.join(across.select("shingle"), "shingle", "left_semi")
            .join(sets.select("key", "sketch"), "key").checkpoint())
    return (rare.alias("x").join(rare.alias("y"), "shingle").where("x.group < y.group")
            .where(_sizes_fit("x.n", "y.n", percent) & _sketches_fit(percent))
            .select(F.col("x.key").alias("a"), F.col("y.key").alias("b")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``key, group``: the least key of the component of each key in ``a, b``.

    Alternates two steps until nothing changes: neighbours above a key are
    linked to its least neighbour, then those below.  Both group by key and
    join, so no neighbourhood is ever gathered in one place.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.where("least < a").select("a", F.col("least").alias("b"))).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        edges = (large.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))).distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if now == before:
            least = edges.select(F.col("b").alias("key"), F.col("b").alias("group")).distinct()
            return edges.select(F.col("a").alias("key"), F.col("b").alias("group")).union(least)
        before = now
