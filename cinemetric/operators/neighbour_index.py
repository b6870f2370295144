"""Approximate all-pairs cosine similarity with an inverted index of cells.

Vectors are dealt to the nearest of about sqrt(n) trained centroids.  Each
vector is then compared with the members of the few cells nearest to it.  How
many cells that takes depends on how well the vectors cluster, so it is measured
on a sample instead of assumed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.operators.similarity import (
    _CHUNK_CELLS, DEFAULT_BLOCK_ROWS, RANKED_LEFT_FACTOR, RANKED_RIGHT_FACTOR, _block_of, _blocks, _left_blocks)
from cinemetric.session import checkpoint_root, ship_by_value

ship_by_value(__name__)

# Vectors that the centroids are trained on, for each of them.
TRAINED_ON = 50
# Vectors on which the number of probes is measured, and pairs needed for that.
MEASURED_ON, MEASURED_PAIRS = 3_000, 500

_FOUND = "mid long, other_mid long, score double"


def train_cells(vectors: DataFrame, seed: int = 42) -> np.ndarray:
    """Unit centroids of ``vectors`` (``id, vec``, all of one length)."""
    n = vectors.count()
    cells = max(1, round(math.sqrt(n)))
    features = vectors.select(array_to_vector("vec").alias("features"))
    if n > TRAINED_ON * cells:
        features = features.sample(TRAINED_ON * cells / n, seed)
    if cells == 1:
        return np.zeros((1, vectors.first()["dim"]))
    model = KMeans(k=cells, seed=seed, maxIter=5, distanceMeasure="cosine", initMode="random").fit(features)
    centres = np.array(model.clusterCenters())
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)


def nearest_cells(unit: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """All cells for each unit vector, nearest first."""
    return np.argsort(-(unit @ centres.T), axis=1, kind="stable")


def probes_needed(unit: np.ndarray, centres: np.ndarray, min_score: float, recall: float) -> int:
    """Cells to probe so that ``recall`` of the sample's similar pairs meet.

    A pair meets if either vector probes the cell of the other.  If too few
    pairs are above ``min_score``, the most similar others are taken, too.
    """
    order = nearest_cells(unit, centres)
    place = np.argsort(order, axis=1)
    scores = (unit @ unit.T)[np.triu_indices(len(unit), 1)]
    if not len(scores):
        return 1
    enough = np.partition(scores, -min(len(scores), MEASURED_PAIRS))[-min(len(scores), MEASURED_PAIRS)]
    a, b = (side[scores >= min(enough, min_score)] for side in np.triu_indices(len(unit), 1))
    needed = 1 + np.minimum(place[a, order[b, 0]], place[b, order[a, 0]])
    return int(np.quantile(needed, recall, method="higher"))


def cell_scorer(min_score: float):
    """A function for a tile of ``id, vec, home, probed, asks``: vectors that ask
    meet the members of the cells that they probe.

    Each pair is given out once, in both directions: where either vector asks for
    the other one, by the one with the smaller id.
    """
    def is_probed(probed: np.ndarray, rows: np.ndarray | slice, cell: np.ndarray | int) -> np.ndarray:
        return (probed[rows, cell // 8] >> (7 - cell % 8)) & 1 == 1

    def score_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches).combine_chunks()
        ids, home, asks = (tile[c].to_numpy() for c in ("id", "home", "asks"))
        vecs = pc.list_flatten(tile["vec"]).to_numpy().reshape(len(ids), -1)
        vecs = vecs / np.linalg.norm(vecs, axis=1, keepdims=True)
        probed = np.frombuffer(b"".join(tile["probed"].to_pylist()), np.uint8).reshape(len(ids), -1)
        members = np.flatnonzero(~asks)
        members = members[np.argsort(home[members], kind="stable")]
        ids_a, home_a, probed_a, A = ids[asks], home[asks], probed[asks], vecs[asks]
        ids_b, home_b, probed_b, B = ids[members], home[members], probed[members], vecs[members]
        cells, starts = np.unique(home_b, return_index=True)
        for cell, lo, hi in zip(cells, starts, [*starts[1:], len(members)]):
            asking = np.flatnonzero(is_probed(probed_a, slice(None), cell))
            step = max(1, _CHUNK_CELLS // (hi - lo))
            for at in range(0, len(asking), step):
                S = A[asking[at:at + step]] @ B[lo:hi].T
                ia, ib = np.nonzero(S > min_score - 1e-6)
                scores = np.round(S[ia, ib], 6)
                ia, ib = asking[at + ia], lo + ib
                a, b = ids_a[ia], ids_b[ib]
                found = (scores > min_score) & ((a < b) | ((a > b) & ~is_probed(probed_b, ib, home_a[ia])))
                a, b, scores = a[found], b[found], scores[found]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in ((a, b), (b, a), (scores, scores))],
                                                 ["mid", "other_mid", "score"])
    return score_tile


def approx_similar_pairs(vectors: DataFrame, min_score: float = 0.3, recall: float = 0.97,
                         block_rows: int = DEFAULT_BLOCK_ROWS, seed: int = 42) -> DataFrame:
    """``mid, other_mid, score``: pairs of ``vectors`` (``id, vec, dim``) with a
    cosine above ``min_score``.

    Every pair found carries its exact cosine, rounded to 6 decimals, and comes
    in both directions.  About ``recall`` of all pairs are found.
    """
    checkpoint_root(vectors.sparkSession)
    found = vectors.sparkSession.createDataFrame([], _FOUND)
    for dim in [row["dim"] for row in vectors.select("dim").distinct().collect()]:  # vectors of other lengths never match
        found = found.unionByName(_pairs_of_length(vectors.where(F.col("dim") == dim), min_score, recall, block_rows, seed))
    if vectors.groupBy("id").count().where("count > 1").isEmpty():
        return found
    return found.groupBy("mid", "other_mid").agg(F.max("score").alias("score"))


def _pairs_of_length(vectors: DataFrame, min_score: float, recall: float, block_rows: int, seed: int) -> DataFrame:
    centres = train_cells(vectors, seed)
    sample = vectors.select("vec").orderBy(F.xxhash64("id")).limit(MEASURED_ON).toPandas()
    unit = np.stack(sample["vec"].to_numpy())
    probes = probes_needed(unit / np.linalg.norm(unit, axis=1, keepdims=True), centres, min_score, recall)

    @F.pandas_udf("home int, probed binary")
    def cells(vecs: pd.Series) -> pd.DataFrame:
        order = nearest_cells(np.stack(vecs.to_numpy()), centres)
        probed = np.zeros(order.shape, bool)  # one bit for each cell
        np.put_along_axis(probed, order[:, :probes], True, axis=1)
        return pd.DataFrame({"home": order[:, 0], "probed": [row.tobytes() for row in np.packbits(probed, axis=1)]})

    dealt = vectors.select("id", "vec", cells("vec").alias("cells")).checkpoint()
    # A vector travels once to each block of members, not once to each cell that it probes.
    n = dealt.count()
    bl = _left_blocks(dealt.sparkSession, n, block_rows, RANKED_LEFT_FACTOR)
    br = _blocks(n, block_rows * RANKED_RIGHT_FACTOR)

    def copies(asks: bool, own: str, n_own: int, salt: int, other: str, n_other: int) -> DataFrame:
        return dealt.select("id", "vec", "cells.home", "cells.probed", F.lit(asks).alias("asks"),
                            _block_of(F.col("id"), n_own, salt).alias(own),
                            F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    return (copies(True, "lb", bl, 7, "rb", br).unionByName(copies(False, "rb", br, 11, "lb", bl))
            .groupBy("lb", "rb").applyInArrow(cell_scorer(min_score), _FOUND))
