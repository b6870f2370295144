"""Importance resampling of documents towards a target distribution.

Every run of up to ``max_words`` words is a feature, hashed into a fixed number
of buckets.  A bucket's gain says how much more often the target texts hit it
than the documents do.  Documents are drawn by their mean gain plus noise that
depends on the document id alone, which samples without replacement.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetric.llm.workers import blocks, limit_batches
from cinemetric.operators.ranking import global_rank
from cinemetric.session import checkpoint_root, ship_by_value

ship_by_value(__name__)

BUCKETS = 10_000

# No byte of UTF-8 text has this value, so it can stand between texts.
_SEPARATOR = b"\xff"
_WORDS_AND_SEPARATORS = re.compile(rb"[0-9a-z\x80-\xfe]+|\xff")


def hashed_features(block: list[bytes], max_words: int, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, and the text and the bucket of each feature.

    All texts are searched as one.  A run of words that would reach over a
    separator belongs to no text and is left out.
    """
    found = _WORDS_AND_SEPARATORS.findall(_SEPARATOR.join(block).lower())
    separators = np.full(len(block), -1)
    for i in range(1, len(block)):
        separators[i] = found.index(_SEPARATOR, separators[i - 1] + 1)
    separators = separators[1:]
    # A separator counts as the start of the text after it.
    text_of = np.searchsorted(separators, np.arange(len(found)), side="right")
    starts_word = np.ones(len(found), bool)
    starts_word[separators] = False
    hashes = list(map(zlib.crc32, found))
    texts, codes = [text_of[starts_word]], [np.array(hashes, np.int64)[starts_word]]
    for n in range(1, min(max_words, len(found))):
        hashes = [zlib.crc32(word, zlib.crc32(b" ", before)) for word, before in zip(found[n:], hashes)]
        inside = starts_word[:-n] & (text_of[n:] == text_of[:-n])
        texts.append(text_of[n:][inside])
        codes.append(np.array(hashes, np.int64)[inside])
    n_words = np.bincount(texts[0], minlength=len(block))
    return n_words, np.concatenate(texts), np.concatenate(codes) % buckets


def bucket_counts(texts: DataFrame, max_words: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    limit_batches(texts.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for block in blocks(batch["text"]):
                totals += np.bincount(hashed_features(block, max_words, buckets)[2], minlength=buckets)
        hit = np.flatnonzero(totals)
        yield pd.DataFrame({"bucket": hit, "n": totals[hit]})

    rows = (texts.select("text").mapInPandas(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())  # one row a bucket
    totals = np.zeros(buckets, np.int64)
    for row in rows:
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log-odds of each bucket, with one feature more in every
    bucket on either side, rounded down."""
    all_documents, all_target = (float(x.sum()) + len(x) for x in (documents, target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_documents / ((s + 1.0) * all_target)))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def noise(doc_id: str, seed: int) -> Column:
    """1000 times a Gumbel variate that only the id and the seed decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    unit = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(unit)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, max_words: int = 1,
             seed: int = 2024, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of each row of ``docs``.

    ``percent`` of the documents with at least ``min_words`` words are drawn,
    the highest scores first, ties to the smaller id; ``rank`` counts them from
    1 and is null for all others.  Null and empty texts have no features and
    weigh 0.  Repeated rows are documents of their own; a null id comes before
    all others in ties.  Without target texts, or without documents, every
    bucket still has a gain.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    limit_batches(spark)
    gains = spark.sparkContext.broadcast(bucket_gains(bucket_counts(docs, max_words, buckets),
                                                      bucket_counts(target, max_words, buckets)))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [np.zeros((0, 3), np.int64)]
            for block in blocks(batch):
                n_words, text_of, codes = hashed_features(block, max_words, buckets)
                n_features = np.bincount(text_of, minlength=len(block))
                # Sums of whole numbers below 2^53 are exact in doubles.
                sums = np.bincount(text_of, gains.value[codes], len(block)).astype(np.int64)
                parts.append(np.stack([n_words, n_features, sums // np.maximum(n_features, 1)], axis=1))
            yield pd.DataFrame(np.concatenate(parts), columns=["n_words", "n_features", "weight"])

    scored = (docs.select("doc_id", weigh("text").alias("w")).select("doc_id", "w.*")
              .withColumn("score", F.col("weight") + noise("doc_id", seed))
              .withColumn("long_enough", F.col("n_words") >= min_words).checkpoint())
    drawn = scored.where("long_enough").count() * percent // 100
    ranked = global_rank(scored, [F.desc("long_enough"), F.desc("score"), F.asc("doc_id")],
                         rank_type="long")
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return ranked.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
