"""The corpus operators applied to a folder of tables.

Each function takes ``(spark, folder)`` and covers the whole table.  Tokenizer
files are read from ``tokenizer_dir``, by default the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm import bpe, fingerprints, importance, near_duplicates, packing, quality, repeated_lines, sharding
from cinemetric.llm import source_audit, toxicity, url_filter
from cinemetric.llm.token_counts import token_counter
from cinemetric.llm.workers import limit_batches

# Longest text in tokens that counts as within the limit.
TOKEN_LIMIT = 512


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every text: its number of tokens, and digests of the
    ids and of the decoded text."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken", tokenizer_dir)
    done = _documents(spark, folder).select("doc_id", bpe.round_trip(spark, ranks)("text").alias("done"))
    return done.select("doc_id", bpe.token_count("done.ids").alias("n_tokens"), F.sha2("done.ids", 256).alias("ids_sha256"),
                       F.sha2("done.text", 256).alias("decoded_sha256"))


def count_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size of every text in bytes and tokens, and whether it exceeds ``TOKEN_LIMIT``."""
    count = token_counter(spark, _tokenizer("byte_bpe_50k.json", tokenizer_dir))
    return (_documents(spark, folder)
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    count("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def clean_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without lines that repeat earlier ones."""
    return repeated_lines.drop_repeated_lines(_documents(spark, folder))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by shingles of two words."""
    return near_duplicates.near_duplicates(_documents(spark, folder), percent=80, size=2)


def pack_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return pack_table(_documents(spark, folder), tokenizer_dir)


def pack_table(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of 2048 tokens; checksums stand for the ids."""
    pieces = packing.cut_documents(docs, _tokenizer("byte_bpe_50k.json", tokenizer_dir))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    judged = quality.judge_documents(_documents(spark, folder).select("doc_id", "text"))
    return judged.select("doc_id", "stats.*", "base_failed", "kept",
                         F.char_length("clean_text").cast("long").alias("n_chars_clean"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return url_filter.judge_urls(pages, url_filter.train(url_filter.labelled_urls(spark))).drop("url")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare them.

    The edit replaces the last half of a text by the start of the next document
    in descending order of ids.  ``near_edited`` and ``near_next`` are the
    shares of paragraphs that the text has in common with its edited version
    and with the next document.
    """
    limit_batches(spark)
    n, half = F.char_length("text"), F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    rows = (fingerprints.with_next_text(_documents(spark, folder)).withColumn("edited", edited)
            .select("doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                    *[fingerprints.paragraph_digests(c).alias(c) for c in ("text", "edited", "next_text")]))
    text, edited, next_text = F.col("text"), F.col("edited"), F.col("next_text")
    return rows.select("doc_id", "n_chars", "edited_sha256", fingerprints.fingerprint(text).alias("fingerprint"),
                       fingerprints.fingerprint(edited).alias("edited_fingerprint"),
                       fingerprints.likeness(text, edited).alias("near_edited"),
                       fingerprints.likeness(text, next_text).alias("near_next"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic; a third of the ids, by
    checksum, is held out from training."""
    docs = _documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    score = toxicity.scorer(spark, toxicity.train(docs, labels.where(~held_out)))
    return (docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= toxicity.TOXIC_FROM).cast("int")))


def shard_evenly(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in eight shards of nearly equal bytes.

    Shards are balanced for this number of them, so there is no place that
    would still hold with one shard more: ``grown_shard`` is null.
    """
    placed = sharding.shard_documents(_documents(spark, folder), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the vocabulary of every source, by language."""
    return source_audit.audit_sources(_documents(spark, folder), min_docs=3, top=200)


def resample_towards_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Tenth of the longer documents drawn for their likeness to the benchmark texts."""
    return importance.resample(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), percent=10)
