"""Delivered-line parsing jobs over a folder holding ``drop_lines.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinemetric.sources import delivery as dl
from cinemetric.sources.tables import read_table


def parse_movie_lines(spark: SparkSession, root: str) -> DataFrame:
    return dl.parse_movie_lines(read_table(spark, root, "drop_lines"))


def parse_rating_lines(spark: SparkSession, root: str) -> DataFrame:
    return dl.parse_rating_lines(read_table(spark, root, "drop_lines"))


def parse_tag_lines(spark: SparkSession, root: str) -> DataFrame:
    return dl.parse_tag_lines(read_table(spark, root, "drop_lines"))


def rejected_drop_lines(spark: SparkSession, root: str) -> DataFrame:
    return dl.rejected_drop_lines(read_table(spark, root, "drop_lines"))
