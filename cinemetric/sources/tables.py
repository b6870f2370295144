"""Declared schemas of the stored tables and typed readers for them.

Reading with a declared schema avoids schema inference (a full pass over
JSON/CSV, or footer reads of every Parquet file) and fails fast when a
stored column has an unexpected type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _D = T.LongType(), T.StringType(), T.DoubleType()

MOVIE_FIELDS = ("name", "description", "duration", "issue", "shoot",
                "language", "genres", "actors", "directors")

MOVIES = T.StructType(
    [T.StructField("mid", _L)] + [T.StructField(f, _S) for f in MOVIE_FIELDS])
RATINGS = T.StructType([
    T.StructField("uid", _L), T.StructField("mid", _L),
    T.StructField("score", _D), T.StructField("timestamp", _L)])
TAGS = T.StructType([
    T.StructField("uid", _L), T.StructField("mid", _L),
    T.StructField("tag", _S), T.StructField("timestamp", _L)])
USERS = T.StructType([
    T.StructField("uid", _L), T.StructField("username", _S),
    T.StructField("first", T.BooleanType()),
    T.StructField("genres", T.ArrayType(_S)), T.StructField("timestamp", _L)])
RATING_LOG = T.StructType([
    T.StructField("seq", _L), T.StructField("arrived", T.TimestampType()),
    T.StructField("line", _S)])
DROP_LINES = T.StructType([
    T.StructField("line_id", _L), T.StructField("file", _S),
    T.StructField("line_no", _L), T.StructField("line", _S)])
SEARCH_QUERIES = T.StructType([
    T.StructField("query_id", _L), T.StructField("uid", _L),
    T.StructField("asked", T.TimestampType()), T.StructField("text", _S)])
EMBEDDINGS = T.StructType([
    T.StructField("vec_id", _L),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType())])
USER_PROFILES = T.StructType([
    T.StructField("uid", _L), T.StructField("gender", _S),
    T.StructField("birth_year", _L), T.StructField("occupation", _S)])

SCHEMAS = {
    "movies": MOVIES, "ratings": RATINGS, "tags": TAGS, "users": USERS,
    "rating_log": RATING_LOG, "drop_lines": DROP_LINES,
    "search_queries": SEARCH_QUERIES, "embeddings": EMBEDDINGS,
    "user_profiles": USER_PROFILES,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def register_views(spark: SparkSession, **tables: DataFrame) -> None:
    """Expose DataFrames to SQL as temporary views named after the keywords,
    e.g. ``register_views(spark, ratings=r, movies=m)``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
