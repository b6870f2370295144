"""Feed streaming jobs: final results equal the batch statements, across
several micro-batches and a restart from the checkpoint."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest
from tests.conftest import data_root

PARTS = 6


def _write_parts(table, folder, parts):
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    for i in parts:
        lo, hi = i * n // PARTS, (i + 1) * n // PARTS
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        stamp = time.time() - 1000 + i  # file age orders the stream
        os.utime(path, (stamp, stamp))


@pytest.fixture(params=["sf0.01", "odd"])
def split_feed(request, tmp_path):
    """The feed cut into seq-ordered files; only the first half is present at first."""
    src = os.path.join(data_root(), request.param)
    table = pq.read_table(os.path.join(src, "rating_log.parquet")).sort_by("seq")
    root = str(tmp_path / "in")
    folder = os.path.join(root, "rating_log.parquet")
    _write_parts(table, folder, range(PARTS // 2))
    return src, root, lambda: _write_parts(table, folder, range(PARTS // 2, PARTS))


def _run_twice(job, spark, root, add_rest, out):
    job(spark, root, out, max_files_per_trigger=1)
    add_rest()
    return job(spark, root, out, max_files_per_trigger=1)


def test_feed_ingest_keeps_ratings_of_files_out_of_order(spark, tmp_path):
    from cinemetric.streaming.feed import ingest_feed
    schema = "seq long, arrived timestamp, line string"
    source, out = str(tmp_path / "feed"), str(tmp_path / "out")
    for first in (100, 1, 100):  # the last file delivers the first one again
        rows = [(i, None, f"{i}|7|4.0|1700000000") for i in range(first, first + 10)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        messages = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
        ingest_feed(messages, out).awaitTermination()
    published = spark.read.parquet(f"{out}/ratings")
    assert sorted(r.uid for r in published.collect()) == [*range(1, 11), *range(100, 110)]


def test_an_earlier_delivery_that_turns_up_late_is_the_first(spark, tmp_path):
    """Messages made up for the test; the file with the first delivery comes last but one."""
    from cinemetric.streaming.feed import ingest_feed, published_ratings
    schema = "seq long, arrived timestamp, line string"
    source, out = str(tmp_path / "feed"), str(tmp_path / "out")
    for seq in (9, 2, 5):
        spark.createDataFrame([(seq, None, "1|7|4.0|1700000000")], schema).write.mode("append").parquet(source)
        messages = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
        ingest_feed(messages, out).awaitTermination()
    assert [r.seq for r in published_ratings(spark, out).collect()] == [2]
