"""Ingest jobs: oracle results, exactly-once appends and idempotent reruns."""

from __future__ import annotations

import os

import pytest
from tests.conftest import data_root, duck


@pytest.fixture(params=["sf0.01", "odd"])
def data(request):
    d = os.path.join(data_root(), request.param)
    return d, duck(d)


def test_only_digits_are_integers(spark):
    from cinemetric.functions.text import parse_int32
    fields = {"1": 1, " +7\t": 7, "1\x7f": None, "1.0": None, "-2147483648": -2147483648, "2147483648": None, "": None}
    rows = spark.createDataFrame([(f,) for f in fields], "f string").select("f", parse_int32("f").alias("n")).collect()
    assert {r.f: r.n for r in rows} == fields
