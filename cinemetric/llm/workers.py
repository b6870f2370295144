"""Helpers for functions that run in Spark's Python workers."""

from __future__ import annotations

import sys
import types

import numpy as np
from pyspark.sql import SparkSession

from cinemetric.session import ship_by_value

ship_by_value(__name__)

# Texts are hashed in blocks of about this many bytes, so the work arrays of a
# task stay small however large its Arrow batches are.
BLOCK_BYTES = 2_000_000

# Documents handed to a Python worker at a time.
BATCH_DOCUMENTS = 1_000

_WHITE = b" \t\n\x0b\x0c\r"


def worker_cache() -> dict:
    """A dictionary that lives as long as the Python worker.

    Spark reuses workers between tasks, so compiled tokenizers kept here are
    built once per worker and not once per task.
    """
    name = "_cinemetric_worker_cache"
    return sys.modules.setdefault(name, types.ModuleType(name)).__dict__.setdefault("cache", {})


def limit_batches(spark: SparkSession) -> None:
    """Hand Python workers at most ``BATCH_DOCUMENTS`` rows at a time.

    Spark's default suits rows of a few numbers; ten thousand documents take
    hundreds of megabytes in a worker.  The session keeps a smaller setting.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_DOCUMENTS:
        spark.conf.set(key, BATCH_DOCUMENTS)


def blocks(texts):
    """Lists of UTF-8 texts of about ``BLOCK_BYTES`` in all; null is empty."""
    block, size = [], 0
    for text in texts:
        data = text.encode() if text else b""
        block.append(data)
        size += len(data)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


class Words:
    """The words of a block of texts, hashed to 64 bits.

    Words are runs of bytes other than space and the control characters 9 to
    13.  ``hashes[bounds[i]:bounds[i + 1]]`` are the words of text i in order.
    """

    def __init__(self, block: list[bytes]):
        self.data = np.frombuffer(b"\n".join(block) + b"\n", np.uint8)
        white = np.zeros(256, bool)
        white[list(_WHITE)] = True
        self.in_word = ~white[self.data]
        edges = np.diff(self.in_word.view(np.int8), prepend=np.int8(0))
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        sizes = np.fromiter((len(x) + 1 for x in block), np.int64, len(block))
        self.texts = np.concatenate([[0], np.cumsum(sizes)])
        self.bounds = np.searchsorted(starts, self.texts)
        self.hashes = self._hash(starts, ends - starts)

    def _hash(self, starts, lengths):
        if not len(starts):
            return np.zeros(0, np.uint64)
        rng = np.random.default_rng(7)
        letters = rng.integers(1, 2**63, 256, dtype=np.uint64)
        powers = np.full(int(lengths.max()), 0x9E3779B97F4A7C13, np.uint64)
        powers[0] = 1
        powers = np.cumprod(powers, dtype=np.uint64)
        first = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
        return mix(np.add.reduceat(letters[self.data[self.in_word]] * powers[place], first))

    def total(self, wanted: np.ndarray) -> np.ndarray:
        """Number of bytes of each text for which ``wanted`` holds."""
        return np.add.reduceat(wanted, self.texts[:-1], dtype=np.int64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))
