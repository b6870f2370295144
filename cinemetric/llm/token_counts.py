"""Token counts of whole texts for byte-level BPE vocabularies.

New pieces of text are gathered per batch into ragged arrays of symbols.  In
each round every piece merges its lowest-ranked pair, all pieces at once, until
no pair is left; the symbols that survive are the tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.pretokens import MEMO_CHUNKS, ChunkMemo, UnsureCut, chunks_of
from cinemetric.llm.workers import limit_batches, worker_cache
from cinemetric.session import ship_by_value

ship_by_value(__name__)

_NEVER = np.int64(1 << 40)


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable
    Latin-1 characters for themselves, the other bytes from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(data: bytes) -> tuple[dict[str, int], list, list[dict]]:
    """Vocabulary, merges and added tokens of a tokenizer file (JSON).

    Only plain byte-level BPE is supported; anything else is an error.
    """
    file = json.loads(data)
    before = file["pre_tokenizer"] or {}
    if (file["model"]["type"], before.get("type"), file["normalizer"], before.get("add_prefix_space")) != (
            "BPE", "ByteLevel", None, False):
        raise ValueError("the tokenizer file must hold byte-level BPE without normalisation")
    merges = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
    return file["model"]["vocab"], merges, file["added_tokens"]


class MergeTable:
    """Merges as sorted arrays, looked up for many pairs at a time."""

    def __init__(self, vocab: dict[str, int], merges: list):
        self.size = np.int64(max(vocab.values()) + 1)
        pairs = np.array([vocab[a] * int(self.size) + vocab[b] for a, b in merges], np.int64)
        self.ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.ranks]
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.of_byte = np.zeros(256, np.int64)
        for letter, byte in byte_letters().items():
            self.of_byte[byte] = vocab[letter]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.ranks[at], _NEVER)

    def count(self, pieces: list[bytes]) -> np.ndarray:
        """Number of tokens of each piece; pieces aren't empty."""
        counts = np.fromiter(map(len, pieces), np.int64, len(pieces))
        owner = np.repeat(np.arange(len(pieces)), counts)
        symbols = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        while len(symbols):
            # ranks[i]: of the pair (i, i + 1), if both belong to one piece
            ranks = np.full(len(symbols), _NEVER)
            ranks[:-1] = np.where(owner[1:] == owner[:-1], self.rank(symbols[:-1], symbols[1:]), _NEVER)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(starts, append=len(symbols))
            best = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            hits = np.flatnonzero((ranks == best) & (best < _NEVER))
            # in a run such as aaaa the pairs overlap: take every other one
            run = np.diff(hits, prepend=-2) != 1
            hits = hits[(np.arange(len(hits)) - np.flatnonzero(run)[np.cumsum(run) - 1]) % 2 == 0]
            symbols[hits] = self.merged[ranks[hits]]
            keep = best < _NEVER  # pieces without a pair to merge are done
            keep[hits + 1] = False
            counts -= np.bincount(owner[hits], minlength=len(counts))
            symbols, owner = symbols[keep], owner[keep]
        return counts


class Counter:
    """Counts the tokens of batches of texts; remembers chunks of text."""

    def __init__(self, data: bytes):
        vocab, merges, added = read_vocabulary(data)
        self.table = MergeTable(vocab, merges)
        self.memo = ChunkMemo(lambda pieces: int(self.table.count([p.encode() for p in pieces]).sum()))
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("added tokens that take in their surroundings are not supported")
        contents = sorted((t["content"] for t in added), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, contents)) or r"(?!)")

    def count(self, texts) -> list[int]:
        # a special token's string in a text is that one token
        parts = [self.special.split(text) if text else [] for text in texts]
        self._learn({chunk for text in parts for part in text if part for chunk in chunks_of(part)})
        return [sum(map(self._part, text)) + max(0, len(text) - 1) for text in parts]

    def _learn(self, chunks: set[str]) -> None:
        """Count all chunks not seen before together."""
        memo = self.memo
        new = [c for c in chunks if c and c not in memo and not c[-1].isspace()]
        if len(memo) + len(new) > MEMO_CHUNKS:
            memo.clear()
            new = [c for c in chunks if c and not c[-1].isspace()]
        pieces = [memo.pieces_of(c) for c in new]
        if new:
            counts = self.table.count([p.encode() for ps in pieces for p in ps])
            firsts = np.cumsum([0, *map(len, pieces[:-1])])
            memo.update(zip(new, np.add.reduceat(counts, firsts).tolist()))

    def _part(self, text: str) -> int:
        if not text:
            return 0
        try:
            return sum(self.memo.values_of(text)) - 1  # without the line feed put before
        except UnsureCut:
            return self.memo.encode(self.memo.find(text))


def token_counter(spark: SparkSession, tokenizer_file: str):
    """A column function: number of tokens of a text (long), 0 for null.

    Special tokens written out in a text count as one token each, as the
    tokenizers library takes them by default; none are added.
    """
    limit_batches(spark)
    with open(tokenizer_file, "rb") as f:
        data = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cache, key = worker_cache(), ("counter", tokenizer_file)
        if key not in cache:
            cache[key] = Counter(data.value)
        for batch in texts:
            yield pd.Series([n for i in range(0, len(batch), 500)
                             for n in cache[key].count(batch.iloc[i:i + 500])], dtype="int64")

    return count
