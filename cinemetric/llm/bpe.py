"""Byte-level BPE encoding and decoding.

The merges are compiled into a finite-state transducer.  While it reads a
piece of text byte by byte, several tokens may still cover the last bytes.
Each such reading is a state of a nondeterministic transducer; the set of all
of them is one state of the deterministic one, built when first reached.  A
token is emitted as soon as all open readings agree on it, which takes a few
more bytes at most.
"""

from __future__ import annotations

import base64
import codecs
import sys
from array import array
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.pretokens import SPLIT_PATTERN, ChunkMemo, UnsureCut
from cinemetric.llm.workers import limit_batches, worker_cache
from cinemetric.session import ship_by_value

ship_by_value(__name__)

# States, and pairs of neighbours judged, before the transducer starts afresh; a
# few hundred bytes each.
MAX_STATES, MAX_FITTING = 200_000, 400_000
_NEVER = 1 << 40


def load_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and ids from the lines ``base64 id`` of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


class _State(dict):
    """Byte -> (next state, tokens emitted), each found when first asked for;
    ``final``: tokens due at the end."""

    __slots__ = ("transducer", "readings", "final")

    def __missing__(self, byte: int):
        step = self[byte] = self.transducer.step(self, bytes((byte,)))
        return step


class Transducer:
    """Encodes one piece of text at a time into token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        # each maps to itself, so that states share the bytes
        self.prefixes = {p: p for p in {token[:i] for token in ranks for i in range(1, len(token))}}
        self.tokens = {token: token for token in ranks}
        self.spines: dict[bytes, tuple] = {}
        self._restart()

    def _restart(self) -> None:
        self.states: dict[tuple, _State] = {}
        self.fitting: dict[tuple, bool] = {}
        # A reading: bytes of the token begun, the token before it, tokens not yet emitted.
        self.start = self._state(((b"", b"", ()),), ())

    def _state(self, readings: tuple, final: tuple) -> _State:
        state = self.states.get(readings)
        if state is None:
            state = self.states[readings] = _State()
            state.transducer, state.readings, state.final = self, readings, final
        return state

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece; a piece that is a token is that token."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        if len(self.states) > MAX_STATES or len(self.fitting) > MAX_FITTING:
            self._restart()
        state, out = self.start, []
        for byte in piece:
            state, emitted = state[byte]
            if emitted:
                out += emitted
        out += state.final
        return out

    def step(self, state: _State, byte: bytes) -> tuple[_State, tuple]:
        readings, done = [], None
        for begun, before, pending in state.readings:
            begun += byte
            if begun in self.prefixes:
                readings.append((self.prefixes[begun], before, pending))
            if done is None and begun in self.ranks and self._fits(before, begun):
                done = (b"", self.tokens[begun], (*pending, self.ranks[begun]))
        readings.append(done)
        agreed = 0
        for tokens in zip(*(r[2] for r in readings)):
            if len(set(tokens)) > 1:
                break
            agreed += 1
        emitted = done[2][:agreed]
        readings = tuple((begun, before, pending[agreed:]) for begun, before, pending in readings)
        return self._state(readings, readings[-1][2]), emitted

    def _fits(self, left: bytes, right: bytes) -> bool:
        """Whether the merges leave these two tokens side by side.

        They do unless a symbol at the end of ``left`` and one at the start of
        ``right``, alive at the same time, merge with each other first.
        """
        if not left:
            return self._spine(right) is not None
        known = self.fitting.get((left, right))
        if known is None:
            a, b = self._spine(left), self._spine(right)
            known = self.fitting[left, right] = a is not None and b is not None and not any(
                (joint := self.ranks.get(x + y)) is not None
                and max(joint, x_made, y_made) < x_used and max(joint, x_made, y_made) <= y_used
                for x, x_made, x_used in a[1] for y, y_made, y_used in b[0])
        return known

    def _spine(self, token: bytes):
        """Symbols along the left and the right edge of the token's merge tree,
        each with the ranks at which it is made and used up.  None for a token
        that its own merges never make."""
        if token not in self.spines:
            rank = self.ranks[token]
            if len(token) == 1:
                self.spines[token] = ([(token, -1, _NEVER)],) * 2
            else:
                parts = merge_bytes(self.ranks, token, rank)
                if len(parts) != 2 or None in (sides := [self._spine(p) for p in parts]):
                    self.spines[token] = None
                else:
                    self.spines[token] = tuple(
                        [(token, rank, _NEVER), *((s, made, min(used, rank)) for s, made, used in side[i])]
                        for i, side in enumerate(sides))
        return self.spines[token]


def merge_bytes(ranks: dict[bytes, int], piece: bytes, below: int = _NEVER) -> list[bytes]:
    """Symbols left when pairs are merged lowest rank first, as long as it is
    under ``below``.  Quadratic: for single tokens and for tests."""
    parts = [piece[i:i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        rank, i = min((ranks.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= below:
            break
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts


class Encoder:
    """Whole texts to little-endian unsigned 32-bit ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        transducer = Transducer(ranks)
        self.memo = ChunkMemo(lambda pieces: pack_ids(
            transducer.encode(pieces[0].encode()) if len(pieces) == 1 else
            [i for piece in pieces for i in transducer.encode(piece.encode())]), pattern)
        self.line_feed = len(self.memo.encode(["\n"]))

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        try:
            return b"".join(self.memo.values_of(text))[self.line_feed:]
        except UnsureCut:
            return self.memo.encode(self.memo.find(text))


def pack_ids(ids: Iterable[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


def decode_stream(ids: Iterable[int], tokens: list[bytes], block: int = 65_536) -> Iterator[str]:
    """Text of a stream of ids, in parts.

    An incremental UTF-8 decoder holds back a character whose bytes are still
    incomplete.  Bytes that are no UTF-8 become U+FFFD.
    """
    machine, ids = codecs.getincrementaldecoder("utf-8")("replace"), iter(ids)
    while part := list(islice(ids, block)):
        yield machine.decode(b"".join(map(tokens.__getitem__, part)))
    yield machine.decode(b"", final=True)


def encoder(spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN):
    """A column function: text to token ids (binary, little-endian unsigned
    32-bit).  A null or empty text has no tokens.  ``pattern`` must cut
    wherever white space follows another character, as the published ones do."""
    ranks = _shipped(spark, rank_file)

    @F.pandas_udf("binary")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cache, key = worker_cache(), ("bpe", rank_file, pattern)
        if key not in cache:
            cache[key] = Encoder(load_ranks(ranks.value), pattern)
        for batch in texts:
            yield pd.Series([cache[key].encode(text) for text in batch], dtype=object)

    return encode


def decoder(spark: SparkSession, rank_file: str):
    """A column function: token ids as ``encoder`` gives them to text.  Null
    stays null; an id outside the vocabulary is an error."""
    ranks = _shipped(spark, rank_file)

    @F.pandas_udf("string")
    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cache, key = worker_cache(), ("tokens", rank_file)
        if key not in cache:
            cache[key] = [token for token, _ in sorted(load_ranks(ranks.value).items(), key=lambda x: x[1])]
        for batch in ids:
            yield pd.Series([None if x is None else "".join(
                decode_stream(np.frombuffer(x, "<u4").tolist(), cache[key])) for x in batch], dtype=object)

    return decode


def round_trip(spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN):
    """A column function: text to ``ids`` as ``encoder`` gives them and the
    ``text`` that they decode to.

    One function for both, because Spark would run an encoder and a decoder in
    two workers, each with its own vocabulary.
    """
    ranks = _shipped(spark, rank_file)

    @F.pandas_udf("ids binary, text string")
    def encode_and_decode(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        cache, key = worker_cache(), ("round trip", rank_file, pattern)
        if key not in cache:
            by_bytes = load_ranks(ranks.value)
            cache[key] = Encoder(by_bytes, pattern), sorted(by_bytes, key=by_bytes.get)
        encoder_, tokens = cache[key]
        for batch in texts:
            ids = [encoder_.encode(text) for text in batch]
            yield pd.DataFrame({"ids": ids, "text": [
                "".join(decode_stream(np.frombuffer(x, "<u4").tolist(), tokens)) for x in ids]}, dtype=object)

    return encode_and_decode


def token_count(ids: str) -> Column:
    """Number of tokens in a column of ids."""
    return (F.octet_length(ids) / 4).cast("long")


def _shipped(spark: SparkSession, file: str):
    """A tokenizer file (1 to 2 MB), read here and broadcast: executors need not have it."""
    limit_batches(spark)
    with open(file, "rb") as f:
        return spark.sparkContext.broadcast(f.read())
