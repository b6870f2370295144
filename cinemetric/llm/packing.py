"""Best-fit packing of tokenised documents into training sequences."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.bpe import pack_ids
from cinemetric.llm.pretokens import SPLIT_PATTERN, ChunkMemo, UnsureCut
from cinemetric.llm.token_counts import byte_letters, read_vocabulary
from cinemetric.llm.workers import limit_batches, worker_cache
from cinemetric.session import checkpoint_root, ship_by_value

ship_by_value(__name__)

# Pieces packed together by one task.  Each such group leaves at most a few
# sequences partly empty, out of tens of thousands.
GROUP_PIECES = 50_000


class SpecialEncoder:
    """Token ids of whole texts; special tokens written out in them count as such."""

    def __init__(self, data: bytes):
        vocab, merges, added = read_vocabulary(data)
        ids = [vocab[a + b] for a, b in merges]
        if ids != sorted(ids):
            raise ValueError("the ids of merged tokens must follow the order of the merges")
        letters = byte_letters()
        special = {t["content"]: t["id"] for t in added}
        self.encoding = tiktoken.Encoding(
            "packing", pat_str=SPLIT_PATTERN, special_tokens=special,
            mergeable_ranks={bytes(letters[c] for c in t): i for t, i in vocab.items() if t not in special})
        self.memo = ChunkMemo(lambda pieces: pack_ids(self.encoding.encode_ordinary("".join(pieces))))
        self.special, self.line_feed = tuple(special), len(self.memo.encode(["\n"]))

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        try:
            if not any(s in text for s in self.special):
                return b"".join(self.memo.values_of(text))[self.line_feed:]
        except UnsureCut:
            pass
        return pack_ids(self.encoding.encode(text, allowed_special="all"))


def id_encoder(spark: SparkSession, tokenizer_file: str):
    """A column function: text to ids (binary, little-endian unsigned 32-bit)."""
    limit_batches(spark)
    with open(tokenizer_file, "rb") as f:
        data = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("binary")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cache, key = worker_cache(), ("packing", tokenizer_file)
        if key not in cache:
            cache[key] = SpecialEncoder(data.value)
        for batch in texts:
            yield pd.Series([cache[key].encode(text) for text in batch], dtype=object)

    return encode


def cut_documents(docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, end_id: int = 0) -> DataFrame:
    """Token pieces of at most ``max_tokens``: ``doc_id, piece, start, length, ids``.

    A document is its text's ids and then ``end_id``; a null or empty text is
    the end id alone.  Only longer documents are cut.  Their last pieces are
    full and the first one takes the rest.
    """
    end = F.lit(end_id.to_bytes(4, "little"))
    encode = id_encoder(docs.sparkSession, tokenizer_file)
    size = F.octet_length("ids") / 4
    first = F.pmod(F.col("n") - 1, F.lit(max_tokens)) + 1
    start = F.when(F.col("piece") == 0, 0).otherwise(first + (F.col("piece") - 1) * max_tokens)
    length = F.when(F.col("piece") == 0, first).otherwise(max_tokens)
    return (docs.select("doc_id", F.concat(encode("text"), end).alias("ids"))
            .withColumn("n", size.cast("long"))
            .withColumn("piece", F.explode(F.expr(f"sequence(0, cast((n - 1) div {max_tokens} as int))")))
            .select("doc_id", "piece", start.cast("long").alias("start"), length.cast("long").alias("length"), "ids")
            .withColumn("ids", F.expr("substring(ids, cast(start * 4 + 1 as int), cast(length * 4 as int))")))


class OpenSequences:
    """Open sequences by free room, in a segment tree over the possible rooms."""

    def __init__(self, room: int):
        self.leaves = 1 << room.bit_length()
        self.used = [0] * (2 * self.leaves)  # open sequences below each node
        self.by_room = defaultdict(list)

    def add(self, room: int, sequence: int) -> None:
        self.by_room[room].append(sequence)
        self._count(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least ``length``."""
        node = length + self.leaves
        while not self.used[node]:
            while node & 1:  # a right child: nothing further right below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.by_room[room].pop()

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.used[node] += change
            node >>= 1


def best_fit(lengths: list[int], max_tokens: int) -> list[tuple[int, int]]:
    """(sequence, offset) of each piece: longest first, each into the open
    sequence that it fills best."""
    places, open_, n = [(0, 0)] * len(lengths), OpenSequences(max_tokens), 0
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        found = open_.take_tightest(lengths[i])
        room, sequence = found or (max_tokens, n)
        n += found is None
        places[i] = sequence, max_tokens - room
        if room > lengths[i]:
            open_.add(room - lengths[i], sequence)
    return places


def pack(pieces: DataFrame, max_tokens: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to
    ``max_tokens``; columns of these names are replaced.

    Pieces are dealt out evenly to groups of about ``GROUP_PIECES``; each is
    packed on its own, so no task grows with the corpus.
    """
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset").checkpoint()
    groups = -(-max(1, pieces.count()) // GROUP_PIECES)
    key = [c for c in ("doc_id", "piece") if c in pieces.columns] or ["length"]

    def pack_group(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        places = best_fit(rows["length"].tolist(), max_tokens)
        return rows.assign(sequence_id=[(int(group[0]) << 32) + s for s, _ in places], offset=[o for _, o in places])

    return (pieces.groupBy(F.pmod(F.xxhash64(*key), F.lit(groups)).alias("packing_group"))
            .applyInPandas(pack_group, pieces.limit(0).select("*", F.lit(0).cast("long").alias("sequence_id"),
                                                              F.lit(0).cast("long").alias("offset")).schema))
