"""Shards of documents by best-fit-decreasing bin packing of indivisible groups.

Documents with equal texts form a group and stay in one shard.  Groups enter
the shard with the least room that still holds them, the largest group first.

Only groups that matter on their own are packed one by one: those that hold
more than a fixed part of all bytes.  All smaller groups are dealt by their
hash into bundles, and a bundle is packed like a group.  So the packing has
a bounded number of units at every size of the corpus, and every document is
counted in exactly one of them.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.session import checkpoint_root

# Groups and bundles packed in all, and for each shard at least.
UNITS, UNITS_A_SHARD = 4_096, 8
# Parts of an even share into which larger groups are cut.
PARTS_OF_SHARE = 32
# Documents that one task numbers.
NUMBERED_TOGETHER = 100_000


class Rooms:
    """Shards ordered by the room left in them, in a balanced search tree.

    Nodes are ``(key, priority, left, right)`` with ``key = (room, shard)``;
    random priorities in heap order keep the tree balanced.
    """

    def __init__(self):
        self.root, self.random = None, random.Random(0)

    def add(self, room: int, shard: int) -> None:
        less, more = self._split(self.root, (room, shard))
        self.root = self._join(self._join(less, ((room, shard), self.random.random(), None, None)), more)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return ``(room, shard)`` with the least room of at least ``size``."""
        less, more = self._split(self.root, (size, -1))
        if more is None:
            return None
        first = more
        while first[2]:
            first = first[2]
        room, shard = first[0]
        self.root = self._join(less, self._split(more, (room, shard + 1))[1])
        return room, shard

    def _split(self, node, key):
        """Trees of the keys below ``key`` and of the others."""
        if node is None:
            return None, None
        k, priority, left, right = node
        if k < key:
            less, more = self._split(right, key)
            return (k, priority, left, less), more
        less, more = self._split(left, key)
        return less, (k, priority, more, right)

    def _join(self, a, b):
        """One tree of two, all keys of ``a`` being smaller."""
        if a is None or b is None:
            return a or b
        if a[1] > b[1]:
            return a[0], a[1], a[2], self._join(a[3], b)
        return b[0], b[1], self._join(a, b[2]), b[3]


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The shard of each unit, as few shards of ``capacity`` as this rule finds.

    No size may exceed the capacity.
    """
    shards, rooms, opened = [0] * len(sizes), Rooms(), 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        room, shard = rooms.take_tightest(sizes[i]) or (capacity, opened)
        opened += shard == opened
        shards[i] = shard
        rooms.add(room - sizes[i], shard)
    return shards


def least_capacity(sizes: list[int], shards: int) -> int:
    """A capacity, nearly the least, for which ``shards`` shards are enough."""
    low = max([-(-sum(sizes) // shards), *sizes], default=0)
    # Units of at most an even share fit into shards of twice that share.
    high, step = 2 * low, max(1, low // 100_000)
    while high - low > step:
        middle = (low + high) // 2
        if max(best_fit_decreasing(sizes, middle), default=0) < shards:
            high = middle
        else:
            low = middle + 1
    return low if max(best_fit_decreasing(sizes, low), default=0) < shards else high


def document_size() -> Column:
    """Bytes of a document: its text in UTF-8 and one for its end."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def shard_documents(docs: DataFrame, shards: int | None = None, capacity: int | None = None,
                    carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``carry`` of every row, and ``size, text_crc32, shard, slot``.

    With ``shards``, that many shards (from 0) of nearly equal bytes; some stay
    empty only if there are fewer documents.  With ``capacity`` instead, as few
    shards of at most so many bytes as best fit finds.  ``slot`` is a row's
    place in its shard, gapless from 0.

    Null texts count as empty.  Only a group larger than an even share (or than
    the capacity) is divided, into parts of whole documents, because no shard
    could take it.  A document larger than the capacity is an error.  Repeated
    rows are placed each.  Carried columns named like the four new ones are
    replaced; pass ``docs.columns`` to place whole documents.
    """
    if (shards is None) == (capacity is None):
        raise ValueError("give either the number of shards or their capacity")
    spark = docs.sparkSession
    checkpoint_root(spark)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.struct(*[c for c in carry if c not in ("size", "text_crc32", "shard", "slot")]).alias("doc"),
        document_size().alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group"), F.monotonically_increasing_id().alias("row")).checkpoint()
    total, longest = (x or 0 for x in rows.agg(F.sum("size"), F.max("size")).first())
    if capacity is not None and longest > capacity:
        raise ValueError(f"a document of {longest} bytes doesn't fit into {capacity}")
    count = shards or max(1, -(-total // capacity))
    rows = _with_units(rows, count, -(-total // count), capacity or -(-total // count))
    # At most as many rows as units, whatever the size of the corpus.
    units = rows.groupBy("unit").agg(F.sum("size").alias("size"), F.count("*").alias("n")).orderBy("unit").collect()
    sizes = [u["size"] for u in units]
    placed = best_fit_decreasing(sizes, capacity or least_capacity(sizes, count))
    filled = Counter()
    for unit, shard in zip(units, placed):
        filled[shard] += unit["n"]
    places = spark.createDataFrame([(u["unit"], shard, -(-filled[shard] // NUMBERED_TOGETHER))
                                    for u, shard in zip(units, placed)], "unit long, shard int, parts int")
    return (_with_slots(rows.drop("parts").join(F.broadcast(places), "unit"))
            .select("doc.*", "size", "text_crc32", "shard", "slot"))


def _with_units(rows: DataFrame, count: int, share: int, whole: int) -> DataFrame:
    """Add ``unit``, which names the group, part or bundle that a row is packed with.

    Groups of over ``whole`` bytes are divided.
    """
    units = max(UNITS, UNITS_A_SHARD * count)
    # Fewer groups than units can be larger than that, however many there are.
    large = (rows.groupBy("group").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
             .where(F.col("bytes") > share * count // units)
             .select("group", (F.col("bytes") > whole).alias("divided"),
                     F.ceil(F.col("n") / NUMBERED_TOGETHER).alias("parts")).checkpoint())
    rows = rows.join(F.broadcast(large), "group", "left")
    undivided = rows.where(~F.coalesce("divided", F.lit(False))).withColumn(
        "unit", F.when(F.col("divided").isNull(), F.pmod("group", F.lit(units))).otherwise(F.xxhash64("group")))
    # The documents of a group have one size, so parts of equal numbers are equal.
    part = F.pmod(F.xxhash64("row"), F.col("parts"))
    number = F.row_number().over(Window.partitionBy("group", "part").orderBy("row")) - 1
    together = F.greatest(F.lit(1), F.floor(F.lit(share // PARTS_OF_SHARE) / F.col("size")))
    divided = (rows.where("divided").withColumn("part", part)
               .withColumn("unit", F.xxhash64("group", "part", F.floor(number / together))).drop("part"))
    return undivided.unionByName(divided).drop("divided")


def _with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0, its ``parts`` each on its own."""
    rows = rows.withColumn("part", F.pmod(F.xxhash64("row"), F.col("parts")))
    before = (rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")) - 1
    return (rows.withColumn("number", number).join(before.drop("n"), ["shard", "part"])
            .withColumn("slot", F.col("before") + F.col("number")))
