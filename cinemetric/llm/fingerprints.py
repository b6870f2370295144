"""Document fingerprints that tell which paragraphs differ between versions.

A fingerprint is an invertible Bloom lookup sketch: each paragraph's digest is
added to one cell in each of three tables.  Subtracting two sketches cancels
the paragraphs that both texts have.  A cell with one digest left gives it
away; taking that digest out of its other cells frees more of them, until all
differing digests are known.  Where this gets stuck, it is tried again with
larger tables.  Texts are cut and hashed by SQL functions; the sketches of a
batch of rows are subtracted and peeled together, in arrays, so comparing two
texts of a row takes no shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from cinemetric.llm.workers import mix
from cinemetric.session import ship_by_value

ship_by_value(__name__)

# Sentences longer than this are cut into pieces of about so many words.
LONG_CHARS, PIECE_WORDS = 100, 8
# Words end after anything but ASCII letters and digits, which makes words of
# the signs of scripts without spaces; after 32 such letters, each is a word.
_WORD_ENDS = r"(?<=\W)|(?<=\w{32})"
# Cells per table in a fingerprint's text form.
TEXT_CELLS = 4
# Sizes of the tables to try, as multiples of the usual one.
SCALES = (1, 4, 16)
TABLES = 3
# Sketches of pairs with about so many digests in all are worked on together.
BLOCK_DIGESTS = 200_000
_TABLE_BITS = 20


def _short_pieces(part: Column) -> Column:
    """A long part in pieces of about ``PIECE_WORDS`` words.

    Whether a piece ends after a word depends on this word and the two before
    it alone, so an edit leaves the pieces around it as they were.  A word that
    equals one of the two before it ends a piece, too, so that endless
    repetitions are cut as well.
    """
    def end(words: Column, i: Column) -> Column:
        word, last, second = (F.get(words, i - back) for back in range(3))
        chosen = F.pmod(F.xxhash64(word, last, second), F.lit(PIECE_WORDS)) == 0
        return chosen | word.eqNullSafe(last) | word.eqNullSafe(second)

    def marked(words: Column) -> Column:
        return F.transform(words, lambda word, i: F.when(end(words, i), F.concat(word, F.lit("\n"))).otherwise(word))

    # a variable of a function is computed once, an expression wherever it stands
    return F.split(F.array_join(F.transform(F.array(F.split(part, _WORD_ENDS)), marked)[0], ""), "\n")


def paragraph_digests(text: str) -> Column:
    """Distinct 64-bit digests of the paragraphs of a text (null: none).

    Paragraphs end at line ends and at the ends of sentences.  What is still
    longer than ``LONG_CHARS`` is cut at places that its words choose, so that
    every text has parts to tell apart.
    """
    parts = F.split(F.coalesce(F.col(text), F.lit("")), r"\n+|(?<=[.!?])\s+")
    parts = F.flatten(F.transform(parts, lambda p: F.when(F.char_length(p) > LONG_CHARS, _short_pieces(p))
                                  .otherwise(F.array(p))))
    return F.array_distinct(F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.xxhash64(p)))


class Sketches:
    """Sketches of many texts side by side, each with ``sizes[i]`` cells (a power
    of two) in each of three tables.

    A cell has the number of its digests, their sum by exclusive or, and that of
    their checksums.
    """

    def __init__(self, sizes: np.ndarray):
        self.sizes, self.starts = sizes, np.cumsum(sizes) - sizes
        self.count = np.zeros((TABLES, int(sizes.sum())), np.int64)
        self.key, self.check = np.zeros_like(self.count, np.uint64), np.zeros_like(self.count, np.uint64)

    def add(self, digests: np.ndarray, rows: np.ndarray, signs: np.ndarray | int = 1) -> Sketches:
        """Add digests to the sketches of their rows; a sign of -1 takes them out."""
        checks = mix(digests)
        for table in range(TABLES):
            cells = (digests >> np.uint64(_TABLE_BITS * table)).astype(np.int64) & (self.sizes[rows] - 1)
            cells += self.starts[rows]
            np.add.at(self.count[table], cells, signs)
            np.bitwise_xor.at(self.key[table], cells, digests)
            np.bitwise_xor.at(self.check[table], cells, checks)
        return self

    def subtract(self, other: Sketches) -> Sketches:
        """The difference from sketches of the same sizes."""
        self.count -= other.count
        self.key ^= other.key
        self.check ^= other.check
        return self

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``digests, rows, signs`` of all that could be taken out, and which rows are stuck."""
        owner, found, idle, table = np.repeat(np.arange(len(self.sizes)), self.sizes), [], 0, 0
        while idle < TABLES:
            lone = np.flatnonzero((np.abs(self.count[table]) == 1) & (mix(self.key[table]) == self.check[table]))
            idle = 0 if len(lone) else idle + 1
            if len(lone):
                found.append((self.key[table][lone], owner[lone], self.count[table][lone]))
                self.add(found[-1][0], found[-1][1], -found[-1][2])
            table = (table + 1) % TABLES
        left = ((self.count != 0) | (self.key != 0)).any(axis=0)
        stuck = np.bincount(owner[left], minlength=len(self.sizes)) > 0
        none = (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        return *(np.concatenate(parts) for parts in zip(none, *found)), stuck


def _flat(arrays: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The digests of several arrays in one, and the number of the array of each."""
    digests = np.concatenate([np.zeros(0, np.int64), *arrays]).astype(np.int64).view(np.uint64)
    return digests, np.repeat(np.arange(len(arrays)), [len(x) for x in arrays])


def find_differences(a: list[np.ndarray], b: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each pair of arrays the digests that only the first and only the second has.

    Tables have room for all digests of both.  Where peeling gets stuck, it is
    tried again with larger tables; should the largest fail, too, the arrays
    themselves are compared.
    """
    result, todo = [None] * len(a), np.arange(len(a))
    for scale in SCALES:
        room = np.array([max(4, (len(a[i]) + len(b[i])) * scale / 2) for i in todo])
        sizes = np.minimum(2 ** np.ceil(np.log2(room)), 1 << _TABLE_BITS).astype(np.int64)
        sketches = [Sketches(sizes).add(*_flat([side[i] for i in todo])) for side in (a, b)]
        digests, rows, signs, stuck = sketches[0].subtract(sketches[1]).peel()
        order = np.lexsort((signs, rows))
        digests = digests[order].view(np.int64)
        # signs are sorted, so what only b has comes first
        ends = np.searchsorted(rows[order] * 2 + (signs[order] > 0), np.arange(2 * len(todo) + 1))
        for n in np.flatnonzero(~stuck):
            low, middle, high = ends[2 * n:2 * n + 3]
            result[todo[n]] = digests[middle:high], digests[low:middle]
        todo = todo[stuck]
        if not len(todo):
            break
    for i in todo:
        result[i] = np.setdiff1d(a[i], b[i]), np.setdiff1d(b[i], a[i])
    return result


@F.pandas_udf(StructType().add("only_a", ArrayType(LongType())).add("only_b", ArrayType(LongType())))
def differences(a: pd.Series, b: pd.Series) -> pd.DataFrame:
    """The digests that only one of two arrays of distinct digests has, found
    through the difference of their sketches."""
    a, b, found, start = list(a), list(b), [], 0
    ends = np.cumsum([len(x) + len(y) for x, y in zip(a, b)]) // BLOCK_DIGESTS
    for end in [*np.flatnonzero(np.diff(ends)) + 1, len(a)]:
        found += find_differences(a[start:end], b[start:end])
        start = end
    return pd.DataFrame(found, columns=["only_a", "only_b"])


@F.pandas_udf(StringType())
def fingerprint(digests: pd.Series) -> pd.Series:
    """The number of paragraphs and the cells of a small sketch, as hex digits."""
    cells = Sketches(np.full(len(digests), TEXT_CELLS)).add(*_flat(list(digests))).key
    cells = cells.reshape(TABLES, len(digests), TEXT_CELLS).transpose(1, 0, 2).astype(">u8")
    return pd.Series([f"{len(d):08x}{row.tobytes().hex()}" for d, row in zip(digests, cells)], dtype=object)


def likeness(a: Column, b: Column) -> Column:
    """Share of their digests that two arrays have in common (1 if both are empty)."""
    both, found = F.size(a) + F.size(b), differences(a, b)
    return F.when(both == 0, 1.0).otherwise(1 - (F.size(found["only_a"]) + F.size(found["only_b"])) / both)


def with_next_text(docs: DataFrame) -> DataFrame:
    """``id, doc_id, text, next_text``: each document and the text of the next
    one in descending order of ids; the first follows the last.

    Documents are dealt to ranges of ids, and each range also gets the first
    document of the next one, so no task sorts the whole table.  Null texts
    count as empty; rows without an id come last in the lowest range.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(docs.approxQuantile("doc_id", [i / n for i in range(1, n)], 0.1 / n)))
    range_ = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda c: c < F.col("doc_id")))
    docs = docs.withColumn("range", F.coalesce(range_, F.lit(0)))
    heads = docs.groupBy("range").agg(F.max("doc_id").alias("head")).orderBy("range").collect()  # one row per range
    # the first document of a range follows the last one of the range above
    follows = [(h["head"], heads[(i + 1) % len(heads)]["range"]) for i, h in enumerate(heads)]
    follows = spark.createDataFrame(follows, "head long, above int")
    extra = (docs.join(F.broadcast(follows), F.col("doc_id").eqNullSafe(F.col("head")))
             .select("doc_id", "text", F.col("above").alias("range")))
    rows = docs.withColumn("own", F.lit(True)).union(extra.withColumn("own", F.lit(False)))
    order = Window.partitionBy("range").orderBy(F.desc("own"), F.desc_nulls_last("doc_id"), "text")
    return (rows.withColumn("next_text", F.lead("text").over(order))
            .withColumn("id", F.shiftleft(F.col("range").cast("long"), 40) + F.row_number().over(order))
            .where("own").select("id", "doc_id", "text", "next_text"))
