"""Removal of lines that repeat an earlier line, exactly or with a few edits.

Two lines within k edits of each other share at least one of k + 1 segments
unchanged, at nearly the same place.  So every line is indexed by its segments
and probes the index with the substrings of itself that could match, by length
and place.  Letter counts rule out many of the pairs found; a bit-parallel edit
distance, banded to k, decides on the rest.  Everything is made of SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetric.session import new_run_dir

# Edits allowed between a line and its repetition.
MAX_EDITS = 2
# Shorter lines are repetitions only if they are equal.
MIN_CHARS = 24
# Frequent letters, whose counts tell most different lines apart.
COUNTED = "etaoinshrdlcumgp"


def _segments(n: Column, edits: int) -> list[tuple[Column, Column]]:
    """(start from 1, length) of the segments of a line of n characters."""
    longer = n % (edits + 1)  # so many last segments have one character more
    short = ((n - longer) / (edits + 1)).cast("int")
    return [(short * i + F.greatest(longer - (edits + 1 - i), F.lit(0)) + 1,
             short + (longer >= edits + 1 - i).cast("int")) for i in range(edits + 1)]


def _key(start: Column, size: Column, n: Column, i: int) -> Column:
    return F.xxhash64(F.substring("line", start, size), n, F.lit(i))


def index_keys(edits: int = MAX_EDITS) -> Column:
    """One key for each segment of a ``line`` of ``n_chars`` characters."""
    n = F.col("n_chars")
    return F.array(*[_key(start, size, n, i) for i, (start, size) in enumerate(_segments(n, edits))])


def probe_keys(edits: int = MAX_EDITS) -> Column:
    """Keys of all substrings of a ``line`` that could equal a segment of a line
    that is up to ``edits`` characters shorter.

    Before segment i there can be at most i edits and after it at most
    ``edits`` - i, or else an earlier or later segment matches, too.  With up to
    three edits, one of two equally long lines has the other one's moved segments
    further on, so no line looks for them further back.
    """
    def is_needed(less: int, shift: int) -> bool:
        return less > 0 or shift >= 0 or edits > 3

    n = F.col("n_chars")
    return F.array(*[_key(start + shift, size, n - less, i)
                     for less in range(edits + 1) for i, (start, size) in enumerate(_segments(n - less, edits))
                     for shift in range(-i, i + 1) if abs(shift - less) <= edits - i and is_needed(less, shift)])


def letter_counts() -> Column:
    """Counts of the ``COUNTED`` letters in a ``line``, modulo 16, four bits each."""
    size = F.octet_length("line")
    counts = [F.shiftleft((size - F.octet_length(F.replace("line", F.lit(c)))).cast("long") % 16, 4 * i)
              for i, c in enumerate(COUNTED)]
    return reduce(Column.bitwiseOR, counts)


def counts_fit(x: str, y: str, edits: int = MAX_EDITS) -> Column:
    """Whether letter counts allow so few edits: each changes two counts by one at most."""
    apart = [F.abs(F.shiftrightunsigned(x, 4 * i).bitwiseAND(F.lit(15))
                   - F.shiftrightunsigned(y, 4 * i).bitwiseAND(F.lit(15))) for i in range(len(COUNTED))]
    apart = [F.least(d, 16 - d) for d in apart]
    return sum(apart[1:], apart[0]) <= 2 * edits


def within_edits(x: str, y: str, edits: int = MAX_EDITS) -> Column:
    """Whether two columns of text are at most ``edits`` edits apart."""
    letters = F.struct(F.split(x, "").alias("a"), F.split(y, "").alias("b"))
    # a variable of a function is computed once, an expression wherever it stands
    return F.transform(F.array(letters), lambda p: _within_edits(p["a"], p["b"], edits))[0]


def _within_edits(a: Column, b: Column, edits: int) -> Column:
    """The same for arrays of characters.

    ``reached[e]`` is a row of bits: bit d says that the first i characters of
    a and the first i + d - edits of b are within e edits.  One step takes all
    bits of a row past the next character of a.
    """
    band = range(2 * edits + 1)

    def equal(letter: Column, i: Column) -> Column:
        bits = [F.when(F.get(b, i + (d - edits)) == letter, 1 << d).otherwise(0) for d in band]
        return sum(bits[1:], bits[0])

    def step(reached: Column, same: Column) -> Column:
        rows = [reached["r0"].bitwiseAND(same)]
        for e in range(1, edits + 1):
            fewer = reached[f"r{e - 1}"]
            row = (reached[f"r{e}"].bitwiseAND(same).bitwiseOR(fewer)  # equal or replaced
                   .bitwiseOR(F.shiftright(fewer, 1)).bitwiseOR(F.shiftleft(rows[-1], 1)))  # left out or put in
            rows.append(row.bitwiseAND(F.lit((1 << len(band)) - 1)))
        return F.struct(*[row.alias(f"r{e}") for e, row in enumerate(rows)])

    # before the first character of a, j characters of b cost j edits
    start = F.struct(*[F.lit(sum(1 << edits + j for j in range(e + 1))).alias(f"r{e}") for e in range(edits + 1)])
    rows = F.aggregate(F.transform(a, equal), start, step)
    end = F.size(b) - F.size(a)
    return (F.abs(end) <= edits) & (F.call_function("shiftright", rows[f"r{edits}"], end + edits) % 2 == 1)


def text_lines(docs: DataFrame) -> DataFrame:
    """``doc, pos, line, hash`` for each line with a character other than
    white space.  ``doc`` identifies a document by its id and its text."""
    doc = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc")
    return (docs.select(doc, F.posexplode(F.split("text", "\n")).alias("pos", "line"))
            .where(F.col("line").rlike(r"\S")).withColumn("hash", F.xxhash64("line")))


def measure_lines(lines: DataFrame) -> DataFrame:
    """Adds ``n_chars`` and, for lines long enough to compare, ``letters``."""
    return (lines.withColumn("n_chars", F.char_length("line"))
            .withColumn("letters", F.when(F.col("n_chars") >= MIN_CHARS, letter_counts())))


def candidate_pairs(lines: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """``a, b``: hashes of different lines that share a segment and have nearly
    the same letters; among them are all lines at most ``edits`` apart."""
    index = lines.select(F.col("hash").alias("a"), F.col("letters").alias("x"),
                         F.explode(index_keys(edits)).alias("key"))
    probes = lines.select(F.col("hash").alias("b"), F.col("letters").alias("y"),
                          F.explode(probe_keys(edits)).alias("key"))
    near = (F.col("a") != F.col("b")) & counts_fit("x", "y", edits)
    return (index.join(probes, (index["key"] == probes["key"]) & near)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written and read again.

    Spark then knows their size when it plans a join: a small table is
    broadcast, and the texts on the other side aren't shuffled.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def near_lines(lines: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """``hash, other``: pairs of different lines at most ``edits`` apart, in
    both directions.  ``lines``: measured distinct lines with their ``hash``."""
    pairs = _stored(candidate_pairs(lines.where(F.col("n_chars") >= MIN_CHARS), edits), "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("hash")).distinct()
    texts = _stored(lines.select("hash", "line").join(_stored(wanted, "wanted"), "hash", "left_semi"), "texts")
    close = (pairs.join(texts.select(F.col("hash").alias("a"), F.col("line").alias("x")), "a")
             .join(texts.select(F.col("hash").alias("b"), F.col("line").alias("y")), "b")
             .where(within_edits("x", "y", edits)).select("a", "b"))
    return close.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                        .alias("p")).select(F.col("p.a").alias("hash"), F.col("p.b").alias("other"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each different line once, measured, with its ``first`` place and its
    number ``n`` of places.

    Only hashes and places are shuffled to find the lines that occur more than
    once.  The others stay where they are read.
    """
    place = F.struct("doc", "pos")
    many = _stored(lines.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1"), "many")
    found = (lines.join(many, "hash", "left").where(F.col("first").isNull() | (F.col("first") == place))
             .select("hash", "line", place.alias("first"), F.coalesce("n", F.lit(1)).alias("n")))
    found = _stored(measure_lines(found), "lines")
    # rows that a table repeats have the same places
    return found.where("n = 1").union(found.where("n > 1").dropDuplicates(["hash"]))


def drop_repeated_lines(docs: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """The documents without lines that repeat an earlier one; adds
    ``n_lines_dropped`` (a column of this name is replaced).

    A line is repeated if an equal line, or one within ``edits`` edits, comes
    earlier in the order of document ids and lines, however much of a document
    that is.  Documents keep their rows even if no line is left.  Blank lines
    stay.  Null and empty texts stay as they are; so do texts without an id.
    Rows with the same id and text are one document, and all get the same text.
    """
    lines = text_lines(docs.where("doc_id is not null"))
    distinct = distinct_lines(lines)
    near = (_stored(near_lines(distinct, edits), "near")
            .join(distinct.select(F.col("hash").alias("other"), F.col("first").alias("other_first")), "other")
            .groupBy("hash").agg(F.min("other_first").alias("other_first")))
    repeated = (distinct.select("hash", "first", "n").join(_stored(near, "earlier"), "hash", "left")
                .where("n > 1 or other_first < first")
                .select("hash", F.least("first", "other_first").alias("first")))
    dropped = (lines.select("doc", "pos", "hash").join(_stored(repeated, "repeated"), "hash")
               .where(F.struct("doc", "pos") > F.col("first")).groupBy("doc").agg(F.collect_set("pos").alias("gone")))
    # in a struct, the table's own columns can't clash with those joined to them
    rows = docs.select(F.struct(*docs.drop("n_lines_dropped").columns).alias("row"))
    same = (F.col("row.doc_id") == F.col("doc.doc_id")) & (F.xxhash64("row.text") == F.col("doc.text_hash"))
    kept = F.expr("array_join(filter(split(row.text, '\n'), (line, i) -> not array_contains(gone, i)), '\n')")
    text = F.when(F.size("gone") > 0, kept).otherwise(F.col("row.text")).alias("text")
    return rows.join(_stored(dropped, "dropped"), same, "left").select(
        *[text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "n_lines_dropped"],
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_lines_dropped"))
