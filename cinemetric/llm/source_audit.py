"""How the vocabulary of each source differs from other sources and from its language.

Texts are counted in chunks between white space.  Each chunk that occurs
anywhere is split into terms once, and its terms take over its counts.  So the
cost of splitting follows the number of different chunks, not of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.llm.workers import limit_batches
from cinemetric.operators.ranking import top_k
from cinemetric.session import checkpoint_root, ship_by_value

ship_by_value(__name__)

# Terms consist of letters and of everything beyond ASCII.
NOT_IN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
SCALE = 1_000_000_000

# Bytes of text whose chunks a task counts together, and rows it hands on at a time.
COUNTED_TOGETHER = 32_000_000
ROWS_OUT = 20_000
# Terms with a count in a source that one task compares, and numbers in its work arrays.
COMPARED_TOGETHER, WORK_CELLS = 500_000, 1_000_000
# Sources that one task compares with all others of their language.
SOURCE_BLOCK = 200


def count_chunks(texts: pa.Table, min_docs: int) -> pa.Table:
    """``lang, chunk, sources, counts, rows`` of ``lang, source, text, row``.

    One row for each language and chunk: how often each source has the chunk,
    and its first ``min_docs`` documents.
    """
    texts = texts.sort_by([("lang", "ascending"), ("source", "ascending")]).combine_chunks()
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts["text"])).combine_chunks()
    chunks = words.flatten().dictionary_encode()
    document = np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy()))
    # Sorted by chunk and document, and so by chunk, language and source, too.
    places = np.sort(chunks.indices.to_numpy().astype(np.int64) * len(texts) + document)
    empty = chunks.dictionary.index("").as_py()  # before and after white space at the ends of a text
    if empty >= 0:
        places = places[places // len(texts) != empty]
    chunk, document = np.divmod(places, len(texts))

    def starts(*columns: np.ndarray) -> np.ndarray:
        """Where any of the columns has another value than before."""
        return np.flatnonzero(np.any([np.append(True, c[1:] != c[:-1]) for c in columns], axis=0)[:len(chunk)])

    lang = pc.dictionary_encode(texts["lang"]).combine_chunks()
    lang_of = lang.indices.to_numpy()[document]
    source = texts["source"].to_numpy()
    first = starts(chunk, lang_of)
    by_source = starts(chunk, lang_of, source[document])
    by_document = starts(chunk, document)
    number = np.arange(len(by_document)) - np.repeat(*_runs(np.searchsorted(by_document, first), len(by_document)))
    by_document = by_document[number < min_docs]

    def lists(values: np.ndarray, at: np.ndarray) -> pa.Array:
        ends = np.append(np.searchsorted(at, first), len(at))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))

    return pa.table({
        "lang": lang.dictionary.take(pa.array(lang_of[first])), "chunk": chunks.dictionary.take(pa.array(chunk[first])),
        "sources": lists(source[document[by_source]], by_source),
        "counts": lists(np.diff(np.append(by_source, len(chunk))), by_source),
        "rows": lists(texts["row"].to_numpy()[document[by_document]], by_document)})


def _runs(starts: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs that cover ``total`` places."""
    return starts, np.diff(np.append(starts, total))


def split_chunks(counts: pa.Table) -> pa.Table:
    """Put the terms of each chunk in its place; a chunk is split only once."""
    chunks = counts["chunk"].combine_chunks().dictionary_encode()
    terms = pc.split_pattern(pc.replace_substring_regex(chunks.dictionary, NOT_IN_TERMS, " "), " ")
    starts, sizes = terms.offsets.to_numpy()[:-1], np.diff(terms.offsets.to_numpy())
    chunk = chunks.indices.to_numpy()
    row, size = np.arange(len(chunk)), sizes[chunk]
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(starts[chunk], size)
    found = counts.take(pa.array(np.repeat(row, size)))
    found = found.set_column(1, "term", terms.flatten().take(pa.array(place - terms.offsets[0].as_py())))
    return found.filter(pc.not_equal(found["term"], ""))


def chunk_counts(docs: DataFrame, min_docs: int) -> DataFrame:
    """``lang, chunk, sources, counts, rows``: occurrences of each chunk by
    source, and documents that have it, in one row or several.

    A row names all its documents up to ``min_docs`` of them.  Over all chunks
    with a certain term these are ``min_docs`` different documents if and only
    if the term is in so many.  ``sources`` are hashes of their names.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size > COUNTED_TOGETHER:
                yield from count_chunks(pa.Table.from_batches(held), min_docs).to_batches(ROWS_OUT)
                held, size = [], 0
        if held:
            yield from count_chunks(pa.Table.from_batches(held), min_docs).to_batches(ROWS_OUT)

    texts = docs.select(_filled("lang").alias("lang"), F.xxhash64(_filled("source")).alias("source"),
                        _filled("text").alias("text"), F.monotonically_increasing_id().alias("row"))
    return texts.mapInArrow(
        count, "lang string, chunk string, sources array<long>, counts array<long>, rows array<long>")


def _filled(column: str) -> Column:
    return F.coalesce(column, F.lit(""))


def term_counts(docs: DataFrame, min_docs: int = 3) -> DataFrame:
    """``lang, source, term, n``: occurrences of the terms that at least
    ``min_docs`` documents of the language have; ``source`` is a hash."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from split_chunks(pa.Table.from_batches([batch])).to_batches()

    # Equal chunks meet in one place and follow each other there.
    found = (chunk_counts(docs, min_docs).repartition("chunk").sortWithinPartitions("chunk").mapInArrow(
        split, "lang string, term string, sources array<long>, counts array<long>, rows array<long>")
        .select("lang", "term", F.posexplode_outer("rows").alias("place", "row"),
                F.expr("if(place = 0, arrays_zip(sources, counts), null)").alias("counts")))
    # Rows of one document follow each other; its first one counts.
    term = Window.partitionBy("lang", "term")
    first = F.lag("row").over(term.orderBy("row")).eqNullSafe(F.col("row"))
    return (found.withColumn("first", (~first).cast("int"))
            .withColumn("docs", F.sum("first").over(term)).where((F.col("docs") >= min_docs) & F.col("counts").isNotNull())
            .select("lang", "term", F.explode("counts").alias("c"))
            .groupBy("lang", F.col("c.sources").alias("source"), "term").agg(F.sum("c.counts").alias("n")))


def term_share(n: Column, total: Column) -> Column:
    """Share of a term in ``total`` in billionths, rounded down, and one."""
    product = F.lit(SCALE).cast("decimal(10,0)") * (n + 1).cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", product, total.cast("decimal(20,0)"))


def divergence(p: Column, q: Column) -> Column:
    """A term's part of the chi-square distance of ``p`` from ``q``, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


def audit_sources(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """``lang, source, part, item, value, rank`` for each source of each language.

    Shares of a term are smoothed by one occurrence (``term_share``).  Part
    ``pair`` has every other source of the language with the ``divergence`` from
    it, summed over all terms of the language.  Part ``term`` has the ``top``
    terms that are more frequent in the source than in its language.  Ranks
    start at 1 and go by value descending, then by item.

    Null texts, languages and sources count as empty strings.  A source without
    terms takes part like any other.  In a language where no term is in
    ``min_docs`` documents all pairs have the value 0.  Repeated rows are
    documents of their own.
    """
    checkpoint_root(docs.sparkSession)
    counts = term_counts(docs, min_docs).checkpoint()
    sources = (docs.select(_filled("lang").alias("lang"), _filled("source").alias("name")).distinct()
               .withColumn("source", F.xxhash64("name")))
    langs = (counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang")
             .agg(F.count("*").alias("terms"), F.sum("n").alias("all")))
    totals = (sources.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
              .join(langs, "lang", "left")
              .select("lang", "source", "name", F.coalesce("terms", F.lit(0)).alias("terms"),
                      (F.coalesce("n", F.lit(0)) + F.coalesce("terms", F.lit(0))).alias("total"),
                      (F.col("all") + F.col("terms")).alias("lang_total")).checkpoint())
    shares = (counts.join(totals, ["lang", "source"])
              .withColumn("p", term_share(F.col("n"), F.col("total"))))
    found = _pairs(shares, totals).unionByName(_frequent_terms(shares, top))
    return found.select("lang", F.col("name").alias("source"), "part", "item", "value", "rank")


def _frequent_terms(shares: DataFrame, top: int) -> DataFrame:
    in_lang = shares.groupBy("lang", "term").agg(
        term_share(F.sum("n"), F.max("lang_total")).alias("q"))
    terms = (shares.join(in_lang, ["lang", "term"]).where("p > q")
             .select("lang", "name", F.lit("term").alias("part"), F.col("term").alias("item"),
                     divergence(F.col("p"), F.col("q")).alias("value")))
    return top_k(terms, ["lang", "name"], [F.desc("value"), F.asc("item")], top)


def _pairs(shares: DataFrame, totals: DataFrame) -> DataFrame:
    """Compare all sources of a language, some of its terms in each task."""
    sizes = totals.groupBy("lang").agg(
        F.ceil(F.max("terms") * F.count("*") / COMPARED_TOGETHER).alias("tiles"),
        F.ceil(F.count("*") / SOURCE_BLOCK).alias("blocks"))
    blocks = F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1))
    tiles = F.explode(F.sequence(F.lit(0), F.greatest("tiles", F.lit(1)).cast("int") - 1))
    # A term that a source doesn't have still has a share there.
    each = (totals.join(sizes, "lang").withColumn("tile", tiles).withColumn("block", blocks)
            .select("lang", "tile", "block", "source", F.pmod("source", "blocks").alias("own"),
                    F.when(F.col("terms") > 0, term_share(F.lit(0), F.col("total"))).alias("least")))
    cells = (shares.join(sizes, "lang").withColumn("tile", F.pmod(F.xxhash64("term"), F.greatest("tiles", F.lit(1))).cast("int"))
             .withColumn("block", blocks).select("lang", "tile", "block", "term", "source", "p"))

    def compare(key: tuple, cells: pd.DataFrame, each: pd.DataFrame) -> pd.DataFrame:
        names, least = each["source"].to_numpy(), each["least"].fillna(1).to_numpy(np.int64)
        order = np.argsort(names)
        own = np.flatnonzero(each["own"].to_numpy() == key[2])
        term, terms = pd.factorize(cells["term"])
        source = order[np.searchsorted(names, cells["source"].to_numpy(), sorter=order)]
        by_term = np.argsort(term, kind="stable")
        term, source, p = term[by_term], source[by_term], cells["p"].to_numpy()[by_term]
        sums, step = np.zeros((len(own), len(names)), np.int64), max(1, WORK_CELLS // len(names))
        for first in range(0, len(terms), step):
            some = slice(*np.searchsorted(term, [first, first + step]))
            table = np.tile(least, (min(step, len(terms) - first), 1))
            table[term[some] - first, source[some]] = p[some]
            for i, this in enumerate(own):
                away = table[:, this, None] - table
                sums[i] += (away * away // table).sum(axis=0)
        return pd.DataFrame({"lang": key[0], "source": np.repeat(names[own], len(names)),
                             "other": np.tile(names, len(own)), "value": sums.ravel()})

    values = (cells.groupBy("lang", "tile", "block").cogroup(each.groupBy("lang", "tile", "block"))
              .applyInPandas(compare, "lang string, source long, other long, value long")
              .where("source != other").groupBy("lang", "source", "other").agg(F.sum("value").alias("value")))
    names = totals.select("lang", "source", "name")
    pairs = (values.join(names, ["lang", "source"])
             .join(names.select("lang", F.col("source").alias("other"), F.col("name").alias("item")), ["lang", "other"])
             .select("lang", "name", F.lit("pair").alias("part"), "item", "value"))
    return top_k(pairs, ["lang", "name"], [F.desc("value"), F.asc("item")], None)
