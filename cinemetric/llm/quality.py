"""Quality rules for documents: clean line by line, then judge what is left."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinemetric.llm.workers import Words, blocks, limit_batches, mix
from cinemetric.session import ship_by_value

ship_by_value(__name__)

# Share of its characters that a document may lose with its failed lines.
MAX_LOST = 0.5

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SYMBOLS = b"#*$%&|<>"
_ASCII = bytes(range(128))
_LETTERS = string.ascii_letters.encode()
_WHITE = " \t\n\x0b\x0c\r"
_SEPARATORS = re.compile(r"[|»›·•>]")
_MARKS = re.compile(r"[#*$%&<>{}\\^~=_]")
# Phrases of page furniture, not of prose.
_BOILERPLATE = re.compile(
    r"all rights reserved|licen[sc]ed under|released under the|enable javascript|use of cookies|accept cookies"
    r"|privacy policy|terms of (?:use|service)|click here|sign up|log ?in\b|subscribe to|share this|skip to content",
    re.IGNORECASE)


def count_letters(line: str) -> int:
    """Letters of any script; those of ASCII, the most, are counted at once."""
    data = line.encode()
    letters = len(data) - len(data.translate(None, _LETTERS))
    return letters if line.isascii() else letters + sum(map(str.isalpha, data.translate(None, _ASCII).decode()))


def line_fault(line: str) -> str | None:
    """The rule that a line fails, or None: ``navigation`` (a row of menu
    items), ``punctuation`` (symbols or exclamation marks all over, hardly a
    letter) or ``boilerplate`` (stock phrases in a short line)."""
    n = line.count(" ") + 1
    if len(_SEPARATORS.findall(line)) > max(1, 0.3 * n):
        return "navigation"
    if len(_MARKS.findall(line)) > max(2, 0.5 * n) or line.count("!") > max(3, 0.5 * n):
        return "punctuation"
    if len(line) >= 8 and count_letters(line) < 0.4 * len(line):
        return "punctuation"
    if n <= 30 and _BOILERPLATE.search(line):
        return "boilerplate"
    return None


def clean_lines(text: str | None) -> str:
    """The text without the lines that fail a rule; blank lines stay."""
    return "\n".join(line for line in (text or "").split("\n") if not line or not line_fault(line))


def _repeated(words: np.ndarray) -> int:
    """Words inside five-word windows that occur at least twice."""
    if len(words) < 6:
        return 0
    windows = np.zeros(len(words) - 4, np.uint64)
    for i in range(5):
        windows = mix(windows + words[i:len(words) - 4 + i])
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    again = np.flatnonzero(counts[which] > 1)
    if not len(again):
        return 0
    edges = np.bincount(again, minlength=len(words) + 1) - np.bincount(again + 5, minlength=len(words) + 1)
    return int(np.count_nonzero(np.cumsum(edges)[:len(words)]))


@F.pandas_udf(T.StructType([*[T.StructField(name, T.LongType()) for name in STATISTICS],
                            T.StructField("clean_text", T.StringType())]))
def examine(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Counts over a whole text (all 0 for null) and the text without failed
    lines.  Words are runs of characters other than white space; ``n_dup_lines``
    are lines with a word that equal an earlier line; ``n_repeat_words`` are
    words in repeated five-word windows."""
    symbol = np.zeros(256, bool)
    symbol[list(_SYMBOLS)] = True
    for batch in texts:
        rows = []
        for block in blocks(batch):
            words = Words(block)
            chars = words.total(words.in_word & ((words.data & 0xC0) != 0x80))  # code points, not bytes
            repeats = [_repeated(words.hashes[a:b]) for a, b in zip(words.bounds, words.bounds[1:])]
            rows.append(np.stack([np.diff(words.bounds), chars, words.total(symbol[words.data]),
                                  np.zeros(len(block), np.int64), repeats], axis=1))
        table = np.concatenate(rows) if rows else np.zeros((0, 5), np.int64)
        for i, text in enumerate(batch):
            if text and "\n" in text:
                lines = [line for line in text.split("\n") if line.strip(_WHITE)]
                table[i, 3] = len(lines) - len(set(lines))
        yield pd.DataFrame(table, columns=STATISTICS).assign(clean_text=[clean_lines(text) for text in batch])


def base_failed(stats: str) -> Column:
    """Too short, or mostly repeated: fewer than 10 words, or over a fifth of
    the words in repeated windows."""
    s = F.col(stats)
    return (s["n_words"] < 10) | (100 * s["n_repeat_words"] > 20 * s["n_words"])


def judge_documents(docs: DataFrame) -> DataFrame:
    """Add ``stats``, ``clean_text``, ``base_failed`` and ``kept`` to documents
    with a ``text``; columns of these names are replaced.

    A document is kept if it passes the base rules and loses no more than
    ``MAX_LOST`` of its characters with the lines that fail.
    """
    limit_batches(docs.sparkSession)
    # Spark would run a deterministic function again for each filter on its result, in a worker of its own.
    judged = (docs.withColumn("stats", examine.asNondeterministic()("text"))
              .withColumns({"clean_text": F.col("stats.clean_text"), "stats": F.col("stats").dropFields("clean_text")}))
    whole = F.char_length("text")
    return (judged.withColumn("base_failed", base_failed("stats"))
            .withColumn("kept", ~F.col("base_failed") & (F.char_length("clean_text") >= (1 - MAX_LOST) * whole)))
