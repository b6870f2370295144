"""String column expressions shared by parsers, catalog cleaning and search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with code point <= 32 (controls, tab, space) that are
# removed from both ends of fields.  Spark's one-argument ``trim`` removes
# only spaces, so ``btrim`` is given this set.
_EDGE_CONTROLS = "".join(chr(c) for c in range(33))
# Optional sign, digits with an optional fraction ('.' and digits), and an
# optional exponent.  NaN, Infinity, '.5', '5.' and '4.5x' do not match.
_NUMBER = r"^[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?$"


def strip_controls(c: Column | str) -> Column:
    """Remove leading and trailing characters of code point <= 32; null stays null."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(_EDGE_CONTROLS))


def parse_int32(c: Column) -> Column:
    """The value of a field holding a signed 32-bit decimal integer, else null.

    After trimming, only an optional sign and ASCII digits are a number.  The
    cast alone would also strip other control characters, such as DEL.
    """
    s = strip_controls(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+\z"), s.try_cast("int")).cast("bigint")


def parse_finite_double(c: Column) -> Column:
    """The value of a field holding a finite decimal number, else null."""
    s = strip_controls(c)
    d = F.when(s.rlike(_NUMBER), s.try_cast("double"))
    # The pattern rules out NaN; an exponent too large overflows to infinity.
    return F.when(F.abs(d) < F.lit(float("inf")), d)


def tokens(c: Column) -> Column:
    """Lower-cased words: split at every character that is not a Unicode
    letter or digit, with empty pieces dropped."""
    return F.filter(F.split(F.lower(c), r"[^\p{L}\p{Nd}]+"), lambda t: t != "")
