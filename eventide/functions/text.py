"""Text expressions: space tokenizing and UTF-8 decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.parse import col_of


def space_tokens(line: str | Column) -> Column:
    """Split a line on single spaces, dropping trailing empty tokens.

    An empty line gives one empty token and a line of only spaces gives none;
    leading and inner empty tokens are kept.  Tokens keep case, punctuation,
    tabs and newlines.  A null line gives an empty array.
    """
    c = col_of(line)
    stripped = F.rtrim(c)
    return (
        F.when(c.isNull(), F.array().cast("array<string>"))
        .when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )


def utf8_text(value: str | Column) -> Column:
    """Decode UTF-8 bytes to text; each maximal ill-formed subsequence becomes U+FFFD.

    Null stays null and empty bytes give the empty string.
    """
    return F.make_valid_utf8(col_of(value).cast("string"))
