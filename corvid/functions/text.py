"""Tokenizers as column expressions.

Both split on ASCII white space only (space, tab, line feed, carriage
return, form feed, vertical tab); ``words`` also splits on ASCII
punctuation, underscore and apostrophe included.  Everything else, non-ASCII
spaces and punctuation included, belongs to tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space as a Java regex character class body.
ASCII_SPACE = r" \t\n\r\f\u000B"
# ASCII punctuation: !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~ (Java's \p{Punct}).
ASCII_PUNCT = r"\p{Punct}"

SPLIT_PATTERNS = {
    "whitespace": f"[{ASCII_SPACE}]+",
    "words": f"[{ASCII_SPACE}{ASCII_PUNCT}]+",
}


def token_array(text: Column, mode: str = "whitespace") -> Column:
    """Array of the tokens of ``text`` (may hold one empty string at either
    end, which :func:`tokenize` removes)."""
    return F.split(text, SPLIT_PATTERNS[mode])


def tokenize(df: DataFrame, col: str, mode: str = "whitespace", out: str = "word") -> DataFrame:
    """One row per token of ``col``.

    ``whitespace`` keeps case; ``words`` lower-cases each word with the
    locale-free Unicode mapping.  Empty tokens never appear; a NULL text
    gives no rows.
    """
    token = F.explode(token_array(F.col(col), mode)).alias(out)
    tokens = df.select(token).where(F.col(out) != "")
    if mode == "words":
        tokens = tokens.select(F.lower(F.col(out)).alias(out))
    return tokens


def count_tokens(df: DataFrame, col: str, mode: str = "whitespace") -> DataFrame:
    """``word, n``: occurrences of each distinct token.

    Counting is a partial (map-side) aggregate followed by one shuffle on the
    word, so a very frequent word costs no more than a rare one.
    """
    return tokenize(df, col, mode).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
