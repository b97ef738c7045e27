"""Tokenization and stop word removal for report descriptions."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHARACTER = "[a-z0-9_]"

# URL and markup fragments, plus "the". No general English stop word list is applied.
STOP_WORDS = ("http", "https", "amp", "rt", "t", "c", "the")


def tokens(column: str, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return lowercase ASCII tokens in order, excluding stop words. Null yields an empty array."""
    return F.expr(tokens_sql(column, stop_words))


def tokens_sql(column: str, stop_words: Sequence[str] = STOP_WORDS) -> str:
    """Return the SQL expression for ``tokens``, so a saved model can embed its tokenizer."""
    pattern = f"{WORD_CHARACTER}+"
    if invalid_words := [
        word for word in stop_words if not re.fullmatch(pattern, word)
    ]:
        raise ValueError(f"these stop words can never be a token: {invalid_words}")
    if stop_words:
        pattern = f"(?<!{WORD_CHARACTER})(?!(?:{'|'.join(stop_words)})(?!{WORD_CHARACTER})){pattern}"
    return f"regexp_extract_all(lower(coalesce(`{column}`, '')), '{pattern}', 0)"


def without_stop_words(column: str, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Remove stop words from a token array, preserving order and duplicates."""
    return F.filter(column, lambda token: ~token.isin(*stop_words))
