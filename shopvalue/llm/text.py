"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: What separates words when only ASCII white space does.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: What separates words in lower case when every ASCII character but letters and digits does.
ASCII_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    The optimizer may paste an expression into a lambda that refers to it, which would
    evaluate it for every element; a lambda's own variable cannot be pasted.
    """
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def split_words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """The words of ``text`` between ``separators``; none for NULL."""
    parts = F.split(F.coalesce(text, F.lit("")), separators)
    return let(parts, lambda p: F.when(_edges(p) > 0, F.array_remove(p, "")).otherwise(p))


def count_words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """How many words :func:`split_words` finds."""
    parts = F.split(F.coalesce(text, F.lit("")), separators)
    return let(parts, lambda p: F.greatest(F.size(p) - _edges(p), F.lit(0)))


def _edges(parts: Column) -> Column:
    """Empty strings among ``parts``: before a leading and after a trailing separator."""
    return (parts[0] == "").cast("int") + (F.element_at(parts, -1) == "").cast("int")


def window_hashes(words: Column, size: int) -> Column:
    """For each position of ``words`` the hash of the ``size`` words from there on.

    The last windows hold fewer words, so none of them equals another.  Pass a variable of
    :func:`let`, as ``words`` is read for every window.
    """
    return F.transform(words, lambda word, i: F.xxhash64(word, *(F.get(words, i + k) for k in range(1, size))))


def row_keys(id_col: Column, text: Column) -> list[Column]:
    """Two never-NULL hashes that tell a row by its id and its text.

    Ids may be NULL or repeat; rows that share both id and text share every result.
    """
    return [F.xxhash64(id_col, F.lit("id")).alias("id_key"), F.xxhash64(text, F.lit("text")).alias("text_key")]


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """``df`` with a broadcast hint if it holds at most ``max_rows`` narrow rows.

    Counts ``df``, so pass a table that is already written; a larger one is joined by
    shuffling.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
