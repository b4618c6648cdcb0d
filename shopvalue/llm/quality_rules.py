"""Rule-based quality filter that evaluates cheap, selective rules first.

A document is rejected if any rule rejects it, so the order of the rules changes the
cost of the filter and never its result.  :func:`order_rules` times every rule on a
sample of the corpus and puts those first that reject most documents per second;
:func:`first_rejection` evaluates them in that order and stops at the first that rejects.

Defined results: a NULL or empty text has no words and is rejected as too short; a
repeated row is judged like its twin; an empty table gives an empty result.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from .text import let, split_words, window_hashes

SYMBOLS = "#*$%&|<>"
#: Words in the windows whose repetition within one text counts.
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """``rejects(text, words)`` is true for documents to leave out; ``text`` is never NULL."""

    name: str
    rejects: Callable[[Column, Column], Column]


def count_characters(text: Column, characters: str) -> Column:
    """How often any of the (ASCII) ``characters`` occurs in ``text``."""
    rest = text
    for c in characters:
        rest = F.replace(rest, F.lit(c), F.lit(""))
    return F.octet_length(text) - F.octet_length(rest)


def word_characters(text: Column) -> Column:
    """Code points of ``text`` that are not ASCII white space."""
    return F.char_length(text) - count_characters(text, " \t\n\x0b\x0c\r")


def duplicate_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def repeated_words(words: Column, size: int = REPEAT_WINDOW) -> Column:
    """Words that lie in a window of ``size`` words found at least twice among ``words``.

    Equal window hashes become neighbours when sorted with their positions; the positions,
    sorted again, give the covered length.  Only texts with a repeated window pay for it.
    """

    def covered(hashes: Column) -> Column:
        tagged = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = let(tagged, lambda t: F.filter(t, lambda x, k: F.coalesce(F.get(t, k - 1)["h"] == x["h"], F.lit(False))
                                                 | F.coalesce(F.get(t, k + 1)["h"] == x["h"], F.lit(False))))
        starts = F.sort_array(F.transform(repeats, lambda x: x["i"]))
        gaps = let(starts, lambda s: F.transform(s, lambda x, k: F.least(F.lit(size), F.get(s, k + 1) - x)))
        return F.aggregate(gaps, F.lit(0), lambda a, b: a + b)

    return let(window_hashes(words, size), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def too_short(n_words: Column) -> Column:
    return n_words < 20


def too_repetitive(n_words: Column, n_repeat_words: Column) -> Column:
    return 100 * n_repeat_words.cast("long") > 30 * n_words.cast("long")


#: The rules that make up ``base_failed``.
BASE_RULES = (
    Rule("too_short", lambda text, words: too_short(F.size(words))),
    Rule("too_repetitive", lambda text, words: too_repetitive(F.size(words), repeated_words(words))),
)
#: Thresholds follow published web-corpus filters: symbols per word, mean word length, repeated lines.
STYLE_RULES = (
    Rule("symbols", lambda text, words: 10 * count_characters(text, SYMBOLS) > F.size(words)),
    Rule("shouting", lambda text, words: 5 * count_characters(text, "!") > F.size(words)),
    Rule("word_length", lambda text, words: ~word_characters(text).between(2 * F.size(words), 20 * F.size(words))),
    Rule("repeated_lines", lambda text, words: let(duplicate_lines(text), lambda n: (n > 2) & (
        10 * n > 3 * F.size(F.split(text, "\n"))))),
)


def first_rejection(text: Column, words: Column, rules: Sequence[Rule]) -> Column:
    """Name of the first of ``rules`` that rejects the text, NULL if none does; later rules are not evaluated."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        found = F.when(rule.rejects(text, words), F.lit(rule.name)).otherwise(found)
    return found


def order_rules(docs: DataFrame, text_col: str, rules: Sequence[Rule], sample_rows: int = 2_000) -> list[Rule]:
    """``rules`` by documents rejected per second, measured on about ``sample_rows`` documents.

    The sample only decides the order.  Each rule is timed against a pass that splits the
    words alone, with the sample held in memory.
    """
    total = docs.count()
    if not total:
        return list(rules)
    text = F.coalesce(F.col(text_col), F.lit(""))
    sample = (docs.sample(min(1.0, sample_rows / total), seed=7)
              .select(text.alias("text"), split_words(text).alias("words")).persist())
    try:
        def measured(rejects: Column) -> tuple[int, float]:
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(rejects)).first()[0]
            return rejected, time.perf_counter() - began

        measured(F.size("words") < 0)
        _, floor = measured(F.size("words") < 0)
        gain = {}
        for rule in rules:
            rejected, seconds = measured(rule.rejects(F.col("text"), F.col("words")))
            gain[rule.name] = rejected / max(seconds - floor, 0.001)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: -gain[rule.name])


def filter_by_rules(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = BASE_RULES + STYLE_RULES) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with their columns as they are."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    ordered = order_rules(docs, text_col, rules)
    return docs.filter(let(split_words(text), lambda words: first_rejection(text, words, ordered)).isNull())


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   rules: Sequence[Rule] = STYLE_RULES) -> DataFrame:
    """Counts behind the base rules for every document, and whether it is kept.

    ``base_failed`` comes from the counts; ``rules`` are evaluated for the other documents.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    ordered = order_rules(docs, text_col, rules)

    def judged(words: Column) -> Column:
        def with_repeats(repeats: Column) -> Column:
            failed = too_short(F.size(words)) | too_repetitive(F.size(words), repeats)
            return F.struct(
                F.size(words).cast("long").alias("n_words"), repeats.cast("long").alias("n_repeat_words"),
                failed.alias("base_failed"),
                F.when(failed, False).otherwise(first_rejection(text, words, ordered).isNull()).alias("kept"))
        return let(repeated_words(words), with_repeats)

    found = docs.select(F.col(id_col), let(split_words(text), judged).alias("j"),
                        word_characters(text).cast("long").alias("word_chars"),
                        count_characters(text, SYMBOLS).cast("long").alias("n_symbols"),
                        duplicate_lines(text).cast("long").alias("n_dup_lines"))
    return found.select(id_col, "j.n_words", "word_chars", "n_symbols", "n_dup_lines", "j.n_repeat_words",
                        "j.base_failed", "j.kept")
