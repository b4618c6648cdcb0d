"""Finds licence notices in texts.

A text is read as one row of lower-case words, so line breaks, punctuation and comment marks
don't matter.  Its passages are compared with licence templates by the Dice coefficient of their
word pairs.  A passage that is similar enough holds most pairs of the template, so it holds one
of any third of them: only texts with such an anchor are compared.  Compared are their lines and
paragraphs, and all places where the anchors say that the template would begin and end.  Licences resemble each other, so of the templates
that fit a passage only the one that agrees in most word pairs counts.

Defined results: NULL and empty texts hold no licence; repeated rows are judged alike; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .licence_templates import TEMPLATES
from .personal_data import running_totals
from .text import ASCII_SEPARATORS, ascii_lower, count_words, let, split_words, window_hashes


def word_pairs(text: Column) -> Column:
    """A hash of each pair of neighbouring words of the normalised text, in order."""
    words = split_words(ascii_lower(text), ASCII_SEPARATORS)
    return let(words, lambda w: F.slice(window_hashes(w, 2), F.lit(1), F.greatest(F.size(w) - 1, F.lit(0))))


def template_table(spark: SparkSession, templates: list[tuple[str, str]], least: float) -> tuple[Column, Column]:
    """The templates as a constant array of ``licence, length, pairs, anchors, offsets``, and all their anchors.

    ``anchors`` are so many of the distinct pairs that a passage at least ``least`` similar
    holds one; long words come first, as they are rare in other texts.
    """
    numbers = lambda values: F.split(F.lit(",".join(map(str, values))), ",")
    texts = spark.createDataFrame(templates, "licence string, text string")
    words = split_words(ascii_lower(F.col("text")), ASCII_SEPARATORS)
    rows, every = [], set()
    for licence, words, pairs in texts.select("licence", words, word_pairs(F.col("text"))).collect():
        distinct = list(dict.fromkeys(pairs))
        seen = Counter(pairs)
        place = {pair: i for i, pair in reversed([*enumerate(pairs)])}
        distinct.sort(key=lambda p: (seen[p] > 1, -len(words[place[p]]) - len(words[place[p] + 1])))
        anchors = distinct[:len(distinct) - ceil(len(distinct) * least / (2 - least) - 1e-9) + 1]
        every.update(anchors)
        rows.append(F.struct(
            F.lit(licence).alias("licence"), F.lit(len(pairs)).alias("length"), numbers(distinct).cast("array<bigint>").alias("pairs"),
            numbers(anchors).cast("array<bigint>").alias("anchors"), numbers(place[p] for p in anchors).cast("array<int>").alias("offsets")))
    return F.array(*rows), numbers(sorted(every)).cast("array<bigint>")


def _words_of(text: Column, separator: str) -> Column:
    """``start, end`` in the word pairs of ``text`` for each part between separators."""
    counts = F.transform(F.split(text, separator), lambda part: count_words(part, ASCII_SEPARATORS))
    return let(counts, lambda n: let(running_totals(n), lambda before: F.transform(n, lambda size, i: F.struct(
        before[i].cast("int").alias("start"), (before[i] + size - 1).cast("int").alias("end")))))


def _packed(start: Column, end: Column) -> Column:
    """A passage as one number, as many numbers are told apart much faster than many structs."""
    return F.shiftleft(start.cast("long"), 32) + F.greatest(end, F.lit(0))


def matching_passages(pairs: Column, held: Column, parts: Column, templates: Column, least: float) -> Column:
    """``agree, licence, start, end, dice`` of each passage at least ``least`` similar to a template.

    ``agree`` is by how many more word pairs passage and template agree than differ.

    ``held`` are the anchors among ``pairs``.  Passages are the given ``parts`` of the text, and all places where anchors say that the template lies.
    """
    share = least / (2 - least)  # of a template's pairs that a similar passage holds

    def compare(template: Column) -> Column:
        size = F.size(template["pairs"])
        anchored = F.filter(F.transform(pairs, lambda p, i: F.struct(
            i.alias("at"), F.array_position(template["anchors"], p).cast("int").alias("anchor"))), lambda a: a["anchor"] > 0)
        begins = F.array_sort(F.array_distinct(F.transform(anchored, lambda a: a["at"] - F.get(template["offsets"], a["anchor"] - 1))))
        # Words put in or left out move the later anchors, so a passage may end where another anchor says.
        # They are whole numbers in order, so those within some distance are no more entries away.
        reach = F.floor(template["length"] / 2).cast("int")
        places = let(begins, lambda all_begins: F.flatten(F.transform(all_begins, lambda b, i: F.transform(
            F.filter(F.slice(all_begins, F.greatest(i - reach, F.lit(0)) + 1, 2 * reach + 1), lambda e: F.abs(e - b) <= reach),
            lambda e: _packed(F.greatest(b, F.lit(0)), F.least(e + template["length"], F.size(pairs)))))))
        spans = F.transform(F.array_distinct(F.concat(places, F.transform(parts, lambda s: _packed(s["start"], s["end"])))), lambda s: F.struct(
            F.shiftright(s, 32).cast("int").alias("start"), s.bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("end")))
        fitting = F.filter(spans, lambda s: s["end"] - s["start"] >= share * size)

        def scored(span: Column) -> Column:
            window = F.slice(pairs, span["start"] + 1, span["end"] - span["start"])
            counts = let(window, lambda w: F.struct(F.size(F.array_intersect(w, template["pairs"])).alias("common"),
                                                    (F.size(F.array_distinct(w)) + size).alias("both")))
            return let(counts, lambda n: F.struct(
                (3 * n["common"] - n["both"]).alias("agree"), template["licence"].alias("licence"), span["start"].alias("start"),
                span["end"].alias("end"), (2.0 * n["common"] / n["both"]).alias("dice")))
        return F.filter(F.transform(fitting, scored), lambda s: s["dice"] >= least)
    near = F.filter(templates, lambda t: (F.size(pairs) >= share * F.size(t["pairs"])) & F.arrays_overlap(t["anchors"], held)
                    & (F.size(F.array_intersect(t["pairs"], pairs)) >= share * F.size(t["pairs"])))
    return F.flatten(F.transform(near, compare))


def best_of_each_passage(found: Column) -> Column:
    """``found`` without what shares over half of the shorter passage with one that agrees better."""
    none = F.filter(found, lambda _: F.lit(False))

    def add(kept: Column, s: Column) -> Column:
        shared = lambda k: F.least(k["end"], s["end"]) - F.greatest(k["start"], s["start"])
        known = F.exists(kept, lambda k: 2 * shared(k) > F.least(k["end"] - k["start"], s["end"] - s["start"]))
        return F.when(known, kept).otherwise(F.concat(kept, F.array(s)))
    return F.aggregate(F.sort_array(found, asc=False), none, add)


def find_licences(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, licences, dice`` for every document: the names found, sorted, and the best similarity (0 if none)."""
    table, anchors = template_table(docs.sparkSession, templates, least)
    parts = F.concat(_words_of(F.col(text_col), "\n"), _words_of(F.col(text_col), r"\n[ \t\r]*\n"))

    def search(pairs: Column) -> Column:
        passages = let(F.array_intersect(pairs, anchors), lambda held: let(parts, lambda p: matching_passages(pairs, held, p, table, least)))
        return F.when(F.arrays_overlap(pairs, anchors), F.filter(let(passages, best_of_each_passage), lambda s: s["licence"] != ""))
    found = let(word_pairs(F.col(text_col)), search)
    return docs.select(F.col(id_col), found.alias("found")).select(
        id_col, F.coalesce(F.array_sort(F.array_distinct("found.licence")), F.array().cast("array<string>")).alias("licences"),
        F.coalesce(F.array_max("found.dice"), F.lit(0.0)).alias("dice"))
