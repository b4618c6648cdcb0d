"""Finds and masks personal data in texts.

Generous patterns propose spans, which may overlap.  Spans of a plain kind (:data:`KINDS`)
that pass its check are always taken.  Of the others, boosted trees over the format and the
surroundings select those that look like personal data or a secret; the least score that
counts is the one from which held-out spans reach the wanted precision.  Spans that overlap a
plain one have no part in that, as the score doesn't decide about them.

The trees learn from spans whose nature is known: those of a plain kind, and long codes that
are assigned to a key, token, secret or password.  No feature says whether a code is assigned, so
the trees judge it by its characters and the words before it, and also find secrets that are
mentioned in other ways.  All texts are searched for them, and spans
with the same features are counted together; of each nature and kind the trees are fitted on
about ``max_rows`` of these counts at most.  They become column expressions, so that texts are searched
where they lie.

Defined results: NULL and empty texts hold no spans; repeated rows are searched alike; without
spans of both natures to learn from, only plain kinds are found; an empty table gives an empty
result.  Positions count code points, from 0, the end exclusive.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, functions as F

from ..session import checkpointed
from .text import let

NAME, HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
#: Patterns of the plain kinds.  A match may start only where an earlier start is ruled out.
KINDS = {
    "email": rf"(?:\G|(?<!{NAME})){NAME}++@{HOST}++(?:\.{HOST}++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Patterns of further candidates.
CANDIDATES = {
    "number": r"(?<![0-9+(])\(?[0-9][\x20().0-9-]{5,}[0-9]",
    "secret": r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{20,}+",
}
BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
FEATURES = ("length", "digits", "letters", "separators", "grouped", "named_secret", "named_contact", "luhn")


def running_totals(lengths: Column, block: int = 256) -> Column:
    """For each position of ``lengths`` the sum of what is before it; sums of whole blocks are made once."""
    add = lambda a, b: a + b
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(lengths) / block).cast("int")),
                         lambda b: F.aggregate(F.slice(lengths, b * block + 1, F.lit(block)), F.lit(0), add))
    return let(blocks, lambda sums: F.transform(lengths, lambda _, i: F.aggregate(F.slice(
        sums, F.lit(1), F.floor(i / block).cast("int")), F.lit(0), add) + F.aggregate(F.slice(
            lengths, i - i % block + 1, i % block), F.lit(0), add)))


def find(text: Column, kind: str, pattern: str) -> Column:
    """``start, end, kind, value, before`` of each match; ``before`` holds up to 30 characters in front of it."""
    def located(values: Column) -> Column:
        def place(gaps: Column) -> Column:
            lengths = F.transform(values, lambda v, i: F.char_length(gaps[i]) + F.char_length(v))
            return let(let(lengths, lambda x: running_totals(x)), lambda totals: F.transform(values, lambda v, i: F.struct(
                (totals[i] + F.char_length(gaps[i])).alias("start"),
                (totals[i] + F.char_length(gaps[i]) + F.char_length(v)).alias("end"),
                F.lit(kind).alias("kind"), v.alias("value"), F.right(gaps[i], F.lit(30)).alias("before"))))
        none = F.array().cast("array<struct<start:int,end:int,kind:string,value:string,before:string>>")
        return F.when(F.size(values) > 0, let(F.split(text, pattern), place)).otherwise(none)
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)


def passes_luhn(digits: Column) -> Column:
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(places, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(span: Column) -> Column:
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    return (F.when(span["kind"] == "ip", span["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
            .when(span["kind"] == "card", F.when(F.length(digits).between(14, 19), passes_luhn(digits)).otherwise(False))
            .when(span["kind"] == "phone", F.length(digits).between(10, 15)).otherwise(True))


def plain_spans(text: Column) -> Column:
    """The valid spans of :data:`KINDS`."""
    return F.concat(*(F.filter(find(text, kind, pattern), _valid) for kind, pattern in KINDS.items()))


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def _features(span: Column) -> list[Column]:
    value, before = span["value"], span["before"]
    number = F.regexp_replace(value, "[^0-9]", "")
    digits, letters = F.length(number), F.length(F.regexp_replace(value, "[^A-Za-z]", ""))
    flags = (~value.rlike(r"^[0-9]+$"), before.rlike(r"(?i)key|token|secret|passw|auth"), before.rlike(r"(?i)tel|phone|call|fax|mobil|card|account"),
             F.when(digits.between(12, 19), passes_luhn(number)).otherwise(False))
    return [c.cast("double") for c in (F.length(value), digits, letters, F.length(value) - digits - letters, *flags)]


@dataclass
class Selector:
    """Boosted trees as text, and the least score of a selected span."""

    trees: str
    threshold: float

    def score(self, features: Column) -> Column:
        """The sum of the trees' predictions for an array of features."""
        total = F.lit(0.0)
        for weight, tree in re.findall(r"\(weight ([-\d.E]+)\):\n(.*?)(?=\n  Tree|\Z)", self.trees, re.S):
            total = total + float(weight) * _tree(iter(tree.strip().splitlines()), features)
        return total


def _tree(lines, features: Column) -> Column:
    line = next(lines).strip()
    if line.startswith("Predict"):
        return F.lit(float(line.split()[1]))
    number, bound = re.search(r"feature (\d+) <= ([-\d.E]+)", line).groups()
    low = _tree(lines, features)
    next(lines)  # the line that says "Else"
    return F.when(features[int(number)] <= float(bound), low).otherwise(_tree(lines, features))


def _other_candidates(text: Column) -> Column:
    return F.concat(*(find(text, kind, pattern) for kind, pattern in CANDIDATES.items()))


def fit_selector(docs: DataFrame, text_col: str = "text", max_rows: int = 20_000, precision: float = 0.95) -> Selector | None:
    """Fits the trees on the spans of all ``docs``; None if they lack one of the two natures."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(let(plain_spans(text), lambda plain: F.transform(
        F.concat(plain, _other_candidates(text)), lambda s: F.struct(s.alias("span"), _overlaps(s, plain).alias("plain")))).alias("all"))
    span = F.col("s.span")
    secret = ((span["kind"] == "secret") & span["before"].rlike(r"(?i)(key|token|secret|passw\w*)\s*[=:]\s*[\"']?$")
              & span["value"].rlike("[0-9]") & span["value"].rlike("[A-Za-z]"))
    rows = found.select(F.explode("all").alias("s")).select(
        (F.col("s.plain") | secret).cast("double").alias("label"), F.col("s.plain").alias("plain"), span["kind"].alias("kind"),
        F.pmod(F.xxhash64("s"), F.lit(4)).alias("part"), *(c.alias(n) for n, c in zip(FEATURES, _features(span))))
    alike = rows.groupBy("label", "plain", "kind", F.least("part", F.lit(1)).alias("part"), *FEATURES).agg(F.count("*").alias("n"))
    alike = checkpointed(alike.withColumn("group", F.concat_ws(" ", "label", "plain", "kind")))
    known = alike.filter("part > 0")
    groups = known.groupBy("group", "label").agg(F.count("*").alias("rows"), F.sum("n").alias("spans")).collect()  # a few natures and kinds
    if len({g["label"] for g in groups}) < 2:
        return None
    # Each group weighs the same, so that rare secrets count beside many addresses.
    weight = reduce(lambda w, g: F.when(F.col("group") == g["group"], F.col("n") * 1000.0 / g["spans"]).otherwise(w), groups, F.lit(0.0))
    sample = known.withColumn("weight", weight).sampleBy("group", {g["group"]: min(1.0, max_rows / g["rows"]) for g in groups}, seed=3)
    sample = checkpointed(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(sample).select("features", "label", "weight"))
    if sample.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=3, weightCol="weight").fit(sample)
    selector = Selector(model.toDebugString, float("inf"))
    held = alike.filter("part = 0 and not plain").select("label", "n", F.round(selector.score(F.array(*FEATURES)), 6).alias("score"))
    right = total = 0
    for score, good, n in held.groupBy("score").agg(F.sum(F.col("label") * F.col("n")), F.sum("n")).orderBy(F.desc("score")).collect():  # one row per set of leaves
        right, total = right + good, total + n
        if right >= precision * total:
            selector.threshold = score - 1e-6
    return selector


def find_spans(text: Column, selector: Selector | None) -> Column:
    """All spans of ``text`` (never NULL), plain ones first, then selected ones that overlap none of them."""
    if selector is None:
        return plain_spans(text)

    def more(plain: Column) -> Column:
        score = lambda s: let(F.array(*_features(s)), selector.score)
        return F.concat(plain, F.filter(_other_candidates(text), lambda s: ~_overlaps(s, plain) & (score(s) >= selector.threshold)))
    return let(plain_spans(text), more)


def mask(text: Column, spans: Column) -> Column:
    """``text`` with its spans replaced by their kinds in brackets; overlapping spans become one."""
    places = lambda spans: F.array_sort(F.transform(spans, lambda s: F.struct(*(s[c].alias(c) for c in ("start", "end", "kind")))))
    begin = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, s: Column) -> Column:
        fresh = F.concat(done["parts"], F.array(F.substring(text, done["end"] + 1, s["start"] - done["end"]), F.concat(F.lit("["), s["kind"], F.lit("]"))))
        return F.struct(F.greatest(done["end"], s["end"]).alias("end"), F.when(s["start"] >= done["end"], fresh).otherwise(done["parts"]).alias("parts"))

    end = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["end"] + 1, F.char_length(text)))
    return let(spans, lambda s: F.when(F.size(s) > 0, F.aggregate(places(s), begin, step, end)).otherwise(text))


def mask_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data masked in ``text_col``; NULL stays NULL."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    masked = mask(text, find_spans(text, fit_selector(docs, text_col)))
    return docs.withColumn(text_col, F.when(F.col(text_col).isNotNull(), masked))


def span_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, spans`` for every document: ``start, end, kind, value, before``."""
    selector = fit_selector(docs, text_col)
    return docs.select(F.col(id_col), find_spans(F.coalesce(F.col(text_col), F.lit("")), selector).alias("spans"))
