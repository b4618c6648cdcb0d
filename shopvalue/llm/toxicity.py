"""Scores texts for toxicity with boosted trees over a few dense features.

The features are rates per word: words of a lexicon, the lexicon near a second-person
pronoun, capitals, exclamation marks, symbols and letters hidden behind digits or signs.
The lexicon holds the words that labelled toxic texts use much more often than others.
Isotonic regression turns the trees' output into a probability.

Lexicon and trees are fitted on at most ``max_rows`` labelled texts (each distinct text once);
all documents are scored.  Defined results: NULL is scored like an empty text; repeated rows
score alike; without labels of both kinds every score is 0; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, functions as F

from ..session import checkpointed
from .quality_rules import count_characters
from .text import count_words, let

#: Pronouns that address the reader, in the corpus languages.
SECOND_PERSON = "you your u ur du dich dein deine ihr sie tu toi ton vous votre usted eres tus".split()
#: What separates the words that are looked up in the lexicon.
NO_LETTERS = r"[^\p{L}]+"
FEATURES = ("hits", "hit_rate", "near_person", "capitals", "exclamations", "symbols", "hidden_letters")


@dataclass
class ToxicityModel:
    lexicon: list[str]
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel


def labelled_lexicon(labelled: DataFrame, max_words: int = 300) -> list[str]:
    """Words that toxic texts hold at least eight times as often as others (columns ``text, label``)."""
    words = F.array_distinct(F.split(F.lower("text"), NO_LETTERS))
    sizes = dict(labelled.groupBy("label").count().collect())
    counts = labelled.select("label", F.explode(words).alias("word")).filter(F.length("word") > 2).groupBy("word").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("all"))
    share = (F.col("toxic") + 0.5) / (sizes.get(1, 0) + 1)
    other = (F.col("all") - F.col("toxic") + 0.5) / (sizes.get(0, 0) + 1)
    found = counts.filter((F.col("toxic") >= 5) & (share > 8 * other)).orderBy(F.desc("toxic"), "word").limit(max_words)
    return [r["word"] for r in found.collect()]


def dense_features(text: Column, lexicon: list[str]) -> Column:
    """A struct with the fields :data:`FEATURES` of ``text``, which is never NULL."""
    in_lexicon = lambda word: word.isin(lexicon) if lexicon else F.lit(False)
    per_character = F.greatest(F.octet_length(text), F.lit(1))
    per_word = F.greatest(count_words(text), F.lit(1))
    capitals = F.octet_length(text) - F.octet_length(F.regexp_replace(text, "[A-Z]+", ""))
    hidden = F.regexp_count(text, F.lit(r"[A-Za-z][0-9@$*][A-Za-z]"))

    def rates(words: Column) -> Column:
        hits = F.filter(F.transform(words, lambda word, i: F.when(in_lexicon(word), i)), lambda i: i.isNotNull())
        return let(hits, lambda places: let(per_word, lambda n: F.struct(*(value.cast("double").alias(name) for name, value in zip(FEATURES, [
            F.least(F.size(places), F.lit(20)),
            F.size(places) / n,
            F.size(F.filter(places, lambda i: F.arrays_overlap(before(words, i), F.array(*map(F.lit, SECOND_PERSON))))) / n,
            capitals / per_character,
            count_characters(text, "!") / n,
            count_characters(text, "#*$%&|<>") / n,
            hidden / n])))))

    return let(F.split(F.lower(text), NO_LETTERS), rates)


def before(words: Column, i: Column, reach: int = 5) -> Column:
    """Up to ``reach`` of ``words`` before position ``i``, which counts from 0."""
    return F.slice(words, F.greatest(i - reach, F.lit(0)) + 1, F.least(i, F.lit(reach)))


def _with_vector(df: DataFrame, text: Column, lexicon: list[str]) -> DataFrame:
    """``df`` with the vector ``features`` of its column ``text``."""
    rates = df.withColumn("rates", dense_features(text, lexicon)).select(*df.columns, "rates.*")
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rates)


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_rows: int = 20_000) -> DataFrame:
    """``text, label`` of the documents that ``labels`` (one row ``id_col, label`` per id) names.

    Beyond ``max_rows`` labels about so many are taken, by the hash of their id.  They are few
    enough to broadcast, so the documents stay where they are.
    """
    total = max(labels.count(), 1)
    taken = labels.filter(F.pmod(F.xxhash64(id_col), F.lit(total)) < max_rows).select(id_col, "label")
    return docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(taken), id_col).select("text", "label")


def fit(labelled: DataFrame, max_rows: int = 20_000) -> ToxicityModel | None:
    """Fits on ``text, label`` (0 or 1); None if one of the two labels is missing.

    A fifth of the texts, chosen by their hash, calibrates the trees fitted on the others.
    """
    texts = labelled.filter("label in (0, 1)").groupBy(F.coalesce("text", F.lit("")).alias("text")).agg(F.max("label").alias("label"))
    texts = checkpointed(texts)
    sample = texts.sample(min(1.0, max_rows / max(texts.count(), 1)), seed=5)
    sample = sample.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(5)))
    if sample.filter("part > 0").select("label").distinct().count() < 2:
        return None
    lexicon = labelled_lexicon(sample.filter("part > 0"))
    rows = checkpointed(_with_vector(sample.withColumn("label", F.col("label").cast("double")), F.col("text"), lexicon)
                        .select("part", "label", "features"))
    trees = GBTClassifier(maxIter=20, maxDepth=4, seed=5).fit(rows.filter("part > 0"))
    held = rows.filter("part = 0") if rows.filter("part = 0").head(1) else rows
    scored = trees.transform(held).select("label", vector_to_array("probability")[1].alias("raw"))
    alike = scored.groupBy("raw").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("texts"))  # many share a score
    return ToxicityModel(lexicon, trees, IsotonicRegression(featuresCol="raw", weightCol="texts").fit(alike))


def score(docs: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score`` for every document, from 0 to 1."""
    if model is None:
        return docs.select(F.col(id_col), F.lit(0.0).alias("score"))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = model.trees.transform(_with_vector(texts, F.col("text"), model.lexicon))
    found = model.calibration.transform(rows.select("id", vector_to_array("probability")[1].alias("raw")))
    return found.select(F.col("id").alias(id_col), F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")).alias("score"))
