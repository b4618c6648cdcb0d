"""The corpus operators applied to the tables of one folder, one function per query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from . import (byte_bpe, decontaminate, licences, personal_data, pieces, quality_rules, resampling, simhash, token_counts, toxicity,
               url_filter, vector_codes)
from ..session import checkpointed
from .text import broadcast_if_small

#: What is decided about whole sites and sections of the crawl.
SITE_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether the quality rules keep it."""
    return quality_rules.quality_report(table(spark, tables_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the words it shares with benchmark texts, and a digest of these texts' ids."""
    found = decontaminate.contamination_report(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id of its group of near duplicates."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        F.col("root.id").alias("component_id"))


def count_document_tokens(spark: SparkSession, tables_dir: str, limit: int = 512) -> DataFrame:
    """Tokens of every document, and how many characters fit into ``limit`` tokens; reads ``$TOKENIZER_DIR``."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = token_counts.count_tokens(table(spark, tables_dir, "documents"), file, limit)
    return found.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "n_fit")


def encode_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document and whether decoding restores its text; reads ``$TOKENIZER_DIR``."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_documents(table(spark, tables_dir, "documents"), file)


def find_document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names."""
    return licences.find_licences(table(spark, tables_dir, "documents"))


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the site rules, or else the URL's template, allow every page."""
    return url_filter.judge_urls(table(spark, tables_dir, "pages"), SITE_RULES)


def select_like_good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draws as large a share of all documents as is labelled good, preferring those like the good ones."""
    labels = table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = labels.agg(F.avg("quality")).first()[0] or 0.0
    good = checkpointed(labels.filter("quality = 1").select("doc_id", F.lit(True).alias("good")))
    docs = table(spark, tables_dir, "documents").select("doc_id", "text").join(broadcast_if_small(good), "doc_id", "left")
    return resampling.resample(docs, F.col("good"), share)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from two thirds of the labels."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))
    docs = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").filter(~held_out).groupBy("doc_id").agg(F.max("toxic").alias("label"))
    model = toxicity.fit(toxicity.labelled_texts(docs, labels))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    found = personal_data.span_report(table(spark, tables_dir, "documents"))
    kinds = list(personal_data.KINDS)
    order = F.array(*map(F.lit, [*kinds, *personal_data.CANDIDATES]))
    places = F.array_sort(F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("places", lambda s: s["rank"] <= len(kinds))
    count = lambda kind: F.size(F.filter("places", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", places.alias("places")).select(
        "doc_id", *map(count, kinds), F.sha2(listed(base), 256).alias("base_sha256"), listed("places").alias("spans"),
        F.size("places").cast("long").alias("n_spans"))


def encode_byte_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many byte-level BPE tokens every document has, with digests of its token ids and of the bytes
    that they decode to; reads ``$TOKENIZER_DIR``."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(table(spark, tables_dir, "documents"), file), file)
    return decoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("data", 256).alias("decoded_sha256"))


def compress_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A code of eight bytes for every embedding, with its squared error, the error of its label and a
    digest of the codebooks."""
    coded, codebooks = vector_codes.compress(table(spark, tables_dir, "embeddings"), "label")
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, x: total + x)
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    found = coded.select("vec_id", "label", code.alias("code"), error.alias("error"))
    by_label = checkpointed(found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    text = ",".join(str(x) for part in codebooks for entry in part for x in entry)
    return found.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.sha2(F.lit(text), 256).alias("codebooks_sha256"))
