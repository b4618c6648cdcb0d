"""Prepares a document corpus for language-model training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and works on what the stage before it kept;
its result is written as Parquet and read again, so a later failure repeats one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopvalue.llm import decontaminate, personal_data, pieces, quality_rules, simhash
from shopvalue.llm.queries import table
from shopvalue.session import StepTables


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that no quality rule rejects."""
    return quality_rules.filter_by_rules(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that share no passage with a benchmark text."""
    return decontaminate.remove_contaminated(docs, table(spark, tables_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by their kind."""
    return personal_data.mask_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The ids that the SentencePiece model in ``$TOKENIZER_DIR`` gives every document."""
    return pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the last stage's table stays in the session's shared work folder."""
    docs, tables = table(spark, tables_dir, "documents"), StepTables(spark, "corpus")
    for _, stage in STAGES:
        docs = tables.write(stage(spark, docs, tables_dir))
    return docs
