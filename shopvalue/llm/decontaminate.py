"""Removes training documents that contain passages of an evaluation benchmark.

Benchmark texts are normalised to lower-case words and cut into windows of consecutive
words.  The hashes of these windows are broadcast; every window of every training document
is looked up among them, and a hit counts only if the words themselves are equal.  With more
windows than can be broadcast, the hashes of both sides are shuffled instead, and only documents
with an equal hash are read again to compare words.

Defined results: NULL and empty texts have no words and are never hit; a benchmark text
shorter than a window is one window as a whole; repeated rows are judged alike; an empty
table on either side gives no hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..session import checkpointed
from .text import ASCII_SEPARATORS, ascii_lower, broadcast_if_small, count_words, let, row_keys, split_words, window_hashes

#: Consecutive words that must agree.
WINDOW = 10
#: Windows that are broadcast at most, some 200 bytes each; those of larger benchmarks are joined by shuffling.
BROADCAST_ROWS = 500_000


def normalised(text: Column) -> Column:
    return ascii_lower(F.coalesce(text, F.lit("")))


def benchmark_windows(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text", size: int = WINDOW) -> DataFrame:
    """``hash, window, item``: the windows of every benchmark text, each once per item."""
    def cut(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (size - 1), F.lit(1)))
        return F.when(F.size(words) > 0, F.transform(starts, lambda i: F.slice(words, i, size)))
    words = split_words(normalised(F.col(text_col)), ASCII_SEPARATORS)
    return (benchmark.select(F.col(item_col).cast("string").alias("item"), F.explode(let(words, cut)).alias("window"))
            .select(let(F.col("window"), lambda w: window_hashes(w, size)[0]).alias("hash"), "window", "item").distinct())


def find_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              item_col: str = "item_id", benchmark_text_col: str = "text", size: int = WINDOW) -> DataFrame:
    """``id_key, text_key, n_hit, items`` for every document that contains a benchmark window.

    ``n_hit`` counts the document's words inside such windows; ``items`` holds the benchmark
    ids, as strings.  The keys are those of :func:`~shopvalue.llm.text.row_keys`.
    """
    table = checkpointed(benchmark_windows(benchmark, item_col, benchmark_text_col, size))
    sizes = sorted(r[0] for r in table.select(F.size("window")).distinct().collect())  # at most ``size`` values
    lookups = let(F.col("words"), lambda words: F.concat(*(window_hashes(words, n) for n in sizes or [size])))
    # an empty string before or after the words does no harm: no window holds one
    words = F.split(normalised(F.col(text_col)), ASCII_SEPARATORS)
    keys = ["id_key", "text_key"]
    worded = docs.select(*row_keys(F.col(id_col), F.col(text_col)), words.alias("words"))
    asked = worded.select("*", F.posexplode(lookups).alias("at", "hash"))
    if table.count() <= BROADCAST_ROWS:
        candidates = asked.join(F.broadcast(table), "hash")
    else:
        alike = asked.select(*keys, "at", "hash").join(table, "hash").groupBy(*keys).agg(
            F.collect_set(F.struct("at", "window", "item")).alias("alike"))
        candidates = worded.join(alike, keys).select(*keys, "words", F.inline("alike"))
    start = F.pmod("at", F.size("words")) + 1  # one run over the words for each size
    found = candidates.filter(F.slice("words", start, F.size("window")) == F.col("window")).select(
        *keys, start.alias("start"), F.size("window").alias("size"), "item")
    covered = F.flatten(F.transform("places", lambda p: F.sequence(p["start"], p["start"] + p["size"] - 1)))
    return (found.groupBy("id_key", "text_key")
            .agg(F.collect_set(F.struct("start", "size")).alias("places"), F.collect_set("item").alias("items"))
            .select("id_key", "text_key", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"), "items"))


def contamination_report(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         **benchmark_options) -> DataFrame:
    """``id_col, n_words, n_hit, items`` for every document; ``items`` is empty without a hit."""
    keys = ["id_key", "text_key"]
    words = docs.select(F.col(id_col), *row_keys(F.col(id_col), F.col(text_col)),
                        count_words(normalised(F.col(text_col)), ASCII_SEPARATORS).cast("long").alias("n_words"))
    hits = find_hits(docs, benchmark, id_col, text_col, **benchmark_options)
    return words.join(hits, keys, "left").select(
        id_col, "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        **benchmark_options) -> DataFrame:
    """The documents without a benchmark window, with their columns as they are."""
    hits = checkpointed(find_hits(docs, benchmark, id_col, text_col, **benchmark_options).select("id_key", "text_key"))
    packed = docs.select(F.struct("*").alias("row"), *row_keys(F.col(id_col), F.col(text_col)))
    return packed.join(broadcast_if_small(hits), ["id_key", "text_key"], "left_anti").select("row.*")
