"""Near-duplicate documents by SimHash fingerprints, found through Golay codewords.

A fingerprint has 64 bits: a bit is 1 if it is set in more than half of the hashes of the
text's word shingles.  Documents whose fingerprints differ in at most three bits are
linked, and linked documents form groups.

Finding the links.  The 64 bits are three segments of at most 23 bits.  Of three wrong
bits at most one segment can hold two, so in two of the segments the fingerprints differ
by at most one bit each.  The perfect Golay code puts every 23-bit word within three bits
of exactly one codeword.  If two words differ by one bit, the codeword nearest to the
first is within four bits of the second, and a word has at most six codewords that near.
So each fingerprint is stored under the nearest codewords of each pair of segments, looked
up under all near codewords of each pair, and every link is found.  Candidates are
verified by counting the bits that differ.

Crowded keys.  Keys under which very many fingerprints are stored would be compared pair
by pair.  Fingerprints that look one up are linked another way, whose work grows with
their number alone: two fingerprints differ in at most three bits exactly if some 64-bit
word is within one bit of the first and two bits of the second.  All fingerprints within
two bits of a word that has one within one bit are linked to that one.

Defined results: NULL and empty texts have fingerprint zero and are linked like any other;
repeated rows share a group; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F
from xxhash import xxh64_intdigest

from ..session import checkpointed, ship_package
from .components import connected_components

MAX_DISTANCE = 3
#: Fingerprints under one key from which shared neighbours link them at less cost.  A fingerprint has
#: 2,146 neighbours and meets those under 108 keys, and a shuffled row costs about ten compared pairs.
CROWDED = 200
#: Lowest bit and width of the segments; a shorter one is a 23-bit word whose other bits are zero.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: Generator polynomial of the binary Golay code, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011


def simhash(text: str | None, shingle: int = 3) -> int:
    """The fingerprint of one text, as a signed 64-bit number."""
    words = (text or "").encode().lower().split()  # on bytes, both know ASCII letters and white space only
    if 0 < len(words) < shingle:
        hashes = [xxh64_intdigest(b" ".join(words), 42)]
    else:
        runs = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        hashes = list(map(xxh64_intdigest, runs, repeat(42)))
    ones = np.zeros(64, np.int64)
    for part in np.array_split(np.array(hashes, np.uint64), len(hashes) // 10_000 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The 64-bit SimHash fingerprint of ``text`` as a bigint."""
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")
    return F.pandas_udf(prints, "bigint")(text)


def _remainder(word: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words, as polynomials over two elements, by the generator."""
    word = word.copy()
    for bit in range(22, 10, -1):
        word ^= np.where(word >> bit & 1, GENERATOR << bit - 11, 0)
    return word


@lru_cache(maxsize=1)
def near_codewords() -> np.ndarray:
    """For each of the 2048 remainders the error patterns of up to four bits that cause it, least bits first.

    Six columns; a remainder with a single pattern repeats it.
    """
    errors: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        patterns = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)], np.int64)
        for pattern, remainder in zip(patterns.tolist(), _remainder(patterns).tolist()):
            errors[remainder].append(pattern)
    return np.array([(e * 6)[:6] for e in errors], np.int64)


def codeword_keys(prints: np.ndarray) -> np.ndarray:
    """For each fingerprint and segment the index (12 bits) of the six nearest codewords, the nearest first."""
    out = []
    for low, width in SEGMENTS:
        word = prints >> low & (1 << width) - 1
        out.append((word[:, None] ^ near_codewords()[_remainder(word)]) >> 11)
    return np.stack(out, axis=1)


def _pair_keys(first: np.ndarray, second: np.ndarray, pair: int) -> np.ndarray:
    return (pair << 24 | first[:, :, None] << 12 | second[:, None, :]).reshape(len(first), -1)


def _keys(batches: Iterator[pd.DataFrame], near: int) -> Iterator[pd.DataFrame]:
    """Rows ``key, fp``: each fingerprint under the ``near`` nearest codewords of each pair of segments."""
    for batch in batches:
        for part in np.array_split(batch["fp"].to_numpy(np.int64), len(batch) // 2_000 + 1):
            codes = codeword_keys(part)[:, :, :near]
            for pair, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
                keys = np.sort(_pair_keys(codes[:, i], codes[:, j], pair), axis=1)
                fresh = np.ones(keys.shape, bool)
                fresh[:, 1:] = keys[:, 1:] != keys[:, :-1]
                yield pd.DataFrame({"key": keys[fresh], "fp": np.repeat(part, fresh.sum(1))})


def _ball(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Rows ``word, fp`` for every 64-bit word within ``radius`` bits of each fingerprint."""
    masks = np.array([sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(64), r)],
                     np.uint64).view(np.int64)
    for batch in batches:
        for part in np.array_split(batch["fp"].to_numpy(np.int64), len(batch) // 100 + 1):
            yield pd.DataFrame({"word": (part[:, None] ^ masks).ravel(), "fp": np.repeat(part, len(masks))})


def near_links(prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints (distinct, column ``fp``) at most three bits apart.

    ``crowded`` is the number of fingerprints stored under one key beyond which they are
    linked through shared neighbours; it decides the way and never the groups.
    """
    ship_package(prints.sparkSession)
    stored = prints.mapInPandas(lambda it: _keys(it, 1), "key bigint, fp bigint")
    asked = prints.mapInPandas(lambda it: _keys(it, 6), "key bigint, fp bigint")
    full = checkpointed(stored.groupBy("key").count().filter(F.col("count") > crowded).select("key"))
    if full.isEmpty():
        return _verified_links(stored, asked)
    members = checkpointed(asked.join(full, "key", "left_semi").select("fp").distinct())
    centres = (members.mapInPandas(lambda it: _ball(it, 1), "word bigint, fp bigint")
               .groupBy("word").agg(F.min("fp").alias("a")))
    shared = (members.mapInPandas(lambda it: _ball(it, 2), "word bigint, fp bigint")
              .join(centres, "word").select("a", F.col("fp").alias("b")).filter("a <> b").distinct())
    return _verified_links(stored.join(full, "key", "left_anti"), asked).union(shared)


def _verified_links(stored: DataFrame, asked: DataFrame) -> DataFrame:
    pairs = stored.withColumnRenamed("fp", "a").join(asked.withColumnRenamed("fp", "b"), "key")
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return pairs.filter((F.col("a") < F.col("b")) & (distance <= MAX_DISTANCE)).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id_col, fp, root`` for every document: its fingerprint and the first member of its group.

    ``root`` is a struct ``(unknown, id, fp, text_key)`` whose least value leads the group, so a
    NULL id leads only where no member has another; ``text_key`` is a hash of the member's text.
    """
    ship_package(docs.sparkSession)
    hashed = checkpointed(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("fp"),
                                      F.xxhash64(text_col).alias("text_key")))
    first = checkpointed(hashed.groupBy("fp").agg(
        F.min(F.struct(F.col("id").isNull().alias("unknown"), "id", "fp", "text_key")).alias("first")))
    links = near_links(first.select("fp"))
    one = first.select(F.col("fp").alias("a"), F.col("first").alias("x"))
    other = first.select(F.col("fp").alias("b"), F.col("first").alias("y"))
    groups = connected_components(links.join(one, "a").join(other, "b").select(F.col("x").alias("a"), F.col("y").alias("b")))
    roots = (first.join(groups, F.col("first") == F.col("node"), "left")
             .select("fp", F.coalesce("root", "first").alias("root")))
    return hashed.join(checkpointed(roots), "fp").select(F.col("id").alias(id_col), "fp", "root")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """The first document of each group of near duplicates, with the columns of ``docs`` as they are."""
    roots = near_duplicates(docs, id_col, text_col, shingle).select("root.*").distinct()
    key = [F.col("id").isNull().alias("k1"), F.xxhash64("id").alias("k2"), F.col("text_key").alias("k3")]
    packed = (docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"))
              .select("row", *key).join(roots.select(*key), ["k1", "k2", "k3"]))
    rank = F.row_number().over(Window.partitionBy("k1", "k2", "k3").orderBy("k1"))  # rows repeated as a whole
    return packed.withColumn("rank", rank).filter("rank = 1").select("row.*")
