"""Exact token counts of texts and of their prefixes, for a byte-level BPE tokenizer.

The tokenizer splits a text into chunks and merges the bytes of each chunk by rank.  The
last token of a chunk's prefix follows from shorter prefixes: it is the one token that ends
the prefix and stays apart from the last token before it.  So one pass over a chunk gives
the token count of each of its prefixes, and these counts answer how long a text is and
where it must be cut to fit a budget, without encoding it again.

Defined results: NULL is counted like an empty text, which has no tokens; repeated rows are
counted alike; an empty table gives an empty result.
"""

from __future__ import annotations

import json
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, functions as F

from ..session import ship_package
from .bpe import PrefixTokens

#: How byte-level BPE tokenizers split a text into chunks.
CHUNKS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
          r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Chunks that exist only as a whole: a part of one is split in another way.
CONTRACTIONS = {"'s", "'t", "'re", "'ve", "'m", "'ll", "'d"}
#: Chunks remembered by a worker; beyond that it starts anew.
REMEMBERED = 1_000_000


def _byte_of_symbol() -> dict[str, str]:
    """Vocabulary files write printable bytes as themselves and the others as the characters from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = sorted(set(range(256)) - set(plain))
    return {chr(b): chr(b) for b in plain} | {chr(256 + i): chr(b) for i, b in enumerate(rest)}


class PrefixCounter:
    """Token counts of every prefix of a chunk, for the tokenizer in ``definition`` (the JSON file's content)."""

    def __init__(self, definition: bytes):
        spec = json.loads(definition)
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("only byte-level tokenizers without normalisation and added spaces are supported")
        table = _byte_of_symbol()
        raw = lambda symbols: "".join(table[c] for c in symbols)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        ranks = {(raw(a), raw(b)): i for i, (a, b) in enumerate(merges)}
        tokens = dict.fromkeys([*map(chr, range(256)), *(a + b for a, b in ranks)])
        self.tokens = PrefixTokens(list(tokens), lambda a, b: ranks.get((a, b)))
        self.sizes = [*map(len, tokens)]
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.split = regex.compile(CHUNKS).findall
        self.known: dict[str, int] = {}

    def prefix_counts(self, chunk: str) -> list[int]:
        """Token counts of the first 0, 1, 2, ... bytes of ``chunk``."""
        counts, sizes = [0], self.sizes
        for end, token in enumerate(self.tokens.last_tokens(chunk.encode().decode("latin-1"))[1:], 1):
            counts.append(counts[end - sizes[token]] + 1)
        return counts

    def _count(self, chunk: str) -> int:
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        found = self.prefix_counts(chunk)[-1]
        if len(chunk) < 100:
            self.known[chunk] = found
        return found

    def chunks(self, text: str) -> list[tuple[str, bool]]:
        """The chunks of ``text`` in order; true marks special tokens, which count as one."""
        if not self.special or not self.special.search(text):
            return [(c, False) for c in self.split(text)]
        plain, special = self.special.split(text), [*self.special.findall(text), None]
        return [x for p, s in zip(plain, special) for x in [*((c, False) for c in self.split(p)), *([(s, True)] if s else [])]]

    def count(self, text: str, limit: int) -> tuple[int, int]:
        """Tokens of ``text``, and characters of its longest prefix that has at most ``limit`` tokens."""
        if self.special and self.special.search(text):
            chunks = self.chunks(text)
            counts = [1 if special else self._count(c) for c, special in chunks]
        else:
            chunks, known = self.split(text), self.known
            counts = [known[c] if c in known else self._count(c) for c in chunks]
        total = sum(counts)
        if total <= limit:
            return total, len(text)
        left, length = limit, 0
        for chunk, n in zip(chunks, counts):
            chunk, special = chunk if isinstance(chunk, tuple) else (chunk, False)
            if n > left:
                return total, length + (0 if special or chunk in CONTRACTIONS else self._fit(chunk, left))
            left, length = left - n, length + len(chunk)
        return total, length

    def _fit(self, chunk: str, limit: int) -> int:
        counts, size, best = self.prefix_counts(chunk), 0, 0
        for i, character in enumerate(chunk, 1):
            size += len(character.encode())
            best = i if counts[size] <= limit else best
        return best


@lru_cache(maxsize=2)
def _counter(definition: bytes) -> PrefixCounter:
    return PrefixCounter(definition)


def token_counts(text: Column, definition, limit: int) -> Column:
    """``n_tokens, n_fit`` of each text; ``definition`` is a broadcast tokenizer file.

    ``n_fit`` is the number of characters of the longest prefix with at most ``limit`` tokens.
    """
    def count(texts: pd.Series) -> pd.DataFrame:
        counter = _counter(definition.value)
        return pd.DataFrame([counter.count(t or "", limit) for t in texts], columns=["n_tokens", "n_fit"], dtype="int64")
    return F.pandas_udf(count, "n_tokens bigint, n_fit bigint")(text)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_bytes, n_tokens, n_fit`` for every document; the file is read by the driver and broadcast."""
    ship_package(docs.sparkSession)
    with open(tokenizer_file, "rb") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    size = F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)).cast("long")
    return (docs.select(F.col(id_col), size.alias("n_bytes"), token_counts(F.col(text_col), definition, limit).alias("found"))
            .select(id_col, "n_bytes", "found.n_tokens", "found.n_fit"))
