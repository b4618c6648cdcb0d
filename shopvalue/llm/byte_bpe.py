"""Encodes texts with a byte-level BPE vocabulary by replaying its merges over many words at once.

A worker takes a slice of documents as one corpus.  The bytes of all words that it doesn't know
yet stand in one row of tokens, and an inverted index lists, for each merge, the positions where
its pair of tokens stands.  The merges are applied in the order of their ranks.  Each one visits
only the positions listed for it, joins the two tokens there and lists the new pairs with the
tokens on either side.  The documents are then put together from their words.

Defined results: NULL is encoded like an empty text, which has no tokens; repeated rows are
encoded alike; a text of any length is encoded whole; an empty table gives an empty result;
columns besides the id and the text, whatever their names, are left out.
"""

from __future__ import annotations

import base64
import gc
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from ..session import ship_package
from .slices import KnownWords, id_lists, small_slices
from .token_counts import CHUNKS

#: The same split of Latin-1 texts, for the faster standard module: white space, letters and digits are listed.
BLANK, LETTER, DIGIT = r"\t-\r \x85\xa0", "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾"
LATIN_CHUNKS = (f" ?[{LETTER}]+|'(?:[stmd]|re|ve|ll)| ?[{DIGIT}]+| ?[^{BLANK}{LETTER}{DIGIT}]+"
                f"|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")
#: Bytes of the words whose merges are replayed together.
REPLAYED_BYTES = 250_000


class MergeReplay:
    """Encodes words with ``ranks``, which give each token's bytes its id; lower ids are merged first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.end = ranks, max(ranks.values()) + 1  # the end of a word is a token that never merges
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        #: What a token merges into, by the token after it and by the token before it.
        self.with_next: dict[int, dict[int, int]] = {}
        self.with_last: dict[int, dict[int, int]] = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                if (left := ranks.get(token[:i])) is not None and (right := ranks.get(token[i:])) is not None:
                    self.with_next.setdefault(left, {})[right] = self.with_last.setdefault(right, {})[left] = rank
        #: The merge of each pair of bytes, or -1.
        self.byte_pairs = np.array([[ranks.get(bytes([a, b]), -1) for b in range(256)] for a in range(256)])

    def encode(self, words: list[bytes]) -> Iterator[bytes]:
        """The 32-bit token ids of each word; a word that is a token itself stays whole."""
        group, size = [], 0
        for word in words:
            if group and size + len(word) > REPLAYED_BYTES:
                yield from self._encode(group)
                group, size = [], 0
            group.append(word)
            size += len(word) + 1
        yield from self._encode(group)

    def _encode(self, words: list[bytes]) -> Iterator[bytes]:
        split = [word for word in words if word not in self.ranks]
        merged = iter(self._replay(split))
        for word in words:
            yield np.int32(self.ranks[word]).tobytes() if word in self.ranks else next(merged)

    def _replay(self, words: list[bytes]) -> list[bytes]:
        if not words:
            return []
        ends = np.cumsum([len(word) + 1 for word in words]) - 1
        raw = np.frombuffer(b"\0".join([*words, b""]), np.uint8)
        row = self.bytes[raw]
        row[ends] = self.end
        tokens = row.tolist()
        before, after = list(range(-1, len(tokens) - 1)), list(range(1, len(tokens) + 1))
        none: dict[int, int] = {}
        #: The merge that takes each token and the one after it, or -1, and where each merge applies.
        first = np.append(self.byte_pairs[raw[:-1], raw[1:]], -1)
        first[ends] = first[ends - 1] = -1
        merge, order = first.tolist(), np.argsort(first, kind="stable")
        ranks, starts = np.unique(first[order], return_index=True)
        places = {rank: part.tolist() for rank, part in zip(ranks.tolist(), np.split(order, starts[1:])) if rank >= 0}
        waiting = list(places)
        heapify(waiting)
        while waiting:
            rank = heappop(waiting)
            listed = places.pop(rank)
            listed.sort()
            with_next, with_last = self.with_next.get(rank, none), self.with_last.get(rank, none)
            for number, left in enumerate(listed, 1):
                if merge[left] != rank:
                    continue  # an earlier merge has taken one of the two
                last, right = before[left], after[left]
                after[left] = following = after[right]
                before[following] = left
                tokens[left], tokens[right], merge[right] = rank, self.end, -1
                merge[left] = new = with_next.get(tokens[following], -1)
                if new >= 0:
                    if new in places:
                        places[new].append(left)
                    else:
                        places[new] = [left]
                        heappush(waiting, new)
                merge[last] = new = with_last.get(tokens[last], -1)
                if new >= 0:
                    if new in places:
                        places[new].append(last)
                    else:
                        places[new] = [last]
                        heappush(waiting, new)
                if waiting and waiting[0] < rank:  # a new pair comes before what is left of this merge
                    places[rank] = listed[number:] + places.get(rank, [])
                    heappush(waiting, rank)
                    break
        row = np.array(tokens, np.int32)
        kept = row != self.end
        stops = np.cumsum(kept)[ends].tolist()
        found = row[kept]
        return [found[start:stop].tobytes() for start, stop in zip([0, *stops], stops)]


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The tokens of a rank file and their ids."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class Encoder:
    """Encodes texts with the rank file in ``content``."""

    def __init__(self, content: bytes):
        self.replay = MergeReplay(read_ranks(content))
        self.split_any, self.split_latin = regex.compile(CHUNKS).findall, re.compile(LATIN_CHUNKS).findall
        self.known = KnownWords()

    def split(self, text: str) -> list[str]:
        """The words of ``text``; merges never cross their borders."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.split_any(text)
        return self.split_latin(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The 32-bit token ids of each text."""
        split, known = [self.split(text) for text in texts], self.known
        known.make_room()
        new = list(set().union(*split).difference(known))
        for word, ids in zip(new, self.replay.encode([word.encode() for word in new])):
            known.remember(word, ids)
        return [b"".join(map(known.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def _encoder(content: bytes) -> Encoder:
    encoder = Encoder(content)
    gc.freeze()  # the tables stay, so the garbage collector needn't visit them again and again
    return encoder


@lru_cache(maxsize=2)
def _token_bytes(content: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(content).items()}


def _broadcast_ranks(df: DataFrame, rank_file: str):
    """The content of ``rank_file``, read by the driver."""
    ship_package(df.sparkSession)
    with open(rank_file, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, tokens`` with the token ids of every document; special tokens in a text are ordinary text."""
    ranks = _broadcast_ranks(docs, rank_file)

    def encode(batches):
        encoder = _encoder(ranks.value)
        for batch in small_slices(batches):
            found = encoder.encode([text or "" for text in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), id_lists(found)], [id_col, "tokens"])

    schema = StructType().add(id_col, docs.schema[id_col].dataType).add("tokens", ArrayType(IntegerType()))
    return docs.select(id_col, text_col).mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, rank_file: str, id_col: str = "doc_id", tokens_col: str = "tokens") -> DataFrame:
    """``id_col, tokens, data`` with the bytes that the token ids stand for; none for NULL."""
    ranks = _broadcast_ranks(encoded, rank_file)

    def decode(batches):
        token = _token_bytes(ranks.value).__getitem__
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                data = [b"".join(map(token, ids.values.to_pylist())) if ids.is_valid else b"" for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(data, pa.binary())], [id_col, "tokens", "data"])

    schema = StructType().add(id_col, encoded.schema[id_col].dataType).add("tokens", ArrayType(IntegerType())).add("data", BinaryType())
    return encoded.select(id_col, tokens_col).mapInArrow(decode, schema)
