"""Encodes texts into the pieces of a SentencePiece model and decodes them again.

An Aho-Corasick automaton over all pieces runs once over the text.  At each position its
output links name every piece that ends there, and the segmentation up to that position is
extended by the best of them:

* in a unigram model, by the piece with the best sum of scores (Viterbi);
* in a BPE model the scores are the order of merges, so sums mean nothing.  The best piece
  is the one that merging would leave apart from the piece before it; there is exactly one.

Characters without a piece become byte pieces.  Results equal those of the library.

Defined results: NULL is encoded like an empty text, which has no pieces; repeated rows are
encoded alike; a text of any length is encoded whole; an empty table gives an empty result;
columns besides the id and the text, whatever their names, are left out.
"""

from __future__ import annotations

import gc
import re
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructType
from sentencepiece import SentencePieceProcessor

from ..session import ship_package
from .bpe import PrefixTokens
from .slices import KnownWords, id_lists, small_slices

SPACE = "▁"


class Segmenter:
    """Best segmentation of a text into ``scores``' pieces; ``merges`` tells BPE models from unigram models."""

    def __init__(self, scores: dict[str, float], merges: bool):
        self.scores = scores
        self.alphabet = {c for piece in scores for c in piece}
        self.pieces = [*scores, *(self.alphabet - scores.keys())]
        self.merging = PrefixTokens(self.pieces, lambda a, b: -scores[a + b] if a + b in scores else None) if merges else None
        self.lengths = [*map(len, self.pieces)]
        self.automaton = ahocorasick.Automaton()
        for number, piece in enumerate([] if merges else self.pieces):
            self.automaton.add_word(piece, (number, len(piece), scores.get(piece, min(scores.values()) - 10)))
        self.automaton.make_automaton()

    def segment(self, text: str) -> list[str]:
        """The pieces of ``text``; characters outside the model's alphabet stand alone."""
        if self.alphabet.issuperset(text):
            return self._segment(text)
        runs = groupby(text, self.alphabet.__contains__)
        return [p for known, run in runs for p in (self._segment("".join(run)) if known else run)]

    def _segment(self, text: str) -> list[str]:
        return [self.pieces[i] for i in self.numbers(text)]

    def numbers(self, text: str) -> list[int]:
        """The places in ``self.pieces`` of the pieces of ``text``, which holds no character outside the alphabet."""
        last, lengths = self.merging.last_tokens(text) if self.merging else self._best_last(text), self.lengths
        found, end = [], len(text)
        while end:
            found.append(last[end])
            end -= lengths[last[end]]
        found.reverse()
        return found

    def _best_last(self, text: str) -> list[int]:
        """The last piece's number for each prefix's segmentation with the best sum of scores."""
        last, best = [0] * (len(text) + 1), [0.0] + [float("-inf")] * len(text)
        for end, (number, length, score) in self.automaton.iter(text):
            total = best[end + 1 - length] + score
            if total > best[end + 1]:
                best[end + 1], last[end + 1] = total, number
        return last


class Codec:
    """Encodes and decodes with the SentencePiece model in ``model`` (the file's content)."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)  # for its piece table and text normaliser
        ids = range(self.library.get_piece_size())
        pieces = [self.library.id_to_piece(i) for i in ids]
        normal = [i for i in ids if not (self.library.is_control(i) or self.library.is_unknown(i)
                                         or self.library.is_unused(i) or self.library.is_byte(i))]
        scores = {pieces[i]: self.library.get_score(i) for i in normal}
        self.segmenter = Segmenter(scores, merges=all(s <= 0 and s == int(s) for s in scores.values()))
        self.ids = {pieces[i]: i for i in normal}
        self.bytes = [i for i in ids if self.library.is_byte(i)]  # in the order of the bytes
        self.raw = [p.replace(SPACE, " ").encode() for p in pieces]
        for byte, i in enumerate(self.bytes):
            self.raw[i] = bytes([byte])
        #: The ids of each of the segmenter's pieces as bytes; a piece without an id is spelt in byte pieces.
        self.packed = [np.array([self.ids[p]] if p in self.ids else [self.bytes[b] for b in p.encode()], np.int32).tobytes()
                       for p in self.segmenter.pieces] if self.bytes else None
        inner = re.compile(f"[^{SPACE}]{SPACE}")
        # no piece spans the start of a word in most models: then each word is segmented on its own
        self.words = re.compile(".+" if any(map(inner.search, scores)) else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", re.S).findall
        self.known = KnownWords()

    def _word(self, word: str) -> bytes:
        if self.packed and self.segmenter.alphabet.issuperset(word):
            packed = self.packed
            out = b"".join([packed[number] for number in self.segmenter.numbers(word)])
        else:
            out = self._spelt(word)
        if len(word) < 100:
            self.known.remember(word, out)
        return out

    def _spelt(self, word: str) -> bytes:
        """The ids of a word that may hold characters without a piece."""
        found = []
        for piece in self.segmenter.segment(word):
            if piece in self.ids:
                found.append(self.ids[piece])
            elif self.bytes:
                found += [self.bytes[b] for b in piece.encode()]
            elif not found or found[-1] != self.library.unk_id():
                found.append(self.library.unk_id())
        return np.array(found, np.int32).tobytes()

    def encode(self, text: str) -> bytes:
        """The piece ids of ``text``, 32 bits each."""
        known = self.known
        known.make_room()
        words = self.words(self.library.normalize(text))
        return b"".join([known[w] if w in known else self._word(w) for w in words])

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``, without the space that encoding puts before the first word."""
        raw = self.raw
        return b"".join([raw[i] for i in np.frombuffer(ids, np.int32).tolist()]).decode(errors="replace")[1:]


@lru_cache(maxsize=2)
def _codec(model: bytes) -> Codec:
    codec = Codec(model)
    gc.freeze()  # the tables stay, so the garbage collector needn't visit them again and again
    return codec


def _broadcast_model(docs: DataFrame, model_file: str):
    """The content of ``model_file``, read by the driver."""
    ship_package(docs.sparkSession)
    with open(model_file, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_pieces, pieces, restored`` for every document; ``restored``: decoding gives its text again."""
    model = _broadcast_model(docs, model_file)

    def encode(batches):
        codec = _codec(model.value)
        for batch in small_slices(batches):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            found = [codec.encode(text) for text in texts]
            restored = [codec.decode(ids) == text for ids, text in zip(found, texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(ids) // 4 for ids in found], pa.int64()), id_lists(found), pa.array(restored, pa.bool_())],
                [id_col, "n_pieces", "pieces", "restored"])

    schema = StructType().add(id_col, docs.schema[id_col].dataType).add("n_pieces", LongType()).add(
        "pieces", ArrayType(IntegerType())).add("restored", BooleanType())
    return docs.select(id_col, text_col).mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, model_file: str, id_col: str = "doc_id", pieces_col: str = "pieces") -> DataFrame:
    """``id_col, text`` of every list of piece ids; an empty text for NULL."""
    model = _broadcast_model(encoded, model_file)

    def decode(batches):
        codec = _codec(model.value)
        for batch in batches:
            texts = [codec.decode(np.array(ids.as_py() or [], np.int32).tobytes()) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], [id_col, "text"])

    schema = StructType().add(id_col, encoded.schema[id_col].dataType).add("text", StringType())
    return encoded.select(id_col, pieces_col).mapInArrow(decode, schema)
