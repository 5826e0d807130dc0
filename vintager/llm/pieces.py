"""SentencePiece encoding and decoding of whole texts, one walk over the distinct words.

A text's spaces become marks, and it parts into marked words: marks and what follows them
up to the next. No piece of the vocabulary has a mark after another character, so words
are encoded on their own, and each distinct word of a batch only once.

The words are sorted, which lays them out as a trie in depth-first order. The walk keeps,
for each prefix of the current word, the last piece of that prefix's encoding, and takes
over all states of the prefix that the next word shares with it. The best encoding of a
prefix ends in the one piece that merging leaves beside the encoding before it, so
following the last pieces back gives the encoding of the word, as in a Viterbi lattice.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARK = "▁"
_WORD = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")


class Vocabulary:
    """Pieces of a byte-pair model with byte fallback, and which of them stay apart side by side."""

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in every if model.is_byte(i)}
        self.byte_of = {i: bytes([b]) for b, i in self.bytes.items()}
        self.text_of = {
            i: model.id_to_piece(i) for i in every
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        }
        self.scores = {piece: model.get_score(i) for i, piece in self.text_of.items()}
        self._plain = self.text_of | {i: b.decode() for i, b in self.byte_of.items() if b < b"\x80"}
        self.ids = {piece: i for i, piece in self.text_of.items()}
        # How long the pieces are that a text with these last three characters may end in, the longest first.
        ends: dict[str, set[int]] = defaultdict(set)
        for piece in self.ids:
            ends[piece[-3:]] |= {len(piece), *(n for n in (1, 2) if piece[-3:][-n:] in self.ids)}
        self.sizes_by_end = {end: sorted(sizes, reverse=True) for end, sizes in ends.items()}
        self.raw = [i.to_bytes(4, "little") for i in every]
        self._apart: dict[int, bool] = {}

    def merged(self, text: str) -> list[str]:
        """Join neighbours, the best-scored piece first and the leftmost of equals, until none is left to join."""
        parts, scores = list(text), self.scores
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def apart(self, left: int, right: int) -> bool:
        """Whether merging leaves just these two pieces of their joint text; no ``left`` for less than 0."""
        joint = self.merged(self.text_of.get(left, "") + self.text_of[right])
        return len(joint) == 1 + (left >= 0) and joint[-1] == self.text_of[right]

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of each distinct word, as little-endian 32-bit integers."""
        known = self._apart
        if len(known) > 500_000:
            known.clear()
        ids, sizes_by_end, raw = self.ids, self.sizes_by_end, self.raw
        # For each prefix of the word: the last piece of its encoding (-1 if it is no piece) and its length.
        found, last, sizes, before = {}, [-1], [0], ""
        for word in sorted(set(words)):
            shared = 0
            for a, b in zip(before, word, strict=False):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], sizes[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                near = sizes_by_end.get(word[max(0, end - 3) : end]) or sizes_by_end.get(word[max(0, end - 2) : end], (1,))
                for size in near:
                    if size <= end and (piece := ids.get(word[end - size : end])) is not None:
                        pair = last[end - size] * 65_536 + piece
                        if (stay := known.get(pair)) is None:
                            stay = known[pair] = self.apart(last[end - size], piece)
                        if stay:
                            break
                else:  # a character that is in no piece stays alone
                    piece, size = -1, 1
                last.append(piece)
                sizes.append(size)
            encoded, end = [], len(word)
            while end:
                if (piece := last[end]) >= 0:
                    encoded.append(raw[piece])
                else:
                    encoded += [raw[self.bytes[b]] for b in reversed(word[end - 1].encode("utf-8", "surrogatepass"))]
                end -= sizes[end]
            encoded.reverse()
            found[word] = b"".join(encoded)
            before = word
        return found

    def encode(self, texts: Iterable[str], known: dict[str, bytes]) -> Iterator[np.ndarray]:
        """The ids of each text. ``known`` keeps words from batch to batch; it is emptied when it grows large."""
        if len(known) > 400_000:
            known.clear()
        split = [_WORD.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts]
        known.update(self.encode_words(set(chain.from_iterable(split)).difference(known)))
        for words in split:
            yield np.frombuffer(b"".join(map(known.__getitem__, words)), dtype="<i4")

    def decode(self, ids: Iterable[int]) -> str:
        """The text of some ids. Broken byte sequences become U+FFFD, unknown and control ids nothing."""
        ids = list(ids)
        if self._plain.keys() >= set(ids):
            text = "".join(map(self._plain.__getitem__, ids))
        else:
            parts = (self.byte_of.get(i) or self.text_of.get(i, "").encode("utf-8", "surrogatepass") for i in ids)
            text = b"".join(parts).decode("utf-8", "replace")
        return text.replace(MARK, " ").removeprefix(" ")


_vocabularies: dict[str, Vocabulary] = {}


def _loaded(name: str) -> Vocabulary:
    """The vocabulary of a file that Spark has handed to this worker, read once for each process."""
    if name not in _vocabularies:
        _vocabularies[name] = Vocabulary(SparkFiles.get(name))
    return _vocabularies[name]


def with_pieces(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """``docs`` with ``pieces``, the ids of each whole text, and ``restored``, whether they decode to it.

    ``model`` is the file of a byte-pair SentencePiece model with byte fallback and without
    normalisation. Null and empty texts have no ids and count as restored; a text that holds
    the mark character itself gets it back as a space. Columns of the two names are replaced.
    """
    name = os.path.basename(model)
    docs.sparkSession.sparkContext.addFile(model)
    docs = docs.drop("pieces", "restored")
    at = docs.columns.index(text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, known = _loaded(name), {}
        for batch in batches:
            # Ids take more room than texts, so they leave in smaller batches than texts come in.
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                texts = [t or "" for t in part.column(at).to_pylist()]
                ids = list(vocabulary.encode(texts, known))
                same = [vocabulary.decode(own.tolist()) == whole for own, whole in zip(ids, texts, strict=True)]
                ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                listed = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids), pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, listed, pa.array(same)], names=[*part.schema.names, "pieces", "restored"]
                )

    fields = [*docs.schema.fields, T.StructField("pieces", T.ArrayType(T.IntegerType())), T.StructField("restored", T.BooleanType())]
    return docs.mapInArrow(encode, T.StructType(fields))


def with_text(encoded: DataFrame, model: str, pieces: str = "pieces", text: str = "text") -> DataFrame:
    """``encoded`` with ``text``, what its ``pieces`` stand for.

    This gives back every encoded text, but that a mark character in it has become a space.
    Null pieces have a null text.
    """
    name = os.path.basename(model)
    encoded.sparkSession.sparkContext.addFile(model)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = _loaded(name)
        for ids in batches:
            yield pd.Series([None if i is None else vocabulary.decode(i.tolist()) for i in ids], dtype=object)

    return encoded.withColumn(text, decode(F.col(pieces)))
