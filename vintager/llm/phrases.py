"""Collocations: phrases whose words stand together more often than their parts explain.

Each task indexes the words of its documents in shards, as a bidirectional FM-index over word
ids: the Burrows-Wheeler transforms of the words and of the reversed words. A phrase is a pair
of intervals, one in each. The transform within an interval lists all words before (or after)
the phrase, so one pass over it extends all phrases of a length at once. Counts are summed
over shards by phrase.

Phrases are counted length by length. A phrase can only be frequent if both phrases that it
consists of without its last and first word are, so frequent phrases are marked in a bitmap
of fixed size, and shards extend only marked ones. Hash collisions cost a few needless rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vintager.llm.storage import stored

BREAKS = b".,;:!?\n\x0b\x0c\r"  # characters that end a piece; no phrase goes over them
LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BREAK = b"."  # stands for all of them, so it is never part of a word
PLAIN = bytes.maketrans(BREAKS + LETTERS, BREAK * len(BREAKS) + LETTERS.lower())
BITMAP_BITS = 1 << 27  # 16 MB
BUCKET_BITS = 1 << 15  # size of the parts in which Spark builds bitmaps
FOUND = "lang string, phrase string, times long"


class Phrases(NamedTuple):
    """Phrases of one length: their words, and their intervals of equal size in both orders."""

    words: np.ndarray  # one row of word ids for each phrase
    size: np.ndarray
    ahead: np.ndarray  # where the interval starts among the sorted places of the text
    back: np.ndarray  # where it starts among those of the reversed text

    def at(self, chosen: np.ndarray) -> Phrases:
        return Phrases(*[part[chosen] for part in self])


def stable_order(keys: np.ndarray) -> np.ndarray:
    """Places of whole numbers in sorted order, equal ones by place. One plain sort is the fastest way."""
    return np.sort(keys * len(keys) + np.arange(len(keys))) % max(len(keys), 1)


def burrows_wheeler(ids: np.ndarray, depth: int) -> np.ndarray:
    """The id before each place of a text, with places sorted by the ``depth`` ids from them on."""
    order = np.arange(len(ids))
    for offset in reversed(range(depth)):
        order = order[stable_order(np.roll(ids, -offset)[order])]
    return ids[order - 1]


class WordIndex:
    """A bidirectional FM-index for phrases of up to ``depth`` words. Id 0 breaks phrases."""

    def __init__(self, ids: np.ndarray, depth: int) -> None:
        self.ids, self.depth = ids, depth
        self.sizes = np.bincount(ids)
        self.starts = np.cumsum(self.sizes) - self.sizes

    @cached_property
    def before(self) -> np.ndarray:
        return burrows_wheeler(self.ids, self.depth - 1)

    @cached_property
    def after(self) -> np.ndarray:
        return burrows_wheeler(self.ids[::-1], self.depth - 1)

    def single(self) -> Phrases:
        """Every word as a phrase."""
        words = np.flatnonzero(self.sizes[1:]) + 1
        return Phrases(words[:, None], self.sizes[words], self.starts[words], self.starts[words])

    def _extended(self, transform: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """All extensions of the phrases with these intervals in ``transform``.

        Returns for each the phrase extended, the new word, the count, the interval's start
        after the step, and how far it starts into the phrase's interval in the other order.
        """
        phrase = np.repeat(np.arange(len(starts)), sizes)
        first = np.cumsum(sizes) - sizes
        # Stepping back from a place leads to the new word's places, in the same order.
        rank = np.empty(len(transform), np.int64)
        rank[stable_order(transform)] = np.arange(len(transform))
        stepped = np.sort(phrase * len(rank) + rank[np.arange(len(phrase)) - first[phrase] + starts[phrase]]) % len(rank)
        word = np.repeat(np.arange(len(self.sizes)), self.sizes)[stepped]
        new = np.flatnonzero(np.r_[True, (phrase[1:] != phrase[:-1]) | (word[1:] != word[:-1])][: len(phrase)])
        times = np.diff(np.r_[new, len(phrase)])
        real = word[new] > 0
        new, times = new[real], times[real]
        return phrase[new], word[new], times, stepped[new], new - first[phrase[new]]

    def right(self, phrases: Phrases) -> Phrases:
        """Every phrase with every word that follows it."""
        old, word, times, back, inside = self._extended(self.after, phrases.back, phrases.size)
        return Phrases(np.column_stack([phrases.words[old], word]), times, phrases.ahead[old] + inside, back)

    def left(self, phrases: Phrases) -> Phrases:
        """Every phrase with every word that stands before it."""
        old, word, times, ahead, inside = self._extended(self.before, phrases.ahead, phrases.size)
        return Phrases(np.column_stack([word, phrases.words[old]]), times, ahead, phrases.back[old] + inside)


class Marks:
    """Phrases of one length in a bitmap of fixed size; it may hold others too, but misses none."""

    def __init__(self, phrases: DataFrame, length: int) -> None:
        """Mark the rows of (lang, phrase)."""
        words = F.split("phrase", " ")
        place = F.lit(0)
        for i in range(length):
            place = place.bitwiseXOR(F.shiftrightunsigned(F.xxhash64("lang", F.get(words, F.lit(i))), i))
        place = place.bitwiseAND(F.lit(BITMAP_BITS - 1))
        bucket = F.floor(place / BUCKET_BITS).alias("bucket")
        parts = phrases.select(bucket, (place % BUCKET_BITS).alias("bit")).groupBy("bucket")
        self.bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
        for row in parts.agg(F.bitmap_construct_agg("bit").alias("bits")).toLocalIterator():
            at = row["bucket"] * BUCKET_BITS // 8
            self.bitmap[at : at + BUCKET_BITS // 8] = np.frombuffer(row["bits"], np.uint8)

    def hold(self, words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Which rows of word ids are marked, given the hash of each word."""
        place = np.bitwise_xor.reduce([hashes[column] >> np.uint64(i) for i, column in enumerate(words.T)])
        place &= np.uint64(BITMAP_BITS - 1)
        return (self.bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def word_ids(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """All words of some texts as numbers, with 0 between pieces, and the word of each number."""
    pieces = [b". " + text.translate(PLAIN).replace(BREAK, b" . ") + b" ." for text in texts]
    words = pc.ascii_split_whitespace(pa.array(pieces, pa.large_string())).flatten().dictionary_encode()
    return words.indices.to_numpy().astype(np.int64), words.dictionary.cast(pa.string())


def without_rare(ids: np.ndarray, hashes: np.ndarray, length: int, mark: Marks) -> np.ndarray:
    """The text with a break for all words outside marked phrases of this length."""
    windows = np.lib.stride_tricks.sliding_window_view(ids, length)
    held = np.flatnonzero((windows > 0).all(axis=1) & mark.hold(windows, hashes))
    kept = np.zeros(len(ids), bool)
    for i in range(length):
        kept[held + i] = True
    ids = np.where(kept, ids, 0)
    return ids[np.r_[True, (ids[1:] > 0) | (ids[:-1] > 0)]]


def shard_phrases(lang: str, texts: list[bytes], length: int, mark: Marks | None) -> Iterator[pa.RecordBatch]:
    """Phrases of one length whose parts, one word shorter, are marked, and how often each occurs.

    Single words come with a row without a phrase, which counts all words.
    """
    ids, names = word_ids(texts)
    if mark:
        seed = xxh64_intdigest(lang.encode(), 42)
        known = names.cast(pa.binary()).to_pylist()
        hashes = np.fromiter((xxh64_intdigest(word, seed) for word in known), np.uint64, len(known))
        ids = without_rare(ids, hashes, length - 1, mark)
    index = WordIndex(ids, length)
    found = index.single()
    for size in range(2, length + 1):
        if size == length:
            found = found.at(mark.hold(found.words, hashes))
        found = index.left(found) if size % 2 else index.right(found)
    if mark:
        other = found.words[:, :-1] if length % 2 else found.words[:, 1:]
        found = found.at(mark.hold(other, hashes))
    else:
        yield from _batches(lang, [None], [np.count_nonzero(ids)])
    words = [names.take(pa.array(column)) for column in found.words.T]
    yield from _batches(lang, pc.binary_join_element_wise(*words, " "), found.size)


def _batches(lang: str, phrases: object, times: object) -> Iterator[pa.RecordBatch]:
    columns = [pa.array([lang] * len(times)), pa.array(phrases, pa.string()), pa.array(times, pa.int64())]
    yield from pa.table(columns, names=["lang", "phrase", "times"]).to_batches(max_chunksize=10_000)


def count_phrases(docs: DataFrame, length: int, mark: Marks | None, shard_bytes: int = 8_000_000) -> DataFrame:
    """Count phrases of one length over all rows of (lang, text as bytes).

    ``mark`` holds the frequent phrases that are one word shorter. A shard has the texts of one
    language, whole, of about that many bytes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(mark)

    def enumerate_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, held = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1), strict=True):
                texts[lang.as_py()].append(text.as_py())
                held += len(text.as_py())
                if held >= shard_bytes:
                    for name in list(texts):
                        yield from shard_phrases(name, texts.pop(name), length, shared.value)
                    held = 0
        for name in texts:
            yield from shard_phrases(name, texts[name], length, shared.value)

    return docs.mapInArrow(enumerate_shards, FOUND).groupBy("lang", "phrase").agg(F.sum("times").alias("times"))


def _scored(frequent: DataFrame) -> DataFrame:
    """Phrases of two words or more with the cut that explains them best, and its score."""
    words = F.split("phrase", " ")
    cuts = (
        frequent.filter("length > 1")
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
        .select(
            "lang", "phrase", F.col("times").alias("a"), "cut",
            F.array_join(F.slice(words, F.lit(1), F.col("cut")), " ").alias("first"),
            F.array_join(F.slice(words, F.col("cut") + 1, F.col("length")), " ").alias("rest"),
        )
    )
    for part, times in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(part), F.col("times").alias(times)), ["lang", part])
    a, l, r = (F.col(name).cast("decimal(19,0)") for name in "alr")
    parts = cuts.select("lang", "phrase", "a", "cut", "l", "r", (a * a * 1_000_000).alias("above"), (l * r).alias("below"))
    best = F.min(F.struct(F.expr("above div below").alias("score"), "cut", "a", "l", "r")).alias("best")
    return parts.groupBy("lang", "phrase").agg(best).select("lang", "phrase", "best.*")


def _longest_cover(frequent: DataFrame) -> DataFrame:
    """For each phrase inside longer frequent ones, how often the most frequent of those occurs."""
    words, size = F.split("phrase", " "), F.col("length")
    return (
        frequent.filter("length > 2")
        .withColumn("inner", F.explode(F.sequence(F.lit(2), size - 1)))
        .withColumn("at", F.explode(F.sequence(F.lit(1), size - F.col("inner") + 1)))
        .groupBy("lang", F.array_join(F.slice(words, F.col("at"), F.col("inner")), " ").alias("phrase"))
        .agg(F.max("times").alias("cover"))
    )


def collocations(
    docs: DataFrame, lang: str = "lang", text: str = "text", longest: int = 3, least: int = 10, covered: int = 50,
    top: int = 2000,
) -> DataFrame:
    """The ``top`` collocations of each language among phrases of 2 to ``longest`` words.

    Words are compared without regard to the case of A to Z, and phrases lie within pieces between
    punctuation marks and line breaks. A phrase counts if it occurs ``least`` times or more. Its
    score compares its own frequency ``a`` with those of its parts, ``l`` and ``r``, at the cut where
    it is lowest: a * a / (l * r) in millionths. Phrases are dropped if a longer one covers at
    least ``covered`` percent of their occurrences.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score. Null texts count
    as empty, a null language as ``und``; repeated rows count each time, other columns are
    ignored, and an empty table gives no rows. Ties go to the more frequent phrase, then to the
    first in byte order.
    """
    rows = docs.select(
        F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("text"),
    )
    mark, levels = None, []
    for length in range(1, longest + 1):
        enough = F.col("phrase").isNull() | (F.col("times") >= least)
        found = stored(count_phrases(rows, length, mark).filter(enough), "phrases")
        levels.append(found.withColumn("length", F.lit(length)))
        if length < longest:
            mark = Marks(found.filter("phrase is not null"), length)
    totals = levels[0].filter("phrase is null").select("lang", F.col("times").alias("n"))
    frequent = levels[0].filter("phrase is not null")
    for level in levels[1:]:
        frequent = frequent.union(level)
    scored = stored(
        _scored(frequent)
        .join(_longest_cover(frequent), ["lang", "phrase"], "left")
        .filter(F.col("cover").isNull() | (F.col("cover") * 100 < F.col("a") * covered)),
        "collocations",
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language may hold most phrases: its best are picked in parts first.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(part)).filter(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return best.filter(F.col("rank") <= top).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
