"""Near-duplicate texts by SimHash fingerprints that meet in the middle.

Two fingerprints that differ in at most ``2r`` bits have a value within ``r`` bits of
both. Every distinct fingerprint therefore emits all values within half the allowed
distance, and fingerprints that share a value are linked. No pairs are formed within a
group: all its members are within the distance of each other, so linking each one to
the least member is enough, and geometry bounds the group (65 fingerprints at ``r`` = 1).

An odd distance leaves pairs that differ in ``2r + 1`` bits. One half of the 64 bits
then holds at most ``r`` of them, so the balls are emitted once more over each half,
met by the halves themselves, and the pairs are verified over all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintager.llm.components import component_roots
from vintager.llm.storage import stored

SEED = 42
BITS = 64
# Shingles that are hashed at a time, so that a very long text needs no more memory.
BLOCK = 51_000
# One bit in each byte of a word: eight counters that hold up to 255.
LANES = np.uint64(0x0101010101010101)


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have each of the 64 bits set."""
    padded = np.zeros(-(-len(hashes) // 255) * 255, dtype=np.uint64)
    padded[: len(hashes)] = hashes
    counts = np.empty((8, 8), dtype=np.int64)
    for bit in range(8):
        lanes = ((padded >> np.uint64(bit)) & LANES).reshape(-1, 255).sum(axis=1, dtype=np.uint64)
        counts[:, bit] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.reshape(-1)


def text_fingerprint(text: str | None, shingle: int = 3) -> int:
    """The unsigned SimHash of a text's word shingles; 0 for a text without words.

    Words are runs of non-space characters with A-Z in lower case. A text of fewer
    words than a shingle has one shingle, all of its words.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    if len(words) < shingle:
        return digest(join(words), SEED)
    total, counts = len(words) - shingle + 1, np.zeros(BITS, dtype=np.int64)
    for at in range(0, total, BLOCK):
        part = words[at : at + BLOCK + shingle - 1]
        runs = zip(*(part[i:] for i in range(shingle)), strict=False)
        counts += _bit_counts(np.fromiter((digest(join(run), SEED) for run in runs), dtype=np.uint64))
    return sum(1 << int(bit) for bit in np.flatnonzero(counts * 2 > total))


def fingerprints(docs: DataFrame, key: str, text: str, shingle: int = 3) -> DataFrame:
    """``(key, fingerprint)`` of every row, the fingerprint as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.fromiter((text_fingerprint(t, shingle) for t in texts), dtype=np.uint64, count=len(texts))
            yield pd.Series(values.view(np.int64))

    return docs.select(F.col(key), signed(F.col(text)).alias("fingerprint"))


def _ball(bits: range, radius: int) -> Column:
    """Masks that flip up to ``radius`` of the given bits, as an array column."""
    masks = [sum(1 << b for b in flips) for r in range(radius + 1) for flips in combinations(bits, r)]
    return F.array(*(F.lit(int(np.uint64(m).astype(np.int64))).cast("long") for m in masks))


def _meeting_links(prints: DataFrame, radius: int) -> DataFrame:
    """Link fingerprints that share a value within ``radius`` bits to the least of them."""
    met = prints.select("fingerprint", F.explode(_ball(range(BITS), radius)).alias("mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value")
    )
    least = F.min("fingerprint").over(Window.partitionBy("value"))
    return met.select("fingerprint", least.alias("other")).filter("fingerprint <> other")


def _half_links(prints: DataFrame, radius: int, distance: int) -> DataFrame:
    """Links of up to ``distance`` bits between groups, found through one half of the bits.

    ``prints`` has the group of each fingerprint so far; pairs within one group are left out.
    """
    found = []
    for half in (range(32), range(32, BITS)):
        kept = F.col("fingerprint").bitwiseAND(F.lit(int(np.uint64(sum(1 << b for b in half)).astype(np.int64))))
        balls = prints.select(
            F.col("fingerprint").alias("a"), F.col("root").alias("root_a"), kept.alias("kept"),
            F.explode(_ball(half, radius)).alias("mask"),
        ).select("a", "root_a", F.col("kept").bitwiseXOR(F.col("mask")).alias("value"))
        halves = prints.select(F.col("fingerprint").alias("b"), F.col("root").alias("root_b"), kept.alias("value"))
        near = (F.col("root_a") != F.col("root_b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
        # Both sides grow with the table, so neither is sent whole to every task, however small its file.
        found.append(balls.join(halves.hint("merge"), "value").filter(near).select("root_a", "root_b"))
    return found[0].union(found[1]).distinct()


def near_duplicate_texts(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """Fingerprint and group of near-duplicate texts for every row.

    Returns ``key``, ``fingerprint`` (signed 64-bit) and ``component_id``: the smallest
    key reachable over fingerprints that differ in at most ``distance`` bits, itself
    included. Null and empty texts have fingerprint 0 and link like any other. Repeated
    rows return once each; an empty table returns no rows. Other columns are ignored.
    """
    radius = distance // 2
    marked = stored(fingerprints(docs, key, text, shingle), "fingerprints")
    prints = marked.groupBy("fingerprint").agg(F.min(key).alias("first_key"))
    if radius:
        roots = component_roots(_meeting_links(prints.select("fingerprint"), radius))
        prints = prints.join(roots.hint("merge"), F.col("fingerprint") == F.col("node"), "left").select(
            "fingerprint", "first_key", F.coalesce("root", "fingerprint").alias("root")
        )
    else:
        prints = prints.withColumn("root", F.col("fingerprint"))
    prints = stored(prints, "prints")
    if distance % 2:
        joined = component_roots(_half_links(prints, radius, distance)).withColumnRenamed("root", "top")
        prints = prints.join(joined.hint("merge"), F.col("root") == F.col("node"), "left").select(
            "fingerprint", "first_key", F.coalesce("top", "root").alias("root")
        )
    groups = prints.groupBy("root").agg(F.min("first_key").alias("component_id"))
    # All of these tables grow with the documents, so none of them goes through the driver.
    named = prints.join(groups.hint("merge"), "root").select("fingerprint", "component_id")
    return marked.join(named.hint("merge"), "fingerprint").select(key, "fingerprint", "component_id")
