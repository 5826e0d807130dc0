"""Removal of passages that earlier documents already hold, by winnowing over line hashes.

Blank lines never count. From every line on, the shortest run of lines with at least
``noise`` words is one gram. Out of each stretch of grams whose starts lie within
``guarantee - noise`` words the gram with the least hash is selected as a fingerprint, so
two documents that share a run of ``guarantee`` words or more also share a fingerprint
inside it, while only a fraction of all positions is shuffled.

Each selected gram is joined with its first occurrence in key and line order, the match is
extended line by line both ways, and the matched lines go from the later place. Lines next to
them go too if any other earlier place has the gram with the same lines up to there. The
first occurrence of a line always stays, since a line goes only if an earlier place has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintager.llm.learning import spare_name
from vintager.llm.storage import stored

GRAMS = T.ArrayType(
    T.StructType(
        [
            T.StructField("gram", T.LongType()),
            T.StructField("line", T.IntegerType()),
            T.StructField("size", T.IntegerType()),
            T.StructField("before", T.ArrayType(T.LongType())),
            T.StructField("after", T.ArrayType(T.LongType())),
        ]
    )
)


def _lines(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split(b"\n")


def selected_grams(text: str | None, noise: int, guarantee: int) -> list[tuple[int, int, int, list[int], list[int]]]:
    """Selected grams of a text: (hash, first line, lines, hashes before, hashes after).

    Lines are counted from 0 without blank ones. The neighbouring hashes reach as far
    as a shared run can go on without another selected gram.
    """
    lines = [words for line in _lines(text) if (words := line.split())]
    if not lines:
        return []
    hashes = np.fromiter(
        (xxhash.xxh3_64_intdigest(b" ".join(words)) for words in lines), dtype=np.uint64, count=len(lines)
    ).view(np.int64)
    upto = np.concatenate([[0], np.cumsum([len(words) for words in lines])])
    # The gram from line i ends before the first line at which `noise` words are complete.
    ends = np.searchsorted(upto, upto[:-1] + noise)
    n = int(np.searchsorted(ends, len(lines), side="right"))
    if not n:
        return []
    grams = [xxhash.xxh3_64_intdigest(hashes[i : ends[i]].tobytes()) for i in range(n)]
    # A stretch holds all grams that a shared run from its first line on must contain.
    last = np.maximum(np.searchsorted(upto, upto[:n] + guarantee - noise), np.arange(n) + 1)
    picked = {min(range(i, min(int(last[i]), n)), key=grams.__getitem__) for i in range(n)}
    left = np.searchsorted(upto, upto[:-1] - guarantee, side="right") - 1
    right = np.searchsorted(upto, upto[ends[:n]] + guarantee)
    return [
        (
            int(np.uint64(grams[i]).astype(np.int64)), i, int(ends[i] - i),
            hashes[max(int(left[i]), 0) : i].tolist(), hashes[ends[i] : right[i]].tolist(),
        )
        for i in sorted(picked)
    ]


def _same(mine: str, other: str, backwards: bool) -> str:
    """SQL for how many leading (or trailing) items two arrays have in common."""
    if backwards:
        mine, other = f"reverse({mine})", f"reverse({other})"
    differs = f"array_position(zip_with({mine}, {other}, (x, y) -> coalesce(x = y, false)), false)"
    return f"cast(if({differs} = 0, least(size({mine}), size({other})), {differs} - 1) as int)"


def _contexts(lines: str, known: str, at: str) -> str:
    """SQL for a gram's longer and longer contexts on one side, from ``known`` lines on.

    Each is a hash of the gram with its next ``k`` lines, and the position of the last of these.
    """
    longer = f"if(size({lines}) > {known}, sequence({known} + 1, size({lines})), array())"
    return f"transform({longer}, k -> struct(xxhash64(gram, '{known}', slice({lines}, 1, k)) AS context, {at} AS at))"


def repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", noise: int = 25, guarantee: int = 50
) -> DataFrame:
    """``(key, lines)``: the non-blank lines of each document that an earlier place holds.

    ``lines`` are positions among the document's non-blank lines. Every repeated run of
    at least ``guarantee`` words is found; runs under ``noise`` words never are.
    """

    @F.pandas_udf(GRAMS)
    def grams(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([selected_grams(t, noise, guarantee) for t in texts])

    places = stored(docs.select(F.col(key).alias("key"), F.inline(grams(F.col(text)))), "grams")
    place = F.struct("key", "line")
    first = places.groupBy("gram").agg(
        F.min(place).alias("first"),
        F.min_by(F.struct("before", "after"), place).alias("there"),
        F.count(F.lit(1)).alias("n"),
    )
    # Written, so that adaptive execution can split the places of a very common gram.
    first = stored(first.filter("n > 1"), "first_places")
    met = places.join(first, "gram").filter(place != F.col("first")).select(
        "*", F.expr(_same("before", "there.before", True)).alias("back"), F.expr(_same("after", "there.after", False)).alias("ahead")
    )
    back = _contexts("reverse(before)", "back", "line - k")
    ahead = _contexts("after", "ahead", "line + size - 1 + k")
    met = stored(met.select(
        "key", "line", F.expr("line - back").alias("start"), F.expr("line + size - 1 + ahead").alias("end"),
        F.expr(f"if(n > 2, concat({back}, {ahead}), array())").alias("further"),
    ), "met_places")
    # Where the first place differs, the run may go on as in another earlier one.
    further = met.select("key", "line", F.inline("further"))
    earliest = further.groupBy("context").agg(F.min(place).alias("earliest"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    more = further.join(earliest, "context").filter(place > F.col("earliest"))
    runs = met.select("key", "start", "end").union(more.select("key", F.col("at").alias("start"), F.col("at").alias("end")))
    return runs.distinct().groupBy("key").agg(
        F.array_distinct(F.flatten(F.collect_list(F.sequence("start", "end")))).alias("lines")
    ).withColumnRenamed("key", key)


def without_repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", noise: int = 25, guarantee: int = 50
) -> DataFrame:
    """``docs`` with the repeated lines cut from ``text`` and their number as ``lines_removed``.

    Every row stays: a document whose lines all stand elsewhere keeps an empty text, null
    and empty texts and texts without repeated lines are returned as they are, and a
    document that loses lines loses its blank lines too. Rows that repeat a key lose the
    lines found for either. ``lines_removed`` replaces a column of that name.
    """

    @F.pandas_udf("string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, gone in batches:
            yield pd.Series([t if g is None else _without(t, g) for t, g in zip(texts, gone, strict=True)], dtype=object)

    cut_key, gone = spare_name(docs, "cut_key"), spare_name(docs, "gone")
    found = repeated_lines(docs, key, text, noise, guarantee).select(F.col(key).alias(cut_key), F.col("lines").alias(gone))
    return (
        docs.join(found, F.col(key) == F.col(cut_key), "left")
        .withColumn(text, cut(F.col(text), F.col(gone)))
        .withColumn("lines_removed", F.coalesce(F.size(gone), F.lit(0)))
        .drop(cut_key, gone)
    )


def _without(text: str | None, gone: np.ndarray) -> str | None:
    """The non-blank lines of a text but for those at the given positions."""
    if text is None:
        return None
    gone, lines = set(gone.tolist()), (line for line in _lines(text) if line.split())
    return b"\n".join(line for i, line in enumerate(lines) if i not in gone).decode("utf-8", "surrogatepass")
