"""Shared steps of the text classifiers: bounded training samples and hashed features."""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

WORDS = re.compile(r"[^\W\d_]+")


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """At most ``limit`` rows, picked by a hash of ``key`` and so evenly over the table.

    Every run picks the same rows, however they are spread over tasks. The share that is picked
    lies five standard deviations below the limit. Rows of equal key are picked together.
    """
    count, parts = rows.count(), 1 << 40
    share = 1.0 if count <= limit else max(limit - 5 * limit**0.5, 1) / count
    return rows.filter(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(parts)) < F.lit(int(share * parts)))


def spare_name(rows: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``rows`` has it."""
    while name.lower() in {column.lower() for column in rows.columns}:
        name += "_"
    return name


def hashed_terms(text: str | None, space: int, memo: dict[str, tuple[int, ...]]) -> np.ndarray:
    """Hashed ids of a text's distinct words and of their four-letter beginnings.

    Beginnings let a model know inflected and compound forms that it never saw whole.
    ``memo`` keeps the ids of words seen before; it is emptied when it grows large.
    """
    if len(memo) > 500_000:
        memo.clear()
    found: set[int] = set()
    for word in set(WORDS.findall((text or "").lower())):
        ids = memo.get(word)
        if ids is None:
            raw = word.encode("utf-8", "surrogatepass")
            start = b"^" + word[:4].encode("utf-8", "surrogatepass")
            ids = memo[word] = (xxh3_64_intdigest(raw) % space, xxh3_64_intdigest(start) % space)
        found.update(ids)
    return np.fromiter(sorted(found), dtype=np.int32, count=len(found))


def stacked(rows: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ids as one array, and the number of the row that each id belongs to."""
    rows = list(rows)
    ids = np.concatenate([np.asarray(r, dtype=np.int64) for r in rows] or [np.empty(0, np.int64)])
    return ids, np.repeat(np.arange(len(rows)), [len(r) for r in rows])


def row_sums(values: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Sum ``values`` (one line for each id) by row."""
    if values.ndim == 1:
        return np.bincount(row, values, rows).astype(float)  # without ids, the sums would be whole numbers
    return np.stack([row_sums(column, row, rows) for column in values.T], axis=1)


def chunks(texts: pd.Series, characters: int = 2_000_000) -> Iterable[list[str]]:
    """Runs of whole texts of about that many characters, so that arrays over them stay small."""
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= characters:
            yield part
            part, size = [], 0
    if part:
        yield part
