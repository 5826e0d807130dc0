"""Nearest vectors by collision counting over single projections.

The vectors are dealt into blocks of bounded size. Each block keeps, for each of several
random lines, its vectors in the order of their projections. A query looks at the window
of a given half-width around its own projection on every line; a vector that lies within
enough windows is compared exactly. The windows are then widened step by step, without
any new hash tables, until the k-th best vector so far is nearer than the radius that
the windows stand for: nearer ones would have collided by then.

Largest inner products become smallest distances if every vector gets one more part that
brings all of them to the same length, and queries get a zero there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintager.llm.vectors import matrix, usable_vectors

# Half-width of a window for radius 1: a vector at just that distance collides on 84 % of the lines.
HALF_WIDTH = 1.4
# Share of the lines that it must collide on; reached by 97 % of the vectors at that distance for 32 lines.
COLLISIONS = 0.72


class Index:
    """The vectors of one block in the order of their projections on each line."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, lines: int, seed: int = 7) -> None:
        self.ids, self.vectors = ids, vectors
        self.directions = np.random.default_rng(seed).normal(size=(lines, vectors.shape[1] + 1))
        lift = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
        places = self.directions @ np.column_stack([vectors, lift]).T
        self.order = np.argsort(places, axis=1, kind="stable")
        self.places = np.take_along_axis(places, self.order, axis=1)
        self.longest = longest

    def nearest(
        self, queries: np.ndarray, own_ids: np.ndarray, k: int, growth: float = 1.4
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query the ids and inner products of the k nearest vectors found, ties to the smaller id."""
        radii = self.longest * 0.1 * growth ** np.arange(np.ceil(np.log(20) / np.log(growth)) + 1)
        lengths = np.sqrt((queries**2).sum(axis=1))
        # Scaling a query does not change its order of vectors, but keeps distances comparable.
        centres = self.directions[:, :-1] @ (queries * (self.longest / lengths)[:, None]).T
        wide = HALF_WIDTH * radii[:, None]
        # By query, radius and line: where the window starts and ends in the line's order.
        low, high = (
            np.stack([np.searchsorted(p, c + way * wide) for p, c in zip(self.places, centres, strict=True)]).T
            for way in (-1, 1)
        )
        for i, query in enumerate(queries):
            # An inner product of at least this lies within each radius.
            enough = (2 * self.longest**2 - radii**2) * lengths[i] / (2 * self.longest)
            yield self._widened(query, self.ids != own_ids[i], low[i].tolist(), high[i].tolist(), enough, k)

    def _widened(
        self, query: np.ndarray, open_: np.ndarray, low: list, high: list, enough: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        n, needed = len(self.ids), COLLISIONS * len(self.order)
        hits, products = np.zeros(n, dtype=np.int64), np.full(n, -np.inf)
        left = right = None
        for starts, ends, least in zip(low, high, enough, strict=True):
            if left is None:
                fresh = [o[a:b] for o, a, b in zip(self.order, starts, ends, strict=True)]
            else:
                fresh = [o[a:b] for o, a, b in zip(self.order, starts, left, strict=True) if a < b]
                fresh += [o[a:b] for o, a, b in zip(self.order, right, ends, strict=True) if a < b]
            left, right = starts, ends
            if fresh:
                hits += np.bincount(np.concatenate(fresh), minlength=n)
            near = np.flatnonzero(open_ & (hits >= needed))
            if len(near):
                # Gathering many vectors costs more than multiplying them all where they lie.
                many = 4 * len(near) > n
                products[near] = (self.vectors @ query)[near] if many else self.vectors[near] @ query
                open_[near] = False
            if np.count_nonzero(products >= least) >= k:
                break
        else:
            rest = np.flatnonzero(open_)
            products[rest] = self.vectors[rest] @ query
        worst = np.partition(products, n - k)[n - k] if n > k else -np.inf
        best = np.flatnonzero((products > -np.inf) & (products >= worst - 1e-9 * abs(worst)))
        # Summed alike for every vector, so that equal vectors tie exactly.
        exact = (self.vectors[best] * query).sum(axis=1)
        best, exact = (a[np.lexsort((self.ids[best], -exact))[:k]] for a in (best, exact))
        return self.ids[best], exact


def nearest_vectors(
    rows: DataFrame,
    queries: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 20,
    lines: int = 32,
    block: int = 4096,
) -> DataFrame:
    """The ``k`` rows with the largest inner product found for each query.

    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score``, ties to the smaller
    key; all candidates if there are fewer than ``k``. Rows with the query's own key are no
    candidates. Vectors that are null, zero or hold null or non-finite parts take no part,
    other columns are ignored, and an empty table gives no rows. Keys are whole numbers.

    Vectors and queries are dealt into blocks of about ``block`` rows by a hash of their
    key, so no value of the vectors makes a block large; every block of queries meets every
    block of vectors in a task of its own.
    """
    vectors = usable_vectors(rows.select(F.col(key).alias("id"), F.col(vector).alias("v")), "v")
    asked = usable_vectors(queries.select(F.col(key).alias("id"), F.col(vector).alias("v")), "v")
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    size, longest = vectors.agg(F.count("id"), F.sqrt(F.max(square))).first()
    parts, groups = -(-size // block) or 1, -(-asked.count() // block) or 1

    def dealt(df: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        place = F.pmod(F.xxhash64("id"), F.lit(own_parts)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1)))
        return df.select("id", "v", place.alias(own), every.alias(other))

    def search(block_rows: pd.DataFrame, block_queries: pd.DataFrame) -> pd.DataFrame:
        found = {"query_id": [], key: [], "score": []}
        if len(block_rows) and len(block_queries):
            index = Index(block_rows["id"].to_numpy(), matrix(block_rows["v"]), longest, lines)
            own_ids = block_queries["id"].to_numpy()
            nearest = index.nearest(matrix(block_queries["v"]), own_ids, k)
            for own_id, (ids, products) in zip(own_ids, nearest, strict=True):
                for name, values in zip(found, (np.full(len(ids), own_id), ids, products), strict=True):
                    found[name].append(values)
        return pd.DataFrame({name: np.concatenate(v) if v else [] for name, v in found.items()})

    met = (
        dealt(vectors, "part", parts, "asked", groups).groupBy("part", "asked")
        .cogroup(dealt(asked, "asked", groups, "part", parts).groupBy("part", "asked"))
        .applyInPandas(search, f"query_id long, `{key}` long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), key))
    return met.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", key, "score")
