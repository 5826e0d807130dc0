"""Whitening embeddings with exact integer covariances.

Vectors are scaled to whole numbers. Each dimension's values are cut into bit planes, and a
plane's bits across rows are packed into 64-bit words: the number of bits that two planes
share, weighted by their places, adds up to the exact cross-product of their dimensions.
Tasks sum cross-products of their own rows, and only dimensions times dimensions numbers
leave them. The covariance is centred in whole numbers and first rounded for its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE, SHIFT = 64, 1_000_000
LARGEST = 2.0**50  # larger entries count as not finite: sums of their squares would pass 38 digits


class Whitening(NamedTuple):
    """Directions (one column each) in which the fitted vectors have a variance of 1, by falling variance."""

    rows: int
    sums: list[int]
    directions: np.ndarray
    explained: list[float]
    identity_error: float


def whole_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows with a finite vector, whose entries become whole numbers in a new array column ``x``.

    Of vectors of several lengths, those of the commonest length stay (the longest, if tied).
    """
    real = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))
    rows = rows.filter(F.col(vector).isNotNull() & real)
    lengths = rows.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    scaled = F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE) + SHIFT)
    return rows.filter(F.size(vector) == (lengths["length"] if lengths else 0)).withColumn("x", scaled)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bit planes of non-negative whole numbers, as (dimension, plane, word): bit r of a plane belongs to row r."""
    places = max(int(values.max(initial=0)).bit_length(), 1)
    bits = (values.T[:, None, :] >> np.arange(places)[None, :, None]) & 1
    packed = np.packbits(bits.astype(np.uint8), axis=2)
    words = -(-packed.shape[2] // 8) * 8
    return np.pad(packed, ((0, 0), (0, 0), (0, words - packed.shape[2]))).view(np.uint64)


def cross_products(values: np.ndarray) -> np.ndarray:
    """Exact sums over rows of the products of all pairs of dimensions, as Python's whole numbers."""
    low = values.min(axis=0)
    planes = bit_planes(values - low)
    dims, places, words = planes.shape
    flat = planes.reshape(dims * places, words)
    exact = np.int64 if 2 * places + len(values).bit_length() < 62 else object
    weights = np.array([1 << place for place in range(places)], dtype=exact)
    moved = np.zeros((dims, dims), dtype=object)
    for i in range(dims):
        later = flat[i * places :]
        shared = np.stack([np.bitwise_count(later & plane).sum(axis=1, dtype=np.int64) for plane in planes[i]])
        by_plane = (shared.astype(exact) * weights[:, None]).sum(axis=0).reshape(dims - i, places)
        moved[i, i:] = moved[i:, i] = (by_plane * weights).sum(axis=1)
    low, rest = low.astype(object), (values - low).astype(object).sum(axis=0)
    return moved + np.outer(low, rest) + np.outer(rest, low) + len(values) * np.outer(low, low)


def learn_whitening(rows: DataFrame, components: int, x: str = "x", block: int = 4096) -> Whitening | None:
    """Fit on every distinct vector of whole numbers; ``None`` if there is none.

    ``identity_error`` is the largest entry of the whitened vectors' covariance minus the
    identity. Directions in which the vectors don't vary are left out.
    """

    def scatter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for at in range(0, len(batch), block):
                values = np.stack(batch[x].iloc[at : at + block].to_list())
                # A leading dimension of ones gives the sums and the number of rows.
                products = cross_products(np.column_stack([np.ones(len(values), np.int64), values]))
                total = products if total is None else total + products
        if total is not None:
            a, b = np.triu_indices(len(total))
            yield pd.DataFrame({"a": a, "b": b, "total": [Decimal(int(value)) for value in total[a, b]]})

    parts = rows.select(x).distinct().mapInPandas(scatter, "a int, b int, total decimal(38,0)")
    sums = parts.groupBy("a", "b").agg(F.sum("total").alias("total")).collect()
    if not sums:
        return None
    products = np.zeros((max(row["b"] for row in sums) + 1,) * 2, dtype=object)
    for row in sums:
        products[row["a"], row["b"]] = products[row["b"], row["a"]] = int(row["total"])
    n, total = products[0, 0], products[0, 1:]
    centred = n * products[1:, 1:] - np.outer(total, total)
    covariance = np.array([[value / (n * n) for value in row] for row in centred], dtype=float).reshape(centred.shape)
    variances, vectors = np.linalg.eigh(covariance)
    kept = [i for i in np.argsort(-variances)[:components] if variances[i] > 1e-12 * variances[-1]]
    directions = vectors[:, kept] / np.sqrt(variances[kept])
    error = np.abs(directions.T @ covariance @ directions - np.eye(len(kept))).max(initial=0.0)
    explained = (variances[kept] / np.trace(covariance)).tolist() if kept else []
    return Whitening(n, total.tolist(), directions, explained, float(error))


def whitened(x: Column, model: Whitening) -> Column:
    """A struct of a vector's ``values`` along the fitted directions and its exact ``deviation``.

    With n fitted vectors, the deviation is the squared distance from their mean times n squared.
    """
    mean, rest = (np.array(part, dtype=np.int64) for part in zip(*[divmod(s, model.rows) for s in model.sums]))

    @F.pandas_udf("struct<values: array<double>, deviation: decimal(38,0)>")
    def project(vectors: pd.Series) -> pd.DataFrame:
        apart = np.stack(vectors.to_list()) - mean
        widest = model.rows * (int(np.abs(apart).max()) + 1)
        exact = np.int64 if widest**2 * len(mean) < 2**63 else object
        moved = apart.astype(exact) * model.rows - rest
        values = (moved / model.rows).astype(float) @ model.directions
        return pd.DataFrame({"values": list(values), "deviation": [Decimal(int(d)) for d in (moved**2).sum(axis=1)]})

    return project(x)


def whiten_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 16) -> DataFrame:
    """Project every finite vector on the directions in which the table varies most, each scaled to a variance of 1.

    Returns one row for each vector and component: ``key``, ``component`` (from 1, by falling
    variance), ``n`` (distinct vectors fitted), ``deviation``, ``whitened``, ``explained`` (share
    of the whole variance) and ``identity_error``. Vectors that are null or hold null or non-finite
    entries are left out, as are those of an uncommon length. Copies count once for the fit, but
    every row is returned, repeated keys included. Tables that are empty or hold a single
    vector have no variance and give no rows. Other columns are ignored.
    """
    usable = whole_vectors(rows.select(F.col(key).alias("key"), F.col(vector).alias("vector")), "vector")
    model = learn_whitening(usable, components)
    if model is None or not model.explained:
        model = Whitening(1, [0], np.zeros((1, 0)), [], 0.0)
        usable = usable.limit(0)
    shares = F.lit(model.explained).cast("array<double>")
    found = usable.select("key", whitened(F.col("x"), model).alias("found"))
    return found.select("key", "found.deviation", F.posexplode("found.values").alias("at", "whitened")).select(
        F.col("key").alias(key), (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"),
        "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
