"""Steps that the embedding operators share."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector can be compared: not null, without null or non-finite parts, not all zero.

    Of vectors of several lengths, those of the commonest length stay.
    """
    real = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists(vector, lambda x: x != 0)
    rows = rows.filter(F.col(vector).isNotNull() & real & some)
    length = rows.agg(F.mode(F.size(vector), True)).first()[0]
    return rows.filter(F.size(vector) == (length or 0))


def matrix(vectors: pd.Series) -> np.ndarray:
    """The vectors as the rows of one array in double precision."""
    return np.stack(vectors.to_list()).astype(np.float64)
