"""Toxicity scores from a factorization machine over hashed terms.

The score of a text adds a weight for each of its terms and, for each pair of them, the
product of their factor vectors. Pairs matter where a term is harmless alone: an insult
counts for more beside a mention of a group. The pair sum needs no pairs: it is half the
squared sum of the vectors less the sum of their squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintager.llm.learning import bounded_sample, hashed_terms, row_sums, stacked

SPACE = 1 << 20


class Machine(NamedTuple):
    """Bias, weight of each term and factors of each term; ``slot`` maps hashes to terms, 0 for all others."""

    slot: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def _answers(ids: np.ndarray, row: np.ndarray, rows: int, m: Machine) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each row, and its summed factors."""
    sums, first = np.zeros((rows, m.factors.shape[1])), np.flatnonzero(np.diff(row, prepend=-1))
    if len(row):
        sums[row[first]] = np.add.reduceat(m.factors[ids], first, axis=0)  # the ids of a row stand together
    squares = row_sums((m.factors**2).sum(axis=1)[ids], row, rows)
    return m.bias + row_sums(m.weights[ids], row, rows) + ((sums**2).sum(axis=1) - squares) / 2, sums


def telling(ids: np.ndarray, row: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Whether each hash's presence says something about the label by itself, by its log-likelihood ratio.

    The ratio must exceed what the best of as many terms without any bearing would reach.
    """
    seen = np.bincount(ids, minlength=SPACE).astype(float)
    inside, share = np.bincount(ids, toxic[row], SPACE), toxic.mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        strength = 2 * np.nan_to_num(inside * np.log(inside / (seen * share)))
        strength += 2 * np.nan_to_num((seen - inside) * np.log((seen - inside) / (seen * (1 - share))))
    return strength > 2 * np.log(max((seen >= 3).sum(), 2))


def fit_machine(
    rows: list[np.ndarray], toxic: np.ndarray, factors: int = 8, rounds: int = 60, seed: int = 7
) -> Machine:
    """Fit by adaptive gradient steps over small batches; rare toxic rows weigh as much as all others.

    Every term of more than one text has a weight and factors, as a term that says nothing alone
    may do so beside another. Such terms are held back more than telling ones: their weight stays
    0 unless its slope stands out from chance, and their factors fade unless pairs keep them up.
    """
    rng, toxic = np.random.default_rng(seed), np.asarray(toxic, dtype=float)
    slot = np.zeros(SPACE, dtype=np.int32)
    if len(np.unique(toxic)) < 2:
        share = float(np.clip(toxic.mean() if len(toxic) else 0, 0.001, 0.999))
        return Machine(slot, float(np.log(share / (1 - share))), np.zeros(1), np.zeros((1, factors)))
    ids, row = stacked(rows)
    seen = np.bincount(ids, minlength=SPACE)
    known = np.flatnonzero(seen > 1)
    slot[known] = np.arange(1, len(known) + 1)
    m = Machine(slot, 0.0, np.zeros(len(known) + 1), rng.normal(0, 0.02, (len(known) + 1, factors)))
    m.factors[0] = 0
    kept = [(s := slot[r])[s > 0] for r in rows]
    weight = np.where(toxic > 0, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    told = np.append(True, telling(ids, row, toxic)[known])
    chance = np.sqrt(2 * np.log(len(told)) * np.append(0, seen[known]) * (weight**2).mean()) / len(rows)
    hold, fade = np.where(told, 0, 4 * chance), np.where(told, 1e-4, 0.1)[:, None]
    bias, bias_sum = 0.0, 1e-6
    weight_sum, factor_sum = np.full(m.weights.shape, 1e-6), np.full(m.factors.shape, 1e-6)
    for _ in range(rounds):
        for part in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 1024)):
            ids, row = stacked(kept[i] for i in part)
            out, sums = _answers(ids, row, len(part), m._replace(bias=bias))
            slope = weight[part] * (1 / (1 + np.exp(-np.clip(out, -30, 30))) - toxic[part]) / len(part)
            terms_seen = np.flatnonzero(np.bincount(ids, minlength=len(m.weights)))
            g = np.bincount(ids, slope[row], len(m.weights))[terms_seen]
            pairs = np.stack([np.bincount(ids, c[row], len(m.weights))[terms_seen] for c in (slope[:, None] * sums).T], axis=1)
            pairs += (fade[terms_seen] - g[:, None]) * m.factors[terms_seen]
            g += 1e-5 * m.weights[terms_seen]
            weight_sum[terms_seen] += g**2
            factor_sum[terms_seen] += pairs**2
            rate = 0.1 / np.sqrt(weight_sum[terms_seen])
            moved = m.weights[terms_seen] - rate * g
            m.weights[terms_seen] = np.sign(moved) * np.maximum(np.abs(moved) - rate * hold[terms_seen], 0)
            m.factors[terms_seen] -= 0.02 * pairs / np.sqrt(factor_sum[terms_seen])
            bias_sum += slope.sum() ** 2
            bias -= 0.1 * slope.sum() / np.sqrt(bias_sum)
    return m._replace(bias=float(bias))


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
    sample: int = 20_000,
) -> Machine:
    """Fit a machine on at most ``sample`` labelled texts, picked evenly by key.

    ``labels`` has ``key`` and ``label`` (1: toxic, 0: not; null: not used). Only the
    sampled keys are sent to the texts, and only hashed terms come back.
    """
    picked = bounded_sample(labels.select(key, label).dropna().dropDuplicates([key]), key, sample)
    pairs = docs.select(key, text).join(F.broadcast(picked), key)

    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo: dict = {}
        for batch in batches:
            hashed = [hashed_terms(t, SPACE, memo).tobytes() for t in batch[text]]
            yield pd.DataFrame({"label": batch[label], "terms": hashed})

    rows = pairs.select(text, F.col(label).cast("int").alias(label)).mapInPandas(terms, "label int, terms binary")
    table = rows.toPandas()
    return fit_machine([np.frombuffer(t, dtype=np.int32) for t in table["terms"]], table["label"].to_numpy())


def with_toxicity(docs: DataFrame, machine: Machine, text: str = "text") -> DataFrame:
    """``docs`` with ``score``: the chance between 0 and 1 that the whole text is toxic.

    Null and empty texts score as texts without any known term. A column ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        m, memo = shared.value, {}
        for texts in batches:
            known = [(s := m.slot[hashed_terms(t, SPACE, memo)])[s > 0] for t in texts]
            out, _ = _answers(*stacked(known), len(known), m)
            yield pd.Series(1 / (1 + np.exp(-np.clip(out, -30, 30))))

    return docs.withColumn("score", score(F.col(text)))
