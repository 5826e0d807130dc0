"""A quality filter learnt from rules of thumb instead of labels.

Several simple labellers each say of a text that it is junk, that it is fine, or nothing.
They overlap and err, so expectation-maximisation estimates how often each is right from
how they agree over the whole corpus. It needs only the number of texts with each
combination of votes, a table whose size does not depend on the corpus. The chance of
each text to be fine, given all votes, then trains a linear scorer over hashed word
shapes, which also judges texts on which the labellers are silent.
"""

from __future__ import annotations

import operator
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from vintager.llm.learning import bounded_sample, row_sums, stacked

SPACE = 1 << 15
PART = 40
FINE, JUNK, SILENT = 0, 1, 2
# Limits of each labeller's measure: fine up to the first, junk from the second, silent between.
LABELLERS = {
    "symbols": (0.01, 0.05),  # share of bytes that are neither letters, digits, spaces nor . , ; : ' " ( ) - ! ? |
    "capitals": (0.15, 0.5),  # share of ASCII letters that are capitals
    "shouting": (0.02, 0.15),  # ! and ? for each word
    "bars": (0.01, 0.1),  # | for each word
    "repeats": (0.02, 0.2),  # share of words that equal the word before
    "endless": (30.0, 150.0),  # words for each . ! or ?, wide ones included
}
_COMMON = np.frombuffer(b".,;:'\"()-!?|", dtype=np.uint8)
_RUN = re.compile(r"(.)\1+", re.DOTALL)


class Model(NamedTuple):
    bias: float
    weights: np.ndarray


def _words(text: str | None) -> list[str]:
    """The words of a text; longer ones, as in scripts without spaces, in parts of ``PART`` characters."""
    words = (text or "").split()
    if max(map(len, words), default=0) <= PART:
        return words
    return [word[at : at + PART] for word in words for at in range(0, len(word), PART)]


def votes(text: str | None) -> str:
    """One digit for each labeller; a text of under five words gets no votes."""
    raw, words = (text or "").encode("utf-8", "surrogatepass"), _words(text)
    if len(words) < 5:
        return str(SILENT) * len(LABELLERS)
    seen = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    capitals, small = seen[65:91].sum(), seen[97:123].sum()
    plain = capitals + small + seen[48:58].sum() + seen[9:14].sum() + seen[32] + seen[128:].sum() + seen[_COMMON].sum()
    measures = (
        1 - plain / len(raw),
        capitals / max(capitals + small, 1),
        (seen[33] + seen[63]) / len(words),
        seen[124] / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        len(words) / (seen[46] + seen[33] + seen[63] + sum(map(text.count, "。！？")) + 1),
    )
    limits = zip(measures, LABELLERS.values(), strict=True)
    return "".join(str(FINE if m <= low else JUNK if m >= high else SILENT) for m, (low, high) in limits)


def fine_chances(patterns: list[str], counts: np.ndarray, trust: float = 0.98, rounds: int = 50) -> np.ndarray:
    """The chance of a text with each vote pattern to be fine, by expectation-maximisation.

    Labellers are taken to err independently, among fine texts and among junk. As each
    knows one sort of junk only, they rarely confirm each other's calls, so a call of junk
    is held to be right in at least the share ``trust`` of all cases.
    """
    cast = np.array([[int(v) for v in p] for p in patterns]).reshape(len(patterns), len(LABELLERS))
    fine = np.where((cast == JUNK).any(axis=1), 1 - trust, trust)
    for _ in range(rounds):
        odds = np.full(len(patterns), np.log(((fine * counts).sum() + 1) / (((1 - fine) * counts).sum() + 1)))
        for own in cast.T:
            calls, passes = counts * (own == JUNK), counts * (own == FINE)
            wrong = min((fine * calls).sum(), (1 - trust) * calls.sum()) + 0.01
            right = calls.sum() - wrong + 1
            called_fine = wrong / (wrong + (fine * passes).sum() + 1)
            called_junk = right / (right + ((1 - fine) * passes).sum() + 1)
            odds += np.select(
                [own == JUNK, own == FINE],
                [np.log(called_fine / called_junk), np.log((1 - called_fine) / (1 - called_junk))], 0.0,
            )
        fine = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return fine


def shapes(text: str | None, memo: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed shapes of a text's words, and the share of words with each.

    A shape has ``a`` for small letters, ``A`` for capitals, ``9`` for digits and other
    characters as they are, runs shortened to one. Words that repeat the one before have
    a shape of their own.
    """
    if len(memo) > 500_000:
        memo.clear()
    words = _words(text)
    found: Counter[int] = Counter()
    for word, n in Counter(words).items():
        shape = memo.get(word)
        if shape is None:
            plain = "".join("A" if c.isupper() else "a" if c.isalpha() else "9" if c.isdigit() else c for c in word)
            shape = memo[word] = 1 + xxh3_64_intdigest(_RUN.sub(r"\1", plain).encode("utf-8", "surrogatepass")) % (SPACE - 1)
        found[shape] += n
    if again := sum(map(operator.eq, words, words[1:])):
        found[0] = again
    size = max(len(words), 1)
    return np.fromiter(found.keys(), np.int64, len(found)), np.fromiter(found.values(), float, len(found)) / size


def _odds(rows: list[tuple[np.ndarray, np.ndarray]], model: Model) -> np.ndarray:
    ids, row = stacked(r for r, _ in rows)
    shares = np.concatenate([s for _, s in rows] or [np.empty(0)])
    return model.bias + row_sums(model.weights[ids] * shares, row, len(rows))


def fit_scorer(rows: list[tuple[np.ndarray, np.ndarray]], fine: np.ndarray, rounds: int = 60, seed: int = 7) -> Model:
    """Logistic regression on soft labels, by adaptive gradient steps over small batches."""
    rng, weights, spread = np.random.default_rng(seed), np.zeros(SPACE), np.full(SPACE, 1e-8)
    bias, bias_spread = 0.0, 1e-8
    for _ in range(rounds if rows else 0):
        for part in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 512)):
            own = [rows[i] for i in part]
            slope = (1 / (1 + np.exp(-np.clip(_odds(own, Model(bias, weights)), -30, 30))) - fine[part]) / len(part)
            ids, row = stacked(r for r, _ in own)
            g = np.bincount(ids, slope[row] * np.concatenate([s for _, s in own]), SPACE) + 1e-6 * weights
            spread += g**2
            weights -= 0.5 * g / np.sqrt(spread)
            bias_spread += slope.sum() ** 2
            bias -= 0.1 * slope.sum() / np.sqrt(bias_spread)
    return Model(float(bias), weights)


def learn_quality(docs: DataFrame, key: str = "doc_id", text: str = "text", sample: int = 20_000) -> Model:
    """Weigh the labellers over all texts, and fit the scorer on at most ``sample`` of them."""
    vote = F.pandas_udf(lambda texts: texts.map(votes, na_action=None), "string")
    counted = docs.select(vote(text).alias("votes")).groupBy("votes").count().orderBy("votes").toPandas()
    fine = dict(zip(counted["votes"], fine_chances(list(counted["votes"]), counted["count"].to_numpy()), strict=True))

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo: dict = {}
        for batch in batches:
            rows = [(fine[votes(t)], *shapes(t, memo)) for t in batch["text"]]
            yield pd.DataFrame(
                {"fine": [r[0] for r in rows], "ids": [r[1].tobytes() for r in rows], "shares": [r[2].tobytes() for r in rows]}
            )

    picked = bounded_sample(docs.select(key, F.col(text).alias("text")), key, sample).select("text")
    table = picked.mapInPandas(examples, "fine double, ids binary, shares binary").toPandas()
    rows = [(np.frombuffer(i, np.int64), np.frombuffer(s, float)) for i, s in zip(table["ids"], table["shares"], strict=True)]
    return fit_scorer(rows, table["fine"].to_numpy())


def with_quality(docs: DataFrame, model: Model, text: str = "text", least: float = 0.5) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``kept`` (``score`` of at least ``least``).

    The whole text counts. Null and empty texts score 0. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        memo: dict = {}
        for texts in batches:
            rows = [shapes(t, memo) for t in texts]
            some = np.array([len(ids) > 0 for ids, _ in rows], dtype=bool)
            yield pd.Series(some / (1 + np.exp(-np.clip(_odds(rows, shared.value), -30, 30))))

    return docs.withColumn("score", score(F.col(text))).withColumn("kept", F.col("score") >= least)
