"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit a binary classifier over letter
trigrams tells the languages whose codeword has that bit set from the others; a text's
language is the one whose codeword loses least against all answers together, so a few
wrong bits do no harm.

The classifiers need only the trigram counts of each language. These are summed over all
labelled texts where they lie, so a task sends one small table, however many texts it read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintager.llm.learning import chunks, spare_name

# Hashed trigrams; each language's counts take half a megabyte.
SPACE = 1 << 16
UNDETERMINED = "und"


class Model(NamedTuple):
    """Codewords (language x bit, -1 or 1) and trigram weights (trigram x bit)."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray


def _lower_letters() -> np.ndarray:
    """The lower-case form of each letter's code point, and 0 for all that are no letters."""
    points = np.zeros(0x110000, dtype=np.uint32)
    for i in range(len(points)):
        letter = chr(i)
        if letter.isalpha():
            low = letter.lower()
            points[i] = ord(low) if len(low) == 1 else i
    return points


_letters: np.ndarray | None = None


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams around every letter of some texts, and the text that each is from.

    All characters that are no letters count as the same word boundary.
    """
    global _letters
    if _letters is None:
        _letters = _lower_letters()
    joined = "\n".join(["", *texts, ""])
    points = _letters[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    at = np.flatnonzero(points)
    mixed = points[at - 1] * np.uint32(0x9E3779B1) + points[at] * np.uint32(0x85EBCA77) + points[at + 1] * np.uint32(
        0xC2B2AE3D
    )
    mixed ^= mixed >> np.uint32(15)
    ends = np.cumsum([len(t) + 1 for t in texts])
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16), np.searchsorted(ends, at - 1, side="right")


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A codeword for each language: all ways to part few languages, or random ones that lie far apart."""
    if languages <= 6:
        ways = np.arange(1, 2 ** (languages - 1))
        return np.where(ways[None, :] >> np.arange(languages)[:, None] & 1, 1, -1)
    rng, bits = np.random.default_rng(seed), math.ceil(10 * math.log2(languages))
    drawn = [rng.choice([-1, 1], size=(languages, bits)) for _ in range(200)]
    apart = [(bits - (c @ c.T) * (1 - np.eye(languages)) - bits * np.eye(languages)).max() for c in drawn]
    near = [((c @ c.T) - 2 * bits * np.eye(languages)).max() for c in drawn]
    return drawn[int(np.lexsort((apart, near))[0])]


def learn_languages(docs: DataFrame, text: str = "text", language: str = "lang") -> Model | None:
    """Fit the bit classifiers on every row whose text and language are not null.

    Returns None if there is no such row. A single language gets one bit that always holds.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, texts in batch.groupby("language")["text"]:
                for part in chunks(texts):
                    grams, _ = trigrams(part)
                    sums[name] = sums.get(name, 0) + np.bincount(grams, minlength=SPACE)
        for name, counts in sums.items():
            seen = np.flatnonzero(counts)
            yield pd.DataFrame({"language": name, "gram": seen, "n": counts[seen]})

    known = docs.select(F.col(text).alias("text"), F.col(language).cast("string").alias("language")).dropna()
    counted = known.mapInPandas(count, "language string, gram int, n long").groupBy("language", "gram").agg(F.sum("n"))
    table = counted.toPandas().set_axis(["language", "gram", "n"], axis=1)
    languages = sorted(table["language"].unique())
    if not languages:
        return None
    grams = np.full((len(languages), SPACE), 0.5)
    grams[table["language"].map({x: i for i, x in enumerate(languages)}), table["gram"]] += table["n"]
    # Languages count alike in each classifier, however many texts they have.
    grams /= grams.sum(axis=1, keepdims=True)
    codes = codewords(len(languages)) if len(languages) > 1 else np.ones((1, 1), dtype=int)
    weights = [
        np.log(grams[bit > 0].mean(axis=0)) - np.log(grams[bit < 0].mean(axis=0) if (bit < 0).any() else 1 / SPACE)
        for bit in codes.T
    ]
    return Model(languages, codes, np.stack(weights, axis=1).astype(np.float32))


def decode(answers: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best codeword for each row of bit answers, and how sure it is between 0 and 1.

    A codeword loses log(1 + exp(-margin)) for each bit; sureness weighs the losses of
    all codewords against each other.
    """
    loss = np.logaddexp(0, -answers[:, None, :] * codes[None, :, :]).sum(axis=2)
    share = np.exp(loss.min(axis=1, keepdims=True) - loss)
    share /= share.sum(axis=1, keepdims=True)
    return loss.argmin(axis=1), share.max(axis=1)


def with_language(docs: DataFrame, model: Model | None, text: str = "text", surely: float = 0.6) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` (``score`` under ``surely``).

    The whole text counts. A null text, a text without a letter and every text under a
    model of None are ``und`` with score 0, and ambiguous. Columns of these three names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [_identify(part, shared.value) for part in chunks(texts)]
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"lang_pred": [], "score": []})

    found: Column = identify(F.col(text))
    name = spare_name(docs, "found")
    return (
        docs.withColumn(name, found)
        .withColumns({part: F.col(name)[part] for part in ("lang_pred", "score")})
        .withColumn("ambiguous", F.col("score") < surely)
        .drop(name)
    )


def _identify(texts: list[str], model: Model | None) -> pd.DataFrame:
    names, scores = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
    if model:
        grams, row = trigrams(texts)
        letters = np.bincount(row, minlength=len(texts))
        sums = np.stack([np.bincount(row, w[grams], len(texts)) for w in np.ascontiguousarray(model.weights.T)], axis=1)
        some = letters > 0
        # Neighbouring trigrams repeat each other, so long texts are not that much surer.
        best, sure = decode(sums[some] / np.sqrt(letters[some])[:, None], model.codes)
        names[some], scores[some] = np.array(model.languages, dtype=object)[best], sure
    return pd.DataFrame({"lang_pred": names, "score": scores})
