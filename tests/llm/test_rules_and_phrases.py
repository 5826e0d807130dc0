"""Quality rules, phrases and whitening against plain versions, on small invented rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from vintager.llm.phrases import collocations
from vintager.llm.rules import RULES, Rule, with_quality_rules
from vintager.llm.whitening import cross_products, whiten_vectors

SCHEMA = "doc_id long, text string, lang string, rules string"
CLEAN = "The old wall of the harbour was mended by two masons who came from the next town over the hill in spring."
ODD = [None, "", " \t\n\x0b ", "?!", "one", "é ü 漢字 \U0001f600 |", "x" * 50_000, "a b c d e f g h " * 3, "a b c d e f g h"]


def measured(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


@pytest.fixture(scope="module")
def texts():
    """Random runs of few words, so that windows, lines and phrases recur."""
    pick = random.Random(5)
    vocabulary = ["sea", "Sea", "wall", "of", "the", "THE", "stone|", "a", "b", "é", "old,", "end.", "x:y"]
    made = []
    for _ in range(150):
        words = pick.choices(vocabulary, k=pick.randrange(120))
        made.append("".join(w + pick.choice([" ", " ", "  ", "\n", "\t"]) for w in words) * pick.choice([1, 1, 2]))
    return ODD + made


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, [None, "en", "de"][i % 3 and 1 + (i % 7 == 0)], "kept?") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_measures_equal_a_plain_count(docs, texts):
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = with_quality_rules(docs).select("doc_id", *[f"rules.measures.{name}" for name in fields]).collect()
    assert {row[0]: tuple(row[1:]) for row in got} == {i: measured(text) for i, text in enumerate(texts)}


def test_each_rule_judges_its_measure(spark, docs):
    junk = {
        "few_words": "The end of it.",
        "repeated_words": f"{CLEAN} " * 2,
        "short_words": "a b of c d e f g h i j k l m n o the p q r s t u v",
        "long_words": CLEAN + " " + "x" * 1000,
        "symbols": CLEAN.replace(" ", " | "),
        "capitals": CLEAN.upper(),
        "echoes": CLEAN + " so" * 9,
        "few_stop_words": " ".join(f"word{i}" for i in range(60)),
        "repeated_lines": f"{CLEAN}\n" + "short line\n" * 4,
        "": CLEAN,
    }
    rows = spark.createDataFrame([(name, text) for name, text in junk.items()], "name string, text string")
    failed = {row["name"]: row["failed"] for row in with_quality_rules(rows).select("name", "rules.failed").collect()}
    assert failed.pop("") == []
    assert {rule.name for rule in RULES} == set(failed)
    assert [name for name, names in failed.items() if name not in names] == []
    bounds = (Rule("exact", "n_words", least=22, most=22),)
    only = with_quality_rules(rows.filter("name = ''"), rules=bounds).select("rules.failed").first()
    assert only["failed"] == []
    assert with_quality_rules(docs.limit(0)).count() == 0


def plain_collocations(rows: list, least: int, top: int) -> list[tuple]:
    times, total = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for k in (1, 2, 3):
                times[lang].update(zip(*[words[i:] for i in range(k)]))
    found = []
    for lang, f in times.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in frequent.items():
            if any(100 * b >= 50 * a for q, b in frequent.items() if len(q) > len(p) and p in (q[:2], q[1:])):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], start=1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


@pytest.mark.parametrize(("least", "top"), [(10, 2000), (3, 15)])
def test_collocations_equal_a_plain_count(docs, least, top):
    got = sorted(map(tuple, collocations(docs, least=least, top=top).collect()))
    assert got == plain_collocations(docs.collect(), least, top)
    assert {row[0] for row in got} == {"und", "en", "de"}


def test_collocations_of_nothing(docs):
    assert collocations(docs.limit(0)).count() == 0


def test_cross_products_are_exact():
    values = np.random.default_rng(3).integers(-(2**40), 2**40, size=(70, 5))
    values[:, 2] = 7
    exact = values.astype(object)
    assert (cross_products(values) == exact.T @ exact).all()


def test_whitened_vectors_have_unit_covariance(spark):
    points = np.random.default_rng(4).normal(size=(300, 12)) @ np.random.default_rng(5).normal(size=(12, 12))
    points[200:] = points[0]
    odd = [None, [], [1.0], [None] * 12, [float("nan")] * 12, [float("inf")] * 12]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(points)] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string")
    got = whiten_vectors(table, components=8).toPandas().sort_values(["vec_id", "component"])
    whole = np.floor(points * 64).astype(int) + 1_000_000
    values = got["whitened"].to_numpy().reshape(300, 8)
    assert np.abs(np.cov(values[:200].T, bias=True) - np.eye(8)).max() < 1e-9
    assert np.abs(values[:200].mean(axis=0)).max() < 1e-9 and (values[200:] == values[0]).all()
    apart = 200 * whole - whole[:200].sum(axis=0)
    assert [int(d) for d in got["deviation"][::8]] == (apart**2).sum(axis=1).tolist()
    variances = np.linalg.eigvalsh(np.cov(whole[:200].T, bias=True))[::-1]
    assert np.allclose(got["explained"][:8], variances[:8] / variances.sum())
    assert got["n"].eq(200).all() and got["identity_error"].max() < 1e-9
    assert whiten_vectors(table.limit(0)).count() == 0 and whiten_vectors(table.limit(1)).count() == 0
