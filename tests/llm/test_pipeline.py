"""What each stage of the corpus pipeline keeps, cuts and covers, on small made-up documents."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def texts():
    """Forty documents of words of their own, in two invented languages."""
    rng = np.random.default_rng(5)
    sounds = {"aa": "ba do ki lu me".split(), "bb": "xen vor tsch quil zyp".split()}
    return {
        i: (" ".join("".join(rng.choice(sounds[lang], 3)) for _ in range(80)), lang)
        for i, lang in enumerate(["aa", "bb"] * 20)
    }


def _docs(spark, texts, more=()):
    rows = [(i, t, lang, "web", len(t)) for i, (t, lang) in texts.items()]
    return spark.createDataFrame([*rows, *((i, t, None, None, None) for i, t in more)], SCHEMA)


def _texts(found):
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return {r.doc_id: r.text for r in found.collect()}


def test_documents_without_a_language_go(spark, texts):
    kept = _texts(pipeline.identify_language(spark, _docs(spark, texts, [(100, None), (101, "12 34 !?")]), ""))
    assert kept == {i: t for i, (t, _) in texts.items()}


def test_repeated_passages_go(spark, texts):
    passage = texts[0][0]
    kept = _texts(pipeline.remove_repeated_lines(spark, _docs(spark, texts, [(100, f"own words here\n{passage}\nand there")]), ""))
    assert passage not in kept.pop(100) and kept == {i: t for i, (t, _) in texts.items()}


def test_one_of_each_group_of_near_duplicates_stays(spark, texts):
    copies = [(100, texts[0][0]), (101, texts[0][0].upper()), (102, texts[1][0])]
    kept = _texts(pipeline.remove_near_duplicates(spark, _docs(spark, texts, copies), ""))
    assert kept == {i: t for i, (t, _) in texts.items()}


def test_personal_data_is_covered(spark, texts):
    kept = _texts(pipeline.redact_personal_data(spark, _docs(spark, texts, [(100, "mail jo@post.org now"), (101, None)]), ""))
    assert kept == {**{i: t for i, (t, _) in texts.items()}, 100: "mail [EMAIL] now", 101: None}


def test_windows_hold_every_token_once(spark, texts):
    pieces = pipeline.pack_windows(spark, _docs(spark, texts, [(100, None)]), "").collect()
    for doc in [*texts, 100]:
        own = sorted((p.start, p.length, p.doc_tokens) for p in pieces if p.doc_id == doc)
        assert [start for start, *_ in own] == [sum(n for _, n, _ in own[:i]) for i in range(len(own))]
        assert sum(n for _, n, _ in own) == own[0][2]
    assert max(p.offset + p.length for p in pieces) <= 1024
