"""Text operators on small invented rows: exact round trips and brute-force versions."""

from __future__ import annotations

import os
import re
from itertools import groupby

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from vintager.llm import language, lines, packing, pieces, pii, quality, simhash, toxicity
from vintager.llm.learning import bounded_sample, hashed_terms, stacked

SCHEMA = "doc_id long, text string, lang string, score string"
PROSE = "the old harbour wall was mended by two masons who came from the next town over the hill "
ODD = [None, "", " \n\t ", "?!", "one", "é ü 漢字 \U0001f600", "x" * 50_000, "word " * 30_000, "tie tie", "tie tie"]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, very long and repeated texts, nulls elsewhere, and a column with a result's name."""
    return spark.createDataFrame([(i, t, None, "kept?") for i, t in enumerate(ODD)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


def test_packing_loses_no_token(spark, odd, empty, vocabularies):
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(os.path.join(vocabularies, "byte_bpe_50k.json"))
    docs = odd.union(spark.range(100, 400).selectExpr("id", f"repeat('{PROSE}', int(id % 37))", "'en'", "null"))
    path = os.path.join(vocabularies, "byte_bpe_50k.tiktoken")
    got = packing.pack_documents(docs.coalesce(1), path, buffer_tokens=20_000).toPandas()
    for doc, own in got.sort_values("start").groupby("doc_id"):
        text = docs.filter(F.col("doc_id") == int(doc)).first()["text"] if doc < 100 else PROSE * (doc % 37)
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*coder.encode(text or "", add_special_tokens=False).ids, 0]
        assert own["doc_tokens"].eq(len(ids)).all()
    assert got["doc_id"].nunique() == docs.count()
    filled = []
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]
        filled.append(own["length"].sum() == own["window"].iloc[0])
    assert filled.count(False) <= 1
    assert packing.pack_documents(empty, path).count() == 0


def test_packing_knows_added_tokens(spark, vocabularies):
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(os.path.join(vocabularies, "byte_bpe_50k.json"))
    texts = ["a<|endoftext|>b", "one <|endoftext|> two<|endoftext|><|endoftext|>", "<|endoftext", "<|endoftext|>"]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    got = packing.pack_documents(docs, os.path.join(vocabularies, "byte_bpe_50k.tiktoken")).toPandas().set_index("doc_id")
    for i, text in enumerate(texts):
        assert np.frombuffer(got.loc[i, "ids"], "<u4").tolist() == [*coder.encode(text, add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("blank", [" ", "\n"])
def test_packing_takes_a_million_blanks_in_a_row(spark, vocabularies, blank):
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(os.path.join(vocabularies, "byte_bpe_50k.json"))
    text = "a<|endoftext|>" + blank * 1_000_000 + "b"
    docs = spark.createDataFrame([(1, text, None, None)], SCHEMA)
    got = packing.pack_documents(docs, os.path.join(vocabularies, "byte_bpe_50k.tiktoken")).toPandas().sort_values("start")
    ids = np.frombuffer(b"".join(got["ids"]), "<u4").tolist()
    assert ids == [*coder.encode(text, add_special_tokens=False).ids, 0]


def test_pieces_match_the_library_and_decode(odd, empty, vocabularies):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(vocabularies, "piece_bpe_32k.model")
    coder = SentencePieceProcessor(model_file=path)
    encoded = pieces.with_pieces(odd, path)
    for row in pieces.with_text(encoded, path, text="again").collect():
        assert row.pieces == coder.encode(row.text or "")
        assert row.restored and row.again == (row.text or "")
    assert pieces.with_pieces(empty, path).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    runs = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_links_over_half_the_bits_do_not_pass_through_the_driver(spark, capsys):
    # Each fingerprint gives 33 values of 32 bits, so a table that is small enough to be sent to every task is not so any more.
    simhash._half_links(spark.range(100).selectExpr("id AS fingerprint", "id AS root"), 1, 3).explain()
    assert "SortMergeJoin" in (plan := capsys.readouterr().out) and "BroadcastHashJoin" not in plan


def test_fingerprints_and_their_groups(spark, odd, empty):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in rng.integers(0, 500, 4000)]
    texts = [" ".join(words)] + [" ".join([*words[:at], "New", *words[at + 1 :]]) for at in rng.integers(0, 4000, 60)]
    docs = odd.union(spark.createDataFrame([(100 + i, t, "en", None) for i, t in enumerate(texts)], SCHEMA))
    got = simhash.near_duplicate_texts(docs).toPandas().set_index("doc_id")
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    assert {i: int(f) % 2**64 for i, f in got["fingerprint"].items()} == prints
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and root[b] > root[a]:
                    root[b], changed = root[a], True
    assert got["component_id"].to_dict() == root
    assert simhash.near_duplicate_texts(empty).count() == 0


def test_repeated_passages_go_from_later_documents(spark, odd, empty):
    passage = "\n".join(f"line {i} of a shared passage that has ten words" for i in range(8))
    own = [f"document {i} says something of its own here\nand again {i}" for i in range(6)]
    texts = [f"{own[0]}\n{passage}", f"{passage}\n{own[1]}", f"{own[2]}\n\n{passage}\n{own[3]}", own[4], own[5]]
    docs = odd.union(spark.createDataFrame([(100 + i, t, "en", None) for i, t in enumerate(texts)], SCHEMA))
    got = {r.doc_id: r for r in lines.without_repeated_lines(docs).collect()}
    assert [got[100 + i].text for i in range(5)] == [texts[0], own[1], f"{own[2]}\n{own[3]}", own[4], own[5]]
    assert [got[100 + i].lines_removed for i in range(5)] == [0, 8, 8, 0, 0]
    assert [got[i].text for i in range(len(ODD))] == ODD
    assert lines.without_repeated_lines(empty).count() == 0


def test_passages_match_beyond_their_first_place(spark):
    # The first document has only the middle of the passage that the two others share.
    parts = [[f"{name} {i} is a line of just eight words" for i in range(3)] for name in ("before", "middle", "after")]
    middle = [f"{line} and four words more" for line in parts[1]]
    passage = "\n".join([*parts[0], *middle, *parts[2]])
    texts = ["\n".join(["one", *middle, "first"]), f"two\n{passage}\nsecond", f"three\n{passage}\nthird"]
    docs = spark.createDataFrame([(i, t, "en", None) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.text for r in lines.without_repeated_lines(docs).collect()}
    assert got[0] == texts[0] and got[2] == "three\nthird"
    assert got[1] == "\n".join(["two", *parts[0], *parts[2], "second"])


def test_languages_are_told_apart(spark, odd, empty):
    # Invented words from different letters stand for languages.
    rng = np.random.default_rng(5)
    letters = {"aa": "abcde", "bb": "cdefg", "cc": "efghi"}
    rows = [
        (100 + i, " ".join("".join(rng.choice(list(letters[x]), 6)) for _ in range(30)), x, None)
        for i, x in enumerate(list(letters) * 30)
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language.learn_languages(docs.filter("doc_id < 160"))
    got = language.with_language(docs.union(odd), model).toPandas().set_index("doc_id").sort_index()
    held = got.loc[160:189]
    assert (held["lang_pred"] == held["lang"]).mean() > 0.95
    assert got.loc[:3, "lang_pred"].tolist() == ["und"] * 4 and got.loc[:3, "score"].eq(0).all()
    assert language.learn_languages(empty) is None
    assert language.with_language(empty, model).count() == 0
    assert language.with_language(odd, None).filter("lang_pred <> 'und'").count() == 0


def test_toxic_pairs_are_learnt(spark, odd, empty):
    # "zorp" is an insult made up for the test: toxic beside a group ("grey folk"), harmless alone.
    rng = np.random.default_rng(6)
    rows = []
    for i in range(1200):
        insult, group = rng.integers(0, 2, 2).tolist()
        noise = [f"n{x}" for x in "abcdefghij"[: rng.integers(2, 9)]]
        rows.append((i, " ".join([*noise, *["zorp"] * insult, *["greyfolk"] * group]), int(insult and group)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.learn_toxicity(docs.drop("toxic").filter("doc_id < 900"), docs.drop("text"))
    got = toxicity.with_toxicity(docs.filter("doc_id >= 900"), machine).toPandas()
    assert ((got["score"] >= 0.5) == (got["toxic"] == 1)).mean() > 0.97
    assert toxicity.with_toxicity(odd, machine).filter("score between 0 and 1").count() == len(ODD)
    none = toxicity.learn_toxicity(empty, docs.select("doc_id", "toxic").limit(0))
    assert toxicity.with_toxicity(empty, none).count() == 0


def test_pairs_of_terms_that_say_nothing_alone():
    # Made-up words: a text is toxic if it holds both "zorp" and "greyfolk" or neither, so neither tells anything alone.
    rng, memo = np.random.default_rng(6), {}
    both = [(k // 2 % 2, k % 2) for k in range(1200)]
    noise = [" ".join(f"n{x}" for x in rng.choice(list("abcdefghij"), rng.integers(2, 9))) for _ in both]
    texts = [f"{n} {'zorp' * a} {'greyfolk' * b}" for n, (a, b) in zip(noise, both, strict=True)]
    rows, toxic = [hashed_terms(t, toxicity.SPACE, memo) for t in texts], np.array([a == b for a, b in both])
    machine = toxicity.fit_machine(rows[:900], toxic[:900])
    known = [(s := machine.slot[r])[s > 0] for r in rows[900:]]
    out, _ = toxicity._answers(*stacked(known), len(known), machine)
    assert ((out >= 0) == toxic[900:]).mean() > 0.85


def test_quality_is_learnt_without_labels(spark, odd, empty):
    good = [f"{PROSE}{i}. It took them {i} days. " * 3 for i in range(300)]
    bad = ["%%% ".join(PROSE.split()) + "$$$" * 9, "BUY!! " * 40, " | ".join(PROSE.split()), "again " * 60]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad * 10)], "doc_id long, text string")
    model = quality.learn_quality(docs)
    got = quality.with_quality(docs, model).toPandas().sort_values("doc_id")["kept"].tolist()
    assert got == [True] * 300 + [False] * 40
    assert quality.with_quality(odd, model).filter("doc_id < 3 and score <> 0").count() == 0
    assert quality.with_quality(empty, quality.learn_quality(empty)).count() == 0


def test_quality_counts_all_of_a_long_word():
    # Made-up text without spaces: the same beginning, then clean or junk.
    start = "漢字" * 30
    clean, junk = start + "漢字仮名。" * 60, start + "%$#|" * 75
    assert quality.votes(clean) != quality.votes(junk)
    (a, x), (b, y) = (quality.shapes(t, {}) for t in (clean, junk))
    assert set(a) != set(b) and x.sum() >= 1 and y.sum() >= 1


# The addresses and numbers below are made up for the test.
PERSONAL = [
    "a@b.c_x@d.e", "@a.b x@y", "a@@b.c mail a@b@c.d.", "1.2.3.4.5.6.7.8", "256.1.1.1 255.1.1.01", "4539 1488 0343 6467 0",
    "4539-1488-0343-6467", "+1 (555) 010-9999 and +12 3", "+44 20 7946 0958.", "9" * 5000, "é4539148803436467é",
]


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """The fixed formats by their patterns alone."""

    def luhn(d: str) -> bool:
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s, d: all(int(p) < 256 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s, d: 13 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 9 <= len(d) <= 15),
    }
    return [
        (kind, *m.span()) for kind, (pattern, holds) in patterns.items() for m in re.finditer(pattern, text)
        if holds(m[0], re.sub("[^0-9]", "", m[0]))
    ]


def test_written_addresses_are_proposed_by_themselves():
    assert pii.proposals("ann at mail.org") == [(0, 0, 15)]  # made up for the test


def test_what_people_write_is_told_from_like_figures():
    # All addresses and numbers are made up for the test.
    made = [row for seed in range(1500) for row in pii._rewritten("", seed)]
    model, figures = pii.fitted(pd.DataFrame(made, columns=["positive", "family", "features"]), precision=0.99)
    assert all(right >= 0.99 and found >= 0.9 for right, found in figures.values())
    addresses = [
        "jane.doe (at) example.com", "jane [at] example.org", "jane at example dot com", "jane.doe (at) example (dot) com",
        "ann at mail.org",
    ]
    for address in addresses:
        assert pii.all_spans([f"Or {address}. Thanks"], model) == [[("written_email", 3, 3 + len(address))]]
    others = ["population 331 002 6510", "We met at noon.Then we left", "look at notes.txt", "from 2024-05-01 to 2024-06-01"]
    assert pii.all_spans([*others, "call 331 002 6510"], model) == [[], [], [], [], [("local_phone", 5, 17)]]


def test_fixed_formats_and_free_spellings(spark, odd, empty):
    for text in PERSONAL:
        assert [tuple(s) for s in pii.fixed_spans(text)] == plain_spans(text)
    model = pii.learn_spans(odd)
    texts = ["call (312) 555-0190 now", "write to jo.li12 (at) post3 (dot) com", "on 2024-05-17, order 123456789"]
    docs = odd.union(spark.createDataFrame([(100 + i, t, None, None) for i, t in enumerate([*texts, *PERSONAL])], SCHEMA))
    found = {r.doc_id: r for r in pii.with_personal_data(docs, model).collect()}
    kinds = [[k for k, _ in groupby(s.kind for s in found[100 + i].personal)] for i in range(3)]
    assert kinds == [["local_phone"], ["written_email"], []]
    for i, text in enumerate(PERSONAL):
        assert [tuple(s) for s in found[103 + i].personal if s.kind in pii.KINDS] == plain_spans(text)
    covered = {r.doc_id: r.text for r in pii.redacted(docs, model).collect()}
    assert covered[100] == "call [LOCAL_PHONE] now" and covered[0] is None
    assert pii.redacted(empty, pii.learn_spans(empty)).count() == 0


def test_samples_do_not_depend_on_the_partitions(spark):
    rows = spark.range(30_000).withColumnRenamed("id", "doc_id")
    picked = [{r.doc_id for r in bounded_sample(rows.repartition(n), "doc_id", 2_000).collect()} for n in (1, 7)]
    assert picked[0] == picked[1] and 1_600 < len(picked[0]) <= 2_000
    assert bounded_sample(rows, "doc_id", 30_000).count() == 30_000


def test_columns_of_working_names_stay(spark):
    rows = spark.createDataFrame([(1, f"{PROSE}\n" * 9, "a", "b"), (2, f"{PROSE}\n" * 9, "c", "\U00030001")],
                                 "doc_id long, text string, found string, cut_key string")
    assert {r.found for r in lines.without_repeated_lines(rows).collect()} == {"a", "c"}
    model = language.learn_languages(rows, language="found")
    got = language.with_language(rows.withColumn("text", F.coalesce(F.nullif("cut_key", F.lit("b")), "text")), model)
    assert {r.found: r.lang_pred == "und" for r in got.collect()} == {"a": False, "c": False}


def test_tables_of_fingerprints_do_not_go_through_the_driver(spark, capsys):
    # Made-up texts; however small, none of the tables that grow with them is broadcast.
    docs = spark.createDataFrame([(i, f"text {i % 7} of a few words") for i in range(20)], "doc_id long, text string")
    simhash.near_duplicate_texts(docs).explain()
    assert "Broadcast" not in capsys.readouterr().out
