"""Personal data in texts: fixed formats, and freer spellings that boosted trees pick out.

E-mail and IP addresses, card numbers and international phone numbers in their usual
formats are always found. Beside them, generators propose every span that might be a
written-out e-mail address, a local phone number or a card number with odd separators.
Most of these proposals are dates, amounts or order numbers, so trees judge each one by
its format and the words around it, and of overlapping proposals the likeliest stays.

There are no labelled spans to learn from. Training rewrites fixed-format finds of the
corpus, where they stand, into freer spellings (to find) and into other things of like
looks (to leave). Names, separators, groups of digits and the words before vary independently.
Each kind's threshold is the lowest one that keeps the wanted precision on whole families
of spellings that the fit never saw.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintager.llm.boosting import Trees, boost, chances
from vintager.llm.learning import bounded_sample

KINDS = ["email", "ip", "card", "phone"]
FREE_KINDS = ["written_email", "local_phone", "spaced_card"]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")

_PROPOSALS = [
    re.compile(
        r"(?<![\w.+-])[\w.+-]{1,64}\s?(?:\(at\)|\[at\]|@|\sat\s)\s?[A-Za-z0-9-]{1,63}"
        r"(?:(?:\s?\(dot\)\s?|\s?\[dot\]\s?|\.|\s\.\s|\sdot\s)[A-Za-z0-9-]{2,63}){1,4}(?!\w)"
    ),
    re.compile(r"(?<![\w.,/:#+-])\(?[0-9](?:[\x20()./-]{0,2}[0-9]){6,11}(?![\w/:-]|[.,][0-9])"),
    re.compile(r"(?<![\w.,/:+-])[0-9](?:[\x20./_-]{0,3}[0-9]){12,18}(?![\w/:-]|[.,][0-9])"),
]
_GROUPS = re.compile(r"[0-9]+")
# Endings of hosts, and words and file types that stand after a full stop without a blank.
_HOST_ENDS = ["com", "org", "net", "edu", "gov", "info", "de", "fr", "es", "uk", "eu", "io", "au", "ca", "ch", "nl"]
_OTHER_ENDS = ["txt", "pdf", "csv", "html", "py", "it", "is", "so", "we", "he", "the", "then", "but", "and"]
_CUES = [
    re.compile(words, re.IGNORECASE)
    for words in (
        r"\b(?:tel|phone|call|fax|mobile|cell|ring|sms|whatsapp)",
        r"\b(?:mail|contact|write|reach|address)",
        r"\b(?:card|visa|amex|account|paid|credit)",
        r"\b(?:population|people|residents|copies|units|votes|sold|produced|worth|sum|amount|sales|counted|about|over)\b",
        r"\b(?:order|invoice|version|isbn|no\.|number|ref|id\b|page|build|model|date|since|until|between|total)",
    )
]


class Model(NamedTuple):
    trees: Trees
    thresholds: tuple[float, ...]


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit for the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def fixed_spans(text: str) -> list[Span]:
    """Spans in the fixed formats, by kind and start; each kind from left to right without overlaps."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (host := _HOST.match(text, at)):
            end = host.end()
            spans.append(Span("email", start, end))
        at = text.find("@", at + 1)
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in found[0].split(".")):
            spans.append(Span("ip", *found.span()))
    for found in _CARD.finditer(text):
        if len(found[0]) >= 13 and 13 <= len(digits := _NO_DIGIT.sub("", found[0])) <= 19 and luhn(digits):
            spans.append(Span("card", *found.span()))
    for found in _PHONE.finditer(text):
        if 9 <= len(_NO_DIGIT.sub("", found[0])) <= 15:
            spans.append(Span("phone", *found.span()))
    return spans


def proposals(text: str) -> list[tuple[int, int, int]]:
    """(free kind, start, end) of everything that might be personal data in a freer spelling."""
    found = [(2 if i else 1, *m.span()) for i in (0, 1) for m in _PROPOSALS[i + 1].finditer(text)]
    if "@" in text or "at" in text:
        found += [(0, *m.span()) for m in _PROPOSALS[0].finditer(text)]
    return found


def features(text: str, kind: int, start: int, end: int) -> list[int]:
    """Format and context of a proposal as whole numbers."""
    span, before, after = text[start:end], text[max(0, start - 40) : start], text[end : end + 20]
    groups = _GROUPS.findall(span)
    digits = "".join(groups)
    year = sum(len(g) == 4 and g[:2] in ("19", "20") for g in groups)
    values = [
        kind, end - start, len(digits), len(groups), max(map(len, groups), default=0), len(groups[-1]) if groups else 0,
        len(groups[0]) if groups else 0, year, luhn(digits) if digits else 0,
        *(span.count(c) for c in " -./_()@"), "(at)" in span or "[at]" in span, " dot " in span or "(dot)" in span or "[dot]" in span,
        re.split(r"\W+", span.rstrip(")]"))[-1] in _HOST_ENDS,
        *(bool(cue.search(before)) for cue in _CUES), before[-1:].isspace(), after[:1].isspace(),
    ]
    return [int(v) for v in values]


def _invented(rng: np.random.Generator, kind: int, personal: bool) -> tuple[str, str]:
    """A freer spelling of a kind, or something like it that is nobody's, and its family; all made up for training."""
    pick = lambda *options: options[rng.integers(len(options))]
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    word = lambda: "".join(pick(*"an be ca do el fi go ha in jo ka li mo ne or pa ri sa to vi".split()) for _ in range(pick(1, 2, 3)))
    cue = ""
    if kind == 0 and personal:
        at, dot = pick(" at ", " (at) ", " [at] ", "(at)", "[at]", " @ "), pick(" dot ", " (dot) ", "(dot)", "[dot]", ".")
        name = word() + pick("", f".{word()}", f"_{word()}", f"-{word()}", digits(2))
        made, family = name + at + dot.join([word() for _ in range(pick(1, 1, 2))] + [pick(*_HOST_ENDS)]), at + dot
        cue = pick("", "", "contact ", "write to ", "mail ", "reach ")
    elif kind == 0:
        end = pick(*_OTHER_ENDS)
        made, family = f"{word()} at {word()}{pick('.', '.', ' dot ')}{pick(end, end.title(), word())}", end
    elif kind == 1:
        groups, gap = pick((3, 3, 4), (4, 3, 3), (2, 4, 4), (4, 6), (3, 4, 4), (3, 2, 2, 3)), pick(" ", "-", ".")
        parts = [digits(n) for n in groups]
        made, family = gap.join([pick(parts[0], f"({parts[0]})"), *parts[1:]]), f"{groups}{gap}"
        cue = pick("", "call ", "tel. ", "phone: ", "fax ", "mobile ")
        if not personal:
            year, month, day = pick("19", "20") + digits(2), f"{rng.integers(1, 13):02}", f"{rng.integers(1, 29):02}"
            cue = pick("population ", "order ", "invoice no. ", "sold ", "total ", "id ", "people: ", "ref ", "votes ")
            others = [
                gap.join(parts), f"{year}-{month}-{day}", f"{day}.{month}.{year}", f"{month}/{day}/{year}", f"{year}-{year}",
                digits(pick(7, 8, 9, 10)), f"{digits(pick(1, 2, 3))} {digits(3)} {digits(3)}", f"{digits(4)}/{digits(4)}",
                f"{digits(1)}-{digits(4)}-{digits(4)}-{digits(1)}",
            ]
            form = int(rng.integers(len(others)))
            made, family, cue = others[form], f"{form}{cue}", cue if form == 0 else pick("", cue)
    else:
        groups, gap = pick((4, 4, 4, 4), (4, 6, 5)), pick(".", "/", "  ", "_", " - ", "--")
        card = digits(sum(groups) - 1)
        card += next(c for c in "0123456789" if luhn(card + c) == personal)
        ends = np.cumsum(groups)
        made, family = gap.join(card[end - n : end] for n, end in zip(groups, ends, strict=True)), f"{groups}{gap}"
        cue = pick("", "card ", "visa ", "paid with ") if personal else pick("", "order ", "id ", "build ")
    return cue + made, f"{kind}{personal}{family}"


def learn_spans(
    docs: DataFrame, key: str = "doc_id", text: str = "text", sample: int = 4_000, precision: float = 0.99
) -> Model:
    """Fit the trees on at most ``sample`` texts, each with up to three spans rewritten where it stands.

    Texts without a fixed-format span have the rewritten ones put into their middle, so that
    any table gives contexts; without a text the rewritten spans stand alone.
    """

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [row for t, seed in zip(batch["text"], batch["seed"], strict=True) for row in _rewritten(t, seed)]
            yield pd.DataFrame(rows, columns=["positive", "family", "features"])

    picked = bounded_sample(docs.select(key, text).dropna(subset=[text]), key, sample)
    rows = picked.select(F.col(text).alias("text"), F.abs(F.hash(key).cast("long")).alias("seed"))
    table = rows.mapInPandas(examples, "positive boolean, family long, features array<int>").toPandas()
    made = pd.DataFrame([r for s in range(1000) for r in _rewritten("", s)], columns=table.columns)
    return fitted(pd.concat([table, made]), precision)[0]


def fitted(table: pd.DataFrame, precision: float) -> tuple[Model, dict[str, tuple[float, float]]]:
    """Trees and thresholds from proposals for rewritten spans, and precision and recall of each kind.

    A quarter of the families is held out of the fit; thresholds and figures come from these alone.
    """
    x, y = np.array([list(f) for f in table["features"]]), table["positive"].to_numpy(dtype=bool)
    held = table["family"].to_numpy() % 4 == 0
    trees = boost(x[~held], y[~held])
    likely, limits, figures = chances(x[held], trees), [], {}
    for kind, name in enumerate(FREE_KINDS):
        own = x[held][:, 0] == kind
        order = np.argsort(-likely[own], kind="stable")
        hits = np.cumsum(y[held][own][order])
        good = np.flatnonzero(hits / np.arange(1, own.sum() + 1) >= precision)
        limits.append(max(0.5, float(likely[own][order][good[-1]])) if len(good) else 1.1)
        taken, real = likely[own] >= limits[-1], y[held][own]
        figures[name] = (float((taken & real).sum() / max(taken.sum(), 1)), float((taken & real).sum() / max(real.sum(), 1)))
    return Model(trees, tuple(limits)), figures


def _rewritten(text: str, seed: int) -> Iterator[tuple[bool, int, list[int]]]:
    """Whether it is personal data, its family, and the features, of proposals for made-up spans within a text."""
    spots = [(s.start, s.end) for s in fixed_spans(text)[:3]] or [(len(text) // 2, len(text) // 2)]
    rng = np.random.default_rng(seed)
    for start, end in spots:
        for wanted in range(len(FREE_KINDS)):
            for positive in (True, False):
                made, family = _invented(rng, wanted, positive)
                before = text[max(0, start - 60) : start].rstrip() + " "
                around = f"{before}{made} {text[end : end + 40].lstrip()}"
                for kind, a, b in proposals(around):
                    if kind == wanted and a < len(before) + len(made) and b > len(before):
                        yield positive, crc32(family.encode()), features(around, kind, a, b)


def all_spans(texts: list[str], model: Model) -> list[list[Span]]:
    """Fixed-format spans of each text, then the freer ones that the model accepts, by kind and start."""
    found = [fixed_spans(t) for t in texts]
    open_to = []
    for i, (text, spans) in enumerate(zip(texts, found, strict=True)):
        for kind, start, end in proposals(text):
            if not any(s.start < end and start < s.end for s in spans):
                open_to.append((i, kind, start, end))
    if open_to:
        likely = chances(np.array([features(texts[i], k, a, b) for i, k, a, b in open_to]), model.trees)
        taken: dict[int, list[Span]] = {}
        for at in np.argsort(-likely, kind="stable"):
            i, kind, start, end = open_to[at]
            own = taken.setdefault(i, [])
            if likely[at] >= model.thresholds[kind] and not any(s.start < end and start < s.end for s in own):
                own.append(Span(FREE_KINDS[kind], start, end))
        for i, own in taken.items():
            found[i] += sorted(own, key=lambda s: (FREE_KINDS.index(s.kind), s.start))
    return found


def with_personal_data(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``personal``: an array of (kind, start, end) in code points, the end exclusive.

    Fixed formats come first, then freer spellings; each by kind, then start. Null and empty texts have no spans. A
    column ``personal`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<struct<kind string, start int, end int>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[s._asdict() for s in own] for own in all_spans([t or "" for t in texts], shared.value)])

    return docs.withColumn("personal", spans(F.col(text)))


def redacted(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, as in ``[EMAIL]``.

    Where spans overlap, one mark stands for all of them. Null texts stay null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def cover(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = all_spans([t or "" for t in texts], shared.value)
            yield pd.Series([_covered(t, own) if own else t for t, own in zip(texts, found, strict=True)], dtype=object)

    return docs.withColumn(text, cover(F.col(text)))


def _covered(text: str, spans: list[Span]) -> str:
    parts, end = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= end:
            parts += [text[end : span.start], f"[{span.kind.upper()}]"]
        end = max(end, span.end)
    return "".join([*parts, text[end:]])
