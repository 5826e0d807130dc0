"""Quality rules: a table of thresholds compiled into one Spark projection.

Each rule bounds one measure of a text, as it is or in percent of another measure. Measures
and verdicts are built-in column expressions, so a whole corpus is filtered in the scan's own
stage, without a shuffle and without user functions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words that must recur together to count as repeated
# The commonest function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to in is it for on with that by as at or be this are from was The In It This
    Der Die Das Es der die das und in zu den von ist mit im des auf nicht ein eine es dem
    Le La Les Il le la les de des du et en un une est que dans pour par sur il au aux qui
    El Los el los las que y en un una por con para del se no al es lo
""".split()


class Rule(NamedTuple):
    """A text passes if ``measure`` lies within the bounds, in percent of ``per`` if that is given."""

    name: str
    measure: str
    least: int | None = None
    most: int | None = None
    per: str | None = None


RULES = (
    Rule("few_words", "n_words", least=20),
    Rule("repeated_words", "n_repeat_words", most=30, per="n_words"),
    Rule("short_words", "word_chars", least=200, per="n_words"),
    Rule("long_words", "word_chars", most=1500, per="n_words"),
    Rule("symbols", "n_symbols", most=10, per="n_words"),
    Rule("capitals", "n_capitals", most=30, per="word_chars"),
    Rule("echoes", "n_echoes", most=20, per="n_words"),
    Rule("few_stop_words", "n_stop_words", least=2, per="n_words"),
    Rule("repeated_lines", "n_dup_lines", most=50, per="n_lines"),
)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often and however deep it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Number of words that lie in a window found twice or more in the text."""

    def hashes(width: int) -> Column:
        """Hashes of all windows of a power of two of words, each from those of its halves."""
        if width == 1:
            return F.transform(words, lambda word: F.xxhash64(word))
        half = width // 2
        return _bound(hashes(half), lambda found: F.transform(
            F.slice(found, 1, F.greatest(F.size(found) - half, F.lit(0))),
            lambda left, at: F.xxhash64(left, F.get(found, at + half)),
        ))

    def recurring(found: Column) -> Column:
        """Starts of the windows that have an equal neighbour in sorted order."""

        def start(window: Column, i: Column) -> Column:
            beside = [F.get(found, i + step)["text"] == window["text"] for step in (-1, 1)]
            return F.when(F.coalesce(beside[0], F.lit(False)) | F.coalesce(beside[1], F.lit(False)), window["at"])

        return F.array_sort(F.array_compact(F.transform(found, start)))

    def covered(starts: Column) -> Column:
        """Words under windows of these starts; each word counts once."""
        steps = F.transform(
            starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW)))
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    # Equal windows have equal hashes: only texts with an equal pair of hashes need their windows compared.
    repeats = _bound(hashes(WINDOW), lambda found: F.size(F.array_distinct(found)) < F.size(found))
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    texts = F.transform(starts, lambda at: F.struct(
        F.concat_ws(" ", *[F.get(words, at + i) for i in range(WINDOW)]).alias("text"), at.alias("at")
    ))
    return F.when(repeats, _bound(_bound(F.array_sort(texts), recurring), covered)).otherwise(0)


def _measures(text: Column) -> Column:
    """All measures of a text, as one struct."""

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            _repeated_words(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))).alias("n_stop_words"),
            F.size(F.filter(words, lambda w, i: w == F.get(words, i - 1))).alias("n_echoes"),
            F.length(F.array_join(words, "")).alias("word_chars"),
        )

    def of_lines(lines: Column) -> Column:
        return F.struct(
            F.size(lines).alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines")
        )

    words = F.filter(F.split(text, f"[{BLANKS}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANKS}]"))

    def flat(parts: Column) -> Column:
        fields = {
            "words": ["n_words", "n_repeat_words", "n_stop_words", "n_echoes", "word_chars"],
            "lines": ["n_lines", "n_dup_lines"],
        }
        return F.struct(
            *[parts[part][name].cast("long").alias(name) for part, names in fields.items() for name in names],
            F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        )

    return _bound(F.struct(_bound(words, of_words).alias("words"), _bound(lines, of_lines).alias("lines")), flat)


def _fails(rule: Rule, measures: Column) -> Column:
    """Whether the measures break a rule. Whole numbers are compared, so nothing is rounded."""
    value, unit = (measures[rule.measure], F.lit(1)) if rule.per is None else (measures[rule.measure] * 100, measures[rule.per])
    low = F.lit(False) if rule.least is None else value < unit * rule.least
    high = F.lit(False) if rule.most is None else value > unit * rule.most
    return low | high


def with_quality_rules(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``rules``: the measures of each whole text and ``failed``, the names of the rules that it breaks.

    A null text has no words and no lines. Words are runs of characters other than ASCII white
    space. Each row is judged by itself: repeated keys and rows stay, an empty table gives no
    rows, and a column that is already called ``rules`` is replaced.
    """

    def judged(measures: Column) -> Column:
        broken = F.array_compact(F.array(*[F.when(_fails(rule, measures), F.lit(rule.name)) for rule in rules]))
        return F.struct(measures.alias("measures"), broken.alias("failed"))

    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return docs.withColumn("rules", _bound(_measures(whole), judged))
