r"""Quality rules: a table of thresholds compiled into one native projection.

Words are runs of characters other than space and ``\t`` to ``\r``.  A document is
measured once (``measure``), and ``THRESHOLDS`` states what a good one must satisfy.

Defined cases: a NULL or blank text has no words and is rejected by the length rule.
Ratios with a zero denominator are zero.  Repeated rows are judged each on their own.
The functions work on a column, so other columns of the table may have any name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from logsift.llm.expressions import let

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Frequent function words of English, French, Spanish and German.
STOP_WORDS = (
    "the of and to in is was for that on with as are be at by this from or an "
    "The In And For It This le la les de des et un une du en que est pour dans "
    "Le La Les El Los Der Die Das el los las y del se por con una su para "
    "der die das und ist von zu den mit ein eine im auf nicht"
).split()


@dataclass(frozen=True)
class Threshold:
    """A measure, or the ratio ``measure / per``, must lie in [low, high]."""

    name: str
    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None


#: The base rules: enough words, and few of them inside repeated 8-word windows.
BASE = (
    Threshold("length", "n_words", low=20),
    Threshold("repeated_words", "n_repeat_words", "n_words", high=0.30),
)

#: The further rules of the verdict.
THRESHOLDS = (
    Threshold("word_length", "word_chars", "n_words", low=2.0, high=15.0),
    Threshold("symbols", "n_symbols", "n_words", high=0.10),
    Threshold("stop_words", "n_stop_words", "n_words", low=0.02),
    Threshold("repeated_lines", "n_dup_lines", "n_lines", high=0.50),
)


def measure(text: Column) -> Column:
    """The counts that the rules use, as a struct of longs."""
    text = F.coalesce(text, F.lit(""))

    def counts(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.size(F.split(text, f"[{SYMBOLS}]")) - 1).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            F.size(lines).cast("long").alias("n_lines"),
        )

    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return let(words, lambda w: let(lines, lambda l: counts(w, l)))


def _repeated_words(words: Column) -> Column:
    """Words inside 8-word windows that occur at least twice in the text.

    Windows are compared by 64-bit hashes.  Only texts with a repeated window pay for
    sorting them.
    """

    def covered(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = let(ranked, lambda r: F.filter(
            r, lambda x, k: F.coalesce(F.get(r, k - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(r, k + 1)["h"] == x["h"], F.lit(False))))
        starts = F.sort_array(F.transform(repeats, lambda x: x["i"]))
        reach = let(starts, lambda s: F.transform(
            s, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - at, F.lit(WINDOW)))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def widened(hashes: Column, step: int) -> Column:
        """Hashes of windows twice as wide: each joined with the one ``step`` words on."""
        return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))

    def windows(hashes: Column) -> Column:
        wide = let(let(widened(hashes, 1), lambda h: widened(h, 2)), lambda h: widened(h, 4))
        return F.slice(wide, F.lit(1), F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return let(hashes, lambda h: let(windows(h), lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w))))


def broken(measures: Column, rules: tuple[Threshold, ...]) -> Column:
    """Names of the rules that a document breaks."""

    def breaks(rule: Threshold) -> Column:
        value, scale = measures[rule.measure], measures[rule.per] if rule.per else F.lit(1)
        out = F.lit(False)
        if rule.low is not None:
            out = out | (value < scale * F.lit(rule.low))
        if rule.high is not None:
            out = out | (value > scale * F.lit(rule.high))
        return out

    return F.filter(F.array(*(F.when(breaks(r), r.name) for r in rules)), lambda name: name.isNotNull())


def assess(text: Column) -> Column:
    """Measures, ``base_failed``, ``broken_rules`` and ``kept`` as one struct."""

    def verdict(m: Column) -> Column:
        # Whole-number arithmetic: a share of exactly 30 % passes.
        base_failed = (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
        rules = broken(m, THRESHOLDS)
        return F.struct(
            *(m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
            base_failed.alias("base_failed"),
            (~base_failed & (F.size(rules) == 0)).alias("kept"),
            *(m[c].alias(c) for c in ("n_stop_words", "n_lines")),
            rules.alias("broken_rules"),
        )

    return let(measure(text), verdict)
