"""Quality rules: a table of thresholds compiled into one Spark projection.

Every measure is a built-in expression, so the whole check is one narrow pass
over the documents with no user function and no shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.llm.common import SPACE

WINDOW = 8

#: Frequent short words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which"
    " le la les de des du et un une en est que qui dans pour pas sur au avec ce"
    " der die das und ist nicht ein eine mit von zu den auf für im dem auch sich"
    " el los las y que es por con para su se del al lo como más"
).split()


class Rule(NamedTuple):
    """``measure`` must lie in [low, high]; a missing bound does not apply, nor does a NULL measure."""

    measure: str
    low: float | None
    high: float | None


#: Base rules: too short, or mostly repeated passages.
BASE_RULES = (
    Rule("n_words", 20, None),
    Rule("repeat_word_percent", None, 30),
)

#: Ratios beyond the base rules.
RATIO_RULES = (
    Rule("mean_word_chars", 2, 20),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_word_share", 0.02, None),
    Rule("duplicate_line_share", None, 0.5),
)


def _let(value: Column, body) -> Column:
    """``body`` with ``value`` bound once, so that lambdas inside do not compute it per element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _windows(words: Column) -> Column:
    """A 64-bit hash of each window of eight words, in order."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def merged(runs: Column, step: int) -> Column:
        """From hashes of runs of ``step`` words, those of runs twice as long."""
        return F.transform(runs, lambda h, i: F.shiftleft(h, step).bitwiseXOR(F.get(runs, i + step)))

    eights = _let(_let(_let(hashes, lambda h: merged(h, 1)), lambda h: merged(h, 2)), lambda h: merged(h, 4))
    return F.slice(eights, F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))


def _covered(windows: Column) -> Column:
    """Words inside windows whose hash occurs twice or more."""

    def repeated(pairs):
        same = lambda a, b: F.get(pairs, a)["h"] == F.get(pairs, b)["h"]
        kept = F.filter(
            F.transform(
                pairs,
                lambda p, i: F.when(
                    F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False)), p["at"]
                ),
            ),
            lambda at: at.isNotNull(),
        )
        return F.sort_array(kept)

    pairs = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    step = F.aggregate(
        _let(pairs, repeated),
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda acc, at: F.struct(
            (acc["n"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("n"), at.alias("last")
        ),
        lambda acc: acc["n"],
    )
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), step).otherwise(F.lit(0))


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts and ratios that the rules judge.  NULL text counts as empty."""
    t = F.coalesce(F.col(text), F.lit(""))
    has_word = lambda s: F.length(F.translate(s, " \t\n\x0b\x0c\r", "")) > 0
    counted = (
        df.withColumn("_words", F.array_remove(F.split(t, SPACE), ""))
        .withColumn("_windows", _windows(F.col("_words")))
        .withColumn("_lines", F.filter(F.split(t, "\n"), has_word))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.translate(t, " \t\n\x0b\x0c\r", "")).cast("long"))
        .withColumn("n_symbols", (F.length(t) - F.length(F.translate(t, "#*$%&|<>", ""))).cast("long"))
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("n_repeat_words", _covered(F.col("_windows")).cast("long"))
        .withColumn(
            "n_stop_words", F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long")
        )
        .drop("_words", "_windows", "_lines")
    )
    per = lambda a, b: F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))
    return counted.withColumns(
        {
            "repeat_word_percent": F.lit(100) * per("n_repeat_words", "n_words"),
            "mean_word_chars": per("word_chars", "n_words"),
            "symbols_per_word": per("n_symbols", "n_words"),
            "stop_word_share": per("n_stop_words", "n_words"),
            "duplicate_line_share": per("n_dup_lines", "n_lines"),
        }
    )


def failures(rules) -> Column:
    """Names of the measures that break their rule, as an array."""
    checks = []
    for r in rules:
        bad = F.lit(False)
        if r.low is not None:
            bad = bad | (F.col(r.measure) < r.low)
        if r.high is not None:
            bad = bad | (F.col(r.measure) > r.high)
        checks.append(F.when(bad, F.lit(r.measure)))
    return F.array_compact(F.array(*checks))


def judge(df: DataFrame, text: str = "text", base=BASE_RULES, ratios=RATIO_RULES) -> DataFrame:
    """Add the measures, ``base_failed``, ``failed_rules`` and ``kept``.

    A document without words (NULL or blank text) fails on ``n_words``; its
    ratios are NULL and break no rule.  Repeated rows get equal verdicts.
    """
    out = measure(df, text).withColumn("_base", failures(base)).withColumn("_ratio", failures(ratios))
    return (
        out.withColumn("base_failed", F.size("_base") > 0)
        .withColumn("failed_rules", F.concat("_base", "_ratio"))
        .withColumn("kept", F.size("failed_rules") == 0)
        .drop("_base", "_ratio")
    )
