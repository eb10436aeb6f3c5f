"""Rule-based text quality: a threshold table compiled into one projection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import WORD_PATTERN

SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for with was on be are "
    "der die das und in zu den von mit ist für auf im nicht "
    "le la les de des et du en une un dans est pour que "
    "el los las y que por con una para se del al su").split()


@dataclass(frozen=True)
class Rule:
    """A text passes when ``low <= metric <= high``; None leaves a side open."""

    metric: str
    low: float | None = None
    high: float | None = None


# Metrics are the columns that ``text_metrics`` returns.
RULES = (
    Rule("n_words", low=50),
    Rule("repeat_word_ratio", high=0.5),
    Rule("mean_word_chars", low=2, high=15),
    Rule("symbol_word_ratio", high=0.1),
    Rule("distinct_stop_words", low=2),
    Rule("duplicate_line_ratio", high=0.6),
)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), body)[0]


def _window_hashes(words: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(
        F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))


def _covered_words(hashes: Column) -> Column:
    """Words inside repeated windows, from the hash of each window in order.

    Windows sorted by hash have equal ones as neighbours; each repeated
    window then covers three words less its overlap with the one before."""
    def repeated(windows: Column) -> Column:
        return F.filter(windows, lambda w, i: (
            F.get(windows, i - 1)["h"].eqNullSafe(w["h"]) | F.get(windows, i + 1)["h"].eqNullSafe(w["h"])))

    def covered(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda p, i: F.when(i == 0, F.lit(3)).otherwise(
            F.least(F.lit(3), p - F.get(at, i - 1)))), F.lit(0), lambda total, n: total + n)

    windows = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return _let(windows, lambda w: _let(F.sort_array(F.transform(repeated(w), lambda x: x["i"])), covered))


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice."""
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(_let(_window_hashes(words), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(_covered_words(h))))


def text_metrics(text: Column) -> Column:
    """A struct of counts and ratios of one text, from built-in functions only."""
    clean = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(clean, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(clean, "\n"), lambda line: line.rlike(WORD_PATTERN))
    stop = F.array(*[F.lit(w) for w in sorted(set(STOP_WORDS))])

    counts = F.struct(
        _let(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n"),
            F.length(F.array_join(w, "")).cast("long").alias("chars"),
            _repeat_words(w).cast("long").alias("repeated"),
            F.size(F.array_intersect(stop, w)).cast("long").alias("stop"))).alias("words"),
        F.regexp_count(clean, F.lit(f"[{SYMBOLS}]")).cast("long").alias("symbols"),
        _let(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("repeated"))).alias("lines"))

    def ratios(c: Column) -> Column:
        n = F.greatest(c["words"]["n"], F.lit(1))
        return F.struct(
            c["words"]["n"].alias("n_words"), c["words"]["chars"].alias("word_chars"),
            c["symbols"].alias("n_symbols"), c["lines"]["repeated"].alias("n_dup_lines"),
            c["words"]["repeated"].alias("n_repeat_words"),
            c["words"]["stop"].alias("distinct_stop_words"),
            (c["words"]["repeated"] / n).alias("repeat_word_ratio"),
            (c["words"]["chars"] / n).alias("mean_word_chars"),
            (c["symbols"] / n).alias("symbol_word_ratio"),
            (c["lines"]["repeated"] / F.greatest(c["lines"]["n"], F.lit(1))).alias("duplicate_line_ratio"))
    return _let(counts, ratios)


def broken_rules(metrics: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Names of the metrics outside their thresholds."""
    failed = []
    for rule in rules:
        value = metrics[rule.metric]
        outside = F.lit(False)
        if rule.low is not None:
            outside = outside | (value < rule.low)
        if rule.high is not None:
            outside = outside | (value > rule.high)
        failed.append(F.when(outside, F.lit(rule.metric)))
    return F.array_compact(F.array(*failed))


def apply_quality_rules(docs: DataFrame, text_col: str = "text",
                        rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row of ``docs`` with ``metrics`` (struct), ``broken_rules`` (array
    of metric names) and ``kept`` (no rule broken); input columns of these
    names are replaced.

    Null and empty texts have no words and break the length rule.  Whole
    texts are read, rows stay independent, and nothing is shuffled.  Repeated
    windows are told apart by 64-bit hashes.
    """
    with_metrics = docs.withColumn("metrics", text_metrics(F.col(text_col)))
    return (with_metrics.withColumn("broken_rules", broken_rules(F.col("metrics"), rules))
            .withColumn("kept", F.size("broken_rules") == 0))
