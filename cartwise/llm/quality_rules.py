"""Quality rules: a table of thresholds compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
REPEAT_WORDS = 5

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was as with be by on are this from at or "
    "de la le les et des en un une du que est pour qui dans par au sur pas "
    "der die und den von zu das mit ist des dem nicht ein eine als auch für auf "
    "el los las del se y por con para es lo no su al"
).split()

#: Ratio, least and greatest accepted value. A document must pass every line.
THRESHOLDS = (
    ("mean_word_length", 2.0, 15.0),
    ("symbols_per_word", None, 0.3),
    ("stop_word_share", 0.02, None),
    ("duplicate_line_share", None, 0.6),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, also where a lambda in ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words inside windows of five words that occur at least twice in the text.

    Most texts repeat no window, which the number of distinct window hashes
    shows. In the others, sorting (window hash, position) puts equal windows
    side by side; the positions with an equal neighbour, in order, each add the
    words up to the next one, five at most.
    """
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WORDS)
    window = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(REPEAT_WORDS)])

    def repeated(s: Column) -> Column:
        same = lambda x, k: (F.get(s, k)["h"] == x["h"]).eqNullSafe(F.lit(True))
        hits = F.filter(s, lambda x, k: same(x, k - 1) | same(x, k + 1))
        return F.sort_array(F.transform(hits, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        step = lambda p, k: F.least(F.coalesce(F.get(at, k + 1) - p, F.lit(REPEAT_WORDS)), F.lit(REPEAT_WORDS))
        return F.aggregate(F.transform(at, step), F.lit(0).cast("long"), lambda total, x: total + x)

    placed = F.transform(starts, lambda i: F.struct(window(i).alias("h"), i.alias("i")))
    found = _let(F.sort_array(placed), lambda s: _let(repeated(s), covered))
    any_repeat = _let(F.transform(starts, window), lambda h: F.size(F.array_distinct(h)) < F.size(h))
    return F.when((F.size(words) > REPEAT_WORDS) & any_repeat, found).otherwise(F.lit(0).cast("long"))


def _measures(text: Column) -> Column:
    """A struct of all counts that the rules need, from one pass over the words and one over the lines."""
    lines = _let(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("copies")),
    )

    def of_words(words: Column) -> Column:
        return _let(
            F.array_join(words, ""),
            lambda joined: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(joined).cast("long").alias("word_chars"),
                (F.length(joined) - F.length(F.regexp_replace(joined, SYMBOLS, ""))).cast("long").alias("n_symbols"),
                lines.alias("lines"),
                _repeat_words(words).alias("n_repeat_words"),
                F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            ),
        )

    return _let(F.filter(F.split(text, WORD_GAP), lambda w: w != ""), of_words)


def apply_rules(docs: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its counts and verdict.

    A null text counts as empty and, having fewer than ten words, fails.
    ``base_failed``: under ten words, or over a fifth of the words lie in
    repeated windows. ``failed_rules`` names the broken lines of
    ``thresholds``; ``kept`` holds if there is none and the base test passed.
    Other columns of ``docs`` are not read. Everything is one projection, so
    there is no shuffle, and groups of equal documents need no care.
    """
    counted = docs.select("doc_id", _measures(F.coalesce(F.col("text"), F.lit(""))).alias("m")).select(
        "doc_id",
        "m.n_words",
        "m.word_chars",
        "m.n_symbols",
        F.col("m.lines.copies").cast("long").alias("n_dup_lines"),
        "m.n_repeat_words",
        F.col("m.lines.n").cast("long").alias("n_lines"),
        "m.n_stop_words",
    )
    words = F.greatest(F.col("n_words"), F.lit(1))
    ratios = {
        "mean_word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_word_share": (F.col("n_stop_words") + 1) / words,  # the one more lets short texts pass without any
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
    }
    broken = [
        F.when((ratios[name] < (low if low is not None else float("-inf"))) | (ratios[name] > (high if high is not None else float("inf"))), name)
        for name, low, high in thresholds
    ]
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        counted.withColumn("base_failed", base_failed)
        .withColumn("failed_rules", F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>"))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )
