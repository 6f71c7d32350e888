"""Document quality rules: a table of thresholds compiled into one Spark projection."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.llm.common import BLANK, texts_of, words_of
from airstate.session import read_table

SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = (
    "the and of to a in is that it for was on with as be by this are at from "
    "der die und in den von das zu mit sich für des nicht auf ist dem im eine ein als "
    "de la le et les des en un du une que pour est qui dans par sur pas au avec "
    "de la que el en las los y se un del no por con para una es su al lo"
).split()


class Rule(NamedTuple):
    """A document fails if ``measure`` lies outside ``low`` to ``high``.

    The rule is only asked of documents with ``min_words`` words or more, since shares
    of a few words say little.
    """

    name: str
    measure: str
    low: float | None
    high: float | None
    min_words: int = 0


RULES = (
    Rule("word_length", "mean_word_chars", 2.0, 14.0),
    Rule("symbols", "symbols_per_word", None, 0.1),
    Rule("repeated_lines", "repeated_line_share", None, 0.5),
    Rule("stop_words", "stop_word_share", 0.05, None, min_words=50),
)


# Each measure is the share of one count in another, 0 where that is 0.
MEASURES = {
    "mean_word_chars": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "stop_word_share": ("n_stop_words", "n_words"),
}


def _at(name: str, i: Column) -> Column:
    return F.get(F.col(name), i)


def measured(docs: DataFrame, *more: str | Column) -> DataFrame:
    """Count what the rules need, over whole texts and with built-in functions only.

    Columns named in ``more`` are returned too.

    ``n_repeat_words`` counts the words inside five-word windows that occur twice or more
    in the text. Only texts with such a window sort their windows to find the places.
    """
    text = F.col("text")
    n = F.col("n_words")
    kept = texts_of(docs, *more).columns[2:]
    rows = (
        texts_of(docs, *more)
        .withColumn("words", words_of(text))
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("lines", F.filter(F.split(text, "\n", -1), lambda x: x.rlike(f"[^{BLANK[1:]}")))
        .withColumn(
            "windows",
            F.when(
                n >= WINDOW,
                F.transform(
                    F.sequence(F.lit(0), (n - WINDOW).cast("int")),
                    lambda i: F.xxhash64(*(_at("words", i + k) for k in range(WINDOW))),
                ),
            ),
        )
        .select(
            "doc_id",
            *kept,
            "n_words",
            F.char_length(F.regexp_replace("text", BLANK + "+", "")).cast("long").alias("word_chars"),
            F.char_length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.size(F.filter("words", lambda w: F.lower(F.rtrim(w, F.lit(".,;:!?"))).isin(STOP_WORDS)))
            .cast("long").alias("n_stop_words"),
            F.when(
                F.size(F.array_distinct("windows")) < F.size("windows"),
                F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
            ).alias("sorted"),
        )
    )
    same = lambda x, i: x["h"].eqNullSafe(_at("sorted", i)["h"])
    last = F.size("sorted") - 1
    return (
        rows.withColumn(
            "places",
            F.sort_array(
                F.transform(
                    F.filter(
                        "sorted",
                        lambda x, i: ((i > 0) & same(x, F.greatest(i - 1, F.lit(0))))
                        | ((i < last) & same(x, i + 1)),
                    ),
                    lambda x: x["i"],
                )
            ),
        )
        .withColumn(
            "n_repeat_words",
            F.coalesce(
                F.aggregate(
                    F.transform(
                        "places",
                        lambda p, i: F.least(
                            F.lit(WINDOW), F.coalesce(_at("places", i + 1) - p, F.lit(WINDOW))
                        ).cast("long"),
                    ),
                    F.lit(0).cast("long"),
                    lambda a, x: a + x,
                ),
                F.lit(0).cast("long"),
            ),
        )
        .drop("sorted", "places")
    )


def failed_rules(rules: Sequence[Rule] = RULES) -> Column:
    """The names of the rules that a measured document fails, compiled from the table."""
    broken = []
    for rule in rules:
        part, whole = MEASURES[rule.measure]
        value = F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)
        out = F.lit(False)
        if rule.low is not None:
            out = out | (value < rule.low)
        if rule.high is not None:
            out = out | (value > rule.high)
        broken.append(F.when(out & (F.col("n_words") >= rule.min_words), F.lit(rule.name)))
    return F.array_compact(F.array(*broken))


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, *more: str | Column) -> DataFrame:
    """Measure every document and say whether it is kept, and which rules it fails.

    A document always fails with fewer than 10 words, or with more than a fifth of its
    words in repeated five-word windows. Null and empty texts have no words and fail.
    Each input row gives one row, repeated rows too; a null ``doc_id`` stays null.
    """
    short_or_repeating = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT
    )
    good = ~F.col("base_failed") & (F.size("failed_rules") == 0)
    # Always true. Spark would move a filter on ``kept`` below the measures, and there take
    # each text apart again for every word; it leaves filters above a row number.
    measured_first = F.monotonically_increasing_id() >= 0
    return (
        measured(docs, *more)
        .withColumn("base_failed", short_or_repeating)
        .withColumn("failed_rules", failed_rules(rules))
        .withColumn("kept", good & measured_first)
    )


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` that the rules keep, unchanged and without a shuffle."""
    row = F.struct(*(docs[c] for c in docs.columns)).alias("_row")
    return judge(docs, rules, row).where("kept").select("_row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    return judge(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "failed_rules",
    )
