"""Places in a text found by patterns, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBERS = "array<int>"
# Items that one step of a running total covers.
STEP = 64


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def before_each(values: Column, joined: Callable[[Column, Column], Column]) -> Column:
    """For each whole number of an array, all numbers before it joined, 0 for the first.

    An array can only grow by being copied, so totals run over short steps first and then
    over the steps. Time then grows with the array, not with its square.
    """
    none = F.array().cast(NUMBERS)

    def step(values: Column, i: Column) -> Column:
        return F.aggregate(
            F.slice(values, i * STEP + 1, F.lit(STEP)),
            F.struct(F.lit(0).alias("at"), none.alias("before")),
            lambda a, x: F.struct(
                joined(a["at"], x).alias("at"), F.concat(a["before"], F.array(a["at"])).alias("before")
            ),
        )

    def steps(values: Column) -> Column:
        last = F.floor(F.greatest(F.size(values) - 1, F.lit(0)) / STEP).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: step(values, i))

    return F.aggregate(
        bound(values, steps),
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{NUMBERS}>").alias("before")),
        lambda a, s: F.struct(
            joined(a["at"], s["at"]).alias("at"),
            F.concat(a["before"], F.array(F.transform(s["before"], lambda x: joined(a["at"], x)))).alias("before"),
        ),
        lambda a: F.flatten(a["before"]),
    )


def find_spans(text: str | Column, pattern: str) -> Column:
    """``start``, ``end`` and ``value`` of the leftmost non-overlapping matches.

    Offsets count code points, the end exclusive. They are summed from the matches and
    the gaps between them, so only texts with a match are read a second time.
    """
    text = F.col(text) if isinstance(text, str) else text
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def placed(pairs: Column) -> Column:
        sizes = F.transform(pairs, lambda x: F.char_length(x["gap"]) + F.char_length(x["value"]))
        return F.zip_with(
            pairs, before_each(sizes, lambda a, b: a + b),
            lambda x, at: F.struct(
                (at + F.char_length(x["gap"])).alias("start"),
                (at + F.char_length(x["gap"]) + F.char_length(x["value"])).alias("end"),
                x["value"].alias("value"),
            ),
        )

    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(values)).alias("gap"), values.alias("value"))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(text.rlike(pattern), bound(pairs, placed)).otherwise(none)


def wide(text: Column) -> Column:
    """``text`` with four bytes for each code point, so that any place in it is found at once."""
    return F.encode(text, "UTF-32")


def cut(wide_text: Column, start: Column, length: Column) -> Column:
    """``length`` code points of a wide text from the 0-based ``start`` on."""
    return F.decode(F.substring(wide_text, start * 4 + 1, length * 4), "UTF-32")


def joined(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of each span in the order given, comma-joined."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(
        F.transform(
            spans,
            lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )


def replaced(text: Column, spans: Column, by: Callable[[Column, Column], Column]) -> Column:
    """``text`` with each span replaced by ``by(span, done)``; ``spans`` are sorted by start.

    ``done`` is the place up to which earlier spans reach, which may lie inside the span or
    behind it.
    """

    def whole(x: Column) -> Column:
        done = before_each(F.transform(spans, lambda s: s["end"]), F.greatest)
        parts = F.zip_with(
            spans, done, lambda s, d: F.concat(cut(x, d, F.greatest(s["start"] - d, F.lit(0))), by(s, d))
        )
        last = F.array_max(F.transform(spans, lambda s: s["end"]))
        return F.concat(F.array_join(parts, ""), cut(x, last, F.char_length(text)))

    return F.when(F.size(spans) > 0, bound(wide(text), whole)).otherwise(text)


def masked(text: Column, spans: Column, mask: Callable[[Column], Column]) -> Column:
    """``text`` with each span replaced by ``mask(span)``; ``spans`` are sorted by start.

    A span that begins inside an earlier one only extends the part that is replaced.
    """
    return replaced(text, spans, lambda s, done: F.when(s["start"] >= done, mask(s)).otherwise(""))


def blanked(text: Column, spans: Column) -> Column:
    """``text`` with blanks in place of the spans, so that all other places stay the same."""
    return replaced(
        text, spans, lambda s, done: F.repeat(F.lit(" "), F.greatest(s["end"] - F.greatest(s["start"], done), F.lit(0)))
    )
