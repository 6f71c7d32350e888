"""Find benchmark items in documents, allowing a few character edits."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstate.llm.common import text_key, texts_of
from airstate.session import read_table, run_dir

# Share of an item's characters that may differ, and the characters of items that one
# pass over the documents looks for.
ERROR_RATE = 0.05
BLOCK_CHARS = 4_000_000


def normal(text: str | None) -> str:
    """Lower case with single spaces, the form in which texts are compared."""
    return " ".join((text or "").lower().split())


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """Cut ``item`` into ``errors + 1`` pieces of near-equal length, with their offsets.

    Any text within ``errors`` edits of the item holds one of them unchanged.
    """
    n = errors + 1
    cuts = [len(item) * i // n for i in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def myers_matches(item: str, text: str, errors: int) -> tuple[int, int] | None:
    """The least edit distance between ``item`` and any part of ``text``, and where it ends.

    Myers' bit-parallel recurrence: one column of the distance table per character, held
    in the bits of a few numbers. Of equal distances the first end wins. None if the
    distance is above ``errors``.
    """
    m = len(item)
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    plus, minus, score, best = full, 0, m, None
    for end, c in enumerate(text, 1):
        eq = where.get(c, 0)
        diagonal = (((eq & plus) + plus) ^ plus) | eq | minus
        up = minus | (~(diagonal | plus) & full)
        down = plus & diagonal
        score += bool(up & top) - bool(down & top)
        up, down = (up << 1) & full, (down << 1) & full
        plus, minus = down | (~(diagonal | up) & full), up & diagonal
        if score <= errors and (best is None or score < best[0]):
            best = (score, end)
    return best


def whole_words(text: str, start: int, end: int) -> bool:
    """True unless the part from ``start`` to ``end`` begins or ends inside a word."""
    inside = lambda at: 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()
    return not (inside(start) or inside(end))


class Matcher:
    """Looks for a block of benchmark items in one text after another."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = [(i, t, int(len(t) * error_rate)) for i, t in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for k, (_, item, errors) in enumerate(self.items):
            for at, piece in pieces(item, errors):
                places.setdefault(piece, []).append((k, at))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """``(item_id, distance, start, end)`` of each place that matches an item.

        Offsets count characters of the normalised text; the start is that of the item
        laid without gaps against the end found.
        """
        text = normal(text)
        starts: dict[int, set[int]] = {}
        for last, (length, found) in self.automaton.iter(text):
            for k, at in found:
                starts.setdefault(k, set()).add(last + 1 - length - at)
        for k, begins in starts.items():
            item_id, item, errors = self.items[k]
            done = -1
            for begin in sorted(begins):
                if begin < done or not errors and not whole_words(text, begin, begin + len(item)):
                    continue
                low = max(0, begin - errors)
                got = myers_matches(item, text[low : begin + len(item) + errors], errors)
                if got:
                    distance, end = got
                    done = low + end
                    yield item_id, distance, max(0, done - len(item)), done


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The distinct items in blocks of bounded size, fetched one partition at a time."""
    block, size = [], 0
    for item_id, text in benchmark.select("item_id", "text").distinct().toLocalIterator():
        if item := normal(text):
            block.append((item_id, item))
            size += len(item)
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """One row for each place where a document holds a benchmark item.

    Returns ``doc_id``, ``text_key`` (tells apart texts that share an id), ``item_id``,
    ``distance``, ``start`` and ``end``. An item matches with at most ``error_rate`` of its
    characters inserted, deleted or replaced; case and white space don't count. Empty and
    null items match nothing. Repeated rows give repeated results, and of several matches
    of one item that overlap, the first is returned. An item too short for an edit matches
    whole words only. ``benchmark`` is the query set: its items go to the tasks in blocks of
    bounded size, and each block is sought in all texts and its finds are stored before the next is read.
    """
    schema = T.StructType(
        [T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("text_key", T.LongType()),
         T.StructField("item_id", benchmark.schema["item_id"].dataType), T.StructField("distance", T.IntegerType()),
         T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]
    )
    keyed = texts_of(docs).withColumn("text_key", text_key())
    path = run_dir(docs.sparkSession, "leaks")
    docs.sparkSession.createDataFrame([], schema).write.parquet(path)
    for block in _blocks(benchmark, block_chars):

        def search(batches: Iterator[pd.DataFrame], block=block) -> Iterator[pd.DataFrame]:
            matcher = Matcher(block, error_rate)
            for batch in batches:
                rows = [
                    (None if pd.isna(doc) else doc, key, *hit)
                    for doc, key, text in zip(batch["doc_id"], batch["text_key"], batch["text"])
                    for hit in matcher.find(text)
                ]
                yield pd.DataFrame(rows, columns=schema.names).astype(
                    {"doc_id": "Int64"} if schema[0].dataType.typeName() in ("long", "integer") else {}
                )

        keyed.select("doc_id", "text_key", "text").mapInPandas(search, schema).write.mode("append").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def without_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """Drop the documents that hold a benchmark item; all others stay as they are."""
    leaks = find_leaks(docs, benchmark, error_rate).select(
        F.col("doc_id").alias("_leak_id"), F.col("text_key").alias("_leak_key")
    )
    leaks = leaks.distinct()
    same = docs["doc_id"].eqNullSafe(leaks["_leak_id"]) & (
        F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == leaks["_leak_key"]
    )
    return docs.join(leaks, same, "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return find_leaks(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    ).drop("text_key")
