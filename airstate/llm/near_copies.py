"""Near-duplicate documents by SimHash fingerprints and their per-segment bit counts."""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import and_

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstate.llm.common import stored, texts_of
from airstate.llm.components import connected_components
from airstate.session import read_table

SEED = 42
# Widths in bits of the six groups of two-bit segments. Three differing bits touch at most
# three groups, so two close fingerprints have equal bit counts in three groups or more.
GROUP_BITS = (10, 10, 10, 10, 12, 12)
LOW_BITS = 0x5555555555555555


def simhash(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of one text, as a signed number.

    A bit is 1 if more than half of the shingles' hashes have it set; texts without a
    word have the fingerprint zero, and shorter ones than a shingle hash all their words.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    total = np.zeros(64, np.int64)
    for at in range(0, len(shingles), 1 << 16):
        part = shingles[at : at + (1 << 16)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in part), ">u8", len(part))
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(total * 2 > len(shingles)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and its ``fingerprint`` for every row of ``docs``."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return texts_of(docs).select("doc_id", of("text").alias("fingerprint"))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def segment_counts(fingerprint: Column) -> Column:
    """The bit counts of the 32 two-bit segments, each count written as that many ones.

    In this notation the Manhattan distance of two count vectors is the number of bits in
    which they differ. It is never above the Hamming distance of the fingerprints.
    """
    upper = F.shiftrightunsigned(fingerprint, 1)
    low = F.lit(LOW_BITS).cast("long")
    some = fingerprint.bitwiseOR(upper).bitwiseAND(low)
    both = fingerprint.bitwiseAND(upper).bitwiseAND(low)
    return some.bitwiseOR(F.shiftleft(both, 1))


def _grid_masks() -> list[int]:
    """One mask for each choice of three groups: the axes of one grid over the count vectors."""
    groups, at = [], 0
    for width in GROUP_BITS:
        groups.append(((1 << width) - 1) << at)
        at += width
    return [_signed(a | b | c) for a, b, c in combinations(groups, 3)]


def close_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints that differ in at most ``max_bits`` bits.

    Fingerprints meet in grid cells of equal segment counts. Up to three differing bits leave
    three of the six groups untouched, so a cell is also split by the very bits behind its
    counts, and no link is missed. Within a cell, only pairs whose Manhattan distance allows
    a link are compared bit by bit.
    """
    if not 0 <= max_bits <= len(GROUP_BITS) - 3:
        raise ValueError("max_bits must lie between 0 and 3")
    counts = segment_counts(F.col("fingerprint"))
    cells = F.array(
        *(F.struct(F.lit(i).alias("grid"), *(
            x.bitwiseAND(F.lit(m).cast("long")).alias(name) for x, name in ((counts, "cell"), (F.col("fingerprint"), "bits"))
        )) for i, m in enumerate(_grid_masks()))
    )
    placed = prints.select("fingerprint", F.inline(cells))
    a, b = placed.alias("a"), placed.alias("b")
    x, y = F.col("a.fingerprint"), F.col("b.fingerprint")
    near = F.bit_count(segment_counts(x).bitwiseXOR(segment_counts(y))) <= max_bits
    exact = F.bit_count(x.bitwiseXOR(y)) <= max_bits
    same_cell = reduce(and_, (F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("grid", "cell", "bits")))
    return a.join(b, same_cell & (x < y) & near & exact).select(x.alias("a"), y.alias("b")).distinct()


def near_copy_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` and the ``component_id`` of its group.

    Fingerprints link at ``max_bits`` or fewer differing bits; ``component_id`` is the
    smallest ``doc_id`` reachable over links, the document itself included. Null and empty
    texts have the fingerprint zero and link like others. Repeated rows each keep a row.
    A null ``doc_id`` is never a group's smallest unless the group has no other.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    first = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = connected_components(close_fingerprints(first, max_bits))
    rooted = first.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(named, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest ``doc_id``.

    Rows without a ``doc_id`` can't be named as the one to keep, so all of them stay.
    """
    kept = near_copy_groups(docs.where("doc_id is not null"), shingle_words, max_bits)
    kept = kept.where("doc_id = component_id").select(F.col("doc_id").alias("_kept_id")).distinct()
    one = docs.join(kept, docs["doc_id"] == kept["_kept_id"], "left_semi")
    turn = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    one = one.withColumn("_turn", turn).where("_turn = 1").drop("_turn")
    return one.unionByName(docs.where("doc_id is null"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents; fingerprints as 16 hex digits."""
    groups = near_copy_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
