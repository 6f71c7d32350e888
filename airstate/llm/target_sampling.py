"""Draw the documents of a corpus that read most like a target collection.

Features are runs of words, counted in a fixed number of buckets by CRC-32. A bucket that the
target fills more than the corpus does has a positive gain, and a document's weight is the
mean gain of its features. Random noise from the Gumbel distribution turns the highest
scores into a draw without replacement in which a document's chance grows with its weight.

CRC-32 is linear: the checksum of a run of bytes is the XOR of one contribution for each
byte, which depends only on its value and its distance from the end, and of a constant for
the length. All features of a batch are therefore summed at once from one small table.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstate.llm.common import stored, texts_of
from airstate.session import read_table

BUCKETS = 10_000
SEED = 2024
MIN_WORDS = 20
PERCENT = 10
# Bytes whose contributions the table holds; longer features are folded in blocks of this size.
BLOCK = 64
# Bytes of text and number of spans worked on at once, which bound a task's memory.
PART_BYTES = 1 << 18
PART_SPANS = 1 << 15
COUNTS = "bucket int, n bigint"

# The bytes of words: digits, lower-case letters and all of non-ASCII characters.
WORD_BYTES = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])


@cache
def contributions() -> np.ndarray:
    """What a byte adds to the checksum, by its distance from the end and its value."""
    zero = [zlib.crc32(bytes(n + 1)) for n in range(BLOCK)]
    rows = [[zlib.crc32(bytes([b]) + bytes(n)) ^ zero[n] for b in range(256)] for n in range(BLOCK)]
    return np.array(rows, np.uint32)


@cache
def length_constants() -> np.ndarray:
    """The checksum of as many zero bytes as the index says."""
    return np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)


def _summed(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The XOR of all contributions in each span of at most ``BLOCK`` bytes; spans may overlap."""
    found = []
    for at in range(0, len(starts), PART_SPANS):
        length = lengths[at : at + PART_SPANS]
        first = np.cumsum(length) - length
        inside = np.arange(length.sum()) - np.repeat(first, length)
        values = data[np.repeat(starts[at : at + PART_SPANS], length) + inside]
        found.append(np.bitwise_xor.reduceat(contributions()[np.repeat(length, length) - 1 - inside, values], first))
    return np.concatenate(found)


def _folded(data: np.ndarray, start: int, length: int) -> int:
    """The checksum of one long span: each full block takes over the state of what is before it."""
    head = length % BLOCK or BLOCK
    lengths = np.full((length - head) // BLOCK + 1, BLOCK)
    lengths[0] = head
    blocks = _summed(data, start + np.cumsum(lengths) - lengths, lengths).tolist()
    carry = contributions()[BLOCK - 4 :][::-1].tolist()
    state = int(length_constants()[head]) ^ blocks[0] ^ 0xFFFFFFFF
    for block in blocks[1:]:
        for at in range(4):
            block ^= carry[at][state >> 8 * at & 255]
        state = block
    return state ^ 0xFFFFFFFF


def span_checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of every span of ``data``; no span is empty."""
    found = np.empty(len(starts), np.uint32)
    short = lengths <= BLOCK
    if short.any():
        found[short] = _summed(data, starts[short], lengths[short]) ^ length_constants()[lengths[short]]
    for at in np.flatnonzero(~short):
        found[at] = _folded(data, int(starts[at]), int(lengths[at]))
    return found


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the words."""
    edges = np.flatnonzero(np.diff(WORD_BYTES[data], prepend=False, append=False))
    return edges[::2], edges[1::2] - edges[::2]


def feature_buckets(texts: list[str], max_words: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all texts together: each feature's text and bucket, and each text's number of words."""
    data = np.frombuffer(b"\0".join(t.encode("utf-8", "surrogatepass") for t in texts).lower() + b"\0", np.uint8)
    starts, lengths = _words(data)
    text = np.searchsorted(np.flatnonzero(data == 0), starts)
    if max_words > 1 and len(starts):  # features run over several words, with one blank between them
        data = np.frombuffer(b" ".join(data[s : s + n].tobytes() for s, n in zip(starts, lengths)), np.uint8)
        starts = np.cumsum(lengths + 1) - lengths - 1
    owners, found = [], []
    for more in range(min(max_words, len(starts))):
        last = len(starts) - more
        whole = np.flatnonzero(text[:last] == text[more:])
        if len(whole):
            spans = starts[whole + more] + lengths[whole + more] - starts[whole]
            found.append(span_checksums(data, starts[whole], spans) % buckets)
            owners.append(text[whole])
    words = np.bincount(text, minlength=len(texts))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.uint32), words
    return np.concatenate(owners), np.concatenate(found), words


def _parts(texts: pd.Series) -> Iterator[list[str]]:
    """Texts in lists of a bounded size, one text at least in each. NUL separates no words here."""
    part, size = [], 0
    for text in texts:
        part.append(text.replace("\0", " "))
        size += len(text)
        if size >= PART_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def bucket_counts(docs: DataFrame, max_words: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall in each bucket: one number per bucket, whatever the input."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in _parts(batch["text"]):
                total += np.bincount(feature_buckets(part, max_words, buckets)[1], minlength=buckets)
        filled = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": filled, "n": total[filled]})

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.mapInPandas(count, COUNTS).groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows.collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more often the target fills a bucket, rounded down."""
    s, t, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array(
        [
            math.floor(1000 * math.log(float((b + 1) * (s + n)) / float((a + 1) * (t + n))))
            for a, b in zip(corpus.tolist(), target.tolist())
        ],
        np.int64,
    )


def weighted(docs: DataFrame, gains: np.ndarray, max_words: int = 1) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down, of every row."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for part in _parts(texts):
            text, bucket, words = feature_buckets(part, max_words, len(gains))
            features = np.bincount(text, minlength=len(part))
            # Sums of whole numbers far below 2**53 are exact as doubles.
            total = np.bincount(text, gains[bucket], len(part)).astype(np.int64)
            rows.append(np.stack([words, features, total // np.maximum(features, 1)], 1))
        found = np.concatenate(rows) if rows else np.empty((0, 3), np.int64)
        return pd.DataFrame(found, columns=["n_words", "n_features", "weight"])

    return texts_of(docs).select("doc_id", weigh("text").alias("_w")).select("doc_id", "_w.*")


def resampled(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, max_words: int = 1
) -> DataFrame:
    """Every row's ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` in the draw.

    ``percent`` of the rows with at least ``min_words`` words are drawn, the highest scores
    first and the smaller ``doc_id`` first among equals; the others have no rank. Both
    tables need a column ``text``. Null and empty texts have no features and the weight 0.
    Repeated rows have equal scores, and each takes a rank of its own. A row without a
    ``doc_id`` takes its noise from the empty id and comes first among equals.
    """
    gains = bucket_gains(bucket_counts(docs, max_words), bucket_counts(target, max_words))
    noise = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(noise, 1, 8), 16, 10).cast("double")
    gumbel = F.floor(F.lit(-1000.0) * F.log(-F.log((h + 0.5) / F.lit(4294967296.0))))
    rows = weighted(docs, gains, max_words).withColumn("score", F.col("weight") + gumbel)
    return _ranked(stored(rows, "target-sampling"), F.col("n_words") >= min_words, percent)


def _ranked(rows: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """Add ``rank`` to the highest scores among the eligible rows, without sorting all rows in one place.

    Scores are whole numbers in a range that logarithms bound, so a table with a row for each
    score stays small. It gives the rank at which each score begins. Ranks are then counted
    out within single scores, over which the noise spreads even documents of equal weight.
    """
    by_score = rows.where(eligible).groupBy("score").agg(F.count("*").alias("n")).toPandas()
    by_score = by_score.sort_values("score", ascending=False)
    drawn = int(by_score["n"].sum()) * percent // 100
    by_score["before"] = by_score["n"].cumsum() - by_score["n"]
    first = by_score.loc[by_score["before"] < drawn, ["score", "before"]].values.tolist()
    first = rows.sparkSession.createDataFrame(first, "at bigint, before bigint")
    placed = rows.join(F.broadcast(first), eligible & (F.col("score") == F.col("at")), "left")
    turn = F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_first()))
    columns = ["doc_id", "n_features", "weight", "score"]
    reached = placed.where("before is not null").withColumn("rank", (F.col("before") + turn).cast("long"))
    return reached.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).unionAll(
        placed.where("before is null").select(*columns, F.lit(None).cast("long").alias("rank"))
    )


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the tenth of all documents whose words are most like those of the benchmark texts."""
    return resampled(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
