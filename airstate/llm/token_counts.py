"""Token counts behind a cache, so that no text is ever encoded twice."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airstate.llm.common import BLANK, BLANKS, stored, text_key, texts_of
from airstate.session import hadoop_fs, read_table, run_dir

CACHE = "digest string, tokenizer string, n_tokens bigint"
MAX_TOKENS = 2048
# Characters encoded at once, which bounds a task's memory.
BATCH_CHARS = 1_000_000
# Words whose counts a task remembers before it starts afresh.
REMEMBERED = 500_000


def content_digest(text: Column, blanks_count: bool) -> Column:
    """The digest under which a text's count is cached.

    For a tokenizer that drops white space, runs of it are made one blank first, so texts
    that differ only there share an entry.
    """
    if not blanks_count:
        text = F.regexp_replace(F.btrim(text, F.lit(BLANKS)), BLANK + "+", " ")
    return F.sha2(text, 256)


def read_cache(spark: SparkSession, cache: str) -> DataFrame:
    """The cached counts, one row for each digest and tokenizer; empty if there is no cache yet."""
    fs, path = hadoop_fs(spark, cache)
    if not fs.exists(path):
        return spark.createDataFrame([], CACHE)
    return spark.read.schema(CACHE).parquet(cache).dropDuplicates(["digest", "tokenizer"])


def _parts(texts: Iterable[str]) -> Iterator[list[str]]:
    """``texts`` in lists of a bounded number of characters, one text at least in each."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= BATCH_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


class TokenCounter:
    """Counts tokens as the tokenizer gives them, without begin, end or padding.

    A tokenizer that drops white space never joins characters across it. A text's count is
    then the sum of its words' counts, and each distinct word is encoded once.
    """

    def __init__(self, definition: str, blanks_count: bool):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.blanks_count = blanks_count
        self.known: dict[bytes, int] = {}

    def _encode(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        if self.blanks_count:
            return self._encode(texts)
        words = [t.encode().split() for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*words).difference(self.known))
        for at in range(0, len(new), 10_000):
            part = new[at : at + 10_000]
            self.known.update(zip(part, self._encode([w.decode() for w in part])))
        return [sum(map(self.known.__getitem__, w)) for w in words]


@lru_cache(maxsize=1)
def counter_for(definition: str, blanks_count: bool) -> TokenCounter:
    """This process's counter: its tasks share one, since a tokenizer's memory is never given back in full."""
    return TokenCounter(definition, blanks_count)


def count_tokens(docs: DataFrame, definition: str, cache: str, blanks_count: bool = True) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row of ``docs``.

    ``definition`` is the tokenizer's JSON text and ``cache`` the folder of the counts
    table. Texts are looked up by digest and the tokenizer's own digest. Only distinct
    texts that are missing get encoded, and their counts are appended to the cache. Two
    runs that add the same text do no harm, since equal entries count as one.

    Null and empty texts have no tokens. A special token's string inside a text counts as
    that token. Every input row gives one row, repeated rows too.
    """
    spark = docs.sparkSession
    version = spark.range(1).select(F.sha2(F.lit(definition), 256)).first()[0]
    texts = texts_of(docs).withColumn("digest", content_digest(F.col("text"), blanks_count))
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    keys = stored(texts.select("doc_id", text_key().alias("text_key"), n_bytes, "digest"), "tokens")
    known = read_cache(spark, cache).where(F.col("tokenizer") == version)
    missing = (
        keys.groupBy("digest").agg(F.min(F.struct("doc_id", "text_key")).alias("from"))
        .join(known, "digest", "left_anti")
        .select("digest", F.col("from.doc_id").alias("from_id"), F.col("from.text_key").alias("from_key"))
    )

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = counter_for(definition, blanks_count)
        for batch in batches:
            yield pd.Series([n for part in _parts(batch) for n in counter.count(part)], dtype="int64")

    # One text of each digest is found by its id and a cheap hash, not by digesting all texts again.
    one_of_each = texts_of(docs).join(
        missing.hint("shuffle_hash"),
        (text_key() == F.col("from_key")) & F.col("doc_id").eqNullSafe(F.col("from_id")),
    )
    one_of_each.select("digest", F.lit(version).alias("tokenizer"), n_tokens("text").alias("n_tokens")).write.mode(
        "append"
    ).parquet(cache)
    counts = read_cache(spark, cache).where(F.col("tokenizer") == version).select("digest", "n_tokens")
    return keys.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents with the word-level vocabulary, which drops white space.

    The cache is a fresh table in the shared folder, so a result never hangs on earlier runs.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), definition, f"{run_dir(spark, 'token-cache')}/counts", False
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
