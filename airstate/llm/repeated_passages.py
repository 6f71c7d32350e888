"""Remove passages that stand word for word in an earlier document.

Every window of consecutive words is an edge of a De Bruijn graph whose nodes are the
windows one word shorter. There are as many edges as words, too many to move. Each document
therefore compacts its edges into short paths first: consecutive windows that share their
anchor, the run of ten words inside them with the least hash. Equal windows have equal
anchors wherever they stand, so only paths with one anchor can share an edge.

Where all paths of an anchor are equal, the graph does not branch there, and the path is
repeated as a whole. Only where they differ, the first document of each path lists its
single edges. Paths keep their coordinates (document and word) and a digest of the very
words there, made by another function than the edges. A span counts as repeated only if these
digests agree as well, so edges whose hashes meet by chance cut nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.llm.common import stored, text_key, texts_of
from airstate.session import read_table

WINDOW_WORDS = 50
ANCHOR_WORDS = 10
PATH = "doc bigint, text_key bigint, anchor bigint, path bigint, words bigint, start int, edges int"
EDGE = "doc bigint, text_key bigint, anchor bigint, edge bigint, words bigint, start int"
# Documents without an id count as later than all others.
LAST = 2**63 - 1
# A passage is hot if it holds more than one in this many rows.
HOT_PART = 1000


def _chain(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash two neighbouring runs into that of both, order included."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ (b >> np.uint64(31))) * np.uint64(0xC2B2AE3D27D4EB4F)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` words, put together from runs of doubling length."""
    count = len(words) - length + 1
    got, covered, part, size = None, 0, words, 1
    while True:
        if length & size:
            got = part[:count] if got is None else _chain(got, part[covered : covered + count])
            covered += size
        if covered == length:
            return got
        part = _chain(part[:-size], part[size:])
        size *= 2


def _digests(words: list[bytes], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A digest of the very words from each start up to its end."""
    spans = (b" ".join(words[a:b]) for a, b in zip(starts.tolist(), ends.tolist()))
    return np.fromiter(map(xxhash.xxh64_intdigest, spans), np.uint64, len(starts)).view(np.int64)


def _graph(text: str, window: int) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray] | None:
    """The words of ``text`` and, for each window, its hash, its anchor's hash and its anchor's place."""
    words = text.encode("utf-8", "surrogatepass").split()
    if len(words) < window:
        return None
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = run_hashes(hashes, min(ANCHOR_WORDS, window))
    reach = len(runs) - (len(words) - window)
    places = np.concatenate(
        [
            at + np.lib.stride_tricks.sliding_window_view(runs[at : at + 65536 + reach - 1], reach).argmin(1)
            + np.arange(min(65536, len(words) - window + 1 - at))
            for at in range(0, len(words) - window + 1, 65536)
        ]
    )
    return words, run_hashes(hashes, window), runs[places], places


def _frame(parts: list[tuple], schema: str) -> pd.DataFrame:
    names = [c.split()[0] for c in schema.split(", ")]
    columns = [np.concatenate([p[i] for p in parts]) if parts else np.empty(0, np.int64) for i in range(len(names))]
    return pd.DataFrame(dict(zip(names, columns)))


def paths(docs: DataFrame, window: int) -> DataFrame:
    """The compacted paths of every document, with the schema ``PATH``."""

    def compact(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc, key, text in zip(batch["doc"], batch["text_key"], batch["text"]):
                if (graph := _graph(text, window)) is None:
                    continue
                words, edges, anchors, places = graph
                first = np.flatnonzero(np.diff(places, prepend=-1))
                last = np.append(first[1:], len(places)) - 1
                path = _chain(_chain(edges[first], edges[last]), (last - first).astype(np.uint64))
                n = len(first)
                parts.append((np.full(n, doc), np.full(n, key), anchors[first].view(np.int64), path.view(np.int64),
                              _digests(words, first, last + window), first.astype(np.int32), (last - first + 1).astype(np.int32)))
            yield _frame(parts, PATH)

    return docs.mapInPandas(compact, PATH)


def single_edges(docs: DataFrame, window: int) -> DataFrame:
    """The edges of those paths that ``places`` lists for each document, with the schema ``EDGE``."""

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc, key, text, places in zip(batch["doc"], batch["text_key"], batch["text"], batch["places"]):
                words, edges, anchors, _ = _graph(text, window)
                at = np.concatenate([np.arange(p["start"], p["start"] + p["edges"]) for p in places])
                parts.append((np.full(len(at), doc), np.full(len(at), key), anchors[at].view(np.int64),
                              edges[at].view(np.int64), _digests(words, at, at + window), at.astype(np.int32)))
            yield _frame(parts, EDGE)

    return docs.mapInPandas(expand, EDGE)


def _keyed(docs: DataFrame) -> DataFrame:
    return texts_of(docs).select(
        "doc_id", F.coalesce("doc_id", F.lit(LAST)).cast("long").alias("doc"), text_key().alias("text_key"), "text"
    )


def _spans(start: str | Column, edges: str | Column) -> Column:
    return F.sort_array(F.collect_set(F.struct(F.col(start).alias("start"), edges.alias("edges"))))


def _with_first(rows: DataFrame, key: str) -> DataFrame:
    """Add ``first``, the smallest ``doc`` among the stored ``rows`` with the same anchor, ``key`` and words.

    Only what stands twice or more is looked up. A passage that a large part of all
    documents share would send its rows to one task, so passages with over a thousandth of
    all rows are joined by broadcast. There are fewer than a thousand of these at any size.
    Their rows need no second lookup and are spread over all tasks of the join that follows.
    """
    keys = ["anchor", key, "words"]
    shared = rows.groupBy(keys).agg(F.min("doc").alias("first"), F.count("*").alias("n")).where("n > 1")
    shared = stored(shared, "passages")
    hot = F.col("n") * HOT_PART > rows.count()
    common = shared.where(hot).select(*keys, F.col("first").alias("common_first"))
    others = shared.where(~hot).select(*(F.col(k).alias(f"of_{i}") for i, k in enumerate(keys)), "first")
    place = F.when(F.col("common_first").isNull(), F.col(key)).otherwise(F.xxhash64("doc", "start"))
    looked_up = rows.join(F.broadcast(common), keys, "left").withColumn("place", place)
    same = (F.col("anchor") == F.col("of_0")) & (F.col("place") == F.col("of_1")) & (F.col("words") == F.col("of_2"))
    found = looked_up.join(others, same, "left")
    return found.withColumn("first", F.coalesce("common_first", "first", "doc")).select(*rows.columns, "first")


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The windows of each document whose words also start in a document with a smaller id.

    Returns ``doc``, ``text_key`` and ``repeats``: an array of ``start``, the first
    window's first word, and ``edges``, the number of consecutive windows.
    """
    keyed = _keyed(docs).drop("doc_id")
    found = stored(paths(keyed, window), "passages")
    path = F.struct("path", "words")
    branching = found.groupBy("anchor").agg(F.min(path).alias("least"), F.max(path).alias("most"))
    branching = branching.where("least < most").select("anchor")
    whole = _with_first(found, "path")
    whole = stored(
        whole.select("doc", "text_key", "anchor", "start", "edges", (F.col("doc") > F.col("first")).alias("repeated")),
        "passages",
    )
    open_paths = whole.where("not repeated").join(branching, "anchor", "left_semi")
    open_paths = open_paths.groupBy("doc", "text_key").agg(_spans("start", F.col("edges")).alias("places"))
    texts = keyed.join(open_paths, ["doc", "text_key"]).select("doc", "text_key", "text", "places")
    edges = stored(single_edges(texts, window), "passages")
    single = _with_first(edges, "edge").where(F.col("doc") > F.col("first"))
    places = whole.where("repeated").select("doc", "text_key", "start", "edges").unionAll(
        single.select("doc", "text_key", "start", F.lit(1).alias("edges"))
    )
    return places.groupBy("doc", "text_key").agg(_spans("start", F.col("edges")).alias("repeats"))


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Cut every word that a repeated window covers.

    Returns for each input row ``doc_id``, ``text`` (the words that stay, one blank between
    them), ``n_words`` and ``n_removed``. Windows are judged on the input, not on what is
    left. Null and empty texts, and texts shorter than a window, lose nothing. Repeated rows
    share an id and so never count as earlier than each other. Rows without an id count as
    later than all others.
    """

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(texts, repeats):
            words = text.encode("utf-8", "surrogatepass").split()
            keep = np.ones(len(words), bool)
            for s in spans if spans is not None else ():
                keep[s["start"] : s["start"] + s["edges"] + window - 1] = False
            left = [w for w, k in zip(words, keep) if k] if spans is not None else words
            rows.append((b" ".join(left).decode("utf-8", "replace"), len(words), len(words) - len(left)))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    rows = _keyed(docs).join(repeated_windows(docs, window), ["doc", "text_key"], "left")
    return rows.select("doc_id", cut("text", "repeats").alias("_cut")).select("doc_id", "_cut.*")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of 50 words or more that an earlier one has."""
    rows = without_repeats(read_table(spark, data_dir, "documents"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
