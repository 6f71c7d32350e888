"""Compress vectors to a few bytes: one codebook entry for each part of a vector.

The codebooks come from rounds of k-means in whole numbers, so results are exact and never
depend on how rows are spread over tasks. Vectors are laid out once in flat chunks. In every
part of a chunk the pieces are sorted along a Hilbert curve, so that neighbours are alike, and
cut into blocks that carry their bounding box and sum. A round first compares boxes with
entries. Often a single entry can be nearest to a whole block, which then counts by its sum;
otherwise only the entries that could win are compared with the block's pieces.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.llm.common import stored
from airstate.session import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Components are held between these bounds after scaling, so that no squared distance of
# vectors with up to 2048 components leaves the range of 64-bit numbers.
LIMIT = 1 << 25
CHUNK_COMPONENTS = 1 << 18
BLOCK = 32
CURVE_BITS = 4
CODES = "vec_id bigint, label string, code string, error bigint"
CHUNK = "ids array<bigint>, labels array<string>, pieces binary, order binary"


def hilbert_index(points: np.ndarray) -> np.ndarray:
    """The place of each row of ``points`` along a Hilbert curve through their bounding box."""
    axes = points[:, : 60 // CURVE_BITS].T
    low, high = axes.min(1, keepdims=True), axes.max(1, keepdims=True)
    cells = (axes - low) * ((1 << CURVE_BITS) - 1) // np.maximum(high - low, 1)
    first = cells[0]
    # Undo the turns and reflections of the curve, from the coarsest halving to the finest.
    for bit in (1 << b for b in range(CURVE_BITS - 1, 0, -1)):
        for axis in cells:
            upper = (axis & bit) != 0
            swapped = np.where(upper, 0, (first ^ axis) & (bit - 1))
            first ^= np.where(upper, bit - 1, swapped)
            axis ^= swapped
    cells = np.bitwise_xor.accumulate(cells, 0)
    parity = np.zeros_like(first)
    for bit in (1 << b for b in range(CURVE_BITS - 1, 0, -1)):
        parity ^= np.where(cells[-1] & bit, bit - 1, 0)
    cells ^= parity
    index = np.zeros_like(first)
    for b in range(CURVE_BITS - 1, -1, -1):
        for axis in cells:
            index = index << 1 | axis >> b & 1
    return index


class Blocks(NamedTuple):
    """One part of a chunk: its pieces in curve order, with a box and a sum for each block."""

    pieces: np.ndarray
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray


def blocks_of(pieces: np.ndarray) -> Blocks:
    starts = np.arange(0, len(pieces), BLOCK)
    return Blocks(
        pieces, starts, np.minimum.reduceat(pieces, starts), np.maximum.reduceat(pieces, starts),
        np.add.reduceat(pieces, starts),
    )


def shortlists(blocks: Blocks, entries: np.ndarray) -> np.ndarray:
    """For each block, which entries can be nearest to one of its pieces."""
    below = blocks.low[:, None] - entries
    above = entries - blocks.high[:, None]
    nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
    farthest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(2)
    return nearest <= farthest.min(1, keepdims=True)


def assigned(blocks: Blocks, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each piece, the lower one among equals, and each block's only entry or -1."""
    able = shortlists(blocks, entries)
    only = np.where(able.sum(1) == 1, able.argmax(1), -1)
    codes = np.repeat(only, np.diff(blocks.starts, append=len(blocks.pieces)))
    for b in np.flatnonzero(only < 0):
        at = slice(blocks.starts[b], blocks.starts[b] + BLOCK)
        able_here = np.flatnonzero(able[b])
        distances = ((blocks.pieces[at, None] - entries[able_here]) ** 2).sum(2)
        codes[at] = able_here[distances.argmin(1)]
    return codes, only


def kept_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``embedding`` as doubles and ``label`` as text of the rows that can be coded.

    Vectors that are null, empty, or hold a null, NaN or infinite component are left out.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.forall("embedding", finite) & (F.size("embedding") > 0)
    return vectors.where(F.coalesce(whole, F.lit(False))).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.col("label").cast("string")
    )


def scaled(vectors: list[np.ndarray]) -> np.ndarray:
    """Vectors as whole numbers: each component times ``SCALE``, rounded down."""
    return np.clip(np.floor(np.stack(vectors) * SCALE), -LIMIT, LIMIT).astype(np.int64)


def first_codebooks(vectors: DataFrame, parts: int, entries: int) -> np.ndarray:
    """The pieces of the vectors with the smallest ids, as parts x entries x components."""
    ids = vectors.where("vec_id is not null").select("vec_id").distinct().orderBy("vec_id").limit(entries)
    chosen = [r["vec_id"] for r in ids.collect()]
    rows = vectors.where(F.col("vec_id").isin(chosen)).groupBy("vec_id").agg(F.min("embedding").alias("e")).collect()
    rows.sort(key=lambda r: r["vec_id"])
    whole = scaled([np.array(r["e"]) for r in rows])
    return np.ascontiguousarray(whole.reshape(len(rows), parts, -1).swapaxes(0, 1))


def chunks(vectors: DataFrame, parts: int, width: int) -> DataFrame:
    """Flat chunks of vectors with the schema ``CHUNK``: pieces part by part in curve order."""
    size = max(BLOCK, CHUNK_COMPONENTS // (parts * width))

    def lay_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), size):
                rows = batch.iloc[at : at + size]
                pieces = scaled(list(rows["embedding"])).reshape(len(rows), parts, width).swapaxes(0, 1)
                order = np.stack([np.argsort(hilbert_index(p), kind="stable") for p in pieces])
                ids = [None if pd.isna(i) else int(i) for i in rows["vec_id"]]
                labels = [None if pd.isna(x) else x for x in rows["label"]]
                pieces = np.take_along_axis(pieces, order[:, :, None], 1).astype(np.int32)
                row = (ids, labels, pieces.tobytes(), order.astype(np.int32).tobytes())
                yield pd.DataFrame([row], columns=["ids", "labels", "pieces", "order"])

    return vectors.mapInPandas(lay_out, CHUNK)


def _parts_of(row, parts: int, width: int) -> Iterator[Blocks]:
    for pieces in np.frombuffer(row.pieces, np.int32).reshape(parts, -1, width):
        yield blocks_of(pieces.astype(np.int64))


def next_codebooks(laid: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One round: assign every piece, then move each used entry to the mean of its pieces, rounded down."""
    parts, entries, width = codebooks.shape
    sums = [f"s{i}" for i in range(width)]

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for row in batch.itertuples():
                for blocks, book, into in zip(_parts_of(row, parts, width), codebooks, total):
                    codes, only = assigned(blocks, book)
                    sizes = np.diff(blocks.starts, append=len(blocks.pieces))
                    whole = only >= 0
                    mixed = np.repeat(~whole, sizes)
                    np.add.at(into[:, 1:], only[whole], blocks.sums[whole])
                    np.add.at(into[:, 1:], codes[mixed], blocks.pieces[mixed])
                    into[:, 0] += np.bincount(codes, minlength=entries)
        flat = total.reshape(-1, width + 1)
        used = np.flatnonzero(flat[:, 0])
        yield pd.DataFrame(np.column_stack([used, flat[used]]), columns=["cell", "n", *sums])

    schema = ", ".join(f"{c} bigint" for c in ["cell", "n", *sums])
    found = laid.select("pieces").mapInPandas(gather, schema).groupBy("cell").agg(*(F.sum(c).alias(c) for c in ["n", *sums]))
    moved = codebooks.reshape(-1, width).copy()
    for cell, n, *total in found.collect():  # one row for each entry at most
        moved[cell] = np.array(total) // n
    return moved.reshape(codebooks.shape)


def encoded(laid: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` and ``error`` of every vector in the chunks."""
    parts, _, width = codebooks.shape

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                order = np.frombuffer(row.order, np.int32).reshape(parts, -1)
                codes = np.empty((order.shape[1], parts), np.uint8)
                error = np.zeros(order.shape[1], np.int64)
                for p, blocks in enumerate(_parts_of(row, parts, width)):
                    code, _ = assigned(blocks, codebooks[p])
                    codes[order[p], p] = code
                    error[order[p]] += ((blocks.pieces - codebooks[p][code]) ** 2).sum(1)
                ids = pd.array([None if pd.isna(i) else int(i) for i in row.ids], "Int64")
                code = [c.tobytes().hex() for c in codes]
                yield pd.DataFrame({"vec_id": ids, "label": list(row.labels), "code": code, "error": error})

    return laid.mapInPandas(encode, CODES)


def compress(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """The code and error of every vector, and the codebooks that decode them.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. The vector with the smallest id
    sets the length, which must be a multiple of ``parts``; vectors of other lengths are left
    out. The codebooks start from the smallest ids. With fewer vectors than ``entries`` they
    are that much shorter; with none, or none that has an id, the result is empty. Repeated
    rows are all coded and count as often in the means. Components beyond ``LIMIT`` after
    scaling count as ``LIMIT``.
    """
    if entries > 256:
        raise ValueError("a code has one byte for each part, so 256 entries at most")
    kept = kept_vectors(vectors)
    length = kept.agg(F.min_by(F.size("embedding"), "vec_id")).first()[0]
    if length is None:
        return vectors.sparkSession.createDataFrame([], CODES), np.empty((parts, 0, 0), np.int64)
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    kept = kept.where(F.size("embedding") == length)
    codebooks = first_codebooks(kept, parts, entries)
    laid = stored(chunks(kept, parts, codebooks.shape[2]), "vector-codes")
    for _ in range(rounds):
        codebooks = next_codebooks(laid, codebooks)
    return stored(encoded(laid, codebooks), "vector-codes"), codebooks


def decoded(codes: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id`` and the approximate ``embedding`` that each ``code`` stands for."""
    middle = (codebooks + 0.5) / SCALE

    @F.pandas_udf("array<double>")
    def decode(code: pd.Series) -> pd.Series:
        at = np.arange(len(codebooks))
        return pd.Series([middle[at, np.frombuffer(bytes.fromhex(c), np.uint8)].ravel() for c in code])

    return codes.select("vec_id", decode("code").alias("embedding"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The codes of all embeddings, with the error that each label's vectors suffer in all."""
    codes, codebooks = compress(read_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
