"""Vector codes against plain k-means that compares every piece with every entry."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from table_folders import data_dir

from airstate.llm import vector_codes as codes

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def expected(rows, parts, entries, rounds):
    kept = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    whole = np.array([[math.floor(256 * x) for x in r[1]] for r in kept]).reshape(len(kept), parts, -1)
    by_id = sorted(range(len(kept)), key=lambda i: kept[i][0])[:entries]
    books = [whole[by_id, p].copy() for p in range(parts)]

    def nearest(p):
        return ((whole[:, p, None] - books[p]) ** 2).sum(2)

    for _ in range(rounds):
        for p in range(parts):
            code = nearest(p).argmin(1)
            for e in set(code.tolist()):
                books[p][e] = whole[code == e, p].sum(0) // (code == e).sum()
    distances = [nearest(p) for p in range(parts)]
    error = sum(d.min(1) for d in distances)
    code = ["".join(f"{d[i].argmin():02x}" for d in distances) for i in range(len(kept))]
    return [(r[0], r[2], c, int(e)) for r, c, e in zip(kept, code, error)], np.array(books)


@pytest.mark.parametrize("size, parts, width", [(700, 4, 3), (90, 2, 1), (5, 2, 20)])
def test_small_rows(spark, size, parts, width):
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(9, parts * width))
    rows = [(int(i), (centres[i % 9] + rng.normal(size=parts * width) / 9).tolist(), i % 4 or None) for i in range(size)]
    rows += [(size + i, [0.25 * (i % 3)] * parts * width, 1) for i in range(60)]  # ties
    rows += [(-1, None, 1), (-2, [None] * parts * width, 1), (-3, [math.nan] + [0.0] * (parts * width - 1), 2),
             (-4, [math.inf] * parts * width, None), (-5, [], 1)]
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as code", "2 as pieces")
    rows = [(i, e and [None if x is None else float(np.float32(x)) for x in e], x) for i, e, x in rows if e != []]
    found, books = codes.compress(frame, parts, 8, 2)
    want, want_books = expected(rows, parts, 8, 2)
    assert (books == want_books).all()
    got = [(r["vec_id"], r["label"] and int(r["label"]), r["code"], r["error"]) for r in found.collect()]
    assert sorted(got, key=lambda r: r[0]) == sorted(want, key=lambda r: r[0])


@pytest.mark.parametrize("axes", [1, 2, 3, 4])
def test_curve_steps_to_a_neighbour(axes):
    cells = np.stack(np.meshgrid(*[np.arange(16)] * axes), -1).reshape(-1, axes)
    place = codes.hilbert_index(cells)
    assert sorted(place.tolist()) == list(range(16**axes))
    assert (np.abs(np.diff(cells[place.argsort()], axis=0)).sum(1) == 1).all()


def test_decoded_vectors_are_close(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).tolist(), None) for i in range(40)]
    found, books = codes.compress(spark.createDataFrame(rows, SCHEMA), 4, 64, 2)
    for r in codes.decoded(found, books).collect():  # 64 entries hold 40 pieces without loss
        assert np.abs(np.array(r["embedding"]) - rows[r["vec_id"]][1]).max() <= 1 / 256


def test_empty_repeated_and_huge_rows(spark):
    assert codes.compress(spark.createDataFrame([(1, None, 1)], SCHEMA))[0].collect() == []
    rows = [(1, [1e30, -1e30], 1), (1, [1e30, -1e30], 1), (None, [0.0, 0.0], None), (2, [0.0], 1)]
    found, _ = codes.compress(spark.createDataFrame(rows, SCHEMA), 2)
    got = found.collect()
    assert len(got) == 3 and all(r["error"] >= 0 for r in got)
    with pytest.raises(ValueError):
        codes.compress(spark.createDataFrame([(1, [1.0] * 3, 1)], SCHEMA), 2)


def test_all_embeddings(spark):
    table = spark.read.parquet(data_dir("sf0.001") + "/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    want, books = expected(list(map(tuple, table)), 16, 64, 2)
    by_label = Counter()
    for r in want:
        by_label[r[1]] += r[3]
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    got = codes.embedding_codes(spark, data_dir("sf0.001")).collect()
    assert sorted(map(tuple, got)) == sorted((i, c, e, by_label[x], digest) for i, x, c, e in want)
