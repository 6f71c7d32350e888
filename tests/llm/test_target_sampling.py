"""The draw towards a target collection against plain counting, one text at a time."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from table_folders import data_dir

from airstate.llm import target_sampling as sampling

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


@settings(max_examples=60, deadline=None)
@given(st.lists(st.binary(min_size=1, max_size=300), min_size=1, max_size=6))
def test_checksums_equal_zlib(runs):
    data = np.frombuffer(b"".join(runs), np.uint8)
    lengths = np.array([len(r) for r in runs])
    got = sampling.span_checksums(data, np.cumsum(lengths) - lengths, lengths)
    assert got.tolist() == [zlib.crc32(r) for r in runs]


def expected(docs, target, max_words, percent=10, min_words=20):
    def features(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]

    found = {d: features(t) for d, t in docs}
    s = Counter(b for _, f in found.values() for b in f)
    t = Counter(b for text in target for b in features(text)[1])
    gain = lambda b: math.floor(
        1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))
    )
    rows = {}
    for d, (n, f) in found.items():
        h = int(hashlib.sha256(f"2024:{d}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f)) // len(f) if f else 0
        rows[d] = (len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((d for d in rows if found[d][0] >= min_words), key=lambda d: (-rows[d][2], d))
    ranks = {d: i + 1 for i, d in enumerate(able[: percent * len(able) // 100])}
    return sorted((d, *r, ranks.get(d)) for d, r in rows.items())


@pytest.mark.parametrize("max_words", [1, 3])
def test_small_rows(spark, max_words):
    long_word = "Ab9" * 5000
    docs = [(i, " ".join(f"w{i * j % 11} The-é{j % 3}" for j in range(i))) for i in range(60)]
    docs += [(60, None), (61, ""), (62, "\0 .. \0"), (63, long_word + " x\0y " * 20), (64, long_word)]
    target = ["w1 the w2", None, long_word.lower(), "THE É0"]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 as score", "2 as rank")
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    got = sampling.resampled(frame, goal, percent=30, max_words=max_words).collect()
    assert sorted(map(tuple, got)) == expected(docs, target, max_words, percent=30)


def test_empty_and_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert sampling.resampled(none, none).collect() == []
    twice = spark.createDataFrame([(1, "a " * 20), (1, "a " * 20), (None, "a " * 20)], "doc_id bigint, text string")
    got = sampling.resampled(twice, none, percent=100).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3] and len({r["score"] for r in got if r["doc_id"]}) == 1


def test_all_documents(spark):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("doc_id", "text").collect()
    target = spark.read.parquet(data_dir("sf0.001") + "/benchmark.parquet").collect()
    got = sampling.benchmark_like_documents(spark, data_dir("sf0.001")).collect()
    assert sorted(map(tuple, got)) == expected(docs, [r["text"] for r in target], 1)
