"""The language model: counts against plain counting, probabilities that add up, and held-out texts."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from table_folders import data_dir

from airstate.llm import language_model as lm

WORD = re.compile("[^\x20\x09-\x0d]+")


def tokens(text):
    return [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def expected(docs):
    """Each text's counts and its score by word counts alone."""
    held_out = {d: zlib.crc32(str(d).encode()) % 10 == 0 for d, _ in docs}
    seen = Counter(w for d, t in docs if not held_out[d] for w in tokens(t))
    whole = math.log10(seen.total() + 0.1 * (len(seen) + 1))
    return {
        d: (held_out[d], len(tokens(t)), sum(w in seen for w in tokens(t)), seen.total(),
            pytest.approx(sum(math.log10(seen[w] + 0.1) - whole for w in tokens(t)), rel=1e-9, abs=1e-9))
        for d, t in docs
    }


@pytest.mark.parametrize("listed", [3, 1 << 17])
def test_counts_and_base_scores(spark, monkeypatch, listed):
    monkeypatch.setattr(lm, "LISTED", listed)
    monkeypatch.setattr(lm, "COUNTED", 5)
    long_word = "Xy" * 300
    docs = [(i, f"the É{i % 3} of\tTHE {'a' * (i % 9)} w{i}\x00 . {long_word if i % 2 else ''}") for i in range(60)]
    docs += [(60, None), (61, ""), (62, " \n "), (63, long_word * 500)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 as score", "'x' as word")
    got = lm.scored(frame).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in got} == expected(docs)


def test_probabilities_add_up(spark):
    """Over all groups after any words, and over all words of a group with one unseen word."""
    docs = spark.createDataFrame([(i, f"a{i % 7} b{i % 5} b{i}") for i in range(300)], "doc_id bigint, text string")
    counts = lm.word_counts(docs)
    vocabulary = lm.vocabulary_of(counts)
    model = lm.trained(docs, vocabulary)
    n = len(vocabulary.masses)
    before = np.random.default_rng(1).integers(0, n, (20, lm.CONTEXT))
    chances = model.log_probabilities(np.repeat(before, n, 0), np.tile(np.arange(n), 20)).reshape(20, n)
    assert np.allclose((10**chances).sum(1), 1, atol=1e-4)
    codes, group_of = vocabulary.codes(), vocabulary.groups()
    masses = np.zeros(n)
    for word, times in counts.collect():
        masses[group_of[codes[bytes(word)]]] += times + lm.SMOOTHING
    masses[-lm.ENDINGS :] += lm.SMOOTHING
    assert np.allclose(masses, vocabulary.masses)


def test_empty_and_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert lm.scored(none).collect() == []
    rows = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id bigint, text string")
    got = lm.scored(rows).collect()
    assert len(got) == 3 and [r["held_out"] for r in got if r["doc_id"] is None] == [True]
    unlearned = lm.scored(rows.where("doc_id is null")).first()
    assert unlearned["train_tokens"] == 0 and unlearned["n_known"] == 0 and unlearned["score"] <= 0


def test_held_out_documents(spark):
    """Knowing the words before a place must help with texts that the model never saw."""
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(folder + "/documents.parquet").select("doc_id", "text").collect()
    got = lm.document_scores(spark, folder).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in got} == expected(list(map(tuple, docs)))
    held_out = [r for r in got if r["held_out"]]
    n = sum(r["n_tokens"] for r in held_out)
    gain = sum(r["score"] - r["base_score"] for r in held_out) / n
    print("gain for each token", gain)
    assert gain > 0.05
