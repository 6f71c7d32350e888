import random

import numpy as np
from llm.corpus_rows import ODD, prose, table
from pyspark.sql import functions as F

from airstate.llm import repeated_passages
from airstate.llm.repeated_passages import run_hashes, without_repeats


def expected(rows, window):
    """Every window of every document compared with all earlier ones."""
    first = {}
    split = [(i, (t or "").encode().split()) for i, t in rows]
    order = lambda i: (i is None, i)
    for i, words in sorted(split, key=lambda r: order(r[0])):
        for at in range(len(words) - window + 1):
            first.setdefault(tuple(words[at : at + window]), order(i))
    out = []
    for i, words in split:
        gone = set()
        for at in range(len(words) - window + 1):
            if first[tuple(words[at : at + window])] < order(i):
                gone.update(range(at, at + window))
        out.append((str(i), len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(out)


def corpus(window):
    rng = random.Random(11)
    shared = [prose(900 + i, rng.randrange(window - 3, 4 * window)) for i in range(4)]
    texts = list(ODD)
    for i in range(40):
        parts = [prose(i, rng.randrange(5, 3 * window))]
        for _ in range(rng.randrange(3)):
            passage = rng.choice(shared).split()
            a = rng.randrange(len(passage) // 2)
            parts += [" ".join(passage[a : a + rng.randrange(window // 2, 4 * window)]), prose(i + 500, 6)]
        texts.append("\n".join(parts))
    edited = texts[20].split()
    edited[len(edited) // 2] = "edited"
    return texts + [texts[12], texts[15], " ".join(edited), "again " * 5 * window, "again " * 3 * window, shared[0]]


def test_cut_words_equal_those_of_all_windows(spark, monkeypatch):
    # Passages are looked up by broadcast, partly so, and all by shuffle.
    for window, hot_part in (7, 1000), (7, 40), (50, 1000), (50, 1):
        monkeypatch.setattr(repeated_passages, "HOT_PART", hot_part)
        texts = corpus(window)
        rng = random.Random(2)
        ids = rng.sample(range(1000), len(texts) - 2) + [None, None]
        docs = table(spark, texts, ids=ids)
        got = sorted((str(r.doc_id), r.n_words, r.n_removed, r.text) for r in without_repeats(docs, window).collect())
        assert got == expected(list(zip(ids, texts)), window)
        assert sum(r[2] for r in got)


def test_repeated_rows_and_empty_table(spark):
    docs = table(spark, [prose(1, 80)] * 3, ids=[4, 4, 5])
    assert sorted((r.doc_id, r.n_removed) for r in without_repeats(docs).collect()) == [(4, 0), (4, 0), (5, 80)]
    assert without_repeats(docs.where("false")).count() == 0


def test_run_hashes_depend_on_exactly_their_words():
    words = np.random.default_rng(0).integers(0, 3, 400).astype(np.uint64)
    for length in (1, 2, 5, 10, 50):
        got = run_hashes(words, length)
        runs = [tuple(words[i : i + length].tolist()) for i in range(len(words) - length + 1)]
        assert len(got) == len(runs) and len(set(got.tolist())) == len(set(runs)) == len(set(zip(got.tolist(), runs)))


def test_passages_whose_hashes_meet_by_chance_stay(spark):
    docs = table(spark, [prose(1, 50), prose(2, 50), prose(1, 50)], ids=[4, 5, 6])
    rows = repeated_passages.paths(repeated_passages._keyed(docs), 50)
    rows = rows.withColumn("anchor", F.lit(1)).withColumn("path", F.lit(2))
    assert {r.doc: r.first for r in repeated_passages._with_first(rows, "path").collect()} == {4: 4, 5: 5, 6: 4}
