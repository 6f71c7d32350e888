import numpy as np
import pytest
from llm.corpus_rows import ODD, prose, table

from airstate.llm.components import connected_components
from airstate.llm.near_copies import close_fingerprints, near_copy_groups, simhash, without_near_copies


def expected_groups(rows):
    """Every pair compared, then labels spread until nothing changes."""
    prints = [simhash(t, 3) for _, t in rows]
    label = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for a, x in enumerate(prints):
            for b, y in enumerate(prints):
                if ((x ^ y) & (2**64 - 1)).bit_count() <= 3 and label[b] < label[a]:
                    label[a], changed = label[b], True
    return {i: (p, l) for (i, _), p, l in zip(rows, prints, label)}


def corpus():
    texts = ODD + [prose(i, 150) for i in range(12)]
    for i in range(12):
        words = prose(i, 150).split()
        words[40] = "changed"
        texts += [" ".join(words), prose(i, 150).upper()]
    return texts


def test_groups_equal_those_of_all_pairs(spark):
    rows = list(enumerate(corpus()))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_copy_groups(table(spark, [t for _, t in rows])).collect()}
    assert got == expected_groups(rows)
    assert got[12 + 8] and len({c for _, c in got.values()}) < len(rows)


def test_no_close_pair_is_missed(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(-(2**63), 2**63 - 1, 40)
    flips = [0]
    for n in (1, 2, 3, 4):
        flips += [sum(1 << int(b) for b in rng.choice(64, n, replace=False)) for _ in range(6)]
    prints = sorted({int(np.uint64(b % 2**64) ^ np.uint64(f)) for b in base.tolist() for f in flips})
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    got = {(r.a, r.b) for r in close_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()}
    want = {
        (min(x, y), max(x, y)) for i, x in enumerate(signed) for y in signed[:i]
        if ((x ^ y) & (2**64 - 1)).bit_count() <= 3
    }
    assert got == want
    with pytest.raises(ValueError):
        close_fingerprints(spark.createDataFrame([], "fingerprint long"), 4)


def test_components_of_chain_star_and_cycle(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 30)] + [(201, 202), (202, 203), (203, 201)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {v: roots.get(v, v) for v in range(61)} == dict.fromkeys(range(61), 0)
    assert all(roots.get(v, v) == 100 for v in range(100, 130)) and roots[203] == 201
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_document_of_each_group_stays(spark):
    same = prose(1, 80)
    docs = table(spark, [same, same, same, prose(2, 80), None, "", "x", "x"], ids=[5, 3, 3, 9, 10, 11, None, None])
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == sorted(
        [("3", same), ("9", prose(2, 80)), ("10", None), ("None", "x"), ("None", "x")]
    )
    assert without_near_copies(docs.where("false")).count() == 0
