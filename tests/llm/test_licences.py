import math
from collections import Counter

from llm.corpus_rows import ODD, prose

from airstate.llm.licences import NOTICES, SENTENCE, SLOTS, licences, own_licences, slot, term_weights, terms_of

SCHEMA = "doc_id long, text string, path string, licence string, folder string"


def files(spark, rows):
    return spark.createDataFrame([(i, t, p, "x", "y") for i, (t, p) in enumerate(rows)], SCHEMA)


def cosine(a, b, weights):
    a, b = Counter(terms_of(a)), Counter(terms_of(b))
    w = lambda v, t: v[t] * float(weights[slot(t)])
    norm = lambda v: math.sqrt(sum(w(v, t) ** 2 for t in v))
    return sum(w(a, t) * w(b, t) for t in a) / (norm(a) * norm(b)) if a and b else 0.0


def corpus():
    notice = {k: v[0] for k, v in NOTICES.items()}
    return [
        (f"{prose(1, 50)}.\n{notice['MIT']}.", "a/b/one.txt"), (f"{notice['Apache-2.0']}.", "a/LICENSE"),
        (prose(2, 50), "a/b/c/two.txt"), (prose(3, 50), "a/three.txt"), (prose(4, 50), "z/four.txt"),
        (f"{NOTICES['GPL-3.0'][1]}.\n{prose(5, 50)}", "a/b/c/d/COPYING.txt"), (prose(6, 20), "a/b/c/d/e/f.txt"),
        (prose(7, 50) + " under the general public version", "z/y"), (notice["CC-BY-NC-4.0"], None), (prose(8, 9), None),
        *((t, f"odd/{i}") for i, t in enumerate(ODD)),
    ]


def test_nearest_directory_decides(spark):
    got = {r.doc_id: (r.licence, r.stated_in) for r in licences(files(spark, corpus())).collect()}
    assert len(got) == len(corpus())
    assert got[0] == ("MIT", "a/b/one.txt") and got[1] == ("Apache-2.0", "a/LICENSE")
    assert got[2] == got[3] == ("Apache-2.0", "a") and got[4] == (None, None)
    assert got[5][0] == "GPL-3.0" and got[6] == ("GPL-3.0", "a/b/c/d")
    assert got[8] == ("CC-BY-NC-4.0", None) and got[9] == (None, None)


def test_a_licence_file_at_the_top_covers_everything(spark):
    rows = [(NOTICES["MIT"][0], "LICENSE"), (prose(1, 9), "a/b.txt"), (prose(1, 9), "c.txt")]
    assert {r.licence for r in licences(files(spark, rows)).collect()} == {"MIT"}
    assert licences(files(spark, rows).where("false")).count() == 0


def test_cosines_equal_those_of_all_sentences(spark):
    docs = files(spark, corpus())
    weights = term_weights(docs.fillna("", "text"))
    assert len(weights) == SLOTS
    got = {r.doc_id: r for r in own_licences(docs).collect()}
    for i, (text, _) in enumerate(corpus()):
        scores = [cosine(s, n, weights) for s in SENTENCE.split(text or "") for notices in NOTICES.values() for n in notices]
        best = max(scores, default=0.0)
        assert math.isclose(got[i].cosine, best, abs_tol=1e-5) if best >= 0.75 else got[i].licence is None


GNU = """{0} This program is free software: you can redistribute it and/or modify
{0} it under the terms of the GNU {1}General Public License as published by
{0} the Free Software Foundation, either version {2} of the License, or
{0} (at your option) any later version."""
BSD = """/*
 * Copyright (c) 2020, The Lantern Authors
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 */"""
MIT = """# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files (the "Software"), to deal
# in the Software without restriction, including without limitation the rights"""


def test_wrapped_notices_go_to_the_nearest_licence(spark):
    cases = [
        (BSD, "BSD-3-Clause"), (MIT, "MIT"), (GNU.format(" *", "", 3), "GPL-3.0"), (GNU.format("dnl", "", 2), "GPL-2.0"),
        (GNU.format("#", "Affero ", 3), "AGPL-3.0"), (GNU.format("//", "Lesser ", 3), "LGPL-3.0"),
        (GNU.format("REM", "Lesser ", 2.1).replace("program", "library"), "LGPL-2.1"), (NOTICES["CC-BY-SA-4.0"][1].replace(" a ", "\na "), "CC-BY-SA-4.0"),
    ]
    rows = [(f"{text}\n\n{prose(i, 80)}", f"{i}.c") for i, (text, _) in enumerate(cases)]
    docs = files(spark, rows + [(prose(100 + i, 80), f"p{i}") for i in range(40)])
    got = {r.doc_id: r.licence for r in own_licences(docs).collect()}
    assert [got[i] for i in range(len(cases))] == [licence for _, licence in cases]
    assert not any(got[i] for i in range(len(cases), len(got)))


CLAUSES = """ 1. Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer.
 2. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation
    and/or other materials provided with the distribution.
"""
THIRD = """ 3. Neither the name of Lantern Works nor the names of its contributors may be
    used to endorse or promote products derived from this software without specific
    prior written permission.
"""


def test_licences_that_share_their_first_clauses(spark):
    head = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n"
    cases = [(head + CLAUSES, "BSD-2-Clause"), (head + CLAUSES + THIRD, "BSD-3-Clause")]
    cases += [(NOTICES[k][-1].replace(", ", ",\n * "), k) for k in ("ISC", "Zlib", "Unlicense", "CC0-1.0", "EPL-2.0", "EPL-1.0")]
    rows = [(f"Copyright 2020 Lantern Works\n\n{text}\n{prose(i, 80)}", f"{i}.c") for i, (text, _) in enumerate(cases)]
    docs = files(spark, rows + [(prose(100 + i, 80), f"p{i}") for i in range(40)])
    got = {r.doc_id: r.licence for r in own_licences(docs).collect()}
    assert [got[i] for i in range(len(cases))] == [licence for _, licence in cases]
    assert not any(got[i] for i in range(len(cases), len(got)))
