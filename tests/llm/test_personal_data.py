import re

from llm.corpus_rows import ODD, prose, table

from airstate.llm.personal_data import KINDS, document_personal_data, find_personal_data, sanitised

# All addresses and numbers here are invented or reserved for examples.
CARD = "4111 1111 1111 1111"


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def spans(text):
    text = text or ""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    email = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
    ip = (m for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split(".")))
    card = (m for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m)))
    phone = (m for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15)
    return [(k, m.start(), m.end()) for k, found in enumerate((email, ip, card, phone)) for m in found]


def corpus():
    return ODD + [
        f"𝄞 a@b.c_d@e.f x@y z@q.r.s-t. {CARD}, 4111-1111-1111-1112", "1.2.3.4.5.6.7.8 300.1.1.1 001.2.3.255 1.2.3",
        "+1 (555) 010-0199 and +44 20 7946 0958 or +12 3", "7" * 20000, "a" * 100000 + "@x", "a.b%c@d-e.f-g.h" * 3,
        "1 2 3 4 " * 50, "4111111111111111 4111 1111 1111 1111", "@a.b c@@d.e",
    ]


def test_entities_equal_plain_patterns(spark):
    texts = corpus()
    got = {r.doc_id: r.entities for r in find_personal_data(table(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert [(s.kind, s.start, s.end) for s in got[i]] == spans(text), text[:80]


def test_terms_that_only_stand_by_one_entity_are_found(spark):
    telling = [f"{prose(i, 12)} wrote Zorblat (zed@example.org) {prose(50 + i, 12)}" for i in range(4)]
    copies = [f"{prose(90, 12)} Quixent +1 (555) 010-0199 {prose(91, 12)}"] * 4
    docs = table(spark, telling + copies + [prose(200 + i, 60) for i in range(40)])
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    for i, text in enumerate(telling):
        assert "Zorblat" in [text[s.start : s.end] for s in got[i].terms]
        assert not {"the", "of", "and"} & {text[s.start : s.end] for s in got[i].terms}
        assert {KINDS[s.kind] for s in got[i].terms} <= {"remove", "generalise"}
    assert all(not got[i].terms for i in range(4, 48))
    text = {r.doc_id: r.text for r in sanitised(docs).collect()}
    assert "[EMAIL]" in text[0] and "Zorblat" not in text[0] and text[20] == prose(212, 60)


def test_terms_far_from_their_entity_are_found_wherever_they_stand(spark):
    # The name and the address are made up for this test.
    far = [
        f"{prose(i, 9)} zed@example.org {prose(20 + i, 60)} Zorblat {prose(40 + i, 60)} Zorblat 𝄞 zorblat, {prose(60 + i, 9)}"
        for i in range(4)
    ]
    beside = [f"{prose(80 + i, 9)} Quixent +1 (555) 010-0199 {prose(90 + i, 60)} Quixent." for i in range(3)]
    copied = f"{prose(100, 60)} Vexomil {prose(101, 60)} 192.0.2.7 {prose(102, 60)}"
    copies = [copied, copied + " island", "castle " + copied]
    texts = far + beside + copies + [prose(200 + i, 60) for i in range(40)]
    docs = table(spark, texts)
    got = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.terms] for r in find_personal_data(docs).collect()}
    assert all([w for w in got[i] if w.lower() == "zorblat"] == ["Zorblat", "Zorblat", "zorblat"] for i in range(4))
    assert all(got[i].count("Quixent") == 2 for i in range(4, 7))
    assert not any("Vexomil" in got[i] for i in range(7, 10)) and not any(got[i] for i in range(10, 50))
    clean = {r.doc_id: r.text for r in sanitised(docs).collect()}
    assert not any("zorblat" in clean[i].lower() or "Quixent" in clean[i] for i in range(7))


def test_odd_rows_pass_through(spark):
    docs = table(spark, [None, "", "mail a@b.example", "mail a@b.example"], ids=[None, 1, 2, 2])
    clean = sanitised(docs)
    assert clean.columns == docs.columns
    assert sorted(str(r.text) for r in clean.collect()) == ["", "None", "mail [EMAIL]", "mail [EMAIL]"]
    assert find_personal_data(docs.where("false")).count() == 0


def test_spans_are_listed_by_kind_then_start(spark, scratch):
    # "Zorblat" stands by one address only; "Quixent" also stands in a few other texts.
    texts = [f"{prose(i, 9)} Quixent zed@example.org Zorblat {prose(30 + i, 20)} Quixent Zorblat" for i in range(6)]
    texts += [f"{prose(60 + i, 20)} Quixent" for i in range(2)] + [prose(200 + i, 60) for i in range(60)]
    table(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    spans = [r.spans.split(",") for r in document_personal_data(spark, scratch).where("doc_id < 6").collect()]
    places = [[(KINDS.index(k), int(a), int(b)) for k, a, b in (s.split(":") for s in row)] for row in spans]
    assert all(p == sorted(p) for p in places) and all({0, 4, 5} <= {k for k, _, _ in p} for p in places)


def test_many_entities_in_one_text(spark):
    """Also entities that overlap: all places are right, and masking leaves the rest as it was."""
    text = "𝄞 " + " ".join(f"u{i}@example.org word{i} 192.0.2.{i % 256}" for i in range(3000))
    docs = table(spark, [text, "4111 1111 1111 1111@example.org x"])
    got = {r.doc_id: r.entities for r in find_personal_data(docs).collect()}
    assert [(s.kind, s.start, s.end) for s in got[0]] == spans(text)
    clean = {r.doc_id: r.text for r in sanitised(docs).collect()}
    assert clean == {0: "𝄞 " + " ".join(f"[EMAIL] word{i} [IP]" for i in range(3000)), 1: "[CARD] x"}
