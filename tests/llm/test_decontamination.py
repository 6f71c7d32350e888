import random

from llm.corpus_rows import ODD, prose, table

from airstate.llm.decontamination import find_leaks, myers_matches, pieces, without_leaks


def distance_in(item, text):
    """The least edit distance between ``item`` and any part of ``text``, by the full table."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j] + 1, new[j - 1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


def test_bit_parallel_distance_equals_the_full_table():
    rng = random.Random(5)
    for _ in range(300):
        item = "".join(rng.choice("abc") for _ in range(rng.randrange(1, 90)))
        text = "".join(rng.choice("abc") for _ in range(rng.randrange(0, 120)))
        got = myers_matches(item, text, len(item))
        want = distance_in(item, text)
        assert (got[0] if got else len(item)) == want


def test_pieces_cover_the_item():
    for errors in range(9):
        cut = pieces("benchmark question", errors)
        assert len(cut) == errors + 1 and "".join(p for _, p in cut) == "benchmark question"


def test_exact_and_edited_items_are_found(spark):
    items = [prose(100 + i, 35) for i in range(5)]
    bench = spark.createDataFrame([*enumerate(items), (8, None), (9, "")], "item_id long, text string")
    edited = items[1][:40] + "QZ" + items[1][43:]
    far = "".join(c if i % 9 else "#" for i, c in enumerate(items[2]))
    texts = ODD + [
        prose(1, 90), f"{prose(2, 60)} {items[0].upper()} {prose(3, 60)}", f"{prose(4, 20)}\n{edited}",
        f"{prose(5, 20)} {far}", items[3].replace(" ", "\n"), f"{items[4]} {items[4]}",
    ]
    n = len(ODD)
    got = sorted((r.doc_id, r.item_id) for r in find_leaks(table(spark, texts), bench).collect())
    assert got == [(n + 1, 0), (n + 2, 1), (n + 4, 3), (n + 5, 4), (n + 5, 4)]
    in_blocks = find_leaks(table(spark, texts), bench, block_chars=10)
    assert sorted((r.doc_id, r.item_id) for r in in_blocks.collect()) == got
    docs = table(spark, texts)
    kept = without_leaks(docs, bench)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {d for d, _ in got}


def test_empty_tables(spark):
    bench = spark.createDataFrame([], "item_id long, text string")
    docs = table(spark, ["some text"], ids=[None])
    assert find_leaks(docs, bench).count() == 0
    assert without_leaks(docs, bench).count() == 1
    assert find_leaks(docs.where("false"), spark.createDataFrame([(1, "some text")], bench.schema)).count() == 0
    assert find_leaks(docs, spark.createDataFrame([(1, "some text")], bench.schema)).first().doc_id is None


def test_search_equals_the_full_table(spark):
    """Every item against every text, a few letters only so that near matches abound."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("ab") for _ in range(rng.randrange(1, 6)))
    items = [" ".join(word() for _ in range(rng.choice((1, 2, 9, 14)))) for _ in range(30)]
    texts = []
    for i in range(40):
        part = list(rng.choice(items))
        for _ in range(rng.randrange(3)):
            part[rng.randrange(len(part))] = rng.choice("abc ")
        texts.append(" ".join([word(), "".join(part), word()]))
    expected = set()
    for d, text in enumerate(texts):
        text = " ".join(text.split())
        for i, item in enumerate(items):
            errors = int(len(item) * 0.05)
            if distance_in(item, text) <= errors if errors else f" {item} " in f" {text} ":
                expected.add((d, i))
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_leaks(table(spark, texts), bench).collect()}
    assert got == expected and len({len(items[i]) >= 20 for _, i in got}) == 2
