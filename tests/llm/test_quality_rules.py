import re

from llm.corpus_rows import ODD, prose, table

from airstate.llm.quality_rules import RULES, Rule, judge

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = set()
    for i, w in enumerate(windows):
        if windows.count(w) > 1:
            repeated.update(range(i, i + 5))
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)), len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def corpus():
    line = prose(1, 7)
    return ODD + [
        prose(3, 200), "again " * 60, f"{line}\n{line}\r\n{line}\n\n \n{line}", prose(4, 60) + " " + prose(4, 30),
        "a b c d e a b c d e a b c d e f g h i", " | ".join(WORD.findall(prose(5, 90))), "#$%&" * 30,
        "a a a a a a", "one two three four five " * 2,
    ]


def test_measures_equal_plain_counts(spark):
    texts = corpus()
    got = {r.doc_id: r for r in judge(table(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == measures(text), text


def test_verdict_names_the_broken_rules(spark):
    good = prose(3, 200)
    got = {r.doc_id: r for r in judge(table(spark, [good, " | ".join(good.split()), "zz " + " ".join(f"q{i}" for i in range(80))])).collect()}
    assert got[0].kept and not got[0].failed_rules
    assert got[1].failed_rules == ["symbols"] and not got[1].kept
    assert got[2].failed_rules == ["stop_words"]
    strict = judge(table(spark, [good]), [*RULES, Rule("length", "mean_word_chars", 50, None)]).first()
    assert strict.failed_rules == ["length"]


def test_repeated_rows_and_empty_table(spark):
    docs = table(spark, [prose(1, 50)] * 2, ids=[None, None])
    assert [r.doc_id for r in judge(docs).collect()] == [None, None]
    assert judge(docs.where("false")).count() == 0
