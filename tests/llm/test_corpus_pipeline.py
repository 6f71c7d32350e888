"""The whole pipeline over a few made-up documents: each stage's decisions must show in the end."""

from llm.corpus_rows import prose

import corpus_pipeline
from airstate.llm.pieces import decoded, default_model

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SECRET = "password = hunter2hunter2Zq81"  # invented for this test


def good(seed):
    return f"The house and the harbour of the island. {prose(seed, 120)} and that is the end of it."


def test_stages_take_effect(spark, scratch):
    question = prose(900, 40)
    texts = [good(1), good(1), good(2), f"{good(3)} {question} {good(4)}", f"{good(5)} {SECRET} {good(6)}", "", None, "## || ## " * 50]
    docs = spark.createDataFrame([(i, t, "en", f"s{i}", len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        kept.append({r.doc_id for r in docs.collect()})
    assert kept == [{0, 1, 2, 3, 4}, {0, 2, 3, 4}, {0, 2, 4}, {0, 2, 4}]
    left = {r.doc_id: r for r in docs.collect()}
    assert "hunter2" not in left[4].text and left[0].text == texts[0]
    assert all(r.n_chars == len(r.text) for r in left.values())

    result = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id: r.text for r in decoded(result, default_model()).collect()} == {i: r.text for i, r in left.items()}
