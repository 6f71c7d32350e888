import os

from llm.corpus_rows import ODD, prose, table
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airstate.llm.token_counts import count_tokens, counter_for, read_cache


def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def corpus():
    return ODD + [
        prose(1, 400), prose(1, 400).replace(" ", "\n\t "), "a <|endoftext|> b <|ENDOFTEXT|>", "x" * 3000,
        " <|startoftext|>\n <|endoftext|> ", "it's  we'll　 12345", prose(2, 20), prose(2, 20),
    ]


def test_counts_equal_the_library_and_each_text_is_encoded_once(spark, scratch):
    tokenizer = Tokenizer.from_str(definition())
    texts, cache = corpus(), f"{scratch}/cache"
    want = {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    for _ in range(2):
        got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(table(spark, texts), definition(), cache, False).collect()}
        assert got == want
        stored = spark.read.parquet(cache)
        assert stored.count() == read_cache(spark, cache).count() == stored.select("digest").distinct().count()
    # One entry for texts that differ only in white space.
    assert stored.count() == len({b" ".join((t or "").encode().split()) for t in texts})


def test_odd_rows(spark, scratch):
    docs = table(spark, ["a b", "a b", None, "c"], ids=[None, None, None, 3])
    got = sorted((str(r.doc_id), r.n_tokens) for r in count_tokens(docs, definition(), f"{scratch}/c").collect())
    assert got == [("3", 1), ("None", 0), ("None", 2), ("None", 2)]
    assert count_tokens(docs.where("false"), definition(), f"{scratch}/d").count() == 0


def test_tasks_of_one_worker_share_a_tokenizer(spark):
    text = definition()

    @F.udf("string")
    def counter(i):
        return f"{os.getpid()} {id(counter_for(text, False))}"

    used = spark.range(0, 60, 1, 60).select(counter("id").alias("used")).distinct().collect()
    assert len(used) == len({r.used.split()[0] for r in used}) < 60
