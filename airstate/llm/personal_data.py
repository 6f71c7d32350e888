"""Personal data in texts, and the words that would give it away."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.llm.common import stored, text_key, texts_of
from airstate.llm.spans import blanked, bound, cut, find_spans, joined, masked, wide
from airstate.session import read_table

# Possessive forms of the plain patterns: the same matches, found without backtracking.
EMAIL = (
    r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
TERM = r"[\p{L}\p{N}_]++"
KINDS = ["email", "ip", "card", "phone", "remove", "generalise"]
BASE_KINDS = 4
PLACES = "array<struct<kind:int,start:int,end:int>>"

# Characters on either side of an entity that make up the context of one mention.
REACH = 60
# Share of an entity's information that a term must carry to be generalised or removed.
GENERALISE_AT, REMOVE_AT = 0.75, 0.9
# Different contexts in which term and entity must meet before a share can be estimated.
MIN_CONTEXTS = 2


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """True if the digits of ``value`` pass the Luhn check."""
    back = F.reverse(_digits(value))
    doubled = lambda d, i: F.when(i % 2 == 1, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)
    digits = F.transform(
        F.sequence(F.lit(1), F.length(back)), lambda i: F.substring(back, i, F.lit(1)).cast("int")
    )
    return F.aggregate(F.transform(digits, doubled), F.lit(0), lambda a, x: a + x) % 10 == 0


def _valid(kind: int, value: Column) -> Column:
    if KINDS[kind] == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False)))
    if KINDS[kind] == "card":
        n = F.length(_digits(value))
        return F.when(n.between(13, 19), _luhn(value)).otherwise(F.lit(False))
    if KINDS[kind] == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _entities(text: str) -> Column:
    """The protected entities of one text by kind and start, with digest and surroundings."""

    def of(kind: int, pattern: str, whole: Column) -> Column:
        start = lambda s: F.greatest(s["start"] - REACH, F.lit(0))
        return F.transform(
            F.filter(find_spans(text, pattern), lambda s: _valid(kind, s["value"])),
            lambda s: F.struct(
                F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                F.sha2(F.lower(s["value"]), 256).alias("entity"), start(s).alias("from"),
                cut(whole, start(s), s["start"] - start(s)).alias("before"),
                cut(whole, s["end"], F.lit(REACH)).alias("after"),
            ),
        )

    patterns = list(enumerate((EMAIL, IP, CARD, PHONE)))
    return bound(wide(F.col(text)), lambda whole: F.sort_array(F.concat(*(of(k, p, whole) for k, p in patterns))))


def _terms_beside(entities: DataFrame) -> DataFrame:
    """One row for each whole word beside an entity: ``row``, ``entity``, ``term``, ``context``."""
    before = F.filter(
        find_spans("before", TERM), lambda s: (s["start"] > 0) | (F.col("from") == 0)
    )
    after = F.filter(find_spans("after", TERM), lambda s: s["end"] < REACH)
    return entities.select(
        "row", "entity", F.explode(F.transform(F.concat(before, after), lambda s: F.lower(s["value"]))).alias("term"),
        F.xxhash64("before", "after").alias("context"),
    )


def _terms_sharing(rows: DataFrame, entities: DataFrame, term_docs: DataFrame, n: int) -> DataFrame:
    """One row for each word of a document that may reveal one of its entities.

    The columns are those of ``_terms_beside``; the context is that of the word, given by
    the words next to it. A word that a document repeats has one context there. Only entities
    that other documents have too count, and of the words only those in two documents or more
    and in few enough: a term that carries the share s of what an entity in E of n documents
    tells is in n^(1-s) E^s documents at most.
    """
    shared = entities.groupBy("entity").agg(F.count("*").alias("in_entity")).where("in_entity > 1")
    entities = entities.join(shared, "entity")
    most = F.lit(float(n) ** (1 - GENERALISE_AT)) * F.pow("in_entity", F.lit(GENERALISE_AT)) * (1 + 1e-9)
    limits = entities.groupBy("row").agg(F.max(most).alias("most"))
    words = F.regexp_extract_all(F.lower("rest"), F.lit(TERM), F.lit(0))
    next_to = F.transform(
        "words",
        lambda w, i: F.struct(
            w.alias("term"), F.xxhash64(F.get("words", i - 1), F.get("words", i + 1)).alias("context")
        ),
    )
    terms = (
        rows.join(limits, "row").select("row", "most", words.alias("words"))
        .select("row", "most", F.inline(next_to))
        .groupBy("row", "term").agg(F.min("context").alias("context"), F.first("most").alias("most"))
        .join(term_docs.where("in_term > 1"), "term").where("in_term <= most").drop("most")
    )
    return entities.join(terms, "row").where(F.col("in_term") <= most).select("row", "entity", "term", "context")


def disclosure(entities: DataFrame, met: DataFrame, term_docs: DataFrame, n: int) -> DataFrame:
    """How much of each entity's information a term carries: ``entity``, ``term``, ``share``.

    The share is the pointwise mutual information of term and entity, over the
    information content of the entity, both from counts over all ``n`` documents.
    A common word scores near 0; a word that only ever shares documents with one entity
    scores 1. Pairs that meet in a single context are left out, since copies of one passage
    say nothing about how term and entity go together. So are pairs that never stand side
    by side and share so few documents that some word would do so by chance.
    """
    entity_docs = entities.groupBy("entity").agg(F.count("*").alias("in_entity"))
    information = F.log(n / F.col("in_entity"))
    contexts = F.col("contexts")
    together = (
        met.groupBy("entity", "term", "beside")
        .agg(F.count_distinct("row").alias("in_both"), F.count_distinct("context").alias("contexts"))
        .join(entity_docs, "entity")
        .groupBy("entity", "term", "in_entity")
        .agg(
            F.max("in_both").alias("in_both"),
            F.max(
                (contexts >= MIN_CONTEXTS) & (F.col("beside") | (contexts * information >= math.log(max(n, 1))))
            ).alias("known"),
        )
    )
    pairs = stored(together.where("known").drop("known"), "disclosure")
    mutual = F.log(n * F.col("in_both") / (F.col("in_entity") * F.col("in_term")))
    return pairs.join(term_docs, "term").select(
        "entity", "term", F.when(information > 0, mutual / information).otherwise(0.0).alias("share")
    )


def _places(text: str, terms: str) -> Column:
    """``kind``, ``start`` and ``end`` of every word of ``text`` that the map ``terms`` gives a kind, sorted."""
    placed = F.transform(
        find_spans(text, TERM),
        lambda s: F.struct(F.col(terms)[F.lower(s["value"])].alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    return F.sort_array(F.filter(placed, lambda s: s["kind"].isNotNull()))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document with its personal data and the terms that reveal it.

    Returns ``doc_id``, ``text_key``, ``entities`` and ``terms``, arrays of ``kind``,
    ``start`` and ``end`` sorted by kind, then start. Kinds index ``KINDS``. Entities are
    mail and network addresses, payment cards and phone numbers. A term is ``remove`` or
    ``generalise`` if the corpus shows that it carries most of what identifies an entity
    of its document, wherever in the document it stands; all its places are given. Null and
    empty texts have neither. Every input row gives one row, repeated rows too. Entities
    are stored as digests only, and the texts that hold them with blanks in their place.
    """
    texts = texts_of(docs)
    rows = texts.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text", text_key().alias("text_key"),
        _entities("text").alias("found"),
    )
    by_start = F.sort_array(F.transform("found", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    rest = F.when(F.size("found") > 0, blanked(F.col("text"), by_start))
    rows = stored(rows.withColumn("rest", rest).drop("text"), "personal-data")
    mentions = rows.select("row", F.inline("found"))
    entities = mentions.select("row", "entity").distinct()
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))
    term_docs = texts.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("in_term"))
    term_docs, n = stored(term_docs, "personal-data"), rows.count()
    met = stored(
        _terms_beside(mentions).withColumn("beside", F.lit(True))
        .union(_terms_sharing(rows, entities, term_docs, n).withColumn("beside", F.lit(False))),
        "personal-data",
    )
    share = F.col("share")
    telling = disclosure(entities, met, term_docs, n).where(share >= GENERALISE_AT)
    terms = (
        met.join(telling, ["entity", "term"])
        .groupBy("row", "term")
        .agg(F.max("share").alias("share"))
        .groupBy("row")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("term", F.when(share >= REMOVE_AT, 4).otherwise(5).alias("kind")))
            ).alias("telling")
        )
    )
    place = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    return rows.join(terms, "row", "left").select(
        "doc_id", "text_key", F.transform("found", place).alias("entities"),
        F.when(F.col("telling").isNotNull(), _places("rest", "telling"))
        .otherwise(F.array().cast(PLACES)).alias("terms"),
    )


def sanitised(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind, and the terms that reveal it by a mark.

    A removed term leaves nothing; a generalised one leaves ``[TERM]``. Other columns, all
    rows and the texts without a finding stay as they are.
    """
    found = find_personal_data(docs).dropDuplicates(["doc_id", "text_key"])
    by_start = lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
    found = found.select(
        F.col("doc_id").alias("_found_id"), F.col("text_key").alias("_found_key"),
        F.sort_array(F.transform(F.concat("entities", "terms"), by_start)).alias("_found"),
    ).where(F.size("_found") > 0)
    same = docs["doc_id"].eqNullSafe(found["_found_id"]) & (
        F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == found["_found_key"]
    )
    marks = F.array(*(F.lit(m) for m in ("[EMAIL]", "[IP]", "[CARD]", "[PHONE]", "", "[TERM]")))
    text = F.when(F.col("_found").isNull(), F.col("text")).otherwise(
        masked(F.col("text"), F.col("_found"), lambda s: F.get(marks, s["kind"]))
    )
    return docs.join(found, same, "left").withColumn("text", text).select(docs.columns)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents, with the terms that reveal it."""
    of_kind = lambda k: F.size(F.filter("entities", lambda s: s["kind"] == k)).cast("long")
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(of_kind(k).alias(f"n_{KINDS[k]}") for k in range(BASE_KINDS)),
        F.sha2(joined(F.col("entities"), KINDS), 256).alias("base_sha256"),
        joined(F.concat("entities", "terms"), KINDS).alias("spans"),
        F.size("terms").cast("long").alias("n_terms"),
    )
