"""Secrets in texts, judged by how many repositories and owners share them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.llm.common import stored, text_key, texts_of
from airstate.llm.spans import find_spans, joined, masked
from airstate.session import read_table

# An assignment to a name that says "secret". Letters of the name count in either case.
ASSIGN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)"""
)
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
# Any long unbroken run of key-like characters, whatever stands before it.
BARE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
KINDS = ["assign", "access", "hex", "owned"]
BASE_KINDS = 3
MIN_VALUE = 6

# A value that so many owners share is a published example, not a credential.
EXAMPLE_OWNERS = 3
# A live credential looks random: so many different characters at least.
LIVE_CHARACTERS = 8


def _distinct_characters(value: Column) -> Column:
    return F.size(F.array_distinct(F.filter(F.split(value, ""), lambda c: c != "")))


def _candidates(text: str) -> Column:
    """All spans of one text, with the secret's digest in place of the secret."""

    def of(kind: int, spans: Column, value) -> Column:
        return F.transform(
            spans,
            lambda s: F.struct(
                s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"),
                F.sha2(value(s), 256).alias("digest"),
                (_distinct_characters(value(s)) >= LIVE_CHARACTERS).alias("random"),
            ),
        )

    whole = lambda s: s["value"]
    assigned = lambda s: F.regexp_extract(s["value"], ASSIGN, 2)
    mixed = lambda s: s["value"].rlike("[A-Z]") & s["value"].rlike("[a-z]") & s["value"].rlike("[0-9]")
    return F.sort_array(
        F.concat(
            of(0, F.filter(find_spans(text, ASSIGN), lambda s: F.length(assigned(s)) >= MIN_VALUE), assigned),
            of(1, find_spans(text, ACCESS), whole),
            of(2, find_spans(text, HEX), whole),
            of(3, F.filter(find_spans(text, BARE), mixed), whole),
        )
    )


def ownership(found: DataFrame) -> DataFrame:
    """For each ``digest``, the number of distinct repositories and owners that hold it.

    Counted in steps that each shrink the rows before they move, so a value copied into
    a third of all documents never lands in one task.
    """
    places = found.select("digest", "owner", "repository").distinct()
    by_owner = places.groupBy("digest", "owner").agg(F.count("*").alias("repositories"))
    return by_owner.groupBy("digest").agg(
        F.sum("repositories").alias("repositories"), F.count("*").alias("owners")
    )


def find_secrets(docs: DataFrame, owner: str | Column = "source", repository: str | Column | None = None) -> DataFrame:
    """One row per document with its secrets, told apart by who else has them.

    ``owner`` and ``repository`` say to whom a document belongs; without ``repository``
    each owner has one. Returns ``doc_id``, ``text_key`` and ``secrets``, an array sorted
    by start of ``start``, ``kind``, ``end``, ``digest``, ``repositories``, ``owners`` and
    ``live``. Kinds index ``KINDS``: the first three follow fixed patterns. ``owned`` is a
    bare key-like run that no fixed pattern covers and whose owners are few. A secret is
    live if it looks random and fewer than three owners have it; what more owners share
    is a copied example.

    Null and empty texts have no secrets. A null owner or repository counts as one more
    owner or repository. Every input row gives one row, repeated rows too. Only digests
    of secrets are stored or moved.
    """
    owner = F.col(owner) if isinstance(owner, str) else owner
    repository = owner if repository is None else repository
    repository = F.col(repository) if isinstance(repository, str) else repository
    rows = texts_of(docs, owner.cast("string").alias("owner"), repository.cast("string").alias("repository"))
    rows = rows.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", text_key().alias("text_key"),
        "owner", "repository", _candidates("text").alias("found"),
    )
    rows = stored(rows, "secrets")
    found = rows.select("row", "owner", "repository", F.inline("found"))
    covered = lambda s, base: F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    judged = (
        found.join(ownership(found), "digest")
        .withColumn("live", F.col("random") & (F.col("owners") < EXAMPLE_OWNERS))
        .groupBy("row")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("start", "kind", "end", "digest", "repositories", "owners", "live"))
            ).alias("all")
        )
        .withColumn("base", F.filter("all", lambda s: s["kind"] < BASE_KINDS))
        .select(
            "row",
            F.filter(
                "all", lambda s: (s["kind"] < BASE_KINDS) | (s["live"] & ~covered(s, F.col("base")))
            ).alias("secrets"),
        )
    )
    none = F.array().cast(judged.schema["secrets"].dataType)
    return rows.join(judged, "row", "left").select(
        "doc_id", "text_key", F.coalesce("secrets", none).alias("secrets")
    )


def without_secrets(
    docs: DataFrame, owner: str | Column = "source", repository: str | Column | None = None
) -> DataFrame:
    """Replace the secrets in ``text``: live ones and copied examples by different marks.

    Other columns stay as they are, and so do all rows and the texts without a secret.
    """
    found = find_secrets(docs, owner, repository).where(F.size("secrets") > 0)
    found = found.dropDuplicates(["doc_id", "text_key"]).select(
        F.col("doc_id").alias("_secret_id"), F.col("text_key").alias("_secret_key"),
        F.col("secrets").alias("_secrets"),
    )
    same = docs["doc_id"].eqNullSafe(found["_secret_id"]) & (
        F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == found["_secret_key"]
    )
    mask = lambda s: F.when(s["live"], F.lit("[SECRET]")).otherwise(F.lit("[EXAMPLE KEY]"))
    text = F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(
        masked(F.col("text"), F.col("_secrets"), mask)
    )
    return docs.join(found, same, "left").withColumn("text", text).select(docs.columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents; a source is an owner, its parts by language its repositories."""
    docs = read_table(spark, data_dir, "documents")
    repository = F.concat_ws("/", "source", "lang")
    of_kind = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] < BASE_KINDS)
    return find_secrets(docs, "source", repository).select(
        "doc_id",
        of_kind(0).alias("n_assign"), of_kind(1).alias("n_access"), of_kind(2).alias("n_hex"),
        F.sha2(joined(base, KINDS), 256).alias("base_sha256"),
        joined(F.col("secrets"), KINDS).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(F.filter("secrets", lambda s: s["owners"] >= EXAMPLE_OWNERS)).cast("long").alias("n_examples"),
    )
