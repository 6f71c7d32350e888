"""Write web pages as WARC files and read them back, trusting only records chained from the start."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstate.llm.common import Rounds, stored
from airstate.session import read_table, run_dir

MAGIC = "WARC/1.1\r\n"
# What versions 1.0 and 1.1 begin with; the rest of the version line follows.
MARK = "WARC/1."
END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
# Shorter payloads are always written in full; a reference would save nothing.
LEAST_SHARED = 100


def _revisits(pages: DataFrame) -> DataFrame:
    """Pages whose payload an earlier page has: ``page``, ``payload`` (digest) and ``first``."""
    keys = stored(pages.select("page_id", F.sha2("html", 256).alias("payload"), F.octet_length("html").alias("n")), "pages")
    keys = keys.where(F.col("n") >= LEAST_SHARED)
    firsts = keys.groupBy("payload").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    later = keys.join(firsts.drop("n"), "payload").where("first is not null and (page_id is null or page_id > first)")
    return stored(later.select(F.col("page_id").alias("page"), "payload", "first").distinct(), "pages")


def write_archive(pages: DataFrame, path: str) -> None:
    """Write one record for each row of ``pages`` (``page_id``, ``url``, ``html``) below ``path``.

    Of equal payloads of 100 bytes or more, the page with the smallest id is written in
    full; the others become revisit records that name it. Rows that repeat that page are
    written in full too. A null payload is empty. A null url or id leaves its field out or
    empty. Line breaks in a url become blanks, since a header line can't hold them.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    revisits = _revisits(pages)
    digest = F.sha2("html", 256)
    rows = pages.join(revisits, F.col("page_id").eqNullSafe(F.col("page")) & (digest == F.col("payload")), "left")
    again = F.col("first").isNotNull()
    block = F.when(again, F.lit("")).otherwise(F.concat(F.lit(HTTP_HEAD), "html"))
    page_name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    head = F.concat_ws(
        "\r\n",
        F.concat(F.lit("WARC-Type: "), F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        F.concat(F.lit("WARC-Record-ID: "), page_name(F.col("page_id"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", "[\r\n]+", " ")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), digest),
        F.when(again, F.concat(F.lit("WARC-Refers-To: "), page_name(F.col("first")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    record = F.concat(F.lit(MAGIC), head, F.lit(END), block)
    rows.select(record.alias("value")).write.option("lineSep", END).text(path)


def _field(head: Column, name: str) -> Column:
    """The value of a header field, null if it is missing."""
    value = F.regexp_extract(F.concat(F.lit("\n"), head), rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(F.trim(value) != "", F.trim(value))


def _payload(record: Column) -> Column:
    """The payload of a record's text: the declared part after its header, without an HTTP head."""
    head = F.substring_index(record, END, 1)
    length = _field(head, "Content-Length").try_cast("int")
    block = F.substring(record.cast("binary"), F.octet_length(head) + len(END) + 1, length)
    http = F.substring_index(block.cast("string"), END, 1)
    is_http = F.coalesce(_field(head, "Content-Type").startswith("application/http"), F.lit(False))
    return F.when(is_http, F.substring(block, F.octet_length(http) + len(END) + 1, length)).otherwise(block)


def _chunks(spark: SparkSession, path: str) -> DataFrame:
    """The text after every mark of a version, wherever one stands, with the file it is from."""
    return spark.read.option("lineSep", MARK).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")
    )


def candidates(spark: SparkSession, path: str) -> DataFrame:
    """Everything that looks like a record, with its offset and that of its successor.

    Tasks read blocks of files by themselves and only know the sizes of their chunks.
    Sums within and over blocks turn these into offsets. No payload moves: a chunk that
    holds all its record declares is digested where it is read.
    """
    value = F.col("value")
    head = F.substring_index(value, END, 1)
    length = _field(head, "Content-Length").try_cast("long")
    needed = F.octet_length(head) + 2 * len(END) + length
    payload = _payload(value)
    complete = F.octet_length(value) >= needed
    rows = stored(
        _chunks(spark, path).select(
            "file", "block", F.monotonically_increasing_id().alias("turn"),
            F.octet_length(value).cast("long").alias("size"), F.xxhash64(value).alias("content"),
            needed.alias("needed"), complete.alias("complete"),
            F.when(value.rlike("^[01]\r\n"), _field(head, "WARC-Type")).alias("record_type"), _field(head, "WARC-Record-ID").alias("record_id"),
            _field(head, "WARC-Refers-To").alias("refers_to"), _field(head, "WARC-Payload-Digest").alias("declared_digest"),
            F.when(complete, F.octet_length(payload).cast("long")).alias("payload_bytes"),
            F.when(complete, F.sha2(payload, 256)).alias("payload_digest"),
        ),
        "archive",
    )
    blocks = rows.groupBy("file", "block").agg(F.sum(F.col("size") + len(MARK)).alias("block_size"))
    blocks = blocks.selectExpr(
        "file", "block", "sum(block_size) over (partition by file order by block) - block_size as block_offset"
    )
    placed = rows.join(blocks, ["file", "block"]).selectExpr(
        "*", f"block_offset + sum(size + {len(MARK)}) over (partition by file, block order by turn)"
        f" - size - {2 * len(MARK)} as offset"
    )
    after = F.col("offset") + len(MARK) + F.col("needed")
    return stored(
        placed.where("offset >= 0").withColumn("successor", F.when(F.col("record_type").isNotNull(), after))
        .drop("turn", "block", "block_offset", "needed"),
        "archive",
    )


def reachable(links: DataFrame) -> DataFrame:
    """The records (``file``, ``offset``) on the chain of successors from each file's start.

    Pointer jumping: each round the records reached so far also reach those at their
    jumps, and all jumps double, so rounds grow with the logarithm of a file's records.
    """
    rounds = Rounds(links.sparkSession, "archive")
    here = rounds.store(
        links.where("successor is not null").select(
            "file", "offset", F.col("successor").alias("jump"), (F.col("offset") == 0).alias("reached")
        )
    )
    count = here.where("reached").count()
    while True:
        ahead = here.select("file", F.col("offset").alias("jump"), F.col("jump").alias("next"))
        hit = here.where("reached").select("file", F.col("jump").alias("offset"), F.lit(True).alias("hit")).distinct()
        here = rounds.store(
            here.join(ahead, ["file", "jump"], "left").join(hit, ["file", "offset"], "left").select(
                "file", "offset", F.col("next").alias("jump"), (F.col("reached") | F.col("hit").isNotNull()).alias("reached")
            )
        )
        now = here.where("reached").count()
        if now == count:
            return here.where("reached").select("file", "offset")
        count = now


def _record_texts(spark: SparkSession, path: str, found: DataFrame, records: DataFrame) -> DataFrame:
    """``file``, ``offset`` and ``text`` of the incomplete ``records``, put together from their chunks.

    A chunk belongs to the last record that starts at or before it. Chunks are looked up by
    their content, since a second read may deal them out otherwise.
    """
    starts = records.select("file", "offset", F.struct("offset", "successor", "complete").alias("record"))
    so_far = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    parts = found.join(starts, ["file", "offset"], "left").select(
        "file", F.col("offset").alias("at"), "content", "size",
        F.last("record", ignorenulls=True).over(so_far).alias("record"),
    )
    wanted = stored(
        parts.where("not record.complete and at < record.successor")
        .select("file", "record.offset", "at", "content", "size"),
        "archive",
    )
    texts = _chunks(spark, path).select(
        "value", F.xxhash64("value").alias("content"), F.octet_length("value").cast("long").alias("size")
    )
    texts = texts.join(wanted.select("content", "size").distinct(), ["content", "size"]).dropDuplicates(["content", "size"])
    return wanted.join(texts, ["content", "size"]).groupBy("file", "offset").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "value"))), lambda x: x["value"]), MARK)
        .alias("text")
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record below ``path``, without what only looks like one inside a payload.

    Returns ``file``, ``offset``, ``record_type``, ``record_id``, ``refers_to``,
    ``declared_digest`` and the ``payload_bytes`` and ``payload_digest`` found by reading.
    Versions 1.0 and 1.1 are read. A file that is not empty and does not begin with a
    record stops the run, since nothing in it can be trusted.
    """
    found = candidates(spark, path)
    records = stored(found.join(reachable(found), ["file", "offset"]), "archive")
    files = spark.read.format("binaryFile").load(path).where("length > 0").count()
    if foreign := files - records.where("offset = 0").count():
        raise ValueError(f"{foreign} files below {path} don't begin with a WARC 1.0 or 1.1 record")
    split = records.where("not complete")
    texts = _record_texts(spark, path, found, records).select(
        "file", "offset", F.octet_length(_payload(F.col("text"))).cast("long").alias("payload_bytes"),
        F.sha2(_payload(F.col("text")), 256).alias("payload_digest"),
    )
    columns = ["record_type", "record_id", "refers_to", "declared_digest"]
    whole = records.where("complete").select("file", "offset", *columns, "payload_bytes", "payload_digest")
    return whole.unionByName(split.select("file", "offset", *columns).join(texts, ["file", "offset"]))


def archived_pages(spark: SparkSession, pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` to ``path`` and return what the archive says of each, revisits resolved."""
    write_archive(pages, path)
    kind = pages.schema["page_id"].dataType
    page = lambda c: F.regexp_extract(c, "<urn:page:(.*)>", 1).try_cast(kind)
    records = stored(
        read_archive(spark, path).select(
            page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
            page("refers_to").alias("refers_to"),
            F.substring_index("declared_digest", ":", -1).alias("declared"),
        ),
        "archive",
    )
    full = records.where("record_type = 'response'").drop("declared")
    source = full.select(
        F.col("page_id").alias("refers_to"), F.col("payload_digest").alias("declared"), "payload_bytes"
    ).distinct()
    again = records.where("record_type = 'revisit'").drop("payload_bytes").join(source, ["refers_to", "declared"])
    return full.unionByName(again.drop("payload_digest").withColumnRenamed("declared", "payload_digest"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to a WARC archive in the shared folder and read back."""
    return archived_pages(spark, read_table(spark, data_dir, "pages"), f"{run_dir(spark, 'archive')}/warc").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
