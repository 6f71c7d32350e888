import hashlib

import pytest

from airstate.llm.web_archive import archived_pages, read_archive

SCHEMA = "page_id long, url string, html string, digest string, value string"


def table(spark, pages):
    return spark.createDataFrame([(i, u, h, "x", "y") for i, u, h in pages], SCHEMA)


def expected(pages):
    first = {}
    for i, _, html in pages:
        if i is not None and len((html or "").encode()) >= 100:
            first[html] = min(i, first.get(html, i))
    rows = []
    for i, _, html in pages:
        body = (html or "").encode()
        to = first.get(html) if html else None
        again = to is not None and to != i
        rows.append((str(i), len(body), hashlib.sha256(body).hexdigest(), "revisit" if again else "response", to if again else None))
    return sorted(rows)


def record(body, kind="response"):
    return f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: {len(body)}\r\n\r\n{body}\r\n\r\n"


@pytest.mark.parametrize("split", ["128m", "700b"])
def test_pages_come_back(spark, scratch, split):
    long = "<p>é𝄞" + "text " * 60
    inner = record("a whole record inside a page")
    pages = [
        (5, "http://a.example/é", long), (3, None, long), (9, "http://b.example/\r\nx", long), (None, "u", long),
        (1, "u", None), (2, "u", ""), (4, "u", "short"), (6, "u", "short"), (7, "u", f"{inner}{inner}" + long),
        (8, "u", "x WARC/1.1\r\n y WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 9\r\n\r\n"),
        (10, "u", "ends with the mark WARC/1.1\r\n"), (11, "u", "\r\n\r\n" * 40), (11, "u", "\r\n\r\n" * 40),
        *((20 + i, "u", f"{i} " * 90) for i in range(40)),
    ]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        rows = archived_pages(spark, table(spark, pages).coalesce(2), f"{scratch}/warc").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = sorted(((str(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows), key=str)
    assert got == sorted(expected(pages), key=str)


def test_only_chained_records_are_read(spark, scratch):
    bodies = ["one", record("fake"), "x" * 3000, record("fake", "revisit") * 3, ""]
    spark.createDataFrame([("".join(map(record, bodies)).removesuffix("\r\n\r\n"),)], "value string").coalesce(1).write.option(
        "lineSep", "\r\n\r\n"
    ).text(f"{scratch}/w")
    rows = sorted(read_archive(spark, f"{scratch}/w").collect(), key=lambda r: r.offset)
    at = 0
    for r, body in zip(rows, bodies, strict=True):
        assert (r.offset, r.payload_bytes, r.payload_digest) == (at, len(body), hashlib.sha256(body.encode()).hexdigest())
        at += len(record(body))


def test_versions(spark, scratch):
    bodies = ["one", record("fake") + "WARC/1.0\r\nWARC-Type: response\r\n\r\n", "WARC/1."]
    text = "".join(record(b).replace("1.1", f"1.{i % 2}", 1) for i, b in enumerate(bodies)).removesuffix("\r\n\r\n")
    write = lambda t, to: spark.createDataFrame([(t,)], "value string").coalesce(1).write.option("lineSep", "\r\n\r\n").text(to)
    write(text, f"{scratch}/mixed")
    rows = sorted(read_archive(spark, f"{scratch}/mixed").collect(), key=lambda r: r.offset)
    assert [r.payload_bytes for r in rows] == list(map(len, bodies))
    for i, other in enumerate(("<html>not an archive</html>", text.replace("WARC/1.0", "WARC/0.9", 1))):
        write(other, f"{scratch}/other{i}")
        with pytest.raises(ValueError, match="1 files"):
            read_archive(spark, f"{scratch}/other{i}")


def test_empty_table(spark, scratch):
    assert archived_pages(spark, table(spark, []), f"{scratch}/none").count() == 0
