"""Streaming jobs fed in several batches with a stop and restart, against the batch results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from airstate.operators import ingest, quality
from airstate.plans import streams
from airstate.sinks.tables import read_raw
from airstate.sources import payloads as P
from airstate.sources.tables import read_landed_payloads
from airstate.streaming import ingest as S
from airstate.streaming import traffic as TS
from table_folders import data_dir


def rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


@pytest.fixture()
def staged(spark, scratch):
    p = read_landed_payloads(spark, data_dir("odd")).orderBy("landed_at", "payload_id")
    schema = p.schema
    collected = p.collect()
    n = len(collected)
    import os
    src = f"{scratch}/landing"
    os.makedirs(src)
    batches = [collected[: n // 3], collected[n // 3: 2 * n // 3], collected[2 * n // 3:]]
    return scratch, src, schema, batches


def drop_batch(spark, src, schema, batch, k):
    spark.createDataFrame(batch, schema).coalesce(1).write.parquet(f"{src}/batch{k}")


def test_incremental_ingest_equals_batch_ingest_across_restarts(spark, staged):
    scratch, src, schema, batches = staged
    out = f"{scratch}/out"

    def start():
        source = S.payload_stream(spark, src + "/*", max_files=1)
        return S.start_raw_ingest(spark, source, f"{out}/raw", f"{out}/rejects", f"{out}/cp",
                                  counters_path=f"{out}/counters")

    drop_batch(spark, src, schema, batches[0], 0)
    start().awaitTermination()
    drop_batch(spark, src, schema, batches[1], 1)
    drop_batch(spark, src, schema, batches[2], 2)
    start().awaitTermination()
    start().awaitTermination()

    payloads = read_landed_payloads(spark, data_dir("odd"))
    expected = ingest.raw_rows_from_payloads(P.classify(payloads))
    got = read_raw(spark, f"{out}/raw")
    assert rows(got) == rows(expected)
    rejects = spark.read.parquet(f"{out}/rejects")
    assert rejects.count() == ingest.rejects(P.classify(payloads)).count()
    counters = S.read_counters(spark, f"{out}/counters")
    report = quality.quality_report(expected).select(*S.COUNTER_COLUMNS)
    assert rows(counters) == rows(report)


def test_hourly_stream_matches_batch_rule(spark, staged):
    scratch, src, schema, batches = staged
    out = f"{scratch}/hourly"
    for k, b in enumerate(batches):
        drop_batch(spark, src, schema, b, k)
        TS.start_hourly_traffic(spark, S.payload_stream(spark, src + "/*", max_files=1), out).awaitTermination()
    got = TS.read_hourly_traffic(spark, out)
    # The same rule stated over all payloads at once.
    one = f"{scratch}/hourly_one"
    TS.start_hourly_traffic(spark, S.payload_stream(spark, src + "/*"), one).awaitTermination()
    assert rows(got) == rows(TS.read_hourly_traffic(spark, one))
    assert got.count() > 0


def test_latest_positions_never_go_back(spark, staged):
    scratch, src, schema, batches = staged
    out = f"{scratch}/pos"
    for k, b in reversed(list(enumerate(batches))):
        drop_batch(spark, src, schema, b, k)
        TS.start_latest_positions(spark, S.payload_stream(spark, src + "/*", max_files=1), out).awaitTermination()
    got = TS.read_latest_positions(spark, out)
    one = f"{scratch}/pos_one"
    TS.start_latest_positions(spark, S.payload_stream(spark, src + "/*"), one).awaitTermination()
    assert rows(got) == rows(TS.read_latest_positions(spark, one))


def test_a_stream_without_a_good_payload_gives_empty_tables(spark, staged):
    scratch, src, schema, batches = staged
    # An invented error page in place of every body.
    bad = [tuple("<html>busy</html>" if f == "body" else r[f] for f in schema.names) for r in batches[0]]
    drop_batch(spark, src, schema, bad, 0)
    out = f"{scratch}/out"
    S.start_raw_ingest(
        spark, S.payload_stream(spark, src + "/*"), f"{out}/raw", f"{out}/rejects", f"{out}/cp", f"{out}/counters"
    ).awaitTermination()
    assert read_raw(spark, f"{out}/raw").count() == 0 and S.read_counters(spark, f"{out}/counters").count() == 0
    assert spark.read.parquet(f"{out}/rejects").count() == len(bad)


@pytest.mark.parametrize("job", ["streaming_latest_positions", "hourly_traffic_stream", "incremental_payload_ingest"])
def test_payload_table_in_several_files(spark, scratch, job):
    """A table that is a folder of files gives the same result as one that is a single file."""
    read_landed_payloads(spark, data_dir("odd")).repartition(3).write.parquet(f"{scratch}/landed_payloads.parquet")
    want = rows(getattr(streams, job)(spark, data_dir("odd")))
    assert want and rows(getattr(streams, job)(spark, scratch)) == want


def test_latest_positions_before_the_first_payload(spark, scratch):
    assert TS.read_latest_positions(spark, scratch).count() == 0
