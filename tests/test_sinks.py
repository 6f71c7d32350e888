"""Round trips of the writers: per-snapshot replacement, idempotence, side files, reports, CSV."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from airstate.operators.cleaning import clean
from airstate.sinks import publish, reports, tables
from airstate.sources.scan import NoParquetFilesError, scan_parquet_tree
from airstate.sources.tables import read_state_vectors
from table_folders import data_dir


@pytest.fixture(scope="module")
def raw(spark):
    return read_state_vectors(spark, data_dir("sf0.001"))


def rows(df):
    return sorted(map(lambda r: tuple(str(x) for x in r), df.collect()))


def test_partition_overwrite_replaces_only_written_snapshots(spark, raw, scratch):
    path = f"{scratch}/raw"
    ids = sorted(r[0] for r in raw.select("snapshot_id").distinct().collect())
    first, rest = ids[0], ids[1:]
    tables.write_raw(raw, path)
    stale = raw.where(F.col("snapshot_id") == first).where("state_pos < 3")
    tables.write_raw(stale, path)
    back = tables.read_raw(spark, path)
    assert back.where(F.col("snapshot_id") == first).count() == stale.count()
    assert rows(back.where(F.col("snapshot_id").isin(rest))) == rows(raw.where(F.col("snapshot_id").isin(rest)))
    tables.write_raw(raw, path)
    tables.write_raw(raw, path)
    assert rows(tables.read_raw(spark, path)) == rows(raw)
    tables.write_raw(raw.limit(0), path)
    assert tables.read_raw(spark, path).count() == raw.count()
    assert tables.read_raw(spark, path).schema == raw.schema


def test_processed_round_trip(spark, raw, scratch):
    path = f"{scratch}/processed"
    tables.write_processed(clean(raw), path)
    tables.write_processed(clean(raw), path)
    assert rows(tables.read_processed(spark, path)) == rows(clean(raw))


def test_recursive_scan_ignores_side_files(spark, raw, scratch):
    root = f"{scratch}/tree"
    tables.write_raw(raw, root)
    with open(f"{root}/README.txt", "w") as fh:
        fh.write("not parquet")
    first = sorted(d for d in os.listdir(root) if d.startswith("snapshot_id="))[0]
    with open(os.path.join(root, first, "notes.json"), "w") as fh:
        fh.write("{}")
    assert rows(scan_parquet_tree(spark, root)) == rows(raw)
    empty = f"{scratch}/empty"
    os.makedirs(empty)
    with open(f"{empty}/marker", "w") as fh:
        fh.write("x")
    with pytest.raises(NoParquetFilesError):
        scan_parquet_tree(spark, empty)


def test_json_reports_append(spark, raw, scratch):
    from airstate.operators import quality

    root = f"{scratch}/reports"
    r1 = reports.append_json_report(quality.quality_report(raw), root)
    r2 = reports.append_json_report(quality.quality_report(raw), root)
    assert r1 != r2
    n = raw.select("snapshot_id").distinct().count()
    assert reports.read_json_reports(spark, root).count() == 2 * n
    back = reports.read_json_reports(spark, root, r2)
    assert back.count() == n and back.where("thresholds.min_rows = 1").count() == n


def test_csv_keeps_blanks_and_order(spark, scratch):
    df = spark.createDataFrame([(" lead", 1), ("trail ", 2), ("b", 3)], "name string, n long").orderBy(F.desc("n"))
    reports.write_csv(df, f"{scratch}/csv")
    back = reports.read_csv(spark, f"{scratch}/csv", df.schema).collect()
    assert [tuple(r) for r in back] == [("b", 3), ("trail ", 2), (" lead", 1)]


def test_publish_requires_location_and_replaces(spark, raw, scratch):
    if not spark.conf.get(publish.LAKE_URI_CONF, None):
        with pytest.raises(publish.StorageSettingsError):
            publish.lake_uri(spark, None)
    with pytest.raises(publish.StorageSettingsError):
        publish.lake_uri(spark, "  ")
    dest = publish.publish_raw(spark, raw, f"{scratch}/lake")
    publish.publish_raw(spark, raw, f"{scratch}/lake")
    assert dest.endswith("/raw")
    assert rows(publish.read_published_raw(spark, dest)) == rows(raw)
    assert publish.publish_raw(spark, raw.limit(1), f"{scratch}/lake", "landing").endswith("/landing")
