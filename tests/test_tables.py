"""Table writes: upserts, schema-checked appends, lookback windows and rebuilds."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfline.operators import silver
from shelfline.plans import bronze_jobs, queries
from shelfline.schemas import LISTINGS, SILVER, SILVER_COLUMNS
from shelfline.session import fresh_path
from shelfline.sources import sinks
from shelfline.sources.tables import read_parquet_table, read_table
from tests.conftest import data_root

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
T0 = dt.datetime(2024, 1, 1, 6, 0)


def local(path: str) -> str:
    """The local-file form of a work path (tests run in local mode)."""
    return path[len("file:"):] if path.startswith("file:") else path


def srow(day, product, ts, brand):
    values = {c: None for c in SILVER_COLUMNS}
    values.update(snapshot_date=day, search_term="bolt", location_id="00000007", product_id=product,
                  ingestion_ts=ts, brand=brand, raw="{}", kept=True)
    return tuple(values[c] for c in SILVER_COLUMNS)


def test_merge_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame([srow(D1, "a", T0, "old"), srow(D1, "b", T0, "kept")], SILVER)
    source = spark.createDataFrame([srow(D1, "a", T0 - dt.timedelta(days=1), "new"),
                                    srow(D1, "c", T0, "inserted")], SILVER)
    got = {r.product_id: r.brand for r in silver.merge_upsert(target, source).collect()}
    assert got == {"a": "new", "b": "kept", "c": "inserted"}


def test_null_keys_insert_again_unless_null_safe(spark):
    source = spark.createDataFrame([srow(D1, None, T0, "x")], SILVER)
    once = silver.merge_upsert(spark.createDataFrame([], SILVER), source)
    assert silver.merge_upsert(once, source).count() == 2
    assert silver.merge_upsert(once, source, null_safe=True).count() == 1


def test_merge_twice_equals_once(spark):
    target = spark.createDataFrame([srow(D1, "a", T0, "old")], SILVER)
    source = spark.createDataFrame([srow(D1, "a", T0, "new"), srow(D2, "b", T0, "x")], SILVER)
    once = silver.merge_upsert(target, source)
    twice = silver.merge_upsert(once, source)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_upsert_rewrites_only_touched_dates(spark):
    path = fresh_path(spark, "silver-test")
    sinks.upsert_partitions(spark, spark.createDataFrame([srow(D1, "a", T0, "d1"), srow(D2, "b", T0, "d2")], SILVER), path)
    before = {f.name for f in Path(local(path), "snapshot_date=2024-01-01").iterdir()}
    sinks.upsert_partitions(spark, spark.createDataFrame([srow(D2, "b", T0, "d2 new")], SILVER), path)
    after = {f.name for f in Path(local(path), "snapshot_date=2024-01-01").iterdir()}
    assert before == after
    got = {r.product_id: r.brand for r in read_parquet_table(spark, path, SILVER).collect()}
    assert got == {"a": "d1", "b": "d2 new"}


def test_lookback_window_is_inclusive_and_positive(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 16),), (dt.date(2024, 1, 15),), (dt.date(2024, 2, 9),)],
                               "snapshot_date date")
    got = sorted(r[0] for r in silver.lookback_filter(df, "2024-01-30", 14).collect())
    assert got == [dt.date(2024, 1, 16), dt.date(2024, 2, 9)]
    with pytest.raises(ValueError):
        silver.lookback_filter(df, "2024-01-30", 0)


def test_append_bronze_rejects_null_required_column_and_leaves_table(spark):
    root = data_root("sf0.001")
    listings = read_table(spark, root, "listings")
    path = fresh_path(spark, "bronze-test")
    bronze_jobs.append_bronze(listings, path)
    n = read_parquet_table(spark, path, LISTINGS).count()
    bad = listings.limit(5).withColumn("location_id", F.lit(None).cast("string"))
    with pytest.raises(Exception):
        bronze_jobs.append_bronze(bad.unionByName(listings), path)
    assert read_parquet_table(spark, path, LISTINGS).count() == n
    with pytest.raises(sinks.SchemaMismatch):
        bronze_jobs.append_bronze(listings.withColumn("price", F.col("price").cast("string")), path)


def test_append_keeps_store_ids_as_text(spark):
    got = queries.append_bronze(spark, data_root("sf0.001"))
    ids = [r[0] for r in got.select("location_id").distinct().collect()]
    assert all(isinstance(i, str) and len(i) == 8 for i in ids)
    assert got.count() == read_table(spark, data_root("sf0.001"), "listings").count()


def test_bronze_is_partitioned_by_date_only(spark):
    path = fresh_path(spark, "bronze-layout")
    bronze_jobs.append_bronze(read_table(spark, data_root("sf0.001"), "listings"), path)
    folders = [p.name for p in Path(local(path)).iterdir() if p.is_dir()]
    assert folders and all(f.startswith("snapshot_date=") for f in folders)
    assert all(not any(c.is_dir() for c in Path(local(path), f).iterdir()) for f in folders)


def test_price_history_takes_newest_run_and_previous_day(spark):
    from shelfline.operators.summaries import price_history

    def row(day, term, ts, price, product="a"):
        values = {c: None for c in SILVER_COLUMNS}
        values.update(snapshot_date=day, search_term=term, location_id="00000007", product_id=product,
                      ingestion_ts=ts, price=price, raw="{}", kept=True)
        return tuple(values[c] for c in SILVER_COLUMNS)

    rows = [row(D1, "bolt", T0, 2.0), row(D1, "steel bolt", T0 + dt.timedelta(hours=1), 2.5),
            row(D2, "bolt", T0 + dt.timedelta(days=1), 2.0), row(D2, "bolt", T0, 9.0, product=None)]
    got = sorted(tuple(r) for r in price_history(spark.createDataFrame(rows, SILVER)).collect())
    assert got == [(D1, "00000007", "a", 2.5, None, None, None), (D2, "00000007", "a", 2.0, D1, 2.5, -0.5)]


def test_ingest_appends_never_update(spark):
    root = data_root("sf0.001")
    responses = read_table(spark, root, "api_responses")
    path = fresh_path(spark, "bronze-twice")
    once = bronze_jobs.daily_bronze_ingest(spark, responses, path).count()
    twice = bronze_jobs.daily_bronze_ingest(spark, responses, path).count()
    assert twice == 2 * once

    records, runs = read_table(spark, root, "scraped_records"), read_table(spark, root, "scrape_runs")
    spath = fresh_path(spark, "scraped-twice")
    first = bronze_jobs.retailer_scrape_ingest(spark, records, runs, spath).count()
    assert bronze_jobs.retailer_scrape_ingest(spark, records, runs, spath).count() == 2 * first


def test_failed_runs_append_nothing(spark):
    from shelfline.sources import responses as resp

    responses = read_table(spark, data_root("sf0.01"), "api_responses")
    failed = [r.run_id for r in resp.failed_runs(responses).collect()]
    assert failed
    assert resp.explode_responses(responses).where(F.col("run_id").isin(failed)).count() == 0
    ok_runs = responses.select("run_id").distinct().where(~F.col("run_id").isin(failed)).count()
    assert resp.explode_responses(responses).select("run_id").distinct().count() <= ok_runs
