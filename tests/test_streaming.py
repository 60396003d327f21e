"""Streams: any split of the input, stopped and restarted, gives the batch result."""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from shelfline.schemas import API_RESPONSES, SCRAPE_RUNS, SCRAPED_RECORDS
from shelfline.session import fresh_path
from shelfline.sources import responses as resp
from shelfline.sources.scraped import conform_scraped
from shelfline.sources.tables import read_table
from shelfline.streaming import bronze_stream
from shelfline.streaming.bronze_stream import ingest_responses_stream, ingest_scrapes_stream
from tests.conftest import data_root, rows_of_spark


def split_into_files(df, folder, parts, key):
    """Write ``df`` as ``parts`` Parquet files, later parts holding later-arriving rows."""
    for i in range(parts):
        (df.where(F.abs(F.hash(key)) % parts == i).coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/part{i:02d}"))


def test_response_stream_equals_batch_ingest(spark):
    root = data_root("sf0.01")
    responses = read_table(spark, root, "api_responses")
    staging = tempfile.mkdtemp(prefix="resp-parts-")
    split_into_files(responses, staging, 3, F.col("response_id"))
    work = fresh_path(spark, "resp-stream")
    source = tempfile.mkdtemp(prefix="resp-stream-")
    shutil.copytree(f"{staging}/part00", f"{source}/part00")
    ingest_responses_stream(spark, source + "/*", work)
    for i in (1, 2):
        shutil.copytree(f"{staging}/part{i:02d}", f"{source}/part{i:02d}")
    out = ingest_responses_stream(spark, source + "/*", work)
    assert rows_of_spark(out) == rows_of_spark(resp.listings_from_responses(responses))


def test_scrape_stream_waits_for_missing_runs(spark):
    root = data_root("sf0.01")
    records, runs = read_table(spark, root, "scraped_records"), read_table(spark, root, "scrape_runs")
    staging = tempfile.mkdtemp(prefix="scrape-parts-")
    split_into_files(records, staging, 2, F.col("run_id"))
    source = tempfile.mkdtemp(prefix="scrape-stream-")
    work = fresh_path(spark, "scrape-stream")
    shutil.copytree(f"{staging}/part00", f"{source}/part00")
    partial_runs = runs.where(F.col("run_id") % 2 == 0)
    first = ingest_scrapes_stream(spark, source + "/*", partial_runs, work)
    assert rows_of_spark(first) == rows_of_spark(conform_scraped(
        spark.read.parquet(f"{staging}/part00"), partial_runs))
    # The missing runs arrive without any new record: the waiting ones are released, once.
    for _ in range(2):
        released = ingest_scrapes_stream(spark, source + "/*", runs, work)
        assert rows_of_spark(released) == rows_of_spark(conform_scraped(spark.read.parquet(f"{staging}/part00"), runs))
    shutil.copytree(f"{staging}/part01", f"{source}/part01")
    out = ingest_scrapes_stream(spark, source + "/*", runs, work)
    assert rows_of_spark(out) == rows_of_spark(conform_scraped(records, runs))


def test_run_that_fails_in_a_later_batch_leaves_no_rows(spark):
    responses = read_table(spark, data_root("sf0.01"), "api_responses")
    run = responses.where("endpoint = 'search' and status = 200").first()
    alone = responses.where(F.col("run_id") == run.run_id).where("status < 400")
    source, work = tempfile.mkdtemp(prefix="late-failure-"), fresh_path(spark, "late-failure")
    alone.coalesce(1).write.parquet(f"{source}/a")
    assert ingest_responses_stream(spark, source + "/*", work).count() > 0
    alone.limit(1).withColumn("status", F.lit(401)).coalesce(1).write.parquet(f"{source}/b")
    assert ingest_responses_stream(spark, source + "/*", work).count() == 0


def stopped_then_resumed(monkeypatch, module, step, run, source, first, later):
    """Run a stream over the files ``first``, stop it before it notes its progress, and run it again with ``later``.

    Returns the table and how often ``step`` was called in each run.
    """
    calls, take_up, work_of = [], module.take_up, getattr(module, step)
    monkeypatch.setattr(module, step, lambda *a, **k: calls.append(1) or work_of(*a, **k))

    def stop(*_):
        raise KeyboardInterrupt

    for i, rows in enumerate(first):
        rows.coalesce(1).write.parquet(f"{source}/a{i}")
    monkeypatch.setattr(module, "take_up", stop)
    with pytest.raises(KeyboardInterrupt):
        run()
    before = len(calls)
    for i, rows in enumerate(later):
        rows.coalesce(1).write.parquet(f"{source}/b{i}")
    monkeypatch.setattr(module, "take_up", take_up)
    out = run()
    return out, before, len(calls) - before


def test_bronze_dates_are_rebuilt_once_for_many_files(spark, monkeypatch):
    # Responses made up for the test: two runs, each split over all files. An early response comes last and moves run 1 to the day before.
    def response(i, run, at):
        return i, run, "search", "01", "milk", None, 200, f'{{"data": [{{"productId": "{i}"}}]}}', at

    files = [[response(10 * i + run, run, dt.datetime(2025, 3, run + 1, i + 1)) for run in (1, 2)] for i in range(4)]
    files.append([response(99, 1, dt.datetime(2025, 3, 1, 23))])
    files = [spark.createDataFrame(rows, API_RESPONSES) for rows in files]
    source, work = tempfile.mkdtemp(prefix="many-responses-"), fresh_path(spark, "many-responses")
    out, *calls = stopped_then_resumed(monkeypatch, bronze_stream, "write_dates", lambda: ingest_responses_stream(
        spark, source + "/*", work), source, files[:3], files[3:4])
    assert calls == [1, 1] and out.count() == 8
    files[4].coalesce(1).write.parquet(f"{source}/c")
    moved = ingest_responses_stream(spark, source + "/*", work)
    assert {(r.snapshot_date.day, r.ingestion_ts.hour) for r in moved.collect()} == {(1, 23), (3, 1)}
    assert rows_of_spark(moved) == rows_of_spark(resp.listings_from_responses(reduce(DataFrame.unionAll, files)))


def test_scrapes_are_conformed_once_for_many_files(spark, monkeypatch):
    # Records made up for the test; run 3 is not known.
    files = [spark.createDataFrame([(run, "shop", "00001", None, "milk", f"milk {i}", "1.00", None, None, None) for run in (1, 2, 3)],
                                   SCRAPED_RECORDS) for i in range(5)]
    runs = spark.createDataFrame([(run, "shop", "00001", f"k{run}", dt.datetime(2025, 3, run), "ok") for run in (1, 2)], SCRAPE_RUNS)
    source, work = tempfile.mkdtemp(prefix="many-scrapes-"), fresh_path(spark, "many-scrapes")
    out, *calls = stopped_then_resumed(monkeypatch, bronze_stream, "conform_scraped", lambda: ingest_scrapes_stream(
        spark, source + "/*", runs, work), source, files[:3], files[3:])
    # The second run also looks for waiting records whose run has come.
    assert calls == [1, 2]
    assert rows_of_spark(out) == rows_of_spark(conform_scraped(reduce(DataFrame.unionAll, files), runs)) and out.count() == 10
