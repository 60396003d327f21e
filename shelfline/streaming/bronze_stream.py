"""Streaming ingest of landed search responses and scraped records.

Both streams are restartable and exactly-once in effect: every micro-batch
lands in partitions named by its batch id with overwrite, so a batch
replayed after a stop rewrites the same files instead of adding rows. The tables are
brought up to date once all that is available has landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.functions.text import utc_date
from shelfline.schemas import API_RESPONSES, LISTINGS, SCRAPED_LISTINGS, SCRAPED_RECORDS
from shelfline.session import staged
from shelfline.sources.responses import (
    LISTING_HITS,
    explode_responses,
    flatten_listings,
    run_clock,
    top_hits,
)
from shelfline.sources.scraped import conform_scraped
from shelfline.sources.sinks import write_dates
from shelfline.sources.tables import read_parquet_table, read_parquet_table_or_empty
from shelfline.streaming.landing import BATCH_ID, BATCHES, land_batch, land_stream, last_batch, take_up, taken_up

RESPONSES_LANDED = T.StructType(API_RESPONSES.fields + [T.StructField("fetched_day", T.DateType()), BATCH_ID])
RUN_STATE = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("run_ts", T.TimestampType()),
    T.StructField("failed", T.BooleanType()), T.StructField("client_status", T.IntegerType()),
    T.StructField("snapshot_date", T.DateType()), T.StructField("last_day", T.DateType()),
])
BRONZE_OUT = T.StructType(LISTINGS.fields)
BRONZE_WITH_RUN = T.StructType(LISTINGS.fields + [T.StructField("run_id", T.LongType())])
RUN_STATE_VERSIONS = T.StructType(RUN_STATE.fields + [BATCH_ID])


def run_states(spark: SparkSession, work: str, upto: int | None = None) -> DataFrame:
    """The latest version of every run; each update adds a version of the runs it touched."""
    versions = read_parquet_table_or_empty(spark, f"{work}/runs", RUN_STATE_VERSIONS)
    if upto is not None:
        versions = versions.where(F.col("batch_id") <= upto)
    latest = versions.groupBy("run_id").agg(F.max_by(F.struct(*RUN_STATE.fieldNames()), "batch_id").alias("run"))
    return latest.select("run.*")


def update_runs(spark: SparkSession, new: DataFrame, work: str, since: int, upto: int) -> DataFrame:
    """Add a version of the runs that have ``new`` responses, and return it with each run's former date.

    A run may be split across batches: its time is the least ``fetched_at`` and it fails if any part does,
    so the new part is merged with the version before and older responses are not read again.
    """
    parts = run_clock(new).join(new.groupBy("run_id").agg(F.max("fetched_day").alias("last_day")), "run_id")
    before = run_states(spark, work, since).select(
        "run_id", *[F.col(c).alias(f"old_{c}") for c in RUN_STATE.fieldNames() if c != "run_id"])
    merged = parts.join(before, "run_id", "left").select(
        "run_id", F.least("run_ts", "old_run_ts").alias("run_ts"), F.greatest("failed", "old_failed").alias("failed"),
        F.least("client_status", "old_client_status").alias("client_status"),
        F.least("snapshot_date", "old_snapshot_date").alias("snapshot_date"),
        F.greatest("last_day", "old_last_day").alias("last_day"), F.col("old_snapshot_date").alias("old_date"))
    path = f"{work}/runs/batch_id={upto}"
    merged.write.mode("overwrite").parquet(path)
    return read_parquet_table(spark, path, T.StructType(RUN_STATE.fields + [T.StructField("old_date", T.DateType())]))


def ingest_landed_responses(spark: SparkSession, landed_path: str, work: str) -> None:
    """Rebuild bronze for every date that the runs of newly landed responses touch.

    Bronze dates touched (old and new dates of those runs) are rebuilt from the
    landed responses of all runs on those dates. Bronze rows keep their run id,
    and reads keep only rows on their run's current date, so a run that moved
    to another date leaves nothing behind.
    """
    landed = read_parquet_table_or_empty(spark, landed_path, RESPONSES_LANDED)
    since = taken_up(spark, work)
    new = landed.where(F.col("batch_id") > since)
    upto = last_batch(new)
    if upto < 0:
        return
    touched = update_runs(spark, new, work, since, upto)
    # Distinct dates: bounded by the calendar, not by rows or runs.
    dates = [r[0] for r in touched.select("snapshot_date").union(touched.select("old_date")).distinct().collect()]
    day_runs = staged(run_states(spark, work, upto).where(F.col("snapshot_date").isin(dates)), "day-runs")
    # Responses landed by day, so only the days of these runs are read.
    first, last = day_runs.agg(F.min("snapshot_date"), F.max("last_day")).first()
    responses = landed.where(F.col("fetched_day").between(F.lit(first), F.lit(last)) | F.col("fetched_day").isNull())
    write_dates(listings_with_run(responses, day_runs), f"{work}/bronze", ["location_id", "search_term", "product_id"])
    take_up(spark, work, upto)


def listings_with_run(responses: DataFrame, state: DataFrame) -> DataFrame:
    """Bronze rows of landed responses plus ``run_id``, run times from the run-state table."""
    hits = top_hits(explode_responses(responses, state), LISTING_HITS)
    return flatten_listings(hits, keep=["run_id"])


def current_bronze(spark: SparkSession, work: str) -> DataFrame:
    """The stream's bronze table, 20 columns: rows on their run's current date, of runs that did not fail.

    A run may fail or move to another date after its rows were written; the run table decides.
    """
    rows = read_parquet_table_or_empty(spark, f"{work}/bronze", BRONZE_WITH_RUN)
    good = run_states(spark, work).where(~F.col("failed")).select("run_id", "snapshot_date")
    return rows.join(good, ["run_id", "snapshot_date"], "left_semi").select(*BRONZE_OUT.fieldNames())


def ingest_responses_stream(spark: SparkSession, source: str, work: str,
                            files_per_batch: int = 1, checkpoint: str | None = None) -> DataFrame:
    """Ingest landed responses (Parquet files under ``source``) into bronze; return the table."""
    stream = (spark.readStream.schema(API_RESPONSES).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source))
    landed_path = f"{work}/responses"
    land_stream(stream.withColumn("fetched_day", utc_date("fetched_at")), landed_path, checkpoint or f"{work}/checkpoint", "fetched_day")
    ingest_landed_responses(spark, landed_path, work)
    return current_bronze(spark, work)


SCRAPED_LANDED = T.StructType(SCRAPED_LISTINGS.fields + [BATCH_ID])
PENDING = T.StructType(SCRAPED_RECORDS.fields)
RECORDS_LANDED = T.StructType(SCRAPED_RECORDS.fields + [BATCH_ID])


def conform_landed(spark: SparkSession, runs: DataFrame, landed_path: str, work: str) -> None:
    """Conform newly landed scraped records; records whose run is not known yet wait.

    Waiting records are kept in a pending table named by the last batch and retried with
    the next records or the next start of the stream, so none is dropped.
    """
    since = taken_up(spark, work)
    new = read_parquet_table_or_empty(spark, landed_path, RECORDS_LANDED).where(F.col("batch_id") > since)
    upto = last_batch(new)
    if upto < 0:
        return
    waiting = read_parquet_table_or_empty(spark, f"{work}/pending/batch_id={since}", PENDING)
    records = new.select(*PENDING.fieldNames()).unionByName(waiting)
    land_batch(conform_scraped(records, runs), upto, f"{work}/scraped")
    records.join(runs.select("run_id"), "run_id", "left_anti").write.mode("overwrite").parquet(f"{work}/pending/batch_id={upto}")
    take_up(spark, work, upto)


def release_waiting(spark: SparkSession, runs: DataFrame, work: str) -> DataFrame:
    """Conformed records that waited after the last batch and whose run has come since.

    They belong to that batch only: the next one takes the same waiting records
    itself, so none is there twice.
    """
    pending = f"{work}/pending/batch_id={taken_up(spark, work)}"
    return conform_scraped(read_parquet_table_or_empty(spark, pending, PENDING), runs)


def ingest_scrapes_stream(spark: SparkSession, source: str, runs: DataFrame, work: str,
                          files_per_batch: int = 1, checkpoint: str | None = None) -> DataFrame:
    """Conform scraped records as they land and append them; return the scraped listings table."""
    stream = (spark.readStream.schema(SCRAPED_RECORDS).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source))
    landed_path = f"{work}/records"
    land_stream(stream, landed_path, checkpoint or f"{work}/checkpoint")
    conform_landed(spark, runs, landed_path, work)
    # An update that was stopped half way is made again under a later batch, so only finished ones count.
    finished = read_parquet_table_or_empty(spark, f"{work}/batches", BATCHES).select("batch_id")
    table = read_parquet_table_or_empty(spark, f"{work}/scraped", SCRAPED_LANDED).join(finished, "batch_id", "left_semi")
    released = staged(release_waiting(spark, runs, work), "released")
    return table.select(*SCRAPED_LISTINGS.fieldNames()).unionByName(released)
