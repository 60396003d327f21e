"""Bronze jobs: daily collection, retailer scrapes and basket snapshots, appended to tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfline.functions.text import utc_date
from shelfline.operators import basket
from shelfline.operators.summaries import scrape_summary
from shelfline.schemas import (
    BASKET_SNAPSHOT,
    LISTINGS,
    LISTINGS_REQUIRED,
    PRODUCT_MASTER,
    SCRAPED_LISTINGS,
    SPEC_LISTINGS,
    STORE_SNAPSHOTS,
)
from shelfline.session import staged
from shelfline.sources.responses import explode_responses, failed_runs, listings_from_responses, product_master
from shelfline.sources.scraped import conform_scraped
from shelfline.sources.sinks import append_table, write_jsonl_by_day
from shelfline.sources.tables import read_parquet_table

log = logging.getLogger(__name__)

BRONZE_CLUSTER = ["location_id", "search_term", "product_id"]
SCRAPED_CLUSTER = ["site", "category"]


class EmptyRun(RuntimeError):
    """A job that must land rows landed none; nothing was written."""


def append_bronze(df: DataFrame, path: str) -> None:
    """Schema-checked append of bronze listing rows, partitioned by ``snapshot_date``.

    A NULL ``snapshot_date``, ``location_id`` or ``ingestion_ts`` fails the whole
    write and leaves the table as it was.
    """
    append_table(df, path, LISTINGS, LISTINGS_REQUIRED, cluster_by=BRONZE_CLUSTER)


def daily_bronze_ingest(spark: SparkSession, responses: DataFrame, bronze_path: str) -> DataFrame:
    """Landed search responses to flattened bronze listings, appended to the bronze table.

    Failed runs (any 4xx) are logged and append nothing. Returns the table read back.
    """
    for r in failed_runs(responses).collect():  # one row per failed run, not per response
        log.warning("run %s failed with status %s; nothing appended", r.run_id, r.status)
    append_bronze(listings_from_responses(responses), bronze_path)
    return read_parquet_table(spark, bronze_path, LISTINGS)


def product_master_ingest(spark: SparkSession, responses: DataFrame, path: str) -> DataFrame:
    """Append the products that each run saw to the product master table, partitioned by the UTC day of the run; the table read back.

    A product without run, run time, source, id or record fails the whole write and leaves the table as it was.
    """
    products = product_master(responses).withColumn("ingestion_date", utc_date("ingestion_ts"))
    append_table(products, path, PRODUCT_MASTER, ["run_id", "ingestion_ts", "source", "product_id", "raw", "ingestion_date"],
                 "ingestion_date", ["run_id", "product_id"])
    return read_parquet_table(spark, path, PRODUCT_MASTER)


def store_location_snapshots(spark: SparkSession, stores: DataFrame, path: str) -> DataFrame:
    """Append store location snapshots to a table partitioned by their UTC day; the table read back.

    A NULL in a required column or a column of another type fails the whole
    write and leaves the table as it was.
    """
    rows = stores.withColumn("snapshot_date", utc_date("snapshot_ts")).select(*STORE_SNAPSHOTS.fieldNames())
    append_table(rows, path, STORE_SNAPSHOTS, ["snapshot_date", "snapshot_ts", "location_id", "raw_payload", "source"],
                 cluster_by=["location_id"])
    return read_parquet_table(spark, path, STORE_SNAPSHOTS)


def retailer_scrape_ingest(spark: SparkSession, records: DataFrame, runs: DataFrame,
                           path: str) -> DataFrame:
    """Conform every site's scraped records and append them to the scraped listings table.

    Runs without records only warn. Partitioned by ``snapshot_date``, clustered
    by site and category. Returns the table read back.
    """
    for r in scrape_summary(runs, records).where("empty").collect():  # empty runs only
        log.warning("scrape run %s (%s %s) landed no records", r.run_id, r.retailer, r.zipcode)
    append_table(conform_scraped(records, runs), path, SCRAPED_LISTINGS, ["snapshot_date"],
                 cluster_by=SCRAPED_CLUSTER)
    return read_parquet_table(spark, path, SCRAPED_LISTINGS)


def basket_spec_snapshot(spark: SparkSession, responses: DataFrame, specs: DataFrame,
                         path: str) -> tuple[DataFrame, DataFrame]:
    """Spec-check basket search hits and append the accepted ones.

    Fails without writing when no candidate is accepted. Returns the table read
    back and the per-run counts (inserted, rejected, stores, terms).
    """
    candidates = staged(basket.spec_candidates(explode_responses(responses), specs), "spec-candidates")
    summary = basket.spec_ingest_summary(candidates)
    totals = summary.agg({"inserted": "sum", "rejected": "sum"}).collect()[0]
    inserted = totals[0] or 0
    if inserted == 0:
        raise EmptyRun("basket spec run accepted no candidate")
    log.info("basket spec run: %s inserted, %s rejected", inserted, totals[1])
    append_table(basket.filter_by_spec(candidates), path, SPEC_LISTINGS, ["snapshot_date"],
                 cluster_by=["location_id", "search_term"])
    return read_parquet_table(spark, path, SPEC_LISTINGS), summary


def basket_price_snapshot(spark: SparkSession, responses: DataFrame, specs: DataFrame,
                          path: str, jsonl_root: str | None = None) -> DataFrame:
    """Price one top hit per basket item, store and run; append to the snapshot table.

    Also appends the rows as JSON lines per snapshot day when ``jsonl_root`` is
    given. An empty run fails without writing.
    """
    snap = staged(basket.with_snapshot_day(basket.basket_price_snapshot(responses, specs)), "basket-snapshot")
    if snap.isEmpty():
        raise EmptyRun("basket price run produced no snapshot")
    snap.write.mode("append").partitionBy("snapshot_day").parquet(path)
    if jsonl_root:
        write_jsonl_by_day(snap, jsonl_root)
    return read_parquet_table(spark, path, BASKET_SNAPSHOT)
