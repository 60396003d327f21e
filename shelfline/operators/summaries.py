"""Run summaries and collection gap reports.

All are grouped aggregates that combine map-side before the shuffle, so a
run, store or key holding a large share of the rows is reduced per task
before it is exchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.text import key_norm, utc_date
from shelfline.schemas import LISTING_COLUMNS, SILVER_KEYS
from shelfline.sources.responses import SEARCH, is_client_error, run_clock


def ingest_summary(responses: DataFrame) -> DataFrame:
    """Per collection run of search responses: responses, errors, hits landed, stores and terms.

    Hits are the lengths of the ``data`` arrays of responses below status 500,
    counted without parsing the products (no explode), zero for a failed run.
    """
    search = responses.where(F.col("endpoint") == SEARCH)
    data_length = F.json_array_length(F.get_json_object("body", "$.data"))
    n_hits = F.when(F.col("status") < 500, F.coalesce(data_length, F.lit(0))).otherwise(F.lit(0))
    per_run = search.groupBy("run_id").agg(
        F.count("*").alias("responses"),
        F.count_if(F.col("status") >= 500).alias("server_errors"),
        F.count_if(is_client_error("status")).alias("client_errors"),
        F.sum(F.greatest(n_hits, F.lit(0))).cast("bigint").alias("raw_hits"),
        F.count_distinct("location_id").alias("stores"),
        F.count_distinct("search_term").alias("terms"),
    )
    failed = run_clock(responses).select("run_id", "failed")
    j = per_run.join(failed, "run_id", "left")
    hits = F.when(F.col("failed"), F.lit(0).cast("bigint")).otherwise(F.col("raw_hits"))
    return j.select(
        "run_id", "responses", "server_errors", "client_errors", hits.alias("hits"),
        "stores", "terms", (F.col("client_errors") > 0).alias("failed"),
        ((hits == 0) & ~(F.col("client_errors") > 0)).alias("empty"))


def scrape_summary(runs: DataFrame, records: DataFrame) -> DataFrame:
    """Per scrape run: records landed, distinct queries, priced records, and whether it was empty."""
    per_run = records.groupBy("run_id").agg(
        F.count("*").alias("records"),
        F.count_distinct("query").alias("queries"),
        F.count_if(F.col("price").isNotNull() & (F.col("price") != "")).alias("priced"))
    j = runs.select("run_id", "retailer", "zipcode", "status").join(per_run, "run_id", "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "run_id", "retailer", "zipcode", "status",
        *[F.coalesce(c, zero).alias(c) for c in ["records", "queries", "priced"]],
        (F.coalesce("records", zero) == 0).alias("empty"))


def pending_collections(targets: DataFrame, runs: DataFrame, start: dt.date | str,
                        end: dt.date | str) -> DataFrame:
    """Retailer-zipcode pairs with no scrape run on each UTC day from ``start`` to ``end``.

    ``run_key`` is ``retailer_zipcode_YYYY-MM-DD``. Days come from a generated
    sequence, not a join; ran pairs are removed with an anti-join.
    """
    pairs = targets.select("retailer", F.explode("zipcodes").alias("zipcode")).distinct()
    days = F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))
    grid = pairs.select("retailer", "zipcode", F.explode(days).alias("day"))
    ran = runs.select("retailer", "zipcode", utc_date("started_at").alias("day")).distinct()
    todo = grid.join(ran, ["retailer", "zipcode", "day"], "left_anti")
    return todo.select(
        "day", "retailer", "zipcode",
        F.concat_ws("_", "retailer", "zipcode", F.date_format("day", "yyyy-MM-dd")).alias("run_key"))


def store_term_gaps(listings: DataFrame, grid: DataFrame) -> DataFrame:
    """(day, store, term) searches of the request grid that returned no listing on a collected day.

    The collected days are folded into one array by a scalar subquery (bounded
    by the calendar) and exploded per grid row; found searches are removed by
    an anti-join on the exact stored term.
    """
    days = listings.select(F.sort_array(F.collect_set("snapshot_date")).alias("d")).scalar()
    wanted = grid.select(F.explode(days).alias("snapshot_date"), "location_id", "search_term")
    found = listings.select("snapshot_date", "location_id", "search_term").distinct()
    return wanted.join(found, ["snapshot_date", "location_id", "search_term"], "left_anti")


def row_digest(columns: list[str]) -> list[F.Column]:
    """Columns standing in for a whole row: a 64-bit and a 32-bit hash of its values and
    a mask of which values are NULL (hashes skip NULLs, so the mask keeps them apart).
    Two different rows of one key group collide with odds of about 2^-96.
    """
    mask = F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in columns])
    return [F.xxhash64(*columns).alias("_h64"), F.hash(*columns).alias("_h32"), mask.alias("_nulls")]


def bronze_duplicate_keys(listings: DataFrame) -> DataFrame:
    """Silver keys held more than once in bronze: rows, distinct runs, and exact copies.

    Distinct rows are counted by a digest of all 20 columns, so the shuffle
    carries the keys and a few bytes per row instead of whole rows with their
    payloads; counts combine map-side in both steps.
    """
    per_row = listings.groupBy(*SILVER_KEYS, "ingestion_ts", *row_digest(LISTING_COLUMNS)).agg(
        F.count("*").alias("n"))
    per_key = per_row.groupBy(*SILVER_KEYS).agg(
        F.sum("n").alias("rows"),
        F.count_distinct("ingestion_ts").alias("runs"),
        F.count("*").alias("distinct_rows"))
    return per_key.where(F.col("rows") > 1).select(
        *SILVER_KEYS, "rows", "runs", (F.col("rows") - F.col("distinct_rows")).alias("exact_copies"))


def match_rate_by_term(scored: DataFrame, silver: DataFrame) -> DataFrame:
    """Per day and key-normalised term: rows joined, rows kept, silver rows, keep rate."""
    joined = scored.groupBy("snapshot_date", "search_term_norm").agg(
        F.count("*").alias("joined"), F.count_if("kept").alias("kept"))
    out = silver.groupBy("snapshot_date", key_norm("search_term").alias("search_term_norm")).agg(
        F.count("*").alias("silver_rows"))
    j = joined.join(out, ["snapshot_date", "search_term_norm"], "left")
    return j.select(
        "snapshot_date", "search_term_norm", "joined", "kept",
        F.coalesce("silver_rows", F.lit(0).cast("bigint")).alias("silver_rows"),
        (F.col("kept").cast("double") / F.col("joined")).alias("keep_rate"))


def price_history(silver: DataFrame) -> DataFrame:
    """Daily price per (store, product) from silver, with the change since the previous observed day.

    A product listed under several terms on one day has one price per run; the
    newest run's price is taken (then the greatest price, for a total order).
    The day-over-day window is partitioned by store and product, so a group
    holds at most one row per calendar day.
    """
    daily = (silver.where(F.col("product_id").isNotNull())
             .groupBy("snapshot_date", "location_id", "product_id")
             .agg(F.max_by("price", F.struct("ingestion_ts", "price")).alias("price")))
    w = Window.partitionBy("location_id", "product_id").orderBy("snapshot_date")
    prev_price, prev_date = F.lag("price").over(w), F.lag("snapshot_date").over(w)
    return daily.select(
        "snapshot_date", "location_id", "product_id", "price",
        prev_date.alias("previous_date"), prev_price.alias("previous_price"),
        (F.col("price") - prev_price).alias("price_change"))
