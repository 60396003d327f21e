"""Landed product-API responses: runs, search hits and product details.

A collection run is the set of responses sharing ``run_id``. Its run time is
the least ``fetched_at`` of the run and its snapshot date that time's UTC day;
a run holding any 4xx status failed and lands nothing. Run state is an
aggregate with one row per run (combined map-side), joined back to the
responses, so a run holding a large share of the rows is never gathered into
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import token_norm, utc_date
from shelfline.schemas import LISTING_COLUMNS, PRODUCT
from shelfline.session import staged

SEARCH = "search"
DETAILS = "details"
# Hits per search request the daily collection keeps.
LISTING_HITS = 25
ORGANIC_CLAIM = r"\b(?:100% organic|made with organic|organic)\b"

_SEARCH_BODY = "struct<data: array<string>>"


def is_client_error(status: Column | str) -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return s.between(400, 499)


def run_clock(responses: DataFrame) -> DataFrame:
    """One row per run: ``run_ts``, ``snapshot_date``, ``failed`` and ``client_status``."""
    return responses.groupBy("run_id").agg(
        F.min("fetched_at").alias("run_ts"),
        F.max(is_client_error("status")).alias("failed"),
        F.min(F.when(is_client_error("status"), F.col("status"))).alias("client_status"),
    ).withColumn("snapshot_date", utc_date("run_ts"))


def run_table(responses: DataFrame) -> DataFrame:
    """``run_clock`` written once to the work folder."""
    return staged(run_clock(responses), "runs")


def failed_runs(responses: DataFrame) -> DataFrame:
    """Side output: runs that hold a 4xx response, with their (least) 4xx status."""
    return run_clock(responses).where("failed").select(
        "run_id", "run_ts", "snapshot_date", F.col("client_status").alias("status"))


def with_runs(responses: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Responses of runs that did not fail, with the run's time and snapshot date.

    The run table (one row per run) is computed from three narrow columns and
    written once. Spark broadcasts it by its size, so response bodies are not shuffled.
    """
    runs = run_table(responses) if runs is None else runs
    good = runs.where(~F.col("failed")).select("run_id", "run_ts", "snapshot_date")
    return responses.join(good, "run_id", "inner")


def explode_responses(responses: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """One row per product hit of each search response of a run that did not fail.

    Responses with status 500 or more, a body without a ``data`` array, or an
    empty one give no rows. ``position`` is the zero-based rank in ``data`` and
    ``product_json`` the element's JSON text as received. A response landed
    twice yields its hits twice. Carries ``status``, ``run_ts`` and
    ``snapshot_date`` besides the response columns.
    """
    search = responses.where((F.col("endpoint") == SEARCH) & (F.col("status") < 500))
    search = with_runs(search, runs if runs is not None else run_table(responses))
    data = F.from_json("body", _SEARCH_BODY).getField("data")
    return search.select(
        "response_id", "run_id", "location_id", "search_term", "fetched_at", "status",
        "run_ts", "snapshot_date",
        F.posexplode(data).alias("position", "product_json"),
    ).withColumn("position", F.col("position").cast("int"))


def top_hits(hits: DataFrame, n: int) -> DataFrame:
    """The first ``n`` hits of each request, in the source's rank order."""
    return hits.where(F.col("position") < n)


def product_fields(product: Column) -> list[Column]:
    """Bronze columns of a parsed product (``PRODUCT``); missing parts give NULL."""
    item = F.get(product.getField("items"), 0)
    nutrition = F.get(product.getField("nutritionInformation"), 0)
    return [
        product.getField("productId").alias("product_id"),
        product.getField("upc").alias("upc"),
        product.getField("brand").alias("brand"),
        F.concat_ws(",", product.getField("categories")).alias("categories"),
        product.getField("countryOrigin").alias("country_of_origin"),
        product.getField("description").alias("description"),
        product.getField("receiptDescription").alias("receipt_description"),
        product.getField("snapEligible").alias("snap_eligible"),
        item.getField("price").getField("regular").alias("price"),
        item.getField("size").alias("size"),
        item.getField("soldBy").alias("sold_by"),
        product.getField("itemInformation").getField("grossWeight").alias("gross_weight"),
        product.getField("itemInformation").getField("netWeight").alias("net_weight"),
        product.getField("temperature").getField("indicator").alias("temperature"),
        nutrition.getField("ingredientStatement").alias("ingredient_statement"),
    ]


def flatten_listings(hits: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Exploded hits to the 20 bronze listing columns, stamped with the run's date and time.

    The product JSON is parsed once; ``raw`` keeps it as received. ``keep``
    names extra hit columns to carry after the 20.
    """
    keep = keep or []
    parsed = hits.withColumn("_p", F.from_json("product_json", PRODUCT))
    return parsed.select(
        "snapshot_date", "search_term", "location_id", *product_fields(F.col("_p")),
        F.col("product_json").alias("raw"), F.col("run_ts").alias("ingestion_ts"), *keep,
    ).select(*LISTING_COLUMNS, *keep)


def listings_from_responses(responses: DataFrame, hits_per_search: int = LISTING_HITS) -> DataFrame:
    """Bronze listing rows of all landed search responses: the first hits of each, flattened."""
    return flatten_listings(top_hits(explode_responses(responses), hits_per_search))


def product_master(responses: DataFrame) -> DataFrame:
    """Every product that a run saw, once per run, as its last details response describes it or else its last search hit.

    ``source`` tells which of the two. ``search_term`` is that of the last hit. ``organic_claim`` is the claim as worded in the
    description, ``non_gmo`` whether description or ingredients make that claim. Failed runs have no products.
    """
    runs = run_table(responses)
    hits = explode_responses(responses, runs).select(
        "run_id", "run_ts", "response_id", (-F.col("position")).alias("place"), F.lit(False).alias("detailed"), "search_term", "product_json")
    answered = with_runs(responses.where((F.col("endpoint") == DETAILS) & (F.col("status") == 200)), runs)
    details = answered.select(
        "run_id", "run_ts", "response_id", F.lit(0).alias("place"), F.lit(True).alias("detailed"), F.lit(None).cast("string").alias("search_term"),
        F.from_json("body", "struct<data: string>").getField("data").alias("product_json")).where(F.ltrim("product_json").startswith("{"))
    seen = hits.unionByName(details).withColumn("id", F.get_json_object("product_json", "$.productId")).where("id is not null")
    last = seen.groupBy("run_id", "run_ts", "id").agg(
        F.max(F.struct("detailed", "response_id", "place", "product_json")).alias("record"),
        F.max(F.when(~F.col("detailed"), F.struct("response_id", "place", "search_term"))).alias("hit"))
    parsed = last.withColumn("product", F.from_json("record.product_json", PRODUCT))
    fields = parsed.select("run_id", "run_ts", "record", "hit", "product", *product_fields(F.col("product")))
    claims = token_norm(F.concat_ws(" ", "description", "ingredient_statement"))
    return fields.select(
        "run_id", F.col("run_ts").alias("ingestion_ts"), F.when(F.col("record.detailed"), DETAILS).otherwise(SEARCH).alias("source"),
        "hit.search_term", "product_id", "upc", "brand", "description", F.col("product.categories").alias("categories"), "size", "temperature",
        F.nullif(F.regexp_extract(F.lower("description"), ORGANIC_CLAIM, 0), F.lit("")).alias("organic_claim"),
        claims.rlike(r"\bnon gmo\b").alias("non_gmo"), "snap_eligible", F.col("record.product_json").alias("raw"))


def effective_price(details: DataFrame) -> DataFrame:
    """Price of each product-details response: regular price, else the promo price.

    The first item's regular price when present and not zero, otherwise that
    item's promo price as given. NULL when the status is not 200, the body is
    empty or malformed, there are no items, or the price is JSON null.
    """
    body = F.from_json("body", "struct<data: struct<items: array<struct<price: "
                               "struct<regular: double, promo: double>>>>>")
    price = F.get(body.getField("data").getField("items"), 0).getField("price")
    regular, promo = price.getField("regular"), price.getField("promo")
    value = F.when(regular.isNotNull() & (regular != 0), regular).otherwise(promo)
    return details.withColumn("price", F.when(F.col("status") == 200, value))
