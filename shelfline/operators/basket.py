"""Basket snapshots: spec-checked search hits and one priced top hit per basket item.

The basket spec table is configuration (one row per basket item) and is
broadcast when within bound; hits are never shuffled to meet it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.text import temperature_class, token_norm, utc_date
from shelfline.schemas import BASKET_SNAPSHOT, PRODUCT, SPEC_LISTINGS
from shelfline.session import staged
from shelfline.sources.responses import (
    DETAILS,
    effective_price,
    explode_responses,
    run_table,
    top_hits,
    with_runs,
)

# Hits per spec search the basket job checks.
SPEC_HITS = 10


def spec_candidates(hits: DataFrame, specs: DataFrame, n: int = SPEC_HITS) -> DataFrame:
    """One row per hit (first ``n`` of each status-200 search) and spec of the same exact term.

    Adds the parsed product ``_p``, its ``temperature_class`` and the three
    test results ``category_ok``, ``temperature_ok`` and ``snap_ok``.
    """
    ok = top_hits(hits.where(F.col("status") == 200), n)
    spec_side = specs.select(
        "search_term", "canonical_product_id", "expected_category", "expected_temperature",
        F.col("snap_eligible").alias("spec_snap"))
    c = ok.join(staged(spec_side, "specs"), "search_term", "inner")
    c = c.withColumn("_p", F.from_json("product_json", PRODUCT))
    cls = temperature_class(F.col("_p.temperature.indicator"))
    want = token_norm("expected_category")
    return (c.withColumn("temperature_class", cls)
            .withColumn("category_ok", F.coalesce(
                F.exists(F.col("_p.categories"), lambda x: token_norm(x) == want), F.lit(False)))
            .withColumn("temperature_ok", F.coalesce(cls == F.col("expected_temperature"), F.lit(False)))
            .withColumn("snap_ok", F.col("_p.snapEligible").eqNullSafe(F.col("spec_snap")))
            .withColumn("accepted", F.col("category_ok") & F.col("temperature_ok") & F.col("snap_ok")))


def filter_by_spec(candidates: DataFrame) -> DataFrame:
    """Accepted candidates in the 17-column spec-checked listing schema."""
    p = F.col("_p")
    item = F.get(p.getField("items"), 0)
    nutrition = F.get(p.getField("nutritionInformation"), 0)
    return candidates.where("accepted").select(
        "snapshot_date", "search_term", "location_id",
        p.getField("brand").alias("brand"),
        p.getField("categories").alias("categories"),
        p.getField("countryOrigin").alias("country_of_origin"),
        p.getField("description").alias("description"),
        p.getField("snapEligible").alias("snap_eligible"),
        p.getField("receiptDescription").alias("receipt_description"),
        item.getField("price").getField("regular").alias("price"),
        item.getField("size").alias("size"),
        item.getField("soldBy").alias("sold_by"),
        p.getField("itemInformation").getField("grossWeight").alias("gross_weight"),
        p.getField("itemInformation").getField("netWeight").alias("net_weight"),
        F.col("temperature_class").alias("temperature"),
        nutrition.getField("ingredientStatement").alias("ingredient_statement"),
        p.getField("productId").alias("raw_product_id"),
    ).select(*[f.name for f in SPEC_LISTINGS.fields])


def spec_rejections(candidates: DataFrame) -> DataFrame:
    """Rejected candidates with the first failing test: category, temperature, then snap."""
    reason = (F.when(~F.col("category_ok"), F.lit("category"))
              .when(~F.col("temperature_ok"), F.lit("temperature"))
              .otherwise(F.lit("snap")))
    return candidates.where(~F.col("accepted")).select(
        "response_id", "search_term", "location_id", "position",
        F.col("_p.productId").alias("raw_product_id"), reason.alias("reason"))


def spec_ingest_summary(candidates: DataFrame) -> DataFrame:
    """Per run with candidates: counts of candidates, accepted, rejected, stores, terms, requests."""
    g = candidates.groupBy("run_id").agg(
        F.count("*").alias("candidates"),
        F.count_if("accepted").alias("inserted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        F.count_distinct("location_id").alias("stores"),
        F.count_distinct("search_term").alias("terms"),
        F.count_distinct("response_id").alias("requests"),
    )
    return g.withColumn("candidates_per_request",
                        F.col("candidates").cast("double") / F.col("requests"))


def basket_price_snapshot(responses: DataFrame, specs: DataFrame) -> DataFrame:
    """One priced top hit per (run, store, basket item).

    The hit at position 0 of a status-200 search for the item's exact term in
    a run that did not fail (a response landed twice counts once; of several
    responses the greatest ``response_id`` wins). The price comes from the
    greatest status-200 details response of the same run, store and product
    (NULL when none); ``raw_details`` is that response's body.
    """
    # A response landed twice is an exact copy: the min/max run aggregates and the
    # max_by picks below give the same result with or without it, so the
    # (large) response table is never shuffled just to drop copies.
    runs = run_table(responses)
    hits = explode_responses(responses, runs).where(
        (F.col("position") == 0) & (F.col("status") == 200))
    spec_side = specs.select("canonical_product_id", "search_term")
    items = hits.join(staged(spec_side, "specs"), "search_term", "inner")
    product = F.from_json("product_json", PRODUCT)
    items = items.select(
        "run_id", "location_id", "canonical_product_id", "search_term", "response_id",
        F.col("run_ts").alias("snapshot_ts"), product.alias("_p"),
        F.col("product_json").alias("raw_search"))
    top = items.groupBy("run_id", "location_id", "canonical_product_id").agg(
        F.max_by(F.struct("snapshot_ts", "search_term", "_p", "raw_search"), "response_id").alias("h"))
    top = top.select("run_id", "location_id", "canonical_product_id", "h.*").withColumn(
        "product_id", F.col("_p.productId"))

    details = with_runs(responses.where((F.col("endpoint") == DETAILS) & (F.col("status") == 200)), runs)
    priced = effective_price(details).groupBy("run_id", "location_id", "product_id").agg(
        F.max_by(F.struct("price", "body"), "response_id").alias("d"))
    out = top.join(priced, ["run_id", "location_id", "product_id"], "left")
    return out.select(
        "run_id", "snapshot_ts", "canonical_product_id", "search_term", "product_id",
        "location_id", F.col("d.price").alias("price"),
        F.col("_p.brand").alias("brand"), F.col("_p.description").alias("description"),
        F.lit(None).cast("array<string>").alias("categories"),
        F.lit(None).cast("string").alias("raw"), "raw_search",
        F.col("d.body").alias("raw_details"),
    ).select(*[f.name for f in BASKET_SNAPSHOT.fields])


def with_snapshot_day(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("snapshot_day", utc_date("snapshot_ts"))


def basket_price_index(snapshots: DataFrame, specs: DataFrame) -> DataFrame:
    """What the basket costs in each store and day, and how that compares with the store's first prices.

    An item's price of the day is the newest one above 0. ``price_index`` is 100 times the
    day's cost over the cost of the same items at the earliest price the store had for each,
    so items missing on a day do not move it. Cost and index are NULL when no item has a price.
    """
    priced = F.when((F.col("price") > 0) & ~F.isnan("price"), F.struct("snapshot_ts", "run_id", "price"))
    daily = snapshots.groupBy(
        utc_date("snapshot_ts").alias("snapshot_date"), "location_id", "canonical_product_id").agg(
        F.max(priced)["price"].alias("price"))
    so_far = Window.partitionBy("location_id", "canonical_product_id").orderBy("snapshot_date")
    base = F.when(F.col("price").isNotNull(), F.first("price", ignorenulls=True).over(so_far))
    stores = daily.withColumn("base", base).groupBy("snapshot_date", "location_id").agg(
        F.count("price").alias("items_priced"), F.sum("price").alias("basket_cost"), F.sum("base").alias("base_cost"))
    return stores.select(
        "snapshot_date", "location_id", specs.agg(F.count("*")).scalar().alias("items_total"), "items_priced",
        "basket_cost", (100 * F.col("basket_cost") / F.col("base_cost")).alias("price_index"))
