"""Every job and report of the pipeline as a function of (spark, root).

``root`` is a folder holding the input tables as ``{root}/{name}.parquet``.
Each function reads the tables it needs with their explicit schemas and
returns a DataFrame; jobs that write tables write them to fresh folders
under the session's shared work folder (``spark.checkpoint.dir``) and return
what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.functions import text
from shelfline.operators import audit, basket, catalog, coverage, gold, linking, matching, silver, store_levels, summaries
from shelfline.plans import bronze_jobs
from shelfline.schemas import BASKET_PRICE_INDEX, BASKET_SNAPSHOT, LISTING_COLUMNS, LISTINGS, SILVER, SILVER_KEYS
from shelfline.session import fresh_path, staged
from shelfline.sources import responses as resp
from shelfline.sources import scraped, sinks
from shelfline.sources.tables import read_parquet_table, read_table
from shelfline.streaming.bronze_stream import ingest_responses_stream, ingest_scrapes_stream

# Fixed parameters of the reports below.
MERGE_SPLIT_TS = "2025-05-01 00:00:00"
REBUILD_EXISTING_BEFORE_TS = "2025-05-15 00:00:00"
REBUILD_AS_OF = "2025-05-20"
REBUILD_DAYS = 14
PENDING_START = "2025-03-03"
PENDING_END = "2025-06-01"
AUDIT_RUN_TS = dt.datetime(2025, 6, 20, 5, 16, 25, tzinfo=dt.timezone.utc)
TOP_HITS = 10

JOINED_ID = ["snapshot_date", "search_term", "location_id", "product_id", "ingestion_ts"]


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _rules(spark: SparkSession, root: str) -> DataFrame:
    return catalog.compile_rules(_t(spark, root, "term_buckets"),
                                 _t(spark, root, "bucket_categories"), _t(spark, root, "term_rules"))


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return matching.score_listings(_t(spark, root, "listings"), _rules(spark, root))


def _silver(spark: SparkSession, root: str, listings: DataFrame | None = None) -> DataFrame:
    listings = _t(spark, root, "listings") if listings is None else listings
    return silver.build_silver(listings, _rules(spark, root))


def _kept_terms(spark: SparkSession, root: str) -> DataFrame:
    """The terms of silver. Keeping the newest row per key never removes a term, so the kept rows have them all."""
    return _scored(spark, root).where("kept").select("search_term")


def _ts(value: str) -> F.Column:
    return F.to_timestamp(F.lit(value + "+0000"), "yyyy-MM-dd HH:mm:ssZ")


# ------------------------------------------------------------------ text and rules

def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's term, description and categories in key, text and token form."""
    l = _t(spark, root, "listings")
    forms = []
    for col, prefix in [("search_term", "term"), ("description", "description"),
                        ("categories", "categories")]:
        forms += [text.key_norm(col).alias(f"{prefix}_key"),
                  text.text_norm(col).alias(f"{prefix}_text"),
                  text.token_norm(col).alias(f"{prefix}_token")]
    return l.select("search_term", "description", "categories", *forms)


def compile_rules(spark: SparkSession, root: str) -> DataFrame:
    """One compiled match rule per catalogue term."""
    return _rules(spark, root)


def validate_rules(spark: SparkSession, root: str) -> DataFrame:
    """Configuration violations that stop the silver job."""
    return catalog.validate_rules(_t(spark, root, "term_buckets"),
                                  _t(spark, root, "bucket_categories"), _t(spark, root, "term_rules"))


def term_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Normalised catalogue terms with their bucket and first position."""
    return catalog.term_catalog(_t(spark, root, "term_buckets"))


def ordered_terms(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue terms in first-seen order, raw and normalised."""
    return catalog.ordered_terms(_t(spark, root, "term_buckets"))


def request_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every store x term search of the daily collection."""
    return catalog.request_grid(_t(spark, root, "stores"), _t(spark, root, "term_buckets"))


def split_categories(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's category string as normalised labels."""
    return _t(spark, root, "listings").select(
        "product_id", "categories", text.split_categories("categories").alias("categories_norm"))


def classify_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's temperature indicator as FROZEN, REFRIGERATED, AMBIENT or NULL."""
    return _t(spark, root, "listings").select(
        "product_id", "temperature", text.temperature_class("temperature").alias("temperature_class"))


# ------------------------------------------------------------------ matching

def attach_rules(spark: SparkSession, root: str) -> DataFrame:
    """Listings joined to the rule of their normalised term."""
    j = matching.attach_rules(_t(spark, root, "listings"), _rules(spark, root))
    return j.select(*JOINED_ID, "search_term_norm", "bucket_key", "expected_category",
                    "match_strategy")


def strip_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Normalised descriptions with each rule's strip phrases removed."""
    j = matching.with_description_norm(
        matching.attach_rules(_t(spark, root, "listings"), _rules(spark, root)))
    return j.select(*JOINED_ID, "description", "description_norm")


def tokenize_terms(spark: SparkSession, root: str) -> DataFrame:
    """Match tokens of each joined listing's term."""
    j = matching.with_term_tokens(
        matching.attach_rules(_t(spark, root, "listings"), _rules(spark, root)))
    return j.select(*JOINED_ID, "term_tokens")


def match_all_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The default strategy's test on every joined listing."""
    return _scored(spark, root).select(
        *JOINED_ID, "description_norm", matching.all_tokens_match().alias("all_tokens_match"))


def match_any_of(spark: SparkSession, root: str) -> DataFrame:
    """The alias strategies' test (NULL for other strategies)."""
    return _scored(spark, root).select(
        *JOINED_ID, "match_strategy", "description_norm", matching.any_of_match().alias("any_of_match"))


def match_require_all_of(spark: SparkSession, root: str) -> DataFrame:
    """The require_all_of strategy's test (NULL for other strategies)."""
    return _scored(spark, root).select(
        *JOINED_ID, "match_strategy", "description_norm",
        matching.require_all_of_match().alias("require_all_of_match"))


def match_none_of(spark: SparkSession, root: str) -> DataFrame:
    """The negative-only strategy's test (NULL for other strategies)."""
    return _scored(spark, root).select(
        *JOINED_ID, "match_strategy", "description_norm", matching.none_of_match().alias("none_of_match"))


def exclusion_gate(spark: SparkSession, root: str) -> DataFrame:
    """The exclusion phrases applied on top of every strategy."""
    return _scored(spark, root).select(*JOINED_ID, "description_norm", "passed_none_of")


def match_category(spark: SparkSession, root: str) -> DataFrame:
    """Whether the expected category occurs in the whole category string."""
    return _scored(spark, root).select(*JOINED_ID, "categories", "expected_category",
                                       "matched_category")


def score_listings(spark: SparkSession, root: str) -> DataFrame:
    """Every joined listing with all verdict columns."""
    return _scored(spark, root).select(
        "snapshot_date", "search_term", "location_id", "product_id", "ingestion_ts", "raw",
        "bucket_key", "term_tokens", "description_norm", "matched_all_tokens",
        "matched_category", "passed_none_of", "kept")


def rejected_listings(spark: SparkSession, root: str) -> DataFrame:
    """Joined listings filtered out of silver, with the checks they failed."""
    return matching.rejected_listings(_scored(spark, root)).select(
        *JOINED_ID, "description_norm", "bucket_key", "failed_checks")


# ------------------------------------------------------------------ silver

def build_silver(spark: SparkSession, root: str) -> DataFrame:
    """Matched listings, newest per store, term, product and day, in the silver schema."""
    return _silver(spark, root)


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Newest bronze listing per silver key, no matching applied."""
    return silver.latest_per_key(_t(spark, root, "listings")).select(*LISTING_COLUMNS)


def lookback_filter(spark: SparkSession, root: str) -> DataFrame:
    """Bronze listings inside the rebuild window."""
    w = silver.lookback_filter(_t(spark, root, "listings"), REBUILD_AS_OF, REBUILD_DAYS)
    return w.select("snapshot_date", "search_term", "location_id", "product_id", "price", "raw",
                    "ingestion_ts")


def merge_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Silver of the early loads, upserted with silver of the later loads, as a written table."""
    l = _t(spark, root, "listings")
    split = _ts(MERGE_SPLIT_TS)
    path = fresh_path(spark, "silver")
    sinks.upsert_partitions(spark, _silver(spark, root, l.where(F.col("ingestion_ts") < split)), path)
    sinks.upsert_partitions(spark, _silver(spark, root, l.where(F.col("ingestion_ts") >= split)), path)
    return read_parquet_table(spark, path, SILVER)


def price_history_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Daily silver price per store and product, with the change since the previous observed day."""
    return summaries.price_history(_silver(spark, root))


def bronze_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Silver keys bronze holds more than once, with the shape of the duplication."""
    return summaries.bronze_duplicate_keys(_t(spark, root, "listings"))


def match_rate_by_term(spark: SparkSession, root: str) -> DataFrame:
    """Per day and term: rows joined, kept, and silver rows produced."""
    scored = _scored(spark, root)
    # Silver has one row per key, so its keys are enough to count them.
    kept = scored.where("kept").select(*SILVER_KEYS).distinct()
    return summaries.match_rate_by_term(scored, kept)


def exclusion_phrase_impact(spark: SparkSession, root: str) -> DataFrame:
    """What each exclusion phrase blocks, and what it alone keeps out of silver."""
    return matching.exclusion_phrase_impact(_t(spark, root, "listings"), _rules(spark, root))


# ------------------------------------------------------------------ gold

def product_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Versions of each product's attributes with their dates, written as a dimension table and read back."""
    return staged(gold.product_dimension(_silver(spark, root)), "product-dimension")


def gold_lowest_unit_prices(spark: SparkSession, root: str) -> DataFrame:
    """The lowest price per ounce, fluid ounce and piece by day and term, written as a gold table and read back."""
    return sinks.gold_table(gold.lowest_unit_prices(_silver(spark, root)), fresh_path(spark, "lowest-unit-prices"),
                            "snapshot_date", ["search_term_norm", "unit"])


def gold_category_price_index(spark: SparkSession, root: str) -> DataFrame:
    """The monthly price index of each catalogue bucket, written as a gold table and read back."""
    return sinks.gold_table(gold.category_price_index(_silver(spark, root)), fresh_path(spark, "category-price-index"),
                            "month", ["bucket_key"])


def gold_price_facts(spark: SparkSession, root: str) -> DataFrame:
    """Daily prices with the product version and store record valid that day, written as a fact table and read back."""
    found = staged(_silver(spark, root).select(*SILVER_KEYS, "ingestion_ts", "price", *gold.PRODUCT_ATTRIBUTES), "silver")
    facts = gold.price_facts(found, staged(gold.product_dimension(found), "product-dimension"),
                             staged(gold.store_periods(_t(spark, root, "stores")), "store-periods"))
    return sinks.gold_table(facts, fresh_path(spark, "price-facts"), "snapshot_date", ["location_id", "product_id", "product_version"])


def gold_sale_periods(spark: SparkSession, root: str) -> DataFrame:
    """Sales of each product in each store with their dates and discount, written as a gold table and read back."""
    return staged(gold.sale_periods(_silver(spark, root)), "sale-periods")


def gold_store_price_levels(spark: SparkSession, root: str) -> DataFrame:
    """The monthly price level of each store against those it shares products with, written as a gold table and read back."""
    return sinks.gold_table(store_levels.store_price_levels(_silver(spark, root)), fresh_path(spark, "store-price-levels"),
                            "month", ["location_id", "store_group"])


def link_retailer_products(spark: SparkSession, root: str) -> DataFrame:
    """The most similar silver product for each scraped product name."""
    return linking.link_products(_t(spark, root, "scraped_records"), _silver(spark, root))


def retailer_price_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Monthly prices of the same product at each retailer and in the API stores, written as a gold table and read back."""
    found = staged(_silver(spark, root).select("snapshot_date", "search_term", "product_id", "description", "price"), "silver")
    records = _t(spark, root, "scraped_records")
    compared = linking.retailer_price_comparison(records, _t(spark, root, "scrape_runs"), linking.link_products(records, found), found)
    return sinks.gold_table(compared, fresh_path(spark, "retailer-prices"), "month", ["site", "product_id"])


# ------------------------------------------------------------------ responses and bronze

def explode_responses(spark: SparkSession, root: str) -> DataFrame:
    """One row per product hit of each landed search response."""
    return resp.explode_responses(_t(spark, root, "api_responses")).select(
        "response_id", "run_id", "location_id", "search_term", "fetched_at", "position",
        "product_json")


def top_hits(spark: SparkSession, root: str) -> DataFrame:
    """The first hits of each search request."""
    return resp.top_hits(resp.explode_responses(_t(spark, root, "api_responses")), TOP_HITS).select(
        "response_id", "run_id", "location_id", "search_term", "fetched_at", "position",
        "product_json")


def flatten_listings(spark: SparkSession, root: str) -> DataFrame:
    """Every search hit flattened to the 20 bronze columns."""
    return resp.flatten_listings(resp.explode_responses(_t(spark, root, "api_responses")))


def effective_price(spark: SparkSession, root: str) -> DataFrame:
    """Price of each product-details response."""
    details = _t(spark, root, "api_responses").where(F.col("endpoint") == resp.DETAILS)
    return resp.effective_price(details).select("response_id", "location_id", "product_id", "price")


def daily_bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The daily collection job appended to an empty bronze table."""
    return bronze_jobs.daily_bronze_ingest(spark, _t(spark, root, "api_responses"),
                                           fresh_path(spark, "bronze"))


def append_bronze(spark: SparkSession, root: str) -> DataFrame:
    """All listings appended to an empty bronze table, read back."""
    path = fresh_path(spark, "bronze")
    bronze_jobs.append_bronze(_t(spark, root, "listings"), path)
    return read_parquet_table(spark, path, LISTINGS)


def product_master_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Every product that each run saw, appended to an empty product master table and read back."""
    return bronze_jobs.product_master_ingest(spark, _t(spark, root, "api_responses"), fresh_path(spark, "product-master")).drop("ingestion_date")


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per collection run: responses, failures, hits, stores and terms."""
    return summaries.ingest_summary(_t(spark, root, "api_responses"))


def store_term_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Grid searches that returned no listing on a collected day."""
    grid = catalog.request_grid(_t(spark, root, "stores"), _t(spark, root, "term_buckets"))
    return summaries.store_term_gaps(_t(spark, root, "listings"), grid)


# ------------------------------------------------------------------ baskets

def _candidates(spark: SparkSession, root: str) -> DataFrame:
    return basket.spec_candidates(resp.explode_responses(_t(spark, root, "api_responses")),
                                  _t(spark, root, "basket_specs"))


def filter_by_spec(spark: SparkSession, root: str) -> DataFrame:
    """Basket search hits that match their spec."""
    return basket.filter_by_spec(_candidates(spark, root))


def spec_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Basket candidates rejected by the spec check, with the first failing test."""
    return basket.spec_rejections(_candidates(spark, root))


def spec_ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per basket run: candidates, accepted, rejected, stores, terms, requests."""
    return basket.spec_ingest_summary(_candidates(spark, root))


def basket_spec_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The basket spec job appended to an empty spec-checked table."""
    table, _ = bronze_jobs.basket_spec_snapshot(
        spark, _t(spark, root, "api_responses"), _t(spark, root, "basket_specs"),
        fresh_path(spark, "spec-listings"))
    return table


def basket_price_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The basket price job: one priced top hit per item, store and run, appended to the
    snapshot table and as JSON lines per day; the table read back."""
    return bronze_jobs.basket_price_snapshot(
        spark, _t(spark, root, "api_responses"), _t(spark, root, "basket_specs"),
        fresh_path(spark, "basket-snapshot"), jsonl_root=fresh_path(spark, "basket-jsonl"))


def gold_basket_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Daily basket cost and price index per store, written as a gold table and read back."""
    index = basket.basket_price_index(basket_price_snapshot(spark, root), _t(spark, root, "basket_specs"))
    path = fresh_path(spark, "basket-price-index")
    sinks.append_table(index, path, BASKET_PRICE_INDEX, ["snapshot_date", "location_id"], cluster_by=["location_id"])
    return read_parquet_table(spark, path, BASKET_PRICE_INDEX)


def write_snapshot_jsonl(spark: SparkSession, root: str) -> DataFrame:
    """Basket snapshots written as JSON lines per day and read back."""
    out = fresh_path(spark, "basket-jsonl")
    snap = basket.with_snapshot_day(basket.basket_price_snapshot(
        _t(spark, root, "api_responses"), _t(spark, root, "basket_specs")))
    sinks.write_jsonl_by_day(snap, out)
    schema = T.StructType(BASKET_SNAPSHOT.fields + [T.StructField("snapshot_day", T.DateType())])
    return sinks.read_jsonl(spark, out, schema)


# ------------------------------------------------------------------ scrapes

def conform_scraped(spark: SparkSession, root: str) -> DataFrame:
    """Scraped records in the scraped listings schema."""
    return scraped.conform_scraped(_t(spark, root, "scraped_records"), _t(spark, root, "scrape_runs"))


def union_retailers(spark: SparkSession, root: str) -> DataFrame:
    """One feed per retailer site, combined by column name."""
    conformed = scraped.conform_scraped(_t(spark, root, "scraped_records"), _t(spark, root, "scrape_runs"))
    # Each site's feed is a folder of its own, so no feed reads the rows of others.
    path = fresh_path(spark, "feeds")
    conformed.withColumn("feed", F.concat(F.lit("site "), "site")).write.partitionBy("feed").parquet(path)
    feeds = spark.read.schema(T.StructType([*conformed.schema.fields, T.StructField("feed", T.StringType())])).parquet(path)
    # The site list is the handful of configured retailers, not data-sized.
    sites = sorted(r[0] for r in feeds.select("feed").distinct().collect())
    return scraped.union_retailers([feeds.where(F.col("feed") == s).drop("feed") for s in sites] or [conformed])


def retailer_scrape_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The scrape job appended to an empty scraped listings table."""
    return bronze_jobs.retailer_scrape_ingest(
        spark, _t(spark, root, "scraped_records"), _t(spark, root, "scrape_runs"),
        fresh_path(spark, "scraped"))


def store_location_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """All store location snapshots appended to an empty table partitioned by day."""
    return bronze_jobs.store_location_snapshots(spark, _t(spark, root, "stores"), fresh_path(spark, "store-snapshots"))


def scraped_price_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each conformed scraped listing with its price text parsed into quantity, unit and unit price."""
    conformed = scraped.conform_scraped(_t(spark, root, "scraped_records"),
                                        _t(spark, root, "scrape_runs"))
    return conformed.select("snapshot_date", "site", "zipcode", "search_term", "product_name", "price",
                            *scraped.parse_price_text("price"))


def retailer_silver(spark: SparkSession, root: str) -> DataFrame:
    """Scraped listings that match their search term's rule, written as a silver table and read back."""
    matched = silver.retailer_silver(conform_scraped(spark, root), _rules(spark, root))
    return sinks.gold_table(matched, fresh_path(spark, "retailer-silver"), "snapshot_date", silver.RETAILER_SILVER_KEYS[1:])


def pending_collections(spark: SparkSession, root: str) -> DataFrame:
    """Retailer-zipcode pairs still to scrape on each day of the collection window."""
    return summaries.pending_collections(_t(spark, root, "retailer_targets"),
                                         _t(spark, root, "scrape_runs"), PENDING_START, PENDING_END)


def scrape_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per scrape run: records, queries, priced records, empty flag."""
    return summaries.scrape_summary(_t(spark, root, "scrape_runs"), _t(spark, root, "scraped_records"))


# ------------------------------------------------------------------ coverage audit

def _coverage_sets(spark: SparkSession, root: str):
    cat = coverage.catalogue_terms(_t(spark, root, "term_buckets"))
    b = coverage.layer_terms(_t(spark, root, "listings"))
    s = coverage.layer_terms(_kept_terms(spark, root))
    return cat, b, s


def distinct_terms(spark: SparkSession, root: str) -> DataFrame:
    """Bronze and silver term sets in the audit's loose form."""
    return coverage.distinct_terms(_t(spark, root, "listings"), _kept_terms(spark, root))


def terms_in_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue terms present in bronze."""
    cat = coverage.catalogue_terms(_t(spark, root, "term_buckets"))
    return coverage.terms_in_bronze(cat, coverage.layer_terms(_t(spark, root, "listings")))


def terms_missing_from_silver(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue terms collected into bronze but absent from silver."""
    cat, b, s = _coverage_sets(spark, root)
    return coverage.terms_missing_from_silver(cat, b, s)


def terms_never_collected(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue terms that never reached bronze."""
    cat = coverage.catalogue_terms(_t(spark, root, "term_buckets"))
    return coverage.terms_never_collected(cat, coverage.layer_terms(_t(spark, root, "listings")))


def coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    """The six coverage counts."""
    return coverage.coverage_summary(_t(spark, root, "term_buckets"), _t(spark, root, "listings"),
                                     _kept_terms(spark, root))


def approx_coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    """The coverage counts with estimated bronze and silver term counts."""
    return coverage.approx_coverage_summary(_t(spark, root, "term_buckets"), _t(spark, root, "listings"), _kept_terms(spark, root))


def coverage_listing(spark: SparkSession, root: str) -> DataFrame:
    """Both gap lists, sorted, numbered and cut."""
    cat, b, s = _coverage_sets(spark, root)
    return coverage.coverage_listing(coverage.terms_missing_from_silver(cat, b, s),
                                     coverage.terms_never_collected(cat, b))


def search_term_priority(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue terms by the products that each adds to those already found."""
    return coverage.search_term_priority(_silver(spark, root), coverage.catalogue_terms(_t(spark, root, "term_buckets")))


# ------------------------------------------------------------------ relevance audit

def _audit_terms(spark: SparkSession, root: str) -> DataFrame:
    return coverage.catalogue_terms(_t(spark, root, "term_buckets"))


def audit_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct description and category pairs per catalogue term in silver, ranked."""
    return audit.audit_candidates(_silver(spark, root), _audit_terms(spark, root),
                                  stage_path=fresh_path(spark, "candidates"))


def limit_per_term(spark: SparkSession, root: str) -> DataFrame:
    """The first audit candidates of each term."""
    return audit.limit_per_term(_silver(spark, root), _audit_terms(spark, root))


def assign_batches(spark: SparkSession, root: str) -> DataFrame:
    """Limited candidates cut into labelling batches."""
    return audit.assign_batches(limit_per_term(spark, root))


def label_batches(spark: SparkSession, root: str) -> DataFrame:
    """Each batch labelled by the built-in whole-word labeler, with retries."""
    return audit.label_batches(assign_batches(spark, root), audit.word_labeler)


def reconcile_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """One verdict per candidate from the logged labeler replies."""
    return audit.reconcile_verdicts(assign_batches(spark, root), _t(spark, root, "label_replies"))


def audit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Verdict counts per catalogue term."""
    return audit.audit_summary(_audit_terms(spark, root), reconcile_verdicts(spark, root))


def write_audit_report(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts written as CSV and JSON lines under the dated folder; the CSV read back."""
    folder = sinks.write_audit_report(reconcile_verdicts(spark, root), fresh_path(spark, "audit"),
                                      AUDIT_RUN_TS)
    return sinks.read_audit_csv(spark, folder)


# ------------------------------------------------------------------ streams

def _appended(root: str, name: str) -> str:
    """The files of a table for a stream, which takes a folder or a pattern: one file or a folder of part files."""
    return f"{root}/{name}.parque[t]"


def streaming_bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Landed responses ingested as a restartable stream into bronze."""
    return ingest_responses_stream(spark, _appended(root, "api_responses"), fresh_path(spark, "bronze-stream"))


def streaming_scrape_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Scraped records conformed as they land, appended as a restartable stream."""
    return ingest_scrapes_stream(spark, _appended(root, "scraped_records"), _t(spark, root, "scrape_runs"),
                                 fresh_path(spark, "scrape-stream"))

