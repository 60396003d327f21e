"""Explicit schemas for every table the pipeline reads or writes.

Tables are always read with one of these schemas (never inferred), so a store
id such as ``00000007`` stays text and timestamps keep their meaning.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
B = T.BooleanType()
TS = T.TimestampType()
DATE = T.DateType()
L = T.LongType()
I = T.IntegerType()
ARR_S = T.ArrayType(S)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Bronze listings: one row per search hit, appended per collection run.
LISTINGS = _struct(
    ("snapshot_date", DATE), ("search_term", S), ("location_id", S), ("product_id", S),
    ("upc", S), ("brand", S), ("categories", S), ("country_of_origin", S),
    ("description", S), ("receipt_description", S), ("snap_eligible", B), ("price", D),
    ("size", S), ("sold_by", S), ("gross_weight", S), ("net_weight", S),
    ("temperature", S), ("ingredient_statement", S), ("raw", S), ("ingestion_ts", TS),
)
LISTING_COLUMNS = [f.name for f in LISTINGS.fields]
LISTINGS_REQUIRED = ["snapshot_date", "location_id", "ingestion_ts"]

# Silver listings: matched, newest row per (date, store, term, product).
SILVER = _struct(
    ("snapshot_date", DATE), ("search_term", S), ("location_id", S), ("ingestion_ts", TS),
    ("product_id", S), ("upc", S), ("brand", S), ("categories", S),
    ("country_of_origin", S), ("description", S), ("receipt_description", S),
    ("snap_eligible", B), ("price", D), ("size", S), ("sold_by", S), ("gross_weight", S),
    ("net_weight", S), ("temperature", S), ("ingredient_statement", S),
    ("term_tokens", ARR_S), ("description_norm", S), ("categories_norm", ARR_S),
    ("matched_all_tokens", B), ("matched_category", B), ("kept", B), ("raw", S),
    ("canonical_category", S), ("bucket_key", S),
)
SILVER_COLUMNS = [f.name for f in SILVER.fields]
# Silver rows that later rules rejected, with the checks they failed.
QUARANTINE = T.StructType([*SILVER.fields, T.StructField("failed_checks", ARR_S)])
SILVER_KEYS = ["snapshot_date", "location_id", "search_term", "product_id"]

# Landed HTTP responses of the product API.
API_RESPONSES = _struct(
    ("response_id", L), ("run_id", L), ("endpoint", S), ("location_id", S),
    ("search_term", S), ("product_id", S), ("status", I), ("body", S), ("fetched_at", TS),
)

# The product object of the search and details API, only the fields we read.
PRODUCT = T.StructType([
    T.StructField("productId", S), T.StructField("upc", S), T.StructField("brand", S),
    T.StructField("categories", ARR_S), T.StructField("countryOrigin", S),
    T.StructField("description", S), T.StructField("receiptDescription", S),
    T.StructField("snapEligible", B),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("price", T.StructType([
            T.StructField("regular", D), T.StructField("promo", D)])),
        T.StructField("size", S), T.StructField("soldBy", S)]))),
    T.StructField("itemInformation", T.StructType([
        T.StructField("grossWeight", S), T.StructField("netWeight", S)])),
    T.StructField("temperature", T.StructType([T.StructField("indicator", S)])),
    T.StructField("nutritionInformation", T.ArrayType(T.StructType([
        T.StructField("ingredientStatement", S)]))),
])

SCRAPED_RECORDS = _struct(
    ("run_id", L), ("site", S), ("zipcode", S), ("category", S), ("query", S),
    ("name", S), ("price", S), ("url", S), ("store_name", S), ("scraped_at", S),
)
SCRAPE_RUNS = _struct(
    ("run_id", L), ("retailer", S), ("zipcode", S), ("run_key", S), ("started_at", TS),
    ("status", S),
)
# Scraped listings: conformed retailer page records.
SCRAPED_LISTINGS = _struct(
    ("snapshot_date", DATE), ("site", S), ("zipcode", S), ("category", S),
    ("search_term", S), ("product_name", S), ("price", S), ("product_url", S),
    ("store_name", S), ("scraped_at", TS), ("ingestion_ts", TS), ("raw", S),
)

LABEL_REPLIES = _struct(
    ("search_term", S), ("batch", I), ("attempt", I), ("reply", S), ("received_at", TS),
)
TERM_BUCKETS = _struct(
    ("bucket_key", S), ("position", I), ("breadth", ARR_S), ("drilldown", ARR_S),
)
BUCKET_CATEGORIES = _struct(("bucket_key", S), ("expected_category", S))
TERM_RULES = _struct(
    ("search_term", S), ("strategy", S), ("any_of", ARR_S), ("require_any_of", ARR_S),
    ("require_all_of", ARR_S), ("none_of", ARR_S), ("strip_tokens", ARR_S),
)
STORES = _struct(
    ("location_id", S), ("chain", S), ("zipcode", S), ("snapshot_ts", TS),
    ("raw_payload", S), ("source", S), ("ingestion_run_id", S),
)
STORE_SNAPSHOTS = _struct(
    ("snapshot_date", DATE), ("snapshot_ts", TS), ("location_id", S), ("raw_payload", S),
    ("source", S), ("ingestion_run_id", S),
)
# Every product that a collection run saw, once per run.
PRODUCT_MASTER = _struct(
    ("run_id", L), ("ingestion_ts", TS), ("source", S), ("search_term", S), ("product_id", S),
    ("upc", S), ("brand", S), ("description", S), ("categories", ARR_S), ("size", S),
    ("temperature", S), ("organic_claim", S), ("non_gmo", B), ("snap_eligible", B), ("raw", S),
    ("ingestion_date", DATE),
)
RETAILER_TARGETS = _struct(("retailer", S), ("zipcodes", ARR_S))
BASKET_SPECS = _struct(
    ("canonical_product_id", S), ("search_term", S), ("expected_category", S),
    ("expected_temperature", S), ("snap_eligible", B),
)

# Basket hits that passed the spec check.
SPEC_LISTINGS = _struct(
    ("snapshot_date", DATE), ("search_term", S), ("location_id", S), ("brand", S),
    ("categories", ARR_S), ("country_of_origin", S), ("description", S),
    ("snap_eligible", B), ("receipt_description", S), ("price", D), ("size", S),
    ("sold_by", S), ("gross_weight", S), ("net_weight", S), ("temperature", S),
    ("ingredient_statement", S), ("raw_product_id", S),
)
# One priced top hit per basket item, store and run.
BASKET_SNAPSHOT = _struct(
    ("run_id", L), ("snapshot_ts", TS), ("canonical_product_id", S), ("search_term", S),
    ("product_id", S), ("location_id", S), ("price", D), ("brand", S), ("description", S),
    ("categories", ARR_S), ("raw", S), ("raw_search", S), ("raw_details", S),
)
# Daily basket cost per store, a gold table.
BASKET_PRICE_INDEX = _struct(
    ("snapshot_date", DATE), ("location_id", S), ("items_total", L), ("items_priced", L),
    ("basket_cost", D), ("price_index", D),
)
# Relevance audit verdicts, the report schema.
VERDICTS = _struct(
    ("search_term", S), ("idx", I), ("label", S), ("reason", S), ("description", S),
    ("categories", S),
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "listings": LISTINGS,
    "api_responses": API_RESPONSES,
    "scraped_records": SCRAPED_RECORDS,
    "scrape_runs": SCRAPE_RUNS,
    "label_replies": LABEL_REPLIES,
    "term_buckets": TERM_BUCKETS,
    "bucket_categories": BUCKET_CATEGORIES,
    "term_rules": TERM_RULES,
    "stores": STORES,
    "retailer_targets": RETAILER_TARGETS,
    "basket_specs": BASKET_SPECS,
}
