r"""Reference SQL (DuckDB dialect) stating what several queries return.

These are independent statements of the semantics, used by the tests to
check the Spark jobs over the same tables (registered as views under their
table names). They are not used by the jobs themselves. Arrays stay lists;
tests compare rows as multisets.

Shared pieces are plain SQL text: ``RULES_CTE`` compiles the match rules,
``SCORED_CTE`` scores every joined listing and ``SILVER_CTE`` keeps the
newest kept row per silver key.
"""

# Text forms used throughout (DuckDB spelling of the library's normalisations).
_KEY = "trim(regexp_replace(lower(coalesce({x}, '')), '\\s+', ' ', 'g'))"
_TEXT = "regexp_replace(lower(coalesce({x}, '')), '[^a-z0-9]+', ' ', 'g')"
_STRIP = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _key(x: str) -> str:
    return _KEY.format(x=x)


def _text(x: str) -> str:
    return _TEXT.format(x=x)


def _toklist(x: str) -> str:
    return (f"list_filter(list_transform(coalesce({x}, []::VARCHAR[]), "
            f"lambda v: trim({_text('v')})), lambda v: v <> '')")


CATALOG_CTE = f"""
el0 AS (
  SELECT bucket_key, position,
         list_concat(coalesce(breadth, []::VARCHAR[]), coalesce(drilldown, []::VARCHAR[])) AS arr
  FROM term_buckets),
el1 AS (SELECT bucket_key, position, arr, unnest(generate_series(1, len(arr))) AS i FROM el0),
el AS (SELECT bucket_key, position, i, arr[i] AS term_raw, {_key('arr[i]')} AS term_key FROM el1),
cat AS (
  SELECT term_key AS search_term_norm, arg_max(bucket_key, position * 100000 + i) AS bucket_key
  FROM el WHERE term_key <> '' GROUP BY term_key)"""

RULES_CTE = CATALOG_CTE + f""",
ov AS (
  SELECT {_key('search_term')} AS k,
         nullif(lower({_STRIP.format(x='strategy')}), '') AS strat,
         {_toklist('any_of')} AS any_of_tokens,
         {_toklist('require_any_of')} AS require_any_of_tokens,
         {_toklist('require_all_of')} AS require_all_of_tokens,
         {_toklist('none_of')} AS none_of_tokens,
         {_toklist('strip_tokens')} AS strip_tokens
  FROM term_rules),
rules AS (
  SELECT c.search_term_norm, c.bucket_key, bc.expected_category,
         coalesce(ov.strat, 'all_tokens') AS match_strategy,
         coalesce(ov.any_of_tokens, []::VARCHAR[]) AS any_of_tokens,
         coalesce(ov.require_any_of_tokens, []::VARCHAR[]) AS require_any_of_tokens,
         coalesce(ov.require_all_of_tokens, []::VARCHAR[]) AS require_all_of_tokens,
         coalesce(ov.none_of_tokens, []::VARCHAR[]) AS none_of_tokens,
         coalesce(ov.strip_tokens, []::VARCHAR[]) AS strip_tokens
  FROM cat c LEFT JOIN bucket_categories bc USING (bucket_key)
  LEFT JOIN ov ON ov.k = c.search_term_norm)"""

_HAS = "len(list_filter({arr}, lambda t: contains(description_norm, t))) > 0"
_ALL = "len(list_filter({arr}, lambda t: NOT contains(description_norm, t))) = 0"

def scored_cte(source: str = "listings", p: str = "") -> str:
    """CTEs ``{p}j`` .. ``{p}scored``: rows of ``source`` joined to ``rules`` and scored."""
    return f"""
{p}j AS (
  SELECT l.*, {_key('l.search_term')} AS search_term_norm, r.bucket_key, r.expected_category,
         r.match_strategy, r.any_of_tokens, r.require_any_of_tokens, r.require_all_of_tokens,
         r.none_of_tokens, r.strip_tokens
  FROM {source} l JOIN rules r ON {_key('l.search_term')} = r.search_term_norm),
{p}n AS (
  SELECT *,
    regexp_replace(
      CASE WHEN len(strip_tokens) > 0 THEN regexp_replace({_text('description')},
        '(^|\\s)(' || array_to_string(list_transform(strip_tokens, lambda t: replace(t, ' ', '\\s+')), '|')
        || ')(\\s|$)', ' ', 'g')
      ELSE {_text('description')} END, '\\s+', ' ', 'g') AS description_norm,
    list_filter(string_split({_text('search_term')}, ' '), lambda x: x <> '') AS term_tokens
  FROM {p}j),
{p}s AS (
  SELECT *,
    CASE match_strategy
      WHEN 'all_tokens' THEN {_ALL.format(arr='term_tokens')}
      WHEN 'any_of' THEN {_HAS.format(arr='any_of_tokens')}
      WHEN 'require_any_of' THEN {_HAS.format(arr='require_any_of_tokens')}
      WHEN 'require_all_of' THEN len(require_all_of_tokens) > 0 AND {_ALL.format(arr='require_all_of_tokens')}
      WHEN 'none_of' THEN NOT {_HAS.format(arr='none_of_tokens')}
      ELSE false END AS matched_all_tokens,
    contains({_text('categories')}, {_text('expected_category')}) AS matched_category,
    NOT {_HAS.format(arr='none_of_tokens')} AS passed_none_of
  FROM {p}n),
{p}scored AS (SELECT *, matched_all_tokens AND matched_category AND passed_none_of AS kept FROM {p}s)"""


_PART = _STRIP.format(x="p")
# Newest first: run time, raw payload, then every other listing column.
_NEWEST_FIRST = ", ".join(f"{c} DESC NULLS LAST" for c in [
    "ingestion_ts", "raw", "upc", "brand", "categories", "country_of_origin", "description",
    "receipt_description", "snap_eligible", "price", "size", "sold_by", "gross_weight", "net_weight",
    "temperature", "ingredient_statement"])


def silver_cte(source: str = "listings", p: str = "") -> str:
    """CTEs through ``{p}silver``: the newest kept row per silver key of ``source``."""
    return scored_cte(source, p) + f""",
{p}silver AS (
  SELECT snapshot_date, search_term, location_id, ingestion_ts, product_id, upc, brand, categories,
         country_of_origin, description, receipt_description, snap_eligible, price, size, sold_by,
         gross_weight, net_weight, temperature, ingredient_statement, term_tokens, description_norm,
         list_transform(list_filter(string_split(coalesce(categories, ''), ','), lambda p: {_PART} <> ''),
                        lambda p: {_text(_PART)}) AS categories_norm,
         true AS matched_all_tokens, true AS matched_category, true AS kept, raw,
         expected_category AS canonical_category, bucket_key
  FROM {p}scored WHERE kept
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, location_id, search_term, product_id
                             ORDER BY {_NEWEST_FIRST}) = 1)"""


SCORED_CTE = RULES_CTE + "," + scored_cte()
SILVER_CTE = RULES_CTE + "," + silver_cte()

_JOINED_ID = "snapshot_date, search_term, location_id, product_id, ingestion_ts"

COMPILE_RULES_SQL = f"WITH {RULES_CTE} SELECT * FROM rules"

TERM_CATALOG_SQL = f"""WITH {CATALOG_CTE}
SELECT c.search_term_norm, c.bucket_key,
       CAST((SELECT min(x.seq) FROM (
         SELECT e.term_key, (SELECT coalesce(sum(len(o.arr)), 0) FROM el0 o
                              WHERE o.position < e.position
                                 OR (o.position = e.position AND o.bucket_key < e.bucket_key))
                + e.i - 1 AS seq FROM el e) x WHERE x.term_key = c.search_term_norm) AS INTEGER)
       AS first_position
FROM cat c"""

SCORE_LISTINGS_SQL = f"""WITH {SCORED_CTE}
SELECT snapshot_date, search_term, location_id, product_id, ingestion_ts, raw, bucket_key, term_tokens,
       description_norm, matched_all_tokens, matched_category, passed_none_of, kept
FROM scored"""

BUILD_SILVER_SQL = f"WITH {SILVER_CTE} SELECT * FROM silver"

ATTACH_RULES_SQL = f"""WITH {SCORED_CTE}
SELECT {_JOINED_ID}, search_term_norm, bucket_key, expected_category, match_strategy FROM scored"""

STRIP_PHRASES_SQL = f"""WITH {SCORED_CTE}
SELECT {_JOINED_ID}, description, description_norm FROM scored"""

TOKENIZE_TERMS_SQL = f"WITH {SCORED_CTE} SELECT {_JOINED_ID}, term_tokens FROM scored"

MATCH_ALL_TOKENS_SQL = f"""WITH {SCORED_CTE}
SELECT {_JOINED_ID}, description_norm, {_ALL.format(arr='term_tokens')} AS all_tokens_match FROM scored"""

MATCH_ANY_OF_SQL = f"""WITH {SCORED_CTE}
SELECT {_JOINED_ID}, match_strategy, description_norm,
  CASE match_strategy WHEN 'any_of' THEN {_HAS.format(arr='any_of_tokens')}
                      WHEN 'require_any_of' THEN {_HAS.format(arr='require_any_of_tokens')} END
  AS any_of_match FROM scored"""

MATCH_REQUIRE_ALL_OF_SQL = f"""WITH {SCORED_CTE}
SELECT {_JOINED_ID}, match_strategy, description_norm,
  CASE WHEN match_strategy = 'require_all_of'
       THEN len(require_all_of_tokens) > 0 AND {_ALL.format(arr='require_all_of_tokens')} END
  AS require_all_of_match FROM scored"""

MATCH_NONE_OF_SQL = f"""WITH {SCORED_CTE}
SELECT {_JOINED_ID}, match_strategy, description_norm,
  CASE WHEN match_strategy = 'none_of' THEN NOT {_HAS.format(arr='none_of_tokens')} END
  AS none_of_match FROM scored"""

EXCLUSION_GATE_SQL = f"""WITH {SCORED_CTE}
SELECT {_JOINED_ID}, description_norm, passed_none_of FROM scored"""

MATCH_CATEGORY_SQL = f"""WITH {SCORED_CTE}
SELECT {_JOINED_ID}, categories, expected_category, matched_category FROM scored"""

REJECTED_LISTINGS_SQL = f"""WITH {SCORED_CTE}
SELECT {_JOINED_ID}, description_norm, bucket_key,
  list_filter([CASE WHEN NOT matched_all_tokens THEN 'strategy' END,
               CASE WHEN NOT matched_category THEN 'category' END,
               CASE WHEN NOT passed_none_of THEN 'exclusion' END], lambda c: c IS NOT NULL)
  AS failed_checks
FROM scored WHERE NOT kept"""

MATCH_RATE_BY_TERM_SQL = f"""WITH {SILVER_CTE},
jn AS (SELECT snapshot_date, search_term_norm, count(*) AS joined, count(*) FILTER (WHERE kept) AS kept
       FROM scored GROUP BY ALL),
sv AS (SELECT snapshot_date, {_key('search_term')} AS search_term_norm, count(*) AS silver_rows
       FROM silver GROUP BY ALL)
SELECT jn.snapshot_date, jn.search_term_norm, jn.joined, jn.kept, coalesce(sv.silver_rows, 0) AS silver_rows,
       jn.kept / jn.joined AS keep_rate
FROM jn LEFT JOIN sv USING (snapshot_date, search_term_norm)"""

NORMALIZE_TEXT_SQL = f"""
SELECT search_term, description, categories,
  {_key('search_term')} AS term_key, {_text('search_term')} AS term_text,
  trim({_text('search_term')}) AS term_token,
  {_key('description')} AS description_key, {_text('description')} AS description_text,
  trim({_text('description')}) AS description_token,
  {_key('categories')} AS categories_key, {_text('categories')} AS categories_text,
  trim({_text('categories')}) AS categories_token
FROM listings"""

SPLIT_CATEGORIES_SQL = f"""
SELECT product_id, categories,
  list_transform(list_filter(string_split(coalesce(categories, ''), ','), lambda p: {_PART} <> ''),
                 lambda p: {_text(_PART)}) AS categories_norm
FROM listings"""

CLASSIFY_TEMPERATURE_SQL = f"""
SELECT product_id, temperature,
  CASE WHEN contains(trim({_text('temperature')}), 'frozen') THEN 'FROZEN'
       WHEN contains(trim({_text('temperature')}), 'refriger') THEN 'REFRIGERATED'
       WHEN contains(trim({_text('temperature')}), 'ambient') THEN 'AMBIENT' END AS temperature_class
FROM listings"""

LATEST_PER_KEY_SQL = f"""
SELECT snapshot_date, search_term, location_id, product_id, upc, brand, categories, country_of_origin,
       description, receipt_description, snap_eligible, price, size, sold_by, gross_weight, net_weight,
       temperature, ingredient_statement, raw, ingestion_ts
FROM listings
QUALIFY row_number() OVER (PARTITION BY snapshot_date, location_id, search_term, product_id
                           ORDER BY {_NEWEST_FIRST}) = 1"""

LOOKBACK_FILTER_SQL = """
SELECT snapshot_date, search_term, location_id, product_id, price, raw, ingestion_ts FROM listings
WHERE snapshot_date >= DATE '2025-05-20' - INTERVAL 14 DAY"""

BRONZE_DUPLICATE_KEYS_SQL = """
WITH k AS (
  SELECT snapshot_date, location_id, search_term, product_id, count(*) AS rows,
         count(DISTINCT ingestion_ts) AS runs
  FROM listings GROUP BY ALL HAVING count(*) > 1),
d AS (SELECT snapshot_date, location_id, search_term, product_id, count(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM listings) GROUP BY ALL)
SELECT k.snapshot_date, k.location_id, k.search_term, k.product_id, k.rows, k.runs,
       k.rows - d.distinct_rows AS exact_copies
FROM k JOIN d ON k.snapshot_date IS NOT DISTINCT FROM d.snapshot_date
  AND k.location_id IS NOT DISTINCT FROM d.location_id
  AND k.search_term IS NOT DISTINCT FROM d.search_term
  AND k.product_id IS NOT DISTINCT FROM d.product_id"""

_CATALOGUE_TERMS = f"""
cterms AS (
  SELECT DISTINCT term_key AS term FROM (
    SELECT {_key('t')} AS term_key FROM (
      SELECT unnest(list_concat(coalesce(breadth, []::VARCHAR[]), coalesce(drilldown, []::VARCHAR[]))) AS t
      FROM term_buckets))
  WHERE term_key <> '')"""

_LOOSE = "regexp_replace(lower({x}), '\\s+', ' ', 'g')"

_BRONZE_TERMS = f"""
bterms AS (SELECT DISTINCT {_LOOSE.format(x='search_term')} AS term FROM listings
           WHERE search_term IS NOT NULL AND {_STRIP.format(x='search_term')} <> '')"""

_SILVER_TERMS = f"""
sterms AS (SELECT DISTINCT {_LOOSE.format(x='search_term')} AS term FROM silver
           WHERE search_term IS NOT NULL AND {_STRIP.format(x='search_term')} <> '')"""

_GAPS = f"""{SILVER_CTE}, {_CATALOGUE_TERMS}, {_BRONZE_TERMS}, {_SILVER_TERMS},
inb AS (SELECT term FROM cterms WHERE term IN (SELECT term FROM bterms)),
miss AS (SELECT term FROM inb WHERE term NOT IN (SELECT term FROM sterms)),
never AS (SELECT term FROM cterms WHERE term NOT IN (SELECT term FROM bterms))"""

DISTINCT_TERMS_SQL = f"""WITH {_GAPS}
SELECT 'bronze' AS layer, term FROM bterms UNION ALL SELECT 'silver' AS layer, term FROM sterms"""

TERMS_IN_BRONZE_SQL = f"WITH {_GAPS} SELECT term FROM inb"
TERMS_MISSING_FROM_SILVER_SQL = f"WITH {_GAPS} SELECT term FROM miss"
TERMS_NEVER_COLLECTED_SQL = f"WITH {_GAPS} SELECT term FROM never"

COVERAGE_SUMMARY_SQL = f"""WITH {_GAPS}
SELECT (SELECT count(*) FROM cterms) AS catalogue_terms, (SELECT count(*) FROM bterms) AS bronze_terms,
       (SELECT count(*) FROM sterms) AS silver_terms, (SELECT count(*) FROM inb) AS in_bronze,
       (SELECT count(*) FROM miss) AS missing_from_silver, (SELECT count(*) FROM never) AS never_collected"""

COVERAGE_LISTING_SQL = f"""WITH {_GAPS},
lists AS (SELECT 'missing_from_silver' AS list, term FROM miss
          UNION ALL SELECT 'never_collected' AS list, term FROM never),
numbered AS (SELECT list, CAST(row_number() OVER (PARTITION BY list ORDER BY term) AS INTEGER) AS number,
                    term, count(*) OVER (PARTITION BY list) AS total FROM lists)
SELECT list, number, term, total FROM numbered WHERE number <= 500"""

_CANDIDATES = f"""{SILVER_CTE}, {_CATALOGUE_TERMS},
pairs AS (SELECT DISTINCT search_term, description, categories FROM silver
          WHERE search_term IN (SELECT term FROM cterms)),
ranked AS (SELECT search_term,
             CAST(row_number() OVER (PARTITION BY search_term ORDER BY description ASC NULLS FIRST,
                                     categories ASC NULLS FIRST) - 1 AS INTEGER) AS idx,
             coalesce(description, '') AS description, coalesce(categories, '') AS categories
           FROM pairs),
limited AS (SELECT * FROM ranked WHERE idx < 1000),
batches AS (SELECT search_term, CAST(idx // 25 AS INTEGER) AS batch,
                   CAST(idx - 25 * (idx // 25) AS INTEGER) AS position, idx, description, categories
            FROM limited)"""

AUDIT_CANDIDATES_SQL = f"WITH {_CANDIDATES} SELECT * FROM ranked"
LIMIT_PER_TERM_SQL = f"WITH {_CANDIDATES} SELECT * FROM limited"
ASSIGN_BATCHES_SQL = f"WITH {_CANDIDATES} SELECT * FROM batches"

_VERDICTS = f"""{_CANDIDATES},
used AS (SELECT search_term, batch, arg_max(reply, (received_at, attempt)) AS reply
         FROM label_replies GROUP BY ALL),
parsed AS (SELECT search_term, batch,
             CASE WHEN try_cast(reply AS JSON) IS NOT NULL
                   AND json_type(try_cast(reply AS JSON)) = 'OBJECT'
                   AND json_type(try_cast(reply AS JSON), '$.results') = 'ARRAY'
                  THEN CAST(json_extract(try_cast(reply AS JSON), '$.results') AS JSON[]) END AS results
           FROM used),
res AS (SELECT search_term, batch, unnest(results) AS r, unnest(generate_series(1, len(results))) AS pos
        FROM parsed WHERE results IS NOT NULL),
cleaned AS (SELECT search_term, batch, CAST(json_extract(r, '$.idx') AS BIGINT) AS idx, pos,
              upper({_STRIP.format(x="json_extract_string(r, '$.label')")}) AS lab,
              coalesce({_STRIP.format(x="json_extract_string(r, '$.reason')")}, '') AS rea
            FROM res WHERE json_type(r) = 'OBJECT'),
last AS (SELECT search_term, batch, idx, arg_max(lab, pos) AS lab, arg_max(rea, pos) AS rea
         FROM cleaned GROUP BY ALL),
verdicts AS (
  SELECT b.search_term, b.idx,
    CASE WHEN p.results IS NULL THEN 'UNCLEAR'
         WHEN l.idx IS NULL THEN 'UNCLEAR'
         WHEN l.lab IN ('PASS', 'FAIL', 'UNCLEAR') THEN l.lab ELSE 'UNCLEAR' END AS label,
    CASE WHEN p.results IS NULL THEN 'No usable reply'
         WHEN l.idx IS NULL THEN 'Missing idx in model output'
         WHEN l.lab IN ('PASS', 'FAIL', 'UNCLEAR') THEN l.rea
         WHEN l.rea <> '' THEN l.rea ELSE 'Invalid label returned' END AS reason,
    b.description, b.categories
  FROM batches b LEFT JOIN parsed p USING (search_term, batch)
  LEFT JOIN last l ON l.search_term = b.search_term AND l.batch = b.batch AND l.idx = b.idx)"""

RECONCILE_VERDICTS_SQL = f"WITH {_VERDICTS} SELECT * FROM verdicts"

AUDIT_SUMMARY_SQL = f"""WITH {_VERDICTS},
c AS (SELECT search_term, count(*) AS rows, count(*) FILTER (WHERE label = 'PASS') AS pass,
             count(*) FILTER (WHERE label = 'FAIL') AS fail,
             count(*) FILTER (WHERE label = 'UNCLEAR') AS unclear FROM verdicts GROUP BY ALL)
SELECT t.term AS search_term, coalesce(c.rows, 0) AS rows, coalesce(c.pass, 0) AS pass,
       coalesce(c.fail, 0) AS fail, coalesce(c.unclear, 0) AS unclear, coalesce(c.rows, 0) > 0 AS has_rows
FROM cterms t LEFT JOIN c ON c.search_term = t.term"""

SCRAPE_SUMMARY_SQL = """
SELECT r.run_id, r.retailer, r.zipcode, r.status, coalesce(c.records, 0) AS records,
       coalesce(c.queries, 0) AS queries, coalesce(c.priced, 0) AS priced,
       coalesce(c.records, 0) = 0 AS empty
FROM scrape_runs r LEFT JOIN (
  SELECT run_id, count(*) AS records, count(DISTINCT query) AS queries,
         count(*) FILTER (WHERE price IS NOT NULL AND price <> '') AS priced
  FROM scraped_records GROUP BY run_id) c USING (run_id)"""

PENDING_COLLECTIONS_SQL = """
WITH pairs AS (SELECT DISTINCT retailer, unnest(zipcodes) AS zipcode FROM retailer_targets),
days AS (SELECT CAST(unnest(generate_series(DATE '2025-03-03', DATE '2025-06-01', INTERVAL 1 DAY)) AS DATE) AS day),
ran AS (SELECT DISTINCT retailer, zipcode, CAST(timezone('UTC', started_at) AS DATE) AS day FROM scrape_runs)
SELECT d.day, p.retailer, p.zipcode, p.retailer || '_' || p.zipcode || '_' || strftime(d.day, '%Y-%m-%d') AS run_key
FROM pairs p, days d
WHERE NOT EXISTS (SELECT 1 FROM ran r WHERE r.retailer = p.retailer AND r.zipcode = p.zipcode AND r.day = d.day)"""

_RAW_TERMS = """
raw_el AS (
  SELECT b.position, b.bucket_key, g.i, b.arr[g.i] AS t
  FROM (SELECT position, bucket_key,
               list_concat(coalesce(breadth, []::VARCHAR[]), coalesce(drilldown, []::VARCHAR[])) AS arr
        FROM term_buckets) b,
       LATERAL (SELECT unnest(generate_series(1, len(b.arr))) AS i) g),
raw_terms AS (
  SELECT t AS search_term, CAST(row_number() OVER (ORDER BY min(position * 100000 + i)) - 1 AS INTEGER) AS term_order
  FROM raw_el WHERE t IS NOT NULL AND t <> '' GROUP BY t)"""

REQUEST_GRID_SQL = f"""WITH {_RAW_TERMS}
SELECT s.location_id, t.search_term, t.term_order
FROM (SELECT DISTINCT location_id FROM stores WHERE location_id IS NOT NULL) s, raw_terms t"""

STORE_TERM_GAPS_SQL = f"""WITH {_RAW_TERMS},
grid AS (SELECT s.location_id, t.search_term
         FROM (SELECT DISTINCT location_id FROM stores WHERE location_id IS NOT NULL) s, raw_terms t),
days AS (SELECT DISTINCT snapshot_date FROM listings)
SELECT d.snapshot_date, g.location_id, g.search_term FROM days d, grid g
WHERE NOT EXISTS (SELECT 1 FROM listings l WHERE l.snapshot_date = d.snapshot_date
                  AND l.location_id = g.location_id AND l.search_term = g.search_term)"""

_RUNS_CTE = """
runs AS (SELECT run_id, min(fetched_at) AS run_ts, bool_or(status BETWEEN 400 AND 499) AS failed
         FROM api_responses GROUP BY run_id),
ok AS (SELECT a.*, r.run_ts, CAST(timezone('UTC', r.run_ts) AS DATE) AS snapshot_date
       FROM api_responses a JOIN runs r USING (run_id) WHERE NOT r.failed),
srch AS (SELECT *, CASE WHEN json_valid(body) AND json_type(CAST(body AS JSON), '$.data') = 'ARRAY'
                        THEN CAST(json_extract(body, '$.data') AS JSON[]) END AS data
         FROM ok WHERE endpoint = 'search' AND status < 500),
hits AS (SELECT response_id, run_id, location_id, search_term, fetched_at, status, run_ts, snapshot_date,
                CAST(pos - 1 AS INTEGER) AS position, CAST(el AS VARCHAR) AS product_json
         FROM (SELECT *, unnest(data) AS el, unnest(generate_series(1, len(data))) AS pos
               FROM srch WHERE data IS NOT NULL))"""

_HIT_COLUMNS = "response_id, run_id, location_id, search_term, fetched_at, position, product_json"


def _field(path: str, cast: str | None = None) -> str:
    v = f"json_extract_string(product_json, '{path}')"
    return f"TRY_CAST({v} AS {cast})" if cast else v


_FLAT_COLUMNS = f"""snapshot_date, search_term, location_id, {_field('$.productId')} AS product_id,
  {_field('$.upc')} AS upc, {_field('$.brand')} AS brand,
  coalesce(array_to_string(TRY_CAST(json_extract(product_json, '$.categories') AS VARCHAR[]), ','), '')
    AS categories,
  {_field('$.countryOrigin')} AS country_of_origin, {_field('$.description')} AS description,
  {_field('$.receiptDescription')} AS receipt_description,
  {_field('$.snapEligible', 'BOOLEAN')} AS snap_eligible,
  {_field('$.items[0].price.regular', 'DOUBLE')} AS price, {_field('$.items[0].size')} AS size,
  {_field('$.items[0].soldBy')} AS sold_by, {_field('$.itemInformation.grossWeight')} AS gross_weight,
  {_field('$.itemInformation.netWeight')} AS net_weight, {_field('$.temperature.indicator')} AS temperature,
  {_field('$.nutritionInformation[0].ingredientStatement')} AS ingredient_statement,
  product_json AS raw, run_ts AS ingestion_ts"""

EXPLODE_RESPONSES_SQL = f"WITH {_RUNS_CTE} SELECT {_HIT_COLUMNS} FROM hits"
TOP_HITS_SQL = f"WITH {_RUNS_CTE} SELECT {_HIT_COLUMNS} FROM hits WHERE position < 10"
FLATTEN_LISTINGS_SQL = f"WITH {_RUNS_CTE} SELECT {_FLAT_COLUMNS} FROM hits"
DAILY_BRONZE_INGEST_SQL = f"WITH {_RUNS_CTE} SELECT {_FLAT_COLUMNS} FROM hits WHERE position < 25"
SCHEDULED_DAILY_RUN_SQL = (f"WITH {_RUNS_CTE}, listings AS (SELECT {_FLAT_COLUMNS} FROM hits WHERE position < 25), "
                           f"{SILVER_CTE} SELECT * FROM silver")

EFFECTIVE_PRICE_SQL = """
WITH d AS (
  SELECT response_id, location_id, product_id, status,
         CASE WHEN json_valid(body) THEN TRY_CAST(json_extract_string(body, '$.data.items[0].price.regular') AS DOUBLE) END AS reg,
         CASE WHEN json_valid(body) THEN TRY_CAST(json_extract_string(body, '$.data.items[0].price.promo') AS DOUBLE) END AS promo
  FROM api_responses WHERE endpoint = 'details')
SELECT response_id, location_id, product_id,
       CASE WHEN status = 200 THEN (CASE WHEN reg IS NOT NULL AND reg <> 0 THEN reg ELSE promo END) END AS price
FROM d"""

INGEST_SUMMARY_SQL = """
WITH runs AS (SELECT run_id, bool_or(status BETWEEN 400 AND 499) AS failed FROM api_responses GROUP BY run_id),
s AS (SELECT *, CASE WHEN status < 500 AND json_valid(body) AND json_type(CAST(body AS JSON), '$.data') = 'ARRAY'
                     THEN json_array_length(body, '$.data') ELSE 0 END AS n
      FROM api_responses WHERE endpoint = 'search'),
g AS (SELECT run_id, count(*) AS responses, count(*) FILTER (WHERE status >= 500) AS server_errors,
             count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors, sum(n) AS raw_hits,
             count(DISTINCT location_id) AS stores, count(DISTINCT search_term) AS terms
      FROM s GROUP BY run_id)
SELECT g.run_id, responses, server_errors, client_errors,
       CAST(CASE WHEN r.failed THEN 0 ELSE raw_hits END AS BIGINT) AS hits, stores, terms,
       client_errors > 0 AS failed,
       (CASE WHEN r.failed THEN 0 ELSE raw_hits END) = 0 AND NOT client_errors > 0 AS empty
FROM g LEFT JOIN runs r USING (run_id)"""

_SPEC_NORM = "trim(regexp_replace(lower(coalesce({x}, '')), '[^a-z0-9]+', ' ', 'g'))"
_CANDIDATES_CTE = _RUNS_CTE + f""",
cand0 AS (
  SELECT h.*, b.canonical_product_id, b.expected_category, b.expected_temperature, b.snap_eligible AS spec_snap,
         TRY_CAST(json_extract(product_json, '$.categories') AS VARCHAR[]) AS cats,
         {_SPEC_NORM.format(x=_field('$.temperature.indicator'))} AS t,
         {_field('$.snapEligible', 'BOOLEAN')} AS snap
  FROM hits h JOIN basket_specs b ON h.search_term = b.search_term
  WHERE h.status = 200 AND h.position < 10),
cand AS (
  SELECT *,
    CASE WHEN contains(t, 'frozen') THEN 'FROZEN' WHEN contains(t, 'refriger') THEN 'REFRIGERATED'
         WHEN contains(t, 'ambient') THEN 'AMBIENT' END AS temp_class,
    coalesce(len(list_filter(cats, lambda c: {_SPEC_NORM.format(x='c')} = {_SPEC_NORM.format(x='expected_category')})) > 0, false)
      AS category_ok
  FROM cand0),
tested AS (
  SELECT *, coalesce(temp_class = expected_temperature, false) AS temperature_ok,
         snap IS NOT DISTINCT FROM spec_snap AS snap_ok
  FROM cand),
verdict AS (SELECT *, category_ok AND temperature_ok AND snap_ok AS accepted FROM tested)"""

FILTER_BY_SPEC_SQL = f"""WITH {_CANDIDATES_CTE}
SELECT snapshot_date, search_term, location_id, {_field('$.brand')} AS brand, cats AS categories,
  {_field('$.countryOrigin')} AS country_of_origin, {_field('$.description')} AS description,
  snap AS snap_eligible, {_field('$.receiptDescription')} AS receipt_description,
  {_field('$.items[0].price.regular', 'DOUBLE')} AS price, {_field('$.items[0].size')} AS size,
  {_field('$.items[0].soldBy')} AS sold_by, {_field('$.itemInformation.grossWeight')} AS gross_weight,
  {_field('$.itemInformation.netWeight')} AS net_weight, temp_class AS temperature,
  {_field('$.nutritionInformation[0].ingredientStatement')} AS ingredient_statement,
  {_field('$.productId')} AS raw_product_id
FROM verdict WHERE accepted"""

SPEC_REJECTIONS_SQL = f"""WITH {_CANDIDATES_CTE}
SELECT response_id, search_term, location_id, position, {_field('$.productId')} AS raw_product_id,
  CASE WHEN NOT category_ok THEN 'category' WHEN NOT temperature_ok THEN 'temperature' ELSE 'snap' END AS reason
FROM verdict WHERE NOT accepted"""

SPEC_INGEST_SUMMARY_SQL = f"""WITH {_CANDIDATES_CTE}
SELECT run_id, count(*) AS candidates, count(*) FILTER (WHERE accepted) AS inserted,
       count(*) FILTER (WHERE NOT accepted) AS rejected, count(DISTINCT location_id) AS stores,
       count(DISTINCT search_term) AS terms, count(DISTINCT response_id) AS requests,
       count(*) / count(DISTINCT response_id) AS candidates_per_request
FROM verdict GROUP BY run_id"""

_CONFORM = """
SELECT CAST(timezone('UTC', r.started_at) AS DATE) AS snapshot_date,
       coalesce(s.site, '') AS site, coalesce(s.zipcode, '') AS zipcode, coalesce(s.category, '') AS category,
       coalesce(s.query, '') AS search_term, coalesce(s.name, '') AS product_name, s.price,
       coalesce(s.url, '') AS product_url, s.store_name,
       TRY_CAST(CASE WHEN s.scraped_at LIKE '%+__:__' OR s.scraped_at LIKE '%-__:__' OR s.scraped_at LIKE '%Z'
                     THEN s.scraped_at ELSE s.scraped_at || '+00:00' END AS TIMESTAMPTZ) AS scraped_at,
       r.started_at AS ingestion_ts,
       CAST(json_object('site', s.site, 'zipcode', s.zipcode, 'category', s.category, 'query', s.query,
                        'name', s.name, 'price', s.price, 'url', s.url, 'store_name', s.store_name,
                        'scraped_at', s.scraped_at) AS VARCHAR) AS raw
FROM scraped_records s JOIN scrape_runs r USING (run_id)"""

CONFORM_SCRAPED_SQL = _CONFORM

_BASKET = _RUNS_CTE + f""",
dedup AS (SELECT DISTINCT ON (response_id) * FROM api_responses),
top AS (
  SELECT h.run_id, h.location_id, b.canonical_product_id,
         arg_max(h.search_term, h.response_id) AS search_term,
         arg_max(h.run_ts, h.response_id) AS snapshot_ts,
         arg_max(h.product_json, h.response_id) AS raw_search
  FROM (SELECT DISTINCT * FROM hits) h JOIN basket_specs b ON h.search_term = b.search_term
  WHERE h.position = 0 AND h.status = 200 GROUP BY ALL),
det AS (
  SELECT o.run_id, o.location_id, o.product_id,
         arg_max(CASE WHEN json_valid(o.body) THEN
           (CASE WHEN TRY_CAST(json_extract_string(o.body, '$.data.items[0].price.regular') AS DOUBLE) <> 0
                 THEN TRY_CAST(json_extract_string(o.body, '$.data.items[0].price.regular') AS DOUBLE)
                 ELSE TRY_CAST(json_extract_string(o.body, '$.data.items[0].price.promo') AS DOUBLE) END) END,
           o.response_id) AS price,
         arg_max(o.body, o.response_id) AS body
  FROM ok o WHERE o.endpoint = 'details' AND o.status = 200 GROUP BY ALL),
snap AS (
  SELECT t.run_id, t.snapshot_ts, t.canonical_product_id, t.search_term,
         json_extract_string(t.raw_search, '$.productId') AS product_id, t.location_id, d.price,
         json_extract_string(t.raw_search, '$.brand') AS brand,
         json_extract_string(t.raw_search, '$.description') AS description,
         CAST(NULL AS VARCHAR[]) AS categories, CAST(NULL AS VARCHAR) AS raw, t.raw_search,
         d.body AS raw_details
  FROM top t LEFT JOIN det d ON d.run_id = t.run_id AND d.location_id = t.location_id
       AND d.product_id = json_extract_string(t.raw_search, '$.productId'))"""

BASKET_PRICE_SNAPSHOT_SQL = f"WITH {_BASKET} SELECT * FROM snap"
WRITE_SNAPSHOT_JSONL_SQL = (f"WITH {_BASKET} SELECT *, CAST(timezone('UTC', snapshot_ts) AS DATE) AS snapshot_day "
                            f"FROM snap")

GOLD_BASKET_PRICE_INDEX_SQL = f"""WITH {_BASKET},
daily AS (
  SELECT CAST(timezone('UTC', snapshot_ts) AS DATE) AS snapshot_date, location_id, canonical_product_id,
         arg_max(price, (snapshot_ts, run_id)) FILTER (WHERE price > 0) AS price
  FROM snap GROUP BY ALL),
base AS (SELECT location_id, canonical_product_id, arg_min(price, snapshot_date) AS base
         FROM daily WHERE price IS NOT NULL GROUP BY ALL)
SELECT snapshot_date, location_id, (SELECT count(*) FROM basket_specs) AS items_total, count(price) AS items_priced,
       sum(price) AS basket_cost, 100 * sum(price) / sum(base) FILTER (WHERE price IS NOT NULL) AS price_index
FROM daily LEFT JOIN base USING (location_id, canonical_product_id) GROUP BY snapshot_date, location_id"""

ORDERED_TERMS_SQL = f"""WITH {CATALOG_CTE},
seqd AS (SELECT term_raw, term_key, position * 100000 + i AS seq FROM el)
SELECT 'raw' AS mode, term_raw AS search_term,
       CAST(row_number() OVER (ORDER BY min(seq)) - 1 AS INTEGER) AS rank
FROM seqd WHERE term_raw IS NOT NULL AND term_raw <> '' GROUP BY term_raw
UNION ALL
SELECT 'normalised' AS mode, term_key AS search_term,
       CAST(row_number() OVER (ORDER BY min(seq)) - 1 AS INTEGER) AS rank
FROM seqd WHERE term_key <> '' GROUP BY term_key"""

APPEND_BRONZE_SQL = "SELECT * FROM listings"

def _upsert(target: str, source: str) -> str:
    """Rows of ``target`` whose four keys equal no ``source`` row (plain equality), plus ``source``."""
    return f"""
SELECT * FROM {target} t WHERE NOT EXISTS (
  SELECT 1 FROM {source} u WHERE u.snapshot_date = t.snapshot_date AND u.location_id = t.location_id
    AND u.search_term = t.search_term AND u.product_id = t.product_id)
UNION ALL SELECT * FROM {source}"""


MERGE_UPSERT_SQL = (
    f"WITH {RULES_CTE}, "
    "early AS (SELECT * FROM listings WHERE ingestion_ts < TIMESTAMPTZ '2025-05-01 00:00:00+00'), "
    "late AS (SELECT * FROM listings WHERE ingestion_ts >= TIMESTAMPTZ '2025-05-01 00:00:00+00'), "
    f"{silver_cte('early', 'e_')}, {silver_cte('late', 'l_')} "
    + _upsert("e_silver", "l_silver"))

REBUILD_SILVER_SQL = (
    f"WITH {RULES_CTE}, "
    "existing AS (SELECT * FROM listings WHERE ingestion_ts < TIMESTAMPTZ '2025-05-15 00:00:00+00'), "
    "recent AS (SELECT * FROM listings WHERE snapshot_date >= DATE '2025-05-06'), "
    f"{silver_cte('existing', 'e_')}, {silver_cte('recent', 'r_')} "
    + _upsert("e_silver", "r_silver"))

COVERAGE_AUDIT_SQL = f"""WITH {_GAPS}
SELECT 'missing_from_silver' AS gap, term FROM miss
UNION ALL SELECT 'never_collected' AS gap, term FROM never"""

_STRATEGY = f"nullif(lower({_STRIP.format(x='strategy')}), '')"
VALIDATE_RULES_SQL = f"""WITH {CATALOG_CTE},
ov AS (
  SELECT search_term, {_STRATEGY} AS strat,
         {_toklist('any_of')} AS a, {_toklist('require_any_of')} AS ra,
         {_toklist('require_all_of')} AS rl, {_toklist('none_of')} AS n
  FROM term_rules)
SELECT 'unknown_strategy' AS kind, search_term AS subject, 'unknown strategy ''' || strat || '''' AS detail
FROM ov WHERE strat IS NOT NULL
  AND strat NOT IN ('all_tokens', 'any_of', 'require_any_of', 'require_all_of', 'none_of')
UNION ALL
SELECT 'empty_strategy_list', search_term, 'strategy ''' || strat || ''' has no tokens in its own list' FROM ov
WHERE (strat = 'any_of' AND len(a) = 0) OR (strat = 'require_any_of' AND len(ra) = 0)
   OR (strat = 'require_all_of' AND len(rl) = 0) OR (strat = 'none_of' AND len(n) = 0)
UNION ALL
SELECT 'blank_category', bucket_key, 'expected_category is blank' FROM bucket_categories
WHERE expected_category IS NULL OR {_STRIP.format(x='expected_category')} = ''
UNION ALL
SELECT DISTINCT 'bucket_without_category', e.bucket_key, 'bucket has catalogue terms but no expected category'
FROM el e WHERE e.term_key <> '' AND e.bucket_key NOT IN (SELECT bucket_key FROM bucket_categories)
UNION ALL
SELECT 'empty_catalogue', NULL, 'the catalogue holds no search term' FROM (SELECT count(*) AS c FROM cat) WHERE c = 0"""

_PRICE_T = "lower(regexp_replace(price, '^\\s+|\\s+$', '', 'g'))"
SCRAPED_PRICE_PARSE_SQL = f"""
WITH c AS ({_CONFORM}),
p AS (SELECT *, {_PRICE_T} AS t FROM c),
m AS (SELECT *,
  regexp_matches(t, '^(\\d+)\\s*for\\s*\\$?\\s*(\\d+(?:\\.\\d+)?)$') AS multi,
  regexp_matches(t, '^\\$?\\s*(\\d+(?:\\.\\d+)?)\\s*/\\s*([a-z]+)$') AS per,
  regexp_matches(t, '^\\$?\\s*(\\d+(?:\\.\\d+)?)$') AS plain FROM p),
v AS (SELECT *,
  CASE WHEN multi THEN CAST(regexp_extract(t, '^(\\d+)', 1) AS INTEGER) WHEN per OR plain THEN 1 END AS quantity,
  CASE WHEN multi THEN CAST(regexp_extract(t, '(\\d+(?:\\.\\d+)?)$', 1) AS DOUBLE)
       WHEN per OR plain THEN CAST(regexp_extract(t, '(\\d+(?:\\.\\d+)?)', 1) AS DOUBLE) END AS total_price,
  CASE WHEN per THEN regexp_extract(t, '([a-z]+)$', 1) WHEN multi OR plain THEN 'each' END AS unit
  FROM m)
SELECT snapshot_date, site, zipcode, search_term, product_name, price, quantity, total_price, unit,
       CASE WHEN quantity > 0 THEN total_price / quantity END AS unit_price
FROM v"""

LABEL_BATCHES_SQL = f"""WITH {_CANDIDATES},
w AS (SELECT *,
        list_filter(string_split(regexp_replace(lower(search_term), '[^a-z0-9]+', ' ', 'g'), ' '), lambda x: x <> '') AS tw,
        list_filter(string_split(regexp_replace(lower(description), '[^a-z0-9]+', ' ', 'g'), ' '), lambda x: x <> '') AS dw
      FROM batches),
m AS (SELECT *, list_filter(tw, lambda x: NOT list_contains(dw, x)) AS missing FROM w)
SELECT search_term, batch, idx,
       CASE WHEN len(missing) > 0 THEN 'FAIL' ELSE 'PASS' END AS label,
       CASE WHEN len(missing) > 0 THEN 'missing word: ' || missing[1] ELSE 'all words present' END AS reason,
       1 AS attempts
FROM m"""

PRICE_HISTORY_BY_PRODUCT_SQL = f"""WITH {SILVER_CTE},
daily AS (SELECT snapshot_date, location_id, product_id, arg_max(price, (ingestion_ts, price)) AS price
          FROM silver WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT snapshot_date, location_id, product_id, price,
       lag(snapshot_date) OVER w AS previous_date, lag(price) OVER w AS previous_price,
       price - lag(price) OVER w AS price_change
FROM daily WINDOW w AS (PARTITION BY location_id, product_id ORDER BY snapshot_date)"""

_PRICED = "product_id IS NOT NULL AND price > 0 AND isfinite(price)"


def _words(x: str) -> str:
    return f"list_distinct(list_filter(string_split(trim({_text(x)}), ' '), lambda w: w <> ''))"


_LINKS = f"""{SILVER_CTE},
names AS (SELECT DISTINCT {_key('query')} AS search_term_norm, trim({_text('name')}) AS name_norm, {_words('name')} AS nw
          FROM scraped_records WHERE trim({_text('name')}) <> ''),
offers AS (SELECT DISTINCT {_key('search_term')} AS search_term_norm, product_id, {_words('description')} AS dw
           FROM silver WHERE product_id IS NOT NULL),
pairs AS (SELECT search_term_norm, name_norm, product_id, max(len(list_intersect(nw, dw)) / len(list_distinct(nw || dw))) AS sim
          FROM names JOIN offers USING (search_term_norm) GROUP BY ALL),
best AS (SELECT * FROM pairs WHERE sim >= 0.5
         QUALIFY row_number() OVER (PARTITION BY search_term_norm, name_norm ORDER BY sim DESC, product_id) = 1),
links AS (SELECT search_term_norm, name_norm, product_id, sim AS similarity
          FROM (SELECT DISTINCT search_term_norm, name_norm FROM names) LEFT JOIN best USING (search_term_norm, name_norm))"""

LINK_RETAILER_PRODUCTS_SQL = f"WITH {_LINKS} SELECT * FROM links"

RETAILER_PRICE_COMPARISON_SQL = f"""WITH {_LINKS},
r AS (SELECT DISTINCT * FROM scraped_records),
t AS (SELECT r.site, r.query, r.name, date_trunc('month', timezone('UTC', s.started_at))::DATE AS month,
             lower({_STRIP.format(x='r.price')}) AS p FROM r JOIN scrape_runs s USING (run_id)),
v AS (SELECT *, CASE
        WHEN regexp_full_match(p, '\\$?\\d+(\\.\\d+)?') THEN CAST(replace(p, '$', '') AS DOUBLE)
        WHEN regexp_full_match(p, '\\d+ for \\$?\\d+(\\.\\d+)?') AND CAST(split_part(p, ' ', 1) AS DOUBLE) > 0
          THEN CAST(replace(split_part(p, ' for ', 2), '$', '') AS DOUBLE) / CAST(split_part(p, ' ', 1) AS DOUBLE) END AS price FROM t),
a AS (SELECT v.month, v.site, l.product_id, count(*) AS scraped_rows, avg(v.price) AS scraped_price
      FROM v JOIN links l ON l.search_term_norm = {_key('v.query')} AND l.name_norm = trim({_text('v.name')})
      WHERE l.product_id IS NOT NULL AND v.price > 0 GROUP BY ALL),
b AS (SELECT date_trunc('month', snapshot_date)::DATE AS month, product_id, avg(price) AS api_price
      FROM silver WHERE {_PRICED} GROUP BY ALL)
SELECT month, site, product_id, scraped_rows, scraped_price, api_price, scraped_price / api_price AS price_ratio
FROM a JOIN b USING (month, product_id)"""

_ATTRIBUTES = ["upc", "brand", "description", "categories", "size", "temperature", "snap_eligible"]
PRODUCT_DIMENSION_SQL = f"""WITH {SILVER_CTE},
d AS (SELECT * FROM silver WHERE product_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY product_id, snapshot_date
                                 ORDER BY ingestion_ts DESC, {', '.join(f'{c} DESC NULLS LAST' for c in _ATTRIBUTES)}) = 1),
c AS (SELECT *, row_number() OVER w = 1 OR {' OR '.join(f'{c} IS DISTINCT FROM lag({c}) OVER w' for c in _ATTRIBUTES)} AS starts
      FROM d WINDOW w AS (PARTITION BY product_id ORDER BY snapshot_date))
SELECT product_id, CAST(row_number() OVER w AS INTEGER) AS version, {', '.join(_ATTRIBUTES)}, snapshot_date AS valid_from,
       lead(snapshot_date) OVER w - 1 AS valid_to, lead(snapshot_date) OVER w IS NULL AS is_current
FROM c WHERE starts WINDOW w AS (PARTITION BY product_id ORDER BY snapshot_date)"""

# Every phrase is left out in turn, and all listings of its term are judged again.
_WITHOUT = "list_filter(none_of_tokens, lambda t: t <> phrase AND contains(description_norm, t))"
EXCLUSION_PHRASE_IMPACT_SQL = f"""WITH {SCORED_CTE},
phrases AS (SELECT DISTINCT search_term_norm, unnest(none_of_tokens) AS phrase FROM rules),
hits AS (SELECT p.*, s.product_id, matched_category AND len({_WITHOUT}) = 0
                AND (matched_all_tokens OR match_strategy = 'none_of') AS lost
         FROM phrases p JOIN scored s USING (search_term_norm) WHERE contains(description_norm, phrase))
SELECT search_term_norm, phrase, count(lost) AS blocked, count(*) FILTER (WHERE lost) AS lost,
       count(DISTINCT product_id) FILTER (WHERE lost) AS lost_products
FROM phrases LEFT JOIN hits USING (search_term_norm, phrase) GROUP BY ALL"""

GOLD_CATEGORY_PRICE_INDEX_SQL = f"""WITH RECURSIVE {SILVER_CTE},
d AS (SELECT bucket_key, location_id, product_id, snapshot_date, arg_max(price, (ingestion_ts, price)) AS price
      FROM silver WHERE {_PRICED} GROUP BY ALL),
m AS (SELECT bucket_key, location_id, product_id, date_trunc('month', snapshot_date)::DATE AS month, avg(price) AS price FROM d GROUP BY ALL),
months AS (SELECT bucket_key, month, count(*) AS store_products, row_number() OVER (PARTITION BY bucket_key ORDER BY month) AS k
           FROM m GROUP BY bucket_key, month),
steps AS (SELECT a.bucket_key, a.month, a.store_products, a.k, count(q.price) AS matched, exp(avg(ln(p.price / q.price))) AS change
          FROM months a JOIN m p USING (bucket_key, month) LEFT JOIN months b ON b.bucket_key = a.bucket_key AND b.k = a.k - 1
          LEFT JOIN m q ON q.bucket_key = b.bucket_key AND q.month = b.month AND q.location_id = p.location_id AND q.product_id = p.product_id
          GROUP BY ALL),
chain AS (SELECT bucket_key, month, store_products, k, matched, 100.0::DOUBLE AS price_index FROM steps WHERE k = 1
          UNION ALL SELECT s.bucket_key, s.month, s.store_products, s.k, s.matched, c.price_index * coalesce(s.change, 1)
          FROM chain c JOIN steps s ON s.bucket_key = c.bucket_key AND s.k = c.k + 1)
SELECT bucket_key, month, store_products, matched, price_index FROM chain"""

GOLD_LOWEST_UNIT_PRICES_SQL = f"""WITH {SILVER_CTE},
t AS (SELECT *, lower({_STRIP.format(x='size')}) AS s FROM silver WHERE price > 0 AND isfinite(price)),
p AS (SELECT *, regexp_extract(CASE WHEN s = 'each' THEN '1 ct' ELSE s END,
        '^(\\d+(?:\\.\\d+)?)(?:/(\\d+))?\\s*(fl oz|oz|lb|g|kg|pt|qt|gal|ml|l|ct)(?:\\s.*)?$', ['n', 'd', 'u']) AS x FROM t),
q AS (SELECT *, CAST(nullif(x.n, '') AS DOUBLE) / coalesce(CAST(nullif(x.d, '') AS DOUBLE), 1) AS n FROM p WHERE x.u <> ''),
u AS (SELECT snapshot_date, {_key('search_term')} AS search_term_norm, location_id, product_id,
        CASE WHEN x.u IN ('oz', 'lb', 'g', 'kg') THEN 'oz' WHEN x.u = 'ct' THEN 'ct' ELSE 'fl oz' END AS unit,
        price / (n * CASE x.u WHEN 'lb' THEN 16 WHEN 'g' THEN 1 / 28.349523125 WHEN 'kg' THEN 1000 / 28.349523125 WHEN 'pt' THEN 16
          WHEN 'qt' THEN 32 WHEN 'gal' THEN 128 WHEN 'ml' THEN 1 / 29.5735295625 WHEN 'l' THEN 1000 / 29.5735295625 ELSE 1 END) AS up
      FROM q WHERE n > 0)
SELECT snapshot_date, search_term_norm, unit, min(up) AS lowest_unit_price, count(DISTINCT product_id) AS products,
       arg_min(location_id, (round(up, 12), location_id, product_id)) AS location_id,
       (arg_min({{'p': product_id}}, (round(up, 12), location_id, product_id))).p AS product_id
FROM u GROUP BY ALL"""

AUDIT_CHOSEN_TERMS_SQL = f"""WITH {SILVER_CTE},
written AS (SELECT string_agg(search_term, ',' ORDER BY search_term) AS l FROM term_rules),
split AS (SELECT unnest(string_split(l, ',')) AS t, unnest(generate_series(1, len(string_split(l, ',')))) AS i FROM written),
chosen AS (SELECT {_key('t')} AS search_term, row_number() OVER (ORDER BY min(i)) - 1 AS term_rank FROM split WHERE {_key('t')} <> '' GROUP BY {_key('t')}),
pairs AS (SELECT DISTINCT search_term, description, categories FROM silver WHERE search_term IN (SELECT search_term FROM chosen)),
c AS (SELECT search_term, row_number() OVER (PARTITION BY search_term ORDER BY description NULLS FIRST, categories NULLS FIRST) - 1 AS idx,
             coalesce(description, '') AS description, coalesce(categories, '') AS categories FROM pairs),
calls AS (SELECT *, try_cast(reply AS JSON) AS j, row_number() OVER (PARTITION BY search_term, batch ORDER BY received_at, attempt, reply) AS n
          FROM label_replies),
good AS (SELECT search_term, batch, n, CAST(json_extract(j, '$.results') AS JSON[]) AS results FROM calls
         WHERE n <= 5 AND json_type(j) = 'OBJECT' AND json_type(j, '$.results') = 'ARRAY'),
first AS (SELECT * FROM good WHERE len(list_filter(results, lambda r: json_type(r) <> 'OBJECT')) = 0
          QUALIFY row_number() OVER (PARTITION BY search_term, batch ORDER BY n) = 1),
res AS (SELECT search_term, batch, unnest(results) AS r, unnest(generate_series(1, len(results))) AS pos FROM first),
last AS (SELECT search_term, batch, CAST(json_extract(r, '$.idx') AS BIGINT) AS idx,
           arg_max(coalesce(upper({_STRIP.format(x="json_extract_string(r, '$.label')")}), ''), pos) AS lab,
           arg_max(coalesce({_STRIP.format(x="json_extract_string(r, '$.reason')")}, ''), pos) AS rea FROM res GROUP BY ALL)
SELECT c.search_term, CAST(t.term_rank AS INTEGER) AS term_rank, CAST(c.idx AS INTEGER) AS idx,
  CASE WHEN l.lab IN ('PASS', 'FAIL') THEN l.lab ELSE 'UNCLEAR' END AS label,
  CASE WHEN f.n IS NULL THEN 'No usable reply' WHEN l.idx IS NULL THEN 'Missing idx in model output'
       WHEN l.rea = '' AND l.lab NOT IN ('PASS', 'FAIL', 'UNCLEAR') THEN 'Invalid label returned' ELSE l.rea END AS reason,
  c.description, c.categories, CAST(coalesce(f.n, 5) AS INTEGER) AS attempts,
  CASE coalesce(f.n, 5) WHEN 1 THEN 0 WHEN 2 THEN 2 WHEN 3 THEN 6 WHEN 4 THEN 14 ELSE 30 END AS wait_seconds
FROM c JOIN chosen t USING (search_term) LEFT JOIN first f ON f.search_term = c.search_term AND f.batch = c.idx // 25
LEFT JOIN last l ON l.search_term = c.search_term AND l.batch = c.idx // 25 AND l.idx = c.idx"""

_DIMENSION = PRODUCT_DIMENSION_SQL.removeprefix(f"WITH {SILVER_CTE},")
GOLD_PRICE_FACTS_SQL = f"""WITH {SILVER_CTE},
dim AS (WITH {_DIMENSION}),
f AS (SELECT *, {_key('search_term')} AS k FROM silver WHERE product_id IS NOT NULL),
counted AS (SELECT snapshot_date, location_id, product_id, count(DISTINCT k) AS terms FROM f GROUP BY ALL),
p AS (SELECT snapshot_date, location_id, product_id, price FROM f
      QUALIFY row_number() OVER (PARTITION BY snapshot_date, location_id, product_id ORDER BY ingestion_ts DESC, price DESC NULLS LAST) = 1),
held AS (SELECT p.snapshot_date, p.location_id, p.product_id, t.snapshot_ts, t.chain, t.zipcode
      FROM p JOIN stores t ON t.location_id = p.location_id AND CAST(timezone('UTC', t.snapshot_ts) AS DATE) <= p.snapshot_date
      QUALIFY row_number() OVER (PARTITION BY p.snapshot_date, p.location_id, p.product_id ORDER BY t.snapshot_ts DESC) = 1)
SELECT snapshot_date, location_id, product_id, price, terms,
       (SELECT max(d.version) FROM dim d WHERE d.product_id = p.product_id AND d.valid_from <= p.snapshot_date) AS product_version,
       held.snapshot_ts AS store_snapshot_ts, held.chain, held.zipcode
FROM p JOIN counted USING (snapshot_date, location_id, product_id) LEFT JOIN held USING (snapshot_date, location_id, product_id)"""

GOLD_SALE_PERIODS_SQL = f"""WITH {SILVER_CTE},
r AS (SELECT *, CASE WHEN json_type(raw, '$.items[0].price.regular') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                     THEN CAST(json_extract(raw, '$.items[0].price.regular') AS DOUBLE) END AS regular,
             CASE WHEN json_type(raw, '$.items[0].price.promo') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                  THEN CAST(json_extract(raw, '$.items[0].price.promo') AS DOUBLE) END AS promo
      FROM silver WHERE product_id IS NOT NULL),
o AS (SELECT *, coalesce(promo > 0 AND promo < regular, false) AS sale FROM r WHERE regular > 0
      QUALIFY row_number() OVER (PARTITION BY location_id, product_id, snapshot_date ORDER BY ingestion_ts DESC, raw DESC) = 1),
b AS (SELECT *, sale AND NOT coalesce(lag(sale) OVER w, false) AS starts, max(snapshot_date) OVER (PARTITION BY location_id, product_id) AS newest
      FROM o WINDOW w AS (PARTITION BY location_id, product_id ORDER BY snapshot_date)),
g AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY location_id, product_id ORDER BY snapshot_date) AS k FROM b)
SELECT location_id, product_id, min(snapshot_date) AS sale_start, max(snapshot_date) AS sale_end, count(*) AS observed_days,
       min(promo) AS lowest_promo_price, max(1 - promo / regular) AS highest_discount, max(snapshot_date) = any_value(newest) AS is_open
FROM g WHERE sale GROUP BY location_id, product_id, k"""

RETAILER_SILVER_SQL = f"""WITH {RULES_CTE},
conformed AS ({_CONFORM}),
named AS (SELECT *, product_name AS description, category AS categories FROM conformed),{scored_cte('named')}
SELECT snapshot_date, site, zipcode, category, search_term, product_name, price, product_url, store_name, scraped_at, ingestion_ts, raw,
       expected_category AS canonical_category, bucket_key
FROM scored WHERE kept
QUALIFY row_number() OVER (PARTITION BY snapshot_date, site, zipcode, search_term, product_name
  ORDER BY ingestion_ts DESC NULLS LAST, scraped_at DESC NULLS LAST, product_url DESC, price DESC NULLS LAST, store_name DESC NULLS LAST,
           category DESC) = 1"""

PRODUCT_MASTER_INGEST_SQL = f"""WITH {_RUNS_CTE},
looked AS (SELECT DISTINCT run_id, run_ts, response_id, CAST(json_extract(body, '$.data') AS VARCHAR) AS product_json FROM ok
           WHERE endpoint = 'details' AND status = 200 AND json_valid(body) AND json_type(CAST(body AS JSON), '$.data') = 'OBJECT'),
seen AS (SELECT run_id, run_ts, response_id, position, 'search' AS source, search_term AS st, product_json FROM hits
         UNION ALL SELECT run_id, run_ts, response_id, 0, 'details', NULL, product_json FROM looked),
ids AS (SELECT *, {_field('$.productId')} AS pid FROM seen WHERE {_field('$.productId')} IS NOT NULL),
terms AS (SELECT run_id, pid, st FROM ids WHERE source = 'search'
          QUALIFY row_number() OVER (PARTITION BY run_id, pid ORDER BY response_id DESC, position) = 1),
best AS (SELECT * FROM ids QUALIFY row_number() OVER (PARTITION BY run_id, pid ORDER BY source, response_id DESC, position) = 1)
SELECT run_id, run_ts AS ingestion_ts, source, terms.st AS search_term, pid AS product_id, {_field('$.upc')} AS upc, {_field('$.brand')} AS brand,
  {_field('$.description')} AS description, TRY_CAST(json_extract(product_json, '$.categories') AS VARCHAR[]) AS categories,
  {_field('$.items[0].size')} AS size, {_field('$.temperature.indicator')} AS temperature,
  CASE WHEN {_field('$.description')} ILIKE '%made with organic%' THEN 'made with organic' WHEN {_field('$.description')} ILIKE '%organic%' THEN 'organic' END
    AS organic_claim,
  regexp_matches(lower(concat_ws(' ', {_field('$.description')}, {_field('$.nutritionInformation[0].ingredientStatement')})), '\\bnon[^a-z0-9]+gmo\\b') AS non_gmo,
  {_field('$.snapEligible', 'BOOLEAN')} AS snap_eligible, product_json AS raw
FROM best LEFT JOIN terms USING (run_id, pid)"""

SUGGEST_EXCLUSION_PHRASES_SQL = f"""WITH {_VERDICTS},
audited AS (SELECT * FROM verdicts),{scored_cte('audited', 'audit_')},
w AS (SELECT search_term, list_filter(string_split(description_norm, ' '), lambda x: x <> '') AS ws FROM audit_scored WHERE label = 'FAIL'),
i AS (SELECT search_term, ws, unnest(generate_series(1, len(ws))) AS i FROM w),
offered AS (SELECT search_term, ws[i] AS phrase FROM i UNION SELECT search_term, ws[i] || ' ' || ws[i + 1] FROM i WHERE i < len(ws))
SELECT o.search_term, o.phrase, count(*) FILTER (WHERE a.label = 'FAIL') AS fail_rows, count(*) FILTER (WHERE a.label = 'UNCLEAR') AS unclear_rows
FROM offered o JOIN audit_scored a ON a.search_term = o.search_term AND contains(a.description_norm, o.phrase)
WHERE NOT contains({_text('o.search_term')}, o.phrase)
GROUP BY ALL HAVING count(*) FILTER (WHERE a.label = 'PASS') = 0"""

# Query name -> reference SQL, for the queries whose result SQL can state.
SQL_BY_QUERY = {
    "normalize_text": NORMALIZE_TEXT_SQL,
    "compile_rules": COMPILE_RULES_SQL,
    "term_catalog": TERM_CATALOG_SQL,
    "split_categories": SPLIT_CATEGORIES_SQL,
    "classify_temperature": CLASSIFY_TEMPERATURE_SQL,
    "attach_rules": ATTACH_RULES_SQL,
    "strip_phrases": STRIP_PHRASES_SQL,
    "tokenize_terms": TOKENIZE_TERMS_SQL,
    "match_all_tokens": MATCH_ALL_TOKENS_SQL,
    "match_any_of": MATCH_ANY_OF_SQL,
    "match_require_all_of": MATCH_REQUIRE_ALL_OF_SQL,
    "match_none_of": MATCH_NONE_OF_SQL,
    "exclusion_gate": EXCLUSION_GATE_SQL,
    "match_category": MATCH_CATEGORY_SQL,
    "score_listings": SCORE_LISTINGS_SQL,
    "rejected_listings": REJECTED_LISTINGS_SQL,
    "build_silver": BUILD_SILVER_SQL,
    "latest_per_key": LATEST_PER_KEY_SQL,
    "lookback_filter": LOOKBACK_FILTER_SQL,
    "bronze_duplicate_keys": BRONZE_DUPLICATE_KEYS_SQL,
    "match_rate_by_term": MATCH_RATE_BY_TERM_SQL,
    "distinct_terms": DISTINCT_TERMS_SQL,
    "terms_in_bronze": TERMS_IN_BRONZE_SQL,
    "terms_missing_from_silver": TERMS_MISSING_FROM_SILVER_SQL,
    "terms_never_collected": TERMS_NEVER_COLLECTED_SQL,
    "coverage_summary": COVERAGE_SUMMARY_SQL,
    "coverage_listing": COVERAGE_LISTING_SQL,
    "audit_candidates": AUDIT_CANDIDATES_SQL,
    "limit_per_term": LIMIT_PER_TERM_SQL,
    "assign_batches": ASSIGN_BATCHES_SQL,
    "reconcile_verdicts": RECONCILE_VERDICTS_SQL,
    "write_audit_report": RECONCILE_VERDICTS_SQL,
    "audit_summary": AUDIT_SUMMARY_SQL,
    "scrape_summary": SCRAPE_SUMMARY_SQL,
    "pending_collections": PENDING_COLLECTIONS_SQL,
    "request_grid": REQUEST_GRID_SQL,
    "store_term_gaps": STORE_TERM_GAPS_SQL,
    "explode_responses": EXPLODE_RESPONSES_SQL,
    "top_hits": TOP_HITS_SQL,
    "flatten_listings": FLATTEN_LISTINGS_SQL,
    "daily_bronze_ingest": DAILY_BRONZE_INGEST_SQL,
    "streaming_bronze_ingest": DAILY_BRONZE_INGEST_SQL,
    "effective_price": EFFECTIVE_PRICE_SQL,
    "ingest_summary": INGEST_SUMMARY_SQL,
    "filter_by_spec": FILTER_BY_SPEC_SQL,
    "basket_spec_snapshot": FILTER_BY_SPEC_SQL,
    "spec_rejections": SPEC_REJECTIONS_SQL,
    "spec_ingest_summary": SPEC_INGEST_SUMMARY_SQL,
    "conform_scraped": CONFORM_SCRAPED_SQL,
    "union_retailers": CONFORM_SCRAPED_SQL,
    "retailer_scrape_ingest": CONFORM_SCRAPED_SQL,
    "streaming_scrape_ingest": CONFORM_SCRAPED_SQL,
    "basket_price_snapshot": BASKET_PRICE_SNAPSHOT_SQL,
    "gold_basket_price_index": GOLD_BASKET_PRICE_INDEX_SQL,
    "write_snapshot_jsonl": WRITE_SNAPSHOT_JSONL_SQL,
    "ordered_terms": ORDERED_TERMS_SQL,
    "append_bronze": APPEND_BRONZE_SQL,
    "merge_upsert": MERGE_UPSERT_SQL,
    "scraped_price_parse": SCRAPED_PRICE_PARSE_SQL,
    "label_batches": LABEL_BATCHES_SQL,
    "validate_rules": VALIDATE_RULES_SQL,
    "price_history_by_product": PRICE_HISTORY_BY_PRODUCT_SQL,
    "link_retailer_products": LINK_RETAILER_PRODUCTS_SQL,
    "retailer_price_comparison": RETAILER_PRICE_COMPARISON_SQL,
    "product_dimension": PRODUCT_DIMENSION_SQL,
    "exclusion_phrase_impact": EXCLUSION_PHRASE_IMPACT_SQL,
    "gold_category_price_index": GOLD_CATEGORY_PRICE_INDEX_SQL,
    "gold_lowest_unit_prices": GOLD_LOWEST_UNIT_PRICES_SQL,
    "gold_price_facts": GOLD_PRICE_FACTS_SQL,
    "gold_sale_periods": GOLD_SALE_PERIODS_SQL,
    "retailer_silver": RETAILER_SILVER_SQL,
    "product_master_ingest": PRODUCT_MASTER_INGEST_SQL,
}
