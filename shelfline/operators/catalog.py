"""The search catalogue and the match rules, as table transforms.

The catalogue (``term_buckets``), the expected category per bucket
(``bucket_categories``) and the per-term overrides (``term_rules``) are data.
They compile into one rule row per catalogue term, which is joined to the
listings; no SQL text is generated, so a catalogue can be any size.

These tables are configuration: small and bounded. Windows without a
partition key below run only over them, never over listing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.text import key_norm, strip_ws, token_list

STRATEGIES = ["all_tokens", "any_of", "require_any_of", "require_all_of", "none_of"]
DEFAULT_STRATEGY = "all_tokens"
# The list each non-default strategy tests.
STRATEGY_LISTS = {
    "any_of": "any_of",
    "require_any_of": "require_any_of",
    "require_all_of": "require_all_of",
    "none_of": "none_of",
}
RULE_LISTS = ["any_of", "require_any_of", "require_all_of", "none_of", "strip_tokens"]
# Compiled column of each override list.
TOKEN_COLUMNS = {
    "any_of": "any_of_tokens",
    "require_any_of": "require_any_of_tokens",
    "require_all_of": "require_all_of_tokens",
    "none_of": "none_of_tokens",
    "strip_tokens": "strip_tokens",
}


def _empty() -> F.Column:
    return F.array().cast("array<string>")


def catalog_elements(buckets: DataFrame, with_offsets: bool = False) -> DataFrame:
    """Every element of ``breadth`` then ``drilldown`` of each bucket, as stored.

    Gives ``bucket_key``, ``position``, ``element_pos`` (index inside the
    bucket), ``order`` (a struct sorting elements in catalogue order) and
    ``term_raw``. With ``with_offsets`` also ``seq``: the zero-based index over
    the whole flattened catalogue, counting NULL and blank elements, from a
    running sum of bucket sizes over the (small) bucket table.
    """
    arr = F.concat(F.coalesce("breadth", _empty()), F.coalesce("drilldown", _empty()))
    sized = buckets.select("bucket_key", "position", arr.alias("terms"))
    if with_offsets:
        running = Window.orderBy("position", "bucket_key").rowsBetween(Window.unboundedPreceding, -1)
        sized = sized.withColumn("offset", F.coalesce(F.sum(F.size("terms")).over(running), F.lit(0)))
    else:
        sized = sized.withColumn("offset", F.lit(None).cast("long"))
    el = sized.select("bucket_key", "position", "offset",
                      F.posexplode("terms").alias("element_pos", "term_raw"))
    return el.select(
        "bucket_key", "position", "element_pos",
        F.struct("position", "bucket_key", "element_pos").alias("order"),
        (F.col("offset") + F.col("element_pos")).cast("int").alias("seq"), "term_raw",
    )


def term_catalog(buckets: DataFrame, with_positions: bool = True) -> DataFrame:
    """One row per distinct key-normalised catalogue term.

    ``bucket_key`` is that of the term's last occurrence (greatest position,
    later elements later); ``first_position`` the index of its first occurrence
    in the flattened catalogue (NULL without ``with_positions``).
    """
    el = catalog_elements(buckets, with_positions).withColumn("search_term_norm", key_norm("term_raw"))
    el = el.where(F.col("search_term_norm") != "")
    return el.groupBy("search_term_norm").agg(
        F.max_by("bucket_key", "order").alias("bucket_key"),
        F.min("seq").alias("first_position"),
    )


def ordered_terms(buckets: DataFrame) -> DataFrame:
    """Distinct catalogue terms in first-seen order, in two modes.

    ``raw``: values as stored (NULL and empty dropped, compared exactly), the
    spelling collection sends. ``normalised``: key-normalised, the audit's form.
    ``rank`` is the zero-based order of first occurrence within the mode.
    """
    el = catalog_elements(buckets)
    raw = (el.where(F.col("term_raw").isNotNull() & (F.col("term_raw") != ""))
           .select(F.lit("raw").alias("mode"), F.col("term_raw").alias("search_term"), "order"))
    norm = (el.select(F.lit("normalised").alias("mode"),
                      key_norm("term_raw").alias("search_term"), "order")
            .where(F.col("search_term") != ""))
    firsts = raw.unionByName(norm).groupBy("mode", "search_term").agg(F.min("order").alias("first"))
    w = Window.partitionBy("mode").orderBy("first")
    return firsts.select("mode", "search_term",
                         (F.row_number().over(w) - 1).cast("int").alias("rank"))


def listed_terms(lists: DataFrame, column: str) -> DataFrame:
    """``term``, ``term_rank`` of a comma-separated list of terms, given as the one row of ``lists``.

    Terms are key-normalised; blank and repeated ones are dropped. ``term_rank`` is the zero-based order in which they are first seen.
    """
    listed = lists.select(F.posexplode(F.split(column, ",")).alias("place", "written"))
    firsts = listed.select("place", key_norm("written").alias("term")).where("term <> ''").groupBy("term").agg(F.min("place").alias("first"))
    return firsts.select("term", (F.row_number().over(Window.orderBy("first")) - 1).cast("int").alias("term_rank"))


def normalised_overrides(rules: DataFrame, one_per_term: bool = True) -> DataFrame:
    """Overrides keyed by their key-normalised term, strategy trimmed and lower-cased.

    Should two stored keys normalise to the same term, the greatest stored key
    wins (``one_per_term=False`` keeps every override, for validation).
    """
    strategy = F.lower(strip_ws("strategy"))
    o = rules.select(
        F.col("search_term").alias("override_term"),
        key_norm("search_term").alias("search_term_norm"),
        F.when(strategy == "", None).otherwise(strategy).alias("strategy_norm"),
        *[token_list(c).alias(TOKEN_COLUMNS[c]) for c in RULE_LISTS],
    )
    if not one_per_term:
        return o
    w = Window.partitionBy("search_term_norm").orderBy(F.col("override_term").desc())
    return o.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")


def compile_rules(buckets: DataFrame, categories: DataFrame, rules: DataFrame) -> DataFrame:
    """One match rule per catalogue term.

    Columns: ``search_term_norm``, ``bucket_key``, ``expected_category`` (as
    stored), ``match_strategy`` (``all_tokens`` when absent or blank) and five
    token arrays (token-normalised, empties dropped, order and repeats kept,
    empty when not given). Overrides for terms outside the catalogue are ignored.
    """
    cat = term_catalog(buckets, with_positions=False).select("search_term_norm", "bucket_key")
    cats = categories.select("bucket_key", "expected_category")
    over = normalised_overrides(rules)
    j = cat.join(cats, "bucket_key", "left").join(over, "search_term_norm", "left")
    return j.select(
        "search_term_norm", "bucket_key", "expected_category",
        F.coalesce("strategy_norm", F.lit(DEFAULT_STRATEGY)).alias("match_strategy"),
        *[F.coalesce(t, _empty()).alias(t) for t in TOKEN_COLUMNS.values()],
    )


def validate_rules(buckets: DataFrame, categories: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per configuration violation (``kind``, ``subject``, ``detail``).

    An empty result means the rules are valid; callers stop before matching
    otherwise (see ``plans.silver_jobs.require_valid_rules``). Every stored
    override is checked, including ones for terms outside the catalogue.
    """
    over = normalised_overrides(rules, one_per_term=False)
    unknown = over.where(
        F.col("strategy_norm").isNotNull() & ~F.col("strategy_norm").isin(STRATEGIES)
    ).select(
        F.lit("unknown_strategy").alias("kind"), F.col("override_term").alias("subject"),
        F.concat(F.lit("unknown strategy '"), F.col("strategy_norm"), F.lit("'")).alias("detail"),
    )
    own_list = F.lit(None).cast("array<string>")
    for strategy, col in STRATEGY_LISTS.items():
        own_list = F.when(F.col("strategy_norm") == strategy, F.col(TOKEN_COLUMNS[col])).otherwise(own_list)
    empty_list = over.where(
        F.col("strategy_norm").isin(list(STRATEGY_LISTS)) & (F.size(own_list) == 0)
    ).select(
        F.lit("empty_strategy_list").alias("kind"), F.col("override_term").alias("subject"),
        F.concat(F.lit("strategy '"), F.col("strategy_norm"),
                 F.lit("' has no tokens in its own list")).alias("detail"),
    )
    blank = categories.where(
        F.col("expected_category").isNull() | (strip_ws("expected_category") == "")
    ).select(
        F.lit("blank_category").alias("kind"), F.col("bucket_key").alias("subject"),
        F.lit("expected_category is blank").alias("detail"),
    )
    contributing = (catalog_elements(buckets)
                    .where(key_norm("term_raw") != "")
                    .select("bucket_key").distinct())
    no_category = contributing.join(categories.select("bucket_key"), "bucket_key", "left_anti").select(
        F.lit("bucket_without_category").alias("kind"), F.col("bucket_key").alias("subject"),
        F.lit("bucket has catalogue terms but no expected category").alias("detail"),
    )
    empty_catalogue = term_catalog(buckets, with_positions=False).agg(F.count("*").alias("n")).where("n = 0").select(
        F.lit("empty_catalogue").alias("kind"), F.lit(None).cast("string").alias("subject"),
        F.lit("the catalogue holds no search term").alias("detail"),
    )
    return (unknown.unionByName(empty_list).unionByName(blank)
            .unionByName(no_category).unionByName(empty_catalogue))


def request_grid(stores: DataFrame, buckets: DataFrame) -> DataFrame:
    """Every store x catalogue term search the daily collection makes.

    Terms keep their raw spelling (``ordered_terms`` mode ``raw``); stores are
    the distinct ``location_id`` values. The bounded term list is folded into
    one array by a scalar subquery and exploded per store, so no join is planned.
    """
    terms = ordered_terms(buckets).where(F.col("mode") == "raw")
    term_array = terms.select(
        F.sort_array(F.collect_list(F.struct("rank", "search_term"))).alias("t")
    ).scalar()
    locs = stores.select("location_id").where(F.col("location_id").isNotNull()).distinct()
    return locs.select("location_id", F.inline(term_array)).select(
        "location_id", "search_term", F.col("rank").cast("int").alias("term_order"))
