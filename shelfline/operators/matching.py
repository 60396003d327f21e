"""Matching listings to their search term's rule.

A listing joins the compiled rule of its key-normalised term (a broadcast of
the bounded rule table, so listing rows are never shuffled for it). Every test
is a substring test on ``description_norm``; the strategies are higher-order
array functions evaluated per row in the JVM, never an explode and regroup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import (
    all_substrings,
    any_substring,
    key_norm,
    split_terms,
    strip_pattern,
    strip_phrases,
    text_norm,
)
from shelfline.session import staged

RULE_COLUMNS = [
    "search_term_norm", "bucket_key", "expected_category", "match_strategy",
    "any_of_tokens", "require_any_of_tokens", "require_all_of_tokens", "none_of_tokens",
    "strip_tokens",
]


def prepare_rules(rules: DataFrame) -> DataFrame:
    """Add the per-rule strip regex once, on the rule side, before the join."""
    return rules.select(*RULE_COLUMNS, strip_pattern("strip_tokens").alias("strip_regex"))


def attach_rules(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Inner join of listings to their rule on the key-normalised term.

    NULL, blank and unknown terms drop out; the stored ``search_term`` is kept.
    The prepared rules are written once; Spark broadcasts them when they are small.
    """
    keyed = listings.withColumn("search_term_norm", key_norm("search_term"))
    return keyed.join(staged(prepare_rules(rules), "rules"), "search_term_norm", "inner")


def with_description_norm(joined: DataFrame) -> DataFrame:
    """``description_norm``: text form of the description with strip phrases removed."""
    return joined.withColumn(
        "description_norm", strip_phrases(text_norm("description"), F.col("strip_regex")))


def with_term_tokens(joined: DataFrame) -> DataFrame:
    """``term_tokens``: the text form of the stored term split on spaces."""
    return joined.withColumn("term_tokens", split_terms("search_term"))


def all_tokens_match(description: str | F.Column = "description_norm") -> F.Column:
    """Every term token occurs in the description (true with no tokens)."""
    return all_substrings("term_tokens", description)


def any_of_match(description: str | F.Column = "description_norm") -> F.Column:
    """For any_of / require_any_of: some phrase of that strategy's list occurs; else NULL."""
    s = F.col("match_strategy")
    return (F.when(s == "any_of", any_substring("any_of_tokens", description))
            .when(s == "require_any_of", any_substring("require_any_of_tokens", description)))


def require_all_of_match(description: str | F.Column = "description_norm") -> F.Column:
    """For require_all_of: the list is non-empty and every phrase occurs; else NULL."""
    toks = F.col("require_all_of_tokens")
    return F.when(F.col("match_strategy") == "require_all_of",
                  (F.size(toks) > 0) & all_substrings(toks, description))


def none_of_match(description: str | F.Column = "description_norm") -> F.Column:
    """For none_of: no listed phrase occurs; else NULL."""
    return F.when(F.col("match_strategy") == "none_of", ~any_substring("none_of_tokens", description))


def passed_exclusions(description: str | F.Column = "description_norm") -> F.Column:
    """The exclusion gate, applied on top of every strategy."""
    return ~any_substring("none_of_tokens", description)


def category_match() -> F.Column:
    """The expected category occurs in the whole category string (both in text form)."""
    return text_norm("categories").contains(text_norm("expected_category"))


def strategy_match(description: str | F.Column = "description_norm") -> F.Column:
    """The test of the row's own strategy; an unknown strategy never matches."""
    s = F.col("match_strategy")
    return (F.when(s == "all_tokens", all_tokens_match(description))
            .when(s.isin("any_of", "require_any_of"), any_of_match(description))
            .when(s == "require_all_of", require_all_of_match(description))
            .when(s == "none_of", none_of_match(description))
            .otherwise(F.lit(False)))


def score_listings(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Every listing that joins a rule, with all its columns and the verdict columns.

    Adds ``term_tokens``, ``description_norm``, ``matched_all_tokens`` (the
    strategy's result), ``matched_category``, ``passed_none_of`` and ``kept``
    (all three), next to the rule columns.
    """
    joined = with_term_tokens(attach_rules(listings, rules))
    # The cleaned description is bound to a lambda's argument; as a plain column the
    # optimizer would copy its regular expressions into the test of every single token.
    clean = strip_phrases(text_norm("description"), F.col("strip_regex"))
    tests = F.get(F.transform(F.array(clean), lambda d: F.struct(
        d.alias("description_norm"), strategy_match(d).alias("matched_all_tokens"),
        category_match().alias("matched_category"), passed_exclusions(d).alias("passed_none_of"))), F.lit(0))
    scored = joined.withColumn("_tests", tests).select(*joined.columns, "_tests.*")
    return scored.withColumn(
        "kept", F.col("matched_all_tokens") & F.col("matched_category") & F.col("passed_none_of"))


def rejected_listings(scored: DataFrame) -> DataFrame:
    """Scored rows with ``kept`` false and the list of checks they failed, in order (``failed_checks``)."""
    checks = F.array(
        F.when(~F.col("matched_all_tokens"), F.lit("strategy")),
        F.when(~F.col("matched_category"), F.lit("category")),
        F.when(~F.col("passed_none_of"), F.lit("exclusion")),
    )
    return scored.where(~F.col("kept")).withColumn(
        "failed_checks", F.filter(checks, lambda c: c.isNotNull()))


def exclusion_phrase_impact(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """For each exclusion phrase of a rule: listings it blocks, and those that it alone keeps out of silver.

    A listing is lost to a phrase when it holds no other phrase of its rule and passes all other tests, so one
    look at each listing answers for all phrases. ``lost_products`` counts the distinct products among these.
    """
    found = F.filter(F.array_distinct("none_of_tokens"), lambda p: F.col("description_norm").contains(p))
    # With its only phrase gone, a listing also passes a strategy that is nothing but this list.
    passes = F.col("matched_category") & (F.col("matched_all_tokens") | (F.col("match_strategy") == "none_of"))
    hits = score_listings(listings, rules).where("not passed_none_of").select(
        "search_term_norm", "product_id", found.alias("found"), passes.alias("passes"))
    each = hits.select("search_term_norm", F.explode("found").alias("phrase"), "product_id",
                       (F.col("passes") & (F.size("found") == 1)).alias("lost"))
    counts = each.groupBy("search_term_norm", "phrase").agg(
        F.count("*").alias("blocked"), F.count_if("lost").alias("lost"),
        F.count_distinct(F.when(F.col("lost"), F.col("product_id"))).alias("lost_products"))
    phrases = rules.select("search_term_norm", F.explode(F.array_distinct("none_of_tokens")).alias("phrase"))
    return phrases.join(counts, ["search_term_norm", "phrase"], "left").select(
        "search_term_norm", "phrase", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("blocked", "lost", "lost_products")])
