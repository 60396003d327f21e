"""Matching semantics on small rows built here, including odd ones (NULLs, accents, padding)."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from shelfline.functions import text
from shelfline.operators import catalog, matching, silver
from shelfline.schemas import BUCKET_CATEGORIES, LISTINGS, TERM_BUCKETS, TERM_RULES

TS = dt.datetime(2024, 1, 5, 6, 0, 0)
DAY = dt.date(2024, 1, 5)


def listing(term, description, categories="Hardware", product="p1", ts=TS, raw=None, loc="00000007"):
    return (DAY, term, loc, product, None, None, categories, None, description, None, None, 1.0,
            None, None, None, None, None, None, raw or f"{{\"d\": \"{description}\"}}", ts)


def rules_df(spark, overrides):
    """A catalogue of the test terms in one bucket with category 'hardware', plus overrides."""
    terms = sorted({o[0].strip().lower() for o in overrides} | {"old gear", "%%", "rod", "ring", "jalapeno", "bolt"})
    buckets = spark.createDataFrame([("tools", 0, terms, [])], TERM_BUCKETS)
    cats = spark.createDataFrame([("tools", "Hardware")], BUCKET_CATEGORIES)
    rules = spark.createDataFrame(overrides or [], TERM_RULES)
    return catalog.compile_rules(buckets, cats, rules)


def score(spark, rows, overrides=()):
    l = spark.createDataFrame(rows, LISTINGS)
    return {r.description_norm: r for r in matching.score_listings(l, rules_df(spark, list(overrides))).collect()}


def rule(term, strategy=None, any_of=None, require_any_of=None, require_all_of=None, none_of=None, strip=None):
    return (term, strategy, any_of, require_any_of, require_all_of, none_of, strip)


def test_substring_not_word_and_untrimmed_norm(spark):
    got = score(spark, [listing("old gear", "Acme COLD Gear!")])
    r = got["acme cold gear "]
    assert r.kept and r.term_tokens == ["old", "gear"]


@pytest.mark.parametrize("description,exclusion,kept", [
    ("Tempered Bolt", "red", False),
    ("Bolt 16 mm", "1%", False),
    ("Plain Bolt", "red", True),
])
def test_exclusions_are_substrings(spark, description, exclusion, kept):
    got = score(spark, [listing("bolt", description)], [rule("bolt", none_of=[exclusion])])
    assert list(got.values())[0].kept is kept


def test_accents_are_separators(spark):
    got = score(spark, [listing("jalapeno", "Jalapeño Dip")])
    assert "jalape o dip" in got and not got["jalape o dip"].kept


def test_strip_phrases_then_match(spark):
    got = score(spark, [listing("lead free pipe", "Rust-Free Lead Pipe")],
                [rule("lead free pipe", strip=["rust free"])])
    assert " lead pipe" in got and not got[" lead pipe"].kept


def test_adjacent_strip_phrase_survives(spark):
    got = score(spark, [listing("gear", "Gear small small box")],
                [rule("gear", strip=["small"], none_of=["small"])])
    assert "gear small box" in got and not got["gear small box"].kept


def test_unused_list_is_ignored(spark):
    got = score(spark, [listing("bolt", "Bolt")], [rule("bolt", "all_tokens", require_any_of=["steel"])])
    assert got["bolt"].kept


def test_alias_strategies(spark):
    got = score(spark, [listing("widget", "Blue Thing"), listing("widget", "Blue Toy", product="p2")],
                [rule("widget", "any_of", any_of=["blue"], none_of=["toy"])])
    assert got["blue thing"].kept and not got["blue toy"].kept


def test_none_of_strategy_null_description(spark):
    got = score(spark, [listing("rod", None)], [rule("rod", "none_of", none_of=["old"])])
    assert got[""].kept


def test_no_tokens_matches_everything(spark):
    got = score(spark, [listing("%%", "Anything")])
    assert got["anything"].kept and got["anything"].term_tokens == []


def test_category_is_a_substring_of_the_whole_string(spark):
    l = spark.createDataFrame([listing("ring", "Ring", categories="Office, School, & Crafts")], LISTINGS)
    buckets = spark.createDataFrame([("office", 0, ["ring"], None)], TERM_BUCKETS)
    cats = spark.createDataFrame([("office", "office, school, & crafts")], BUCKET_CATEGORIES)
    rules = catalog.compile_rules(buckets, cats, spark.createDataFrame([], TERM_RULES))
    r = silver.build_silver(l, rules).collect()
    assert len(r) == 1 and r[0].categories_norm == ["office", "school", " crafts"]


def test_null_categories_do_not_match(spark):
    got = score(spark, [listing("ring", "Ring", categories=None)])
    assert not got["ring"].matched_category


def test_padded_terms_join_but_stay_separate_keys(spark):
    rows = [listing("ring", "Ring"), listing(" RING ", "Ring")]
    out = silver.build_silver(spark.createDataFrame(rows, LISTINGS), rules_df(spark, [])).collect()
    assert sorted(r.search_term for r in out) == [" RING ", "ring"]




def test_normalisations_on_columns(spark):
    df = spark.createDataFrame([("  Two\tWords ",), (None,), ("Café-Crème",)], "s string")
    got = df.select(text.key_norm("s").alias("k"), text.text_norm("s").alias("t"),
                    text.token_norm("s").alias("o")).collect()
    assert [tuple(r) for r in got] == [
        ("two words", " two words ", "two words"), ("", "", ""), ("café-crème", "caf cr me", "caf cr me")]


def test_temperature_class(spark):
    df = spark.createDataFrame([("Refrigerated or Frozen",), ("Cool",), (None,), ("AMBIENT",)], "t string")
    got = [r[0] for r in df.select(text.temperature_class("t")).collect()]
    assert got == ["FROZEN", None, None, "AMBIENT"]


def test_latest_per_key_filter_comes_first(spark):
    old = listing("bolt", "Plain Bolt", ts=TS)
    new = listing("bolt", "Tempered Bolt", ts=TS + dt.timedelta(hours=1))
    out = silver.build_silver(spark.createDataFrame([old, new], LISTINGS),
                              rules_df(spark, [rule("bolt", none_of=["red"])])).collect()
    assert [r.description for r in out] == ["Plain Bolt"]


def test_null_product_id_is_its_own_group(spark):
    rows = [listing("bolt", "Bolt", product=None), listing("bolt", "Bolt", product=None,
                                                               ts=TS + dt.timedelta(hours=1))]
    out = silver.build_silver(spark.createDataFrame(rows, LISTINGS), rules_df(spark, [rule("bolt")])).collect()
    assert len(out) == 1 and out[0].ingestion_ts == TS + dt.timedelta(hours=1)


def test_result_does_not_depend_on_partitioning(spark):
    rows = [listing("bolt", f"Bolt {i % 7}", product=f"p{i % 5}", ts=TS + dt.timedelta(minutes=i % 3))
            for i in range(200)]
    l = spark.createDataFrame(rows, LISTINGS)
    rules = rules_df(spark, [rule("bolt")])
    a = sorted(map(tuple, silver.build_silver(l.repartition(1), rules).drop("term_tokens", "categories_norm").collect()))
    b = sorted(map(tuple, silver.build_silver(l.repartition(13), rules).drop("term_tokens", "categories_norm").collect()))
    assert a == b and len(a) == 5


def test_rule_join_is_a_broadcast(spark):
    l = spark.createDataFrame([listing("bolt", "Bolt")], LISTINGS)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        silver.build_silver(l, rules_df(spark, [rule("bolt")])).explain()
    plan = buf.getvalue()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_validation_checks_every_override(spark):
    buckets = spark.createDataFrame([("tools", 0, ["bolt"], []), ("empty", 1, ["  "], None)], TERM_BUCKETS)
    cats = spark.createDataFrame([("tools", " "), ("other", "x")], BUCKET_CATEGORIES)
    rules = spark.createDataFrame([
        rule("bolt", "any_of", any_of=["steel"]), rule(" BOLT ", "fuzzy"),
        rule("nut", "none_of", none_of=["%%", " "]), rule("screw", "  "),
    ], TERM_RULES)
    got = sorted((r.kind, r.subject) for r in catalog.validate_rules(buckets, cats, rules).collect())
    assert got == [("blank_category", "tools"), ("empty_strategy_list", "nut"),
                   ("unknown_strategy", " BOLT ")]
    none = spark.createDataFrame([("tools", 0, None, [None, ""])], TERM_BUCKETS)
    kinds = sorted(r.kind for r in catalog.validate_rules(none, cats, rules.limit(0)).collect())
    assert kinds == ["blank_category", "empty_catalogue"]
