"""Linking scraped product names to products of silver, and comparing their prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import key_norm, token_norm, utc_date
from shelfline.session import staged
from shelfline.sources.scraped import parse_price_text

MIN_SIMILARITY = 0.5


def word_set(text: Column | str) -> Column:
    """The distinct words of a text in token form, sorted."""
    return F.array_sort(F.array_distinct(F.filter(F.split(token_norm(text), " "), lambda w: w != "")))


def _rare_words(sets: DataFrame, frequency: DataFrame, threshold: float) -> DataFrame:
    """A row for each of the rarest words of each set that any similar set must share one of.

    Similar sets share at least ``threshold`` of a set's words, so they cannot all be among the others.
    """
    words = sets.select("search_term_norm", "words", F.explode("words").alias("word"))
    known = words.join(frequency, ["search_term_norm", "word"], "left")
    order = F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word")))
    rarest = known.groupBy("search_term_norm", "words").agg(order.alias("order"))
    needed = F.size("order") - F.ceil(F.size("order") * threshold) + 1
    return rarest.select("search_term_norm", "words", F.explode(F.slice("order", F.lit(1), needed.cast("int"))).alias("w")).select(
        "search_term_norm", "words", F.col("w.word").alias("word"))


def link_products(names: DataFrame, silver: DataFrame, threshold: float = MIN_SIMILARITY) -> DataFrame:
    """The most similar silver product for each distinct scraped name under its search term.

    ``names`` has ``query`` and ``name``. Similarity is the number of words that name and description share over the number
    of words in either; a product counts with its most similar description, ties go to the least ``product_id``.
    Names without a product of at least ``threshold`` have NULLs. Blank names are left out.

    Names and descriptions meet on rare words only, so a term with very many of both is not compared pair by pair.
    """
    named = staged(names.select(key_norm("query").alias("search_term_norm"), token_norm("name").alias("name_norm")).where(
        "name_norm <> ''").distinct().withColumn("words", word_set("name_norm")), "scraped-names")
    products = staged(silver.where("product_id is not null").select(
        key_norm("search_term").alias("search_term_norm"), word_set("description").alias("words"), "product_id").groupBy(
        "search_term_norm", "words").agg(F.min("product_id").alias("product_id")), "described-products")
    frequency = staged(products.select("search_term_norm", F.explode("words").alias("word")).groupBy(
        "search_term_norm", "word").agg(F.count("*").alias("n")), "word-frequency")
    asked = _rare_words(named.select("search_term_norm", "words").distinct(), frequency, threshold)
    offered = _rare_words(products, frequency, threshold).withColumnRenamed("words", "described")
    shared = F.size(F.array_intersect("words", "described"))
    similarity = shared / (F.size("words") + F.size("described") - shared)
    pairs = asked.join(offered, ["search_term_norm", "word"]).select(
        "search_term_norm", "words", "described", similarity.alias("similarity")).where(F.col("similarity") >= threshold)
    found = pairs.join(products.withColumnRenamed("words", "described"), ["search_term_norm", "described"])
    best = found.groupBy("search_term_norm", "words").agg(F.min(F.struct((-F.col("similarity")).alias("less"), "product_id")).alias("best"))
    return named.join(best, ["search_term_norm", "words"], "left").select(
        "search_term_norm", "name_norm", "best.product_id", (-F.col("best.less")).alias("similarity"))


def retailer_price_comparison(records: DataFrame, runs: DataFrame, links: DataFrame, silver: DataFrame) -> DataFrame:
    """Per month, retailer site and linked product: mean scraped price, mean price in the API stores, and their ratio.

    A record that landed again unchanged counts once. Prices per weight and unreadable ones are left out, as are products
    that only one side priced in the month. ``links`` is the result of ``link_products``.
    """
    _, _, unit, price = parse_price_text("price")
    started = runs.select("run_id", F.trunc(utc_date("started_at"), "month").alias("month"))
    priced = records.distinct().join(started, "run_id").select(
        "month", "site", key_norm("query").alias("search_term_norm"), token_norm("name").alias("name_norm"),
        F.when(unit == "each", price).alias("price")).where("price > 0")
    linked = priced.join(links.where("product_id is not null"), ["search_term_norm", "name_norm"])
    scraped = linked.groupBy("month", "site", "product_id").agg(F.count("*").alias("scraped_rows"), F.avg("price").alias("scraped_price"))
    api = with_price(silver).groupBy(F.trunc("snapshot_date", "month").alias("month"), "product_id").agg(F.avg("price").alias("api_price"))
    return scraped.join(api, ["month", "product_id"]).select(
        "month", "site", "product_id", "scraped_rows", "scraped_price", "api_price",
        (F.col("scraped_price") / F.col("api_price")).alias("price_ratio"))


def with_price(silver: DataFrame) -> DataFrame:
    """Silver rows with a finite price above 0."""
    return silver.where((F.col("price") > 0) & (F.col("price") < float("inf")) & ~F.isnan("price"))
