"""Coverage audit: catalogue terms that never reach bronze, or reach bronze but not silver.

Term sets are small after their distinct (the catalogue and the terms
actually searched), so set algebra on them is cheap; the scans of bronze and
silver aggregate map-side before any shuffle.

Bronze and silver terms use the audit's loose form: lower-case with white
space collapsed but *not trimmed*, so a term collected only with padding
counts as never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.text import key_norm, loose_norm, strip_ws
from shelfline.operators.catalog import catalog_elements
from shelfline.session import staged

GAP_LIMIT = 500


def catalogue_terms(buckets: DataFrame) -> DataFrame:
    """Distinct key-normalised catalogue terms, column ``term``."""
    el = catalog_elements(buckets).select(key_norm("term_raw").alias("term"))
    return el.where(F.col("term") != "").distinct()


def layer_terms(df: DataFrame) -> DataFrame:
    """Distinct loose-normalised non-blank ``search_term`` values, column ``term``."""
    t = df.where(F.col("search_term").isNotNull() & (strip_ws("search_term") != ""))
    return t.select(loose_norm("search_term").alias("term")).distinct()


def distinct_terms(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """(layer, term) for the bronze and silver term sets."""
    return (layer_terms(bronze).select(F.lit("bronze").alias("layer"), "term")
            .unionByName(layer_terms(silver).select(F.lit("silver").alias("layer"), "term")))


def terms_in_bronze(catalogue: DataFrame, bronze_terms: DataFrame) -> DataFrame:
    return catalogue.join(bronze_terms, "term", "left_semi")


def terms_missing_from_silver(catalogue: DataFrame, bronze_terms: DataFrame,
                              silver_terms: DataFrame) -> DataFrame:
    return terms_in_bronze(catalogue, bronze_terms).join(silver_terms, "term", "left_anti")


def terms_never_collected(catalogue: DataFrame, bronze_terms: DataFrame) -> DataFrame:
    return catalogue.join(bronze_terms, "term", "left_anti")


def coverage_summary(buckets: DataFrame, bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """The six audit counts in one row.

    Each layer is scanned once: the catalogue, bronze and silver term sets are
    tagged with presence flags, unioned and grouped by term (a shuffle of
    distinct terms only), then counted in one global aggregate.
    """
    def tagged(df: DataFrame, c: int, b: int, s: int) -> DataFrame:
        return df.select("term", F.lit(c).alias("c"), F.lit(b).alias("b"), F.lit(s).alias("s"))

    flags = (tagged(catalogue_terms(buckets), 1, 0, 0)
             .unionByName(tagged(layer_terms(bronze), 0, 1, 0))
             .unionByName(tagged(layer_terms(silver), 0, 0, 1))
             .groupBy("term").agg(*[(F.max(x) == 1).alias(x) for x in "cbs"]))
    c, b, s = F.col("c"), F.col("b"), F.col("s")
    return flags.agg(
        F.count_if(c).alias("catalogue_terms"), F.count_if(b).alias("bronze_terms"),
        F.count_if(s).alias("silver_terms"), F.count_if(c & b).alias("in_bronze"),
        F.count_if(c & b & ~s).alias("missing_from_silver"), F.count_if(c & ~b).alias("never_collected"))


def approx_coverage_summary(buckets: DataFrame, bronze: DataFrame, silver: DataFrame, rsd: float = 0.02) -> DataFrame:
    """The six audit counts, with estimated numbers of bronze and silver terms.

    One pass over each layer estimates its distinct terms (relative standard deviation ``rsd``) and keeps those of the
    catalogue, which are few. So no layer's terms are shuffled, however many there are; what is counted by the catalogue is exact.
    """
    cat = staged(catalogue_terms(buckets), "catalogue-terms")
    known = cat.select("term", F.col("term").alias("known"))

    def seen(layer: DataFrame) -> F.Column:
        terms = layer.where(strip_ws("search_term") != "").select(loose_norm("search_term").alias("term"))
        return terms.join(known, "term", "left").agg(F.struct(
            F.approx_count_distinct("term", rsd).cast("double").alias("terms"), F.collect_set("known").alias("known"))).scalar()

    row = cat.agg(F.count("*").alias("catalogue_terms")).select("catalogue_terms", seen(bronze).alias("b"), seen(silver).alias("s"))
    in_bronze = F.size("b.known").cast("long")
    return row.select(
        "catalogue_terms", F.col("b.terms").alias("bronze_terms"), F.col("s.terms").alias("silver_terms"), in_bronze.alias("in_bronze"),
        F.size(F.array_except("b.known", "s.known")).cast("long").alias("missing_from_silver"),
        (F.col("catalogue_terms") - in_bronze).alias("never_collected"))


def coverage_listing(missing: DataFrame, never: DataFrame, limit: int = GAP_LIMIT) -> DataFrame:
    """Both gap lists sorted by code point, numbered from 1, cut at ``limit``, with full totals."""
    both = staged(missing.select(F.lit("missing_from_silver").alias("list"), "term")
                  .unionByName(never.select(F.lit("never_collected").alias("list"), "term")), "gap-terms")
    # Without a count over the same window, each task sorts out all but its first ``limit`` terms before the shuffle.
    number = F.row_number().over(Window.partitionBy("list").orderBy("term"))
    first = both.withColumn("number", number).where(F.col("number") <= limit)
    totals = both.groupBy("list").agg(F.count("*").alias("total"))
    return first.join(totals, "list").select("list", "number", "term", "total")


def coverage_gaps(missing: DataFrame, never: DataFrame) -> DataFrame:
    """Every gap term with its gap kind (no cut)."""
    return (missing.select(F.lit("missing_from_silver").alias("gap"), "term")
            .unionByName(never.select(F.lit("never_collected").alias("gap"), "term")))


def search_term_priority(silver: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Catalogue terms in the order in which each adds the most products to those already found.

    ``rank`` is NULL for terms that add none: dropping their searches loses no product. Ties take the least term.

    A term that leads in all of its remaining products keeps them whatever else is taken, so every round settles all
    such terms at once. Products found by the same terms count together; what reaches the driver are catalogue terms.
    """
    found = silver.where("product_id is not null").select(key_norm("search_term").alias("term"), "product_id").distinct()
    groups = staged(found.groupBy("product_id").agg(F.array_sort(F.collect_set("term")).alias("terms")).groupBy("terms").agg(
        F.count("*").alias("n")), "products-by-terms")
    settled: dict[str, int] = {}
    while True:
        taken = F.array(*[F.lit(t) for t in settled]).cast("array<string>")
        each = groups.where(~F.arrays_overlap("terms", taken)).select("terms", "n", F.explode("terms").alias("term"))
        gains = each.groupBy("term").agg(F.sum("n").alias("gain"))
        leaders = each.join(gains, "term").groupBy("terms").agg(
            F.first("n").alias("n"), F.min(F.struct((-F.col("gain")).alias("less"), "term")).alias("leader"))
        leading = leaders.groupBy("leader").agg(F.sum("n").alias("led")).where(F.col("led") == -F.col("leader.less"))
        new = {r.term: r.led for r in leading.select("leader.term", "led").collect()}
        if not new:
            break
        settled |= new
    order = sorted(settled, key=lambda t: (-settled[t], t))
    ranked = silver.sparkSession.createDataFrame([(t, i + 1, settled[t]) for i, t in enumerate(order)], "term string, rank int, new_products long")
    totals = groups.select("n", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("n").alias("products"))
    return catalogue.join(totals, "term", "left").join(ranked, "term", "left").select(
        F.col("term").alias("search_term_norm"), "rank", F.coalesce("products", F.lit(0)).alias("products"),
        F.coalesce("new_products", F.lit(0)).alias("new_products"))
