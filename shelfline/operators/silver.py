"""Silver listings: matched, deduplicated, upserted.

``build_silver`` is the core job: listings that really are what was searched
for, newest per (snapshot_date, location_id, search_term, product_id).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.text import split_categories
from shelfline.operators.matching import score_listings
from shelfline.schemas import LISTING_COLUMNS, SILVER_COLUMNS, SILVER_KEYS


# After the run time and payload, the remaining listing columns break ties, so that
# only exact copies can tie and the choice never depends on partitioning.
TIE_BREAK_COLUMNS = [c for c in LISTING_COLUMNS
                     if c not in SILVER_KEYS and c not in ("ingestion_ts", "raw")]


def newest_first() -> list[Column]:
    """Total order for picking one row per key: newest run, greatest raw payload, then the rest."""
    return [F.col(c).desc_nulls_last() for c in ["ingestion_ts", "raw", *TIE_BREAK_COLUMNS]]


def latest_per_key(df: DataFrame, keys: list[str] | None = None,
                   order: list[Column] | None = None) -> DataFrame:
    """One row per key, the first by ``order`` (default: newest ``ingestion_ts``, then ``raw``).

    NULL key values group together. Spark plans the rank-1 filter as a window
    group limit, so a partial top-1 per key runs before the shuffle and a hot
    key does not travel whole to one task.
    """
    keys = keys or SILVER_KEYS
    w = Window.partitionBy(*keys).orderBy(*(order or newest_first()))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def silver_rows(kept: DataFrame) -> DataFrame:
    """Shape kept, deduplicated rows into the 28 silver columns."""
    return kept.select(
        *[c for c in SILVER_COLUMNS if c in LISTING_COLUMNS or c in
          ("term_tokens", "description_norm", "matched_all_tokens", "matched_category",
           "kept", "bucket_key")],
        split_categories("categories").alias("categories_norm"),
        F.col("expected_category").alias("canonical_category"),
    ).select(*SILVER_COLUMNS)


def build_silver(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Match, filter, then keep the newest row per silver key, in the silver schema.

    The filter runs before the dedup, so an older kept row beats a newer
    rejected one. Padded or upper-case terms join their rule but remain
    separate keys.
    """
    scored = score_listings(listings, rules)
    return silver_rows(latest_per_key(scored.where(F.col("kept"))))


def key_condition(left: DataFrame, right: DataFrame, keys: list[str], null_safe: bool) -> Column:
    conds = [(left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k]) for k in keys]
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def merge_upsert(target: DataFrame, source: DataFrame, keys: list[str] | None = None,
                 null_safe: bool = False) -> DataFrame:
    """Upsert ``source`` into ``target`` on ``keys``.

    A target row with a source row of equal keys is replaced by it (even when
    the source row is older); new keys are inserted; other target rows stay;
    nothing is deleted. With plain equality a NULL key never matches, so such
    rows are inserted again on every merge; ``null_safe=True`` makes the merge
    idempotent for them too.
    """
    keys = keys or SILVER_KEYS
    cols = target.columns
    src_keys = source.select(*keys)
    if null_safe:
        kept = target.join(src_keys, key_condition(target, src_keys, keys, True), "left_anti")
    else:
        kept = target.join(src_keys, keys, "left_anti")
    return kept.select(*cols).unionByName(source.select(*cols))


def silver_drift(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Keys by which a stored silver table differs from a fresh one: ``missing``, ``surplus`` or ``changed`` rows.

    ``changed_columns`` names the differing columns of a changed row. NULLs equal each other, in keys too.
    """
    others = [c for c in SILVER_COLUMNS if c not in SILVER_KEYS]
    old = stored.select(*[F.col(k).alias(f"old_{k}") for k in SILVER_KEYS], F.struct(*others).alias("old"))
    new = fresh.select(*SILVER_KEYS, F.struct(*others).alias("new"))
    same_key = reduce(and_, [F.col(k).eqNullSafe(F.col(f"old_{k}")) for k in SILVER_KEYS])
    differing = F.filter(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in others]), lambda c: c.isNotNull())
    missing, surplus = F.col("old").isNull(), F.col("new").isNull()
    compared = new.join(old, same_key, "full").select(
        *[F.coalesce(k, f"old_{k}").alias(k) for k in SILVER_KEYS],
        F.when(missing, "missing").when(surplus, "surplus").otherwise("changed").alias("difference"),
        F.when(missing | surplus, F.array().cast("array<string>")).otherwise(differing).alias("changed_columns"),
        F.col("old.ingestion_ts").alias("stored_ts"), F.col("new.ingestion_ts").alias("fresh_ts"))
    return compared.where((F.col("difference") != "changed") | (F.size("changed_columns") > 0))


RETAILER_SILVER_KEYS = ["snapshot_date", "site", "zipcode", "search_term", "product_name"]


def retailer_silver(scraped: DataFrame, rules: DataFrame) -> DataFrame:
    """Scraped listings that pass the rule of their search term, newest per day, site, zipcode, term and product name.

    ``scraped`` has the scraped listings schema; its product names and categories are matched like those of API listings.
    As in ``build_silver``, the filter runs before the choice of the newest row.
    """
    scored = score_listings(scraped.withColumn("description", F.col("product_name")).withColumn("categories", F.col("category")), rules)
    newest = [F.col(c).desc_nulls_last() for c in (
        "ingestion_ts", "scraped_at", "product_url", "price", "store_name", "category", "raw")]
    return latest_per_key(scored.where("kept"), RETAILER_SILVER_KEYS, newest).select(
        *scraped.columns, F.col("expected_category").alias("canonical_category"), "bucket_key")


def lookback_filter(df: DataFrame, as_of: dt.date | str | None, days: int | None = 14) -> DataFrame:
    """Rows with ``snapshot_date`` on or after ``as_of - days``; later dates stay.

    ``as_of=None`` selects all history. ``days`` must be positive.
    """
    if as_of is None:
        return df
    if days is None or days <= 0:
        raise ValueError(f"lookback days must be positive, got {days!r}")
    start = F.date_sub(F.lit(as_of).cast("date"), int(days))
    return df.where(F.col("snapshot_date") >= start)
