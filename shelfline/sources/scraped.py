"""Scraped retailer records conformed to the scraped listings schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import utc_date
from shelfline.schemas import SCRAPED_LISTINGS
from shelfline.session import staged

SOURCE_FIELDS = ["site", "zipcode", "category", "query", "name", "price", "url",
                 "store_name", "scraped_at"]
# A calendar day, then perhaps a time, then perhaps an offset from UTC.
_DAY = r"^\s*\d{4}-\d{1,2}-\d{1,2}\s*$"
_DAY_FIRST = r"^\s*\d{4}-\d{1,2}-\d{1,2}"
_OFFSET = r":.*([A-Za-z]|[+-]\d{1,2}(:?\d{2})?)\s*$"


def parse_scraped_at(col: Column | str) -> Column:
    """Scraped time text to a timestamp; an offset is honoured, none means UTC.

    Takes every ISO form of a day or time, whatever the session's time zone.
    NULL, empty or unparseable text gives NULL.
    """
    s = F.trim(F.col(col) if isinstance(col, str) else col)
    s = F.regexp_replace(s, r"([T ]\d{1,2}:\d{1,2})(?![\d:])", "$1:00")
    zoned = F.when(s.rlike(_DAY), F.concat(s, F.lit("T00:00:00Z"))).when(
        s.rlike(_OFFSET), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(_DAY_FIRST), zoned.try_cast("timestamp"))


def conform_scraped(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Scraped records in the 12-column scraped listings schema.

    Joined to their run by ``run_id``: ``ingestion_ts`` is the run's start and
    ``snapshot_date`` its UTC day. Text fields become ``""`` when NULL, price
    stays text, ``raw`` is the record's nine source fields as JSON (NULLs kept).
    """
    run_side = staged(runs.select("run_id", F.col("started_at").alias("ingestion_ts")), "scrape-runs")
    j = records.join(run_side, "run_id", "inner")

    def blank(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(""))

    raw = F.to_json(F.struct(*SOURCE_FIELDS), {"ignoreNullFields": "false"})
    return j.select(
        utc_date("ingestion_ts").alias("snapshot_date"),
        blank("site").alias("site"), blank("zipcode").alias("zipcode"),
        blank("category").alias("category"), blank("query").alias("search_term"),
        blank("name").alias("product_name"), F.col("price"),
        blank("url").alias("product_url"), F.col("store_name"),
        parse_scraped_at("scraped_at").alias("scraped_at"), "ingestion_ts",
        raw.alias("raw"),
    ).select(*[f.name for f in SCRAPED_LISTINGS.fields])


# Price text shapes: "2 for $5.00" (a multi-buy), "$2.99/lb" (per unit of weight), "$3.49" or "3.49".
MULTI_BUY = r"^(\d+)\s*for\s*\$?\s*(\d+(?:\.\d+)?)$"
PER_UNIT = r"^\$?\s*(\d+(?:\.\d+)?)\s*/\s*([a-z]+)$"
PLAIN = r"^\$?\s*(\d+(?:\.\d+)?)$"


def parse_price_text(col: Column | str) -> list[Column]:
    """Scraped price text to ``quantity``, ``total_price``, ``unit`` and ``unit_price``.

    "2 for $5.00" gives 2, 5.0, "each", 2.5; "$2.99/lb" gives 1, 2.99, "lb", 2.99; "$3.49" and
    "3.49" give 1, 3.49, "each", 3.49. Case and surrounding white space are ignored; anything
    else (NULL, empty, other wording) gives NULLs.
    """
    t = F.lower(F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"^\s+|\s+$", ""))
    multi, per, plain = t.rlike(MULTI_BUY), t.rlike(PER_UNIT), t.rlike(PLAIN)
    qty = (F.when(multi, F.regexp_extract(t, MULTI_BUY, 1).cast("int"))
           .when(per | plain, F.lit(1)))
    total = (F.when(multi, F.regexp_extract(t, MULTI_BUY, 2).cast("double"))
             .when(per, F.regexp_extract(t, PER_UNIT, 1).cast("double"))
             .when(plain, F.regexp_extract(t, PLAIN, 1).cast("double")))
    unit = F.when(per, F.regexp_extract(t, PER_UNIT, 2)).when(multi | plain, F.lit("each"))
    unit_price = F.when(qty > 0, total / qty)
    return [qty.alias("quantity"), total.alias("total_price"), unit.alias("unit"),
            unit_price.alias("unit_price")]


def union_retailers(feeds: list[DataFrame]) -> DataFrame:
    """All retailer feeds in one table by column name; missing columns are NULL, nothing deduplicated."""
    if not feeds:
        raise ValueError("no retailer feeds given")
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feeds)
    names = [f.name for f in SCRAPED_LISTINGS.fields]
    return combined.select(*[F.col(n) if n in combined.columns else F.lit(None).alias(n) for n in names])
