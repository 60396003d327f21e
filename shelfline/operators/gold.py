"""Gold reports on silver: product versions, unit prices and price indexes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.text import key_norm, strip_ws, utc_date
from shelfline.operators.linking import with_price
from shelfline.operators.silver import latest_per_key

PRODUCT_ATTRIBUTES = ["upc", "brand", "description", "categories", "size", "temperature", "snap_eligible"]

# How much of the compared unit (oz, fl oz, ct) each unit on a package holds.
UNITS = {
    "oz": ("oz", 1.0), "lb": ("oz", 16.0), "g": ("oz", 1 / 28.349523125), "kg": ("oz", 1 / 0.028349523125),
    "fl oz": ("fl oz", 1.0), "pt": ("fl oz", 16.0), "qt": ("fl oz", 32.0), "gal": ("fl oz", 128.0),
    "ml": ("fl oz", 1 / 29.5735295625), "l": ("fl oz", 1 / 0.0295735295625), "ct": ("ct", 1.0),
}
_SIZE = r"(?s)^(\d+(?:\.\d+)?)(?:/(\d+(?:\.\d+)?))?\s*(" + "|".join(UNITS) + r")(?:\s.*)?$"


def product_dimension(silver: DataFrame) -> DataFrame:
    """Each version of a product's attributes and the dates it was valid.

    A product's attributes on a day are those of its newest row (ties: the greatest values). Consecutive
    observed days with equal attributes are one version, valid until the day before the next one begins.
    """
    days = silver.where("product_id is not null").groupBy("product_id", "snapshot_date").agg(
        F.max(F.struct("ingestion_ts", *PRODUCT_ATTRIBUTES)).alias("newest"))
    state = F.struct(*[F.col(f"newest.{c}").alias(c) for c in PRODUCT_ATTRIBUTES])
    by_day = Window.partitionBy("product_id").orderBy("snapshot_date")
    changes = days.select("product_id", "snapshot_date", state.alias("state")).withColumn(
        "same", F.lag("state").over(by_day).eqNullSafe(F.col("state"))).where("not same")
    following = F.lead("snapshot_date").over(by_day)
    return changes.select(
        "product_id", F.row_number().over(by_day).alias("version"), "state.*", F.col("snapshot_date").alias("valid_from"),
        F.date_sub(following, 1).alias("valid_to"), following.isNull().alias("is_current"))


def parse_size(size: Column | str) -> tuple[Column, Column]:
    """Package size text to a unit (``oz``, ``fl oz`` or ``ct``) and the quantity in it.

    "3 lb bag" gives 48 oz, "1/2 gal" 64 fl oz and "each" 1 ct. NULL and other text, such as "6 x 12 oz", give NULLs.
    """
    t = F.lower(strip_ws(size))
    number = F.regexp_extract(t, _SIZE, 1).try_cast("double")
    divisor = F.regexp_extract(t, _SIZE, 2)
    amount = F.when(divisor == "", number).otherwise(F.try_divide(number, divisor.try_cast("double")))
    named = F.regexp_extract(t, _SIZE, 3)
    factor, unit = F.lit(None).cast("double"), F.lit(None).cast("string")
    for name, (into, content) in UNITS.items():
        factor, unit = F.when(named == name, content).otherwise(factor), F.when(named == name, into).otherwise(unit)
    quantity = F.when(t == "each", 1.0).otherwise(amount * factor)
    readable = (quantity > 0) & (quantity < float("inf"))
    return F.when(readable, F.when(t == "each", "ct").otherwise(unit)), F.when(readable, quantity)


def lowest_unit_prices(silver: DataFrame) -> DataFrame:
    """The lowest price per ounce, fluid ounce and piece for each day and search term, and where it was found."""
    unit, quantity = parse_size("size")
    priced = with_price(silver).select(
        "snapshot_date", key_norm("search_term").alias("search_term_norm"), unit.alias("unit"),
        (F.col("price") / quantity).alias("unit_price"), "location_id", "product_id").where("unit is not null")
    found = priced.groupBy("snapshot_date", "search_term_norm", "unit").agg(
        F.min(F.struct("unit_price", "location_id", F.col("product_id").isNull().alias("unknown"), "product_id")).alias("lowest"), F.count_distinct("product_id").alias("products"))
    return found.select("snapshot_date", "search_term_norm", "unit", F.col("lowest.unit_price").alias("lowest_unit_price"),
                        "products", "lowest.location_id", "lowest.product_id")


def monthly_prices(silver: DataFrame, item: list[str]) -> DataFrame:
    """The mean of each item's daily prices per month; a day's price is that of its newest row (ties: the highest)."""
    daily = with_price(silver).where("product_id is not null").groupBy(*item, "snapshot_date").agg(
        F.max(F.struct("ingestion_ts", "price")).alias("newest"))
    return daily.groupBy(*item, F.trunc("snapshot_date", "month").alias("month")).agg(F.avg("newest.price").alias("price"))


def category_price_index(silver: DataFrame) -> DataFrame:
    """A monthly price index per catalogue bucket that compares only the same products in the same stores.

    Each month's index is that of the bucket's previous month times the geometric mean of the price
    changes of what both months priced; the first one is 100.
    """
    item = ["bucket_key", "location_id", "product_id"]
    monthly = monthly_prices(silver, item)
    # One row per bucket and month: as many as the calendar has.
    by_month = Window.partitionBy("bucket_key").orderBy("month")
    months = monthly.groupBy("bucket_key", "month").agg(F.count("*").alias("store_products")).withColumn(
        "before", F.lag("month").over(by_month))
    # An item's last priced month tells whether the bucket's previous month had it too.
    by_item = Window.partitionBy(*item).orderBy("month")
    changes = monthly.select("bucket_key", "month", F.lag("month").over(by_item).alias("last"), F.log(
        F.col("price") / F.lag("price").over(by_item)).alias("change"))
    compared = changes.where("last is not null").groupBy("bucket_key", "month", F.col("last").alias("before")).agg(
        F.count("*").alias("matched"), F.avg("change").alias("change"))
    chained = F.exp(F.sum(F.coalesce("change", F.lit(0.0))).over(by_month)) * 100
    return months.join(compared, ["bucket_key", "month", "before"], "left").select(
        "bucket_key", "month", "store_products", F.coalesce("matched", F.lit(0)).cast("long").alias("matched"), chained.alias("price_index"))


def store_periods(stores: DataFrame) -> DataFrame:
    """The record of each store that holds from ``from_date`` until the day before ``until_date`` (NULL: still)."""
    daily = stores.groupBy("location_id", utc_date("snapshot_ts").alias("from_date")).agg(
        F.max(F.struct("snapshot_ts", "chain", "zipcode")).alias("last"))
    following = F.lead("from_date").over(Window.partitionBy("location_id").orderBy("from_date"))
    return daily.select("location_id", "from_date", following.alias("until_date"),
                        F.col("last.snapshot_ts").alias("store_snapshot_ts"), "last.chain", "last.zipcode")


def price_facts(silver: DataFrame, dimension: DataFrame, periods: DataFrame) -> DataFrame:
    """One price per day, store and product, with the product version and the store record valid on that day.

    The price is that of the newest row, whichever term found it (ties: the highest). ``dimension`` is the result of
    ``product_dimension`` and ``periods`` that of ``store_periods``. Facts of stores without a record by that day have NULLs.
    """
    found = silver.where("product_id is not null").groupBy("snapshot_date", "location_id", "product_id").agg(
        F.max(F.struct("ingestion_ts", "price")).alias("newest"), F.count_distinct(key_norm("search_term")).alias("terms"))
    day = F.col("snapshot_date")
    versions = dimension.select(F.col("product_id").alias("versioned"), F.col("version").alias("product_version"), "valid_from", "valid_to")
    valid = (F.col("product_id") == F.col("versioned")) & (day >= F.col("valid_from")) & (F.col("valid_to").isNull() | (day <= F.col("valid_to")))
    facts = found.join(versions, valid)
    known = periods.withColumnRenamed("location_id", "store")
    held = (F.col("location_id") == F.col("store")) & (day >= F.col("from_date")) & (
        F.col("until_date").isNull() | (day < F.col("until_date")))
    return facts.join(known, held, "left").select(
        "snapshot_date", "location_id", "product_id", F.col("newest.price").alias("price"), "terms", "product_version",
        "store_snapshot_ts", "chain", "zipcode")


def sale_periods(silver: DataFrame) -> DataFrame:
    """The sales of each product in each store: unbroken sequences of observed days with a promo price below the regular one.

    Both prices come from the stored payload. A day counts with its newest row that has a regular price above 0.
    Days without an observation do not end a sale.
    """
    first = F.get(F.from_json("raw", "struct<items: array<struct<price: struct<regular: double, promo: double>>>>").getField("items"), 0)
    price = first.getField("price")
    item = ["location_id", "product_id"]
    priced = silver.where("product_id is not null").select(
        *item, "snapshot_date", "ingestion_ts", "raw", price["regular"].alias("regular"), price["promo"].alias("promo")).where(
        (F.col("regular") > 0) & (F.col("regular") < float("inf")))
    days = latest_per_key(priced, [*item, "snapshot_date"], [F.col("ingestion_ts").desc(), F.col("raw").desc()])
    by_day = Window.partitionBy(*item).orderBy("snapshot_date")
    on_sale = F.coalesce((F.col("promo") > 0) & (F.col("promo") < F.col("regular")), F.lit(False))
    marked = days.select(*item, "snapshot_date", "regular", "promo", on_sale.alias("on_sale"),
                         F.lead("snapshot_date").over(by_day).isNull().alias("is_last"))
    # Days on sale with equally many other days before them belong together.
    sequence = F.count_if(~F.col("on_sale")).over(by_day)
    return marked.withColumn("sequence", sequence).where("on_sale").groupBy(*item, "sequence").agg(
        F.min("snapshot_date").alias("sale_start"), F.max("snapshot_date").alias("sale_end"), F.count("*").alias("observed_days"),
        F.min("promo").alias("lowest_promo_price"), F.max(1 - F.col("promo") / F.col("regular")).alias("highest_discount"),
        F.max("is_last").alias("is_open")).drop("sequence")
