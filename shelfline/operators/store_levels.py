"""Price levels of stores, compared only through the products that they share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.operators.gold import monthly_prices
from shelfline.session import staged

# The search for store numbers ends when the squared error has fallen by this factor,
PRECISION = 1e-24
# or when it is this small for each price, which is what rounding leaves of log prices that are equal.
ROUNDING = 1e-28
MAX_STEPS = 10_000


def _mean_of_stores(values: np.ndarray, copies: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return copies * np.add.reduceat(values, starts) / sizes


def _least_of_stores(values: np.ndarray, copies: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.minimum.reduceat(values, starts)


def _over_products(sets: DataFrame, values: np.ndarray, per_set: Callable, gather: np.ufunc, start: float) -> np.ndarray:
    """Compute ``per_set`` over the values of the stores in each set and gather it back at each of these stores."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.full(len(values), start)
        for batch in batches:
            if batch.num_rows:
                stores = batch.column("stores")
                sizes = np.diff(stores.offsets.to_numpy())
                members = stores.flatten().to_numpy()
                found = per_set(values[members], batch.column("copies").to_numpy(), np.cumsum(sizes) - sizes, sizes)
                gather.at(out, members, np.repeat(found, sizes))
        touched = np.flatnonzero(out != start)
        yield pa.RecordBatch.from_arrays([pa.array(touched), pa.array(out[touched])], ["store", "value"])

    combine = F.sum if gather is np.add else F.min
    found = sets.mapInArrow(partial, "store long, value double").groupBy("store").agg(combine("value").alias("value")).toPandas()
    result = np.full(len(values), start)
    result[found["store"].to_numpy(dtype=int)] = found["value"]
    return result


def _store_groups(sets: DataFrame, stores: int) -> np.ndarray:
    """The least store that each store is connected with through shared products."""
    group = np.arange(stores, dtype=float)
    while True:
        least = np.minimum(group, _over_products(sets, group, _least_of_stores, np.minimum, np.inf))
        # A store's group is at most that of its group's first store.
        least = np.minimum(least, least[least.astype(int)])
        if (least == group).all():
            return group.astype(int)
        group = least


def _store_numbers(sets: DataFrame, pull: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Least-squares store numbers with mean 0 in each group, by conjugate gradients.

    With the best product numbers put in, only store numbers are unknown. ``pull`` is how far a store's log prices lie
    above their products' means in total; each step needs one pass over the sets. Groups converge on their own.
    """

    def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bincount(group, a * b, minlength=len(group))[group]

    def ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros_like(a), where=b > 0)

    shared = _over_products(sets, np.ones(len(pull)), _mean_of_stores, np.add, 0.0)
    weight = np.maximum(shared, 1.0)
    number, rest = np.zeros(len(pull)), np.where(shared > 0, pull, 0.0)
    # The pulls of a group add up to 0 but for rounding, and no store numbers could explain another sum.
    total = dot(weight, np.ones(len(pull)))
    rest = rest - weight * dot(rest, np.ones(len(pull))) / total
    direction = rest / weight
    error = dot(rest, direction)
    enough = np.maximum(PRECISION * error, ROUNDING * total)
    for _ in range(MAX_STEPS):
        active = error > enough
        if not active.any():
            size = np.bincount(group, minlength=len(group))[group]
            return number - dot(number, np.ones(len(number))) / size
        direction = np.where(active, direction, 0.0)
        change = shared * direction - _over_products(sets, direction, _mean_of_stores, np.add, 0.0)
        step = ratio(error, dot(direction, change))
        number, rest = number + step * direction, rest - step * change
        scaled = rest / weight
        following = dot(rest, scaled)
        direction, error = scaled + ratio(following, error) * direction, np.where(active, following, error)
    raise ArithmeticError(f"store price levels did not converge in {MAX_STEPS} steps")


def store_price_levels(silver: DataFrame) -> DataFrame:
    """The monthly price level of each store, 100 being the mean (geometric) of the stores it can be compared with.

    Each store and each product of a month gets a number such that their sums fit the log prices best. Only the
    products that stores share tell these apart, so levels compare within a ``store_group``: stores connected by shared products.

    Prices stay in Spark; products sold in the same stores are counted together. What passes through the driver is
    one number per month and store, whatever the number of products.
    """
    spark = silver.sparkSession
    prices = staged(monthly_prices(silver, ["location_id", "product_id"]).withColumn("price", F.log("price")), "monthly-prices")
    above = F.col("price") - F.avg("price").over(Window.partitionBy("month", "product_id"))
    stores = prices.withColumn("above", above).groupBy("month", "location_id").agg(
        F.count("*").alias("products"), F.sum("above").alias("pull")).toPandas()
    stores = stores.sort_values(["month", "location_id"], ignore_index=True)
    schema = "month date, location_id string, store_group string, products long, price_level double"
    if stores.empty:
        return spark.createDataFrame([], schema)
    numbered = spark.createDataFrame(
        list(zip(stores["month"], stores["location_id"], range(len(stores)))), "month date, location_id string, store int")
    sets = staged(prices.join(numbered, ["month", "location_id"]).groupBy("month", "product_id").agg(
        F.array_sort(F.collect_list("store")).alias("stores")).where(F.size("stores") > 1).groupBy("stores").agg(
        F.count("*").alias("copies")), "store-sets")
    group = _store_groups(sets, len(stores))
    level = 100 * np.exp(_store_numbers(sets, stores["pull"].to_numpy(), group))
    rows = zip(stores["month"], stores["location_id"], stores["location_id"].to_numpy()[group], stores["products"].tolist(), level.tolist())
    return spark.createDataFrame(list(rows), schema)
