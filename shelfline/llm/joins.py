"""Joining and ranking rows by groups when one group may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARE = 1000
PARTS = 64


def first_of_groups(rows: DataFrame, group: str, order: list[Column], n: int, place: str) -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered from 1 in column ``place``.

    A group is first cut into ``PARTS`` by a hash of its rows' values, so no task gets more than ``PARTS`` times ``n`` of its rows.
    """
    part = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(PARTS))
    for key in ([F.col(group), part], [F.col(group)]):
        ranked = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
        rows = rows.drop(place).withColumn(place, ranked).where(F.col(place) <= n)
    return rows


def join_groups(rows: DataFrame, groups: DataFrame, key: list[str], size: str) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per key; no group lands in one task whole.

    Column ``size`` of ``groups`` counts the rows that have the key. Groups with more than
    one in ``SHARE`` of the counted rows are fewer than ``SHARE``, so they are broadcast and their rows
    stay where they are. The others are joined as Spark sees fit.
    """
    counted = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) * SHARE > counted
    often = F.broadcast(groups.where(large))
    others = rows.join(often.select(key), key, "left_anti").join(groups.where(~large), key)
    return rows.join(often, key).unionByName(others)
