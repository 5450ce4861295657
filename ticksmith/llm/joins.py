"""Joins that spare a large side its shuffle where the other side allows it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.session import materialize


def broadcast_if_small(rows: DataFrame, most: int = 300_000) -> DataFrame:
    """``rows``, stored and counted, marked for broadcast if there are at most ``most``.

    For narrow rows only, so that the count bounds the size; more rows are joined by a shuffle.
    """
    rows = materialize(rows)
    return F.broadcast(rows) if rows.count() <= most else rows


def lookup(rows: DataFrame, table: DataFrame, on: str, n: str) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has each value of ``on`` once and in ``n`` how many rows have it.

    Values that more than a thousandth of all rows share, so fewer than a thousand values, are joined
    by broadcast.  Their rows are not shuffled, and no task gets all rows of a common value.
    """
    table = materialize(table)
    common = F.col(n) > (table.agg(F.sum(n)).first()[0] or 0) / 1000
    hot, rest = F.broadcast(table.where(common).drop(n)), table.where(~common).drop(n)
    return rows.join(hot, on).unionByName(rows.join(hot.select(on), on, "left_anti").join(rest, on))
