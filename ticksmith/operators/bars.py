"""Minute bars and what is derived from them.

A bar covers one contract, one session label and one epoch-aligned minute
``[win_start, win_start + 60 s)`` holding at least one tick.  The grouping key
contains the minute, so even a contract carrying a third of all ticks spreads
over as many reducers as it has minutes, and Spark pre-aggregates map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksmith.functions.timefmt import trading_day_of_millis

BAR_COLUMNS = ["contract_id", "session", "win_start", "win_end", "min_price", "max_price",
               "sum_lots", "avg_spread", "tick_cnt", "flash_cnt"]

MINUTE_MS = 60_000
HOUR_MS = 3_600_000


def minute_bars(ticks: DataFrame, length_ms: int = MINUTE_MS, also: dict[str, Column] | None = None) -> DataFrame:
    """Bars of ``length_ms`` (default one minute) per contract and session.

    ``also`` names further aggregates over a bar's ticks, added as last columns.
    """
    also = also or {}
    start = F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(length_ms))
    return (ticks.withColumn("win_start", start)
            .groupBy("contract_id", "session", "win_start")
            .agg(F.min("price").alias("min_price"),
                 F.max("price").alias("max_price"),
                 F.sum("volume_lots").alias("sum_lots"),
                 F.avg("spread").alias("avg_spread"),
                 F.count(F.lit(1)).alias("tick_cnt"),
                 F.count_if(F.col("flash_crash")).alias("flash_cnt"),
                 *[value.alias(name) for name, value in also.items()])
            .withColumn("win_end", F.col("win_start") + F.lit(length_ms))
            .select(*BAR_COLUMNS, *also))


def hourly_bars(bars: DataFrame) -> DataFrame:
    """Roll minute bars up to UTC hours; the spread stays a mean over ticks."""
    hour = F.col("win_start") - F.pmod(F.col("win_start"), F.lit(HOUR_MS))
    return (bars.withColumn("hour_start", hour)
            .groupBy("contract_id", "session", "hour_start")
            .agg(F.min("min_price").alias("min_price"),
                 F.max("max_price").alias("max_price"),
                 F.sum("sum_lots").alias("sum_lots"),
                 (F.sum(F.col("avg_spread") * F.col("tick_cnt")) / F.sum("tick_cnt")).alias("avg_spread"),
                 F.sum("tick_cnt").alias("tick_cnt"),
                 F.sum("flash_cnt").alias("flash_cnt"),
                 F.count(F.lit(1)).alias("minutes")))


def bar_key_json(contract_id, session):
    return F.to_json(F.struct(contract_id.alias("contractId"), session.alias("session_f")))


def bar_value_json():
    """JSON of the ten bar fields under their wire names."""
    return F.to_json(F.struct(
        F.col("contract_id").alias("contractId"), F.col("session").alias("session_f"),
        F.col("win_start"), F.col("win_end"), F.col("min_price"), F.col("max_price"),
        F.col("sum_lots"), F.col("avg_spread"), F.col("tick_cnt"), F.col("flash_cnt")))


def bar_messages(bars: DataFrame) -> DataFrame:
    """Each bar as a keyed message: key ``{contractId, session_f}``, value the
    whole bar."""
    return bars.select(
        "contract_id", "session", "win_start",
        bar_key_json(F.col("contract_id"), F.col("session")).alias("key"),
        bar_value_json().alias("value"))


def session_split_minutes(bars: DataFrame) -> DataFrame:
    """Contract-minutes whose ticks carry more than one session label."""
    return (bars.groupBy("contract_id", "win_start")
            .agg(F.array_sort(F.collect_set("session")).alias("sessions"),
                 F.count(F.lit(1)).alias("bars"),
                 F.sum("tick_cnt").alias("ticks"))
            .filter(F.col("bars") >= 2))


def with_bar_day(bars: DataFrame) -> DataFrame:
    """Adds ``day``: the Warsaw date of the exclusive window end, so the
    23:59 bar belongs to the next day."""
    return bars.withColumn("day", trading_day_of_millis(F.col("win_end")))


def bar_trading_day(bars: DataFrame) -> DataFrame:
    return (with_bar_day(bars)
            .withColumn("moved", F.col("day") != trading_day_of_millis(F.col("win_start")))
            .select("contract_id", "session", "win_start", "win_end", "day", "moved"))


__all__ = ["minute_bars", "hourly_bars", "bar_messages", "session_split_minutes",
           "with_bar_day", "bar_trading_day"]
