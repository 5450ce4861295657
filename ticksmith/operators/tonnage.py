"""Volume and activity summaries over enriched bars.

All are grouped aggregates with map-side combining; the day is the Warsaw
date of the bar's window end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.operators.bars import HOUR_MS, with_bar_day


def _tonnes():
    return F.col("sum_lots") * F.col("lot_size_t")


def quarantined_bars(enriched: DataFrame) -> DataFrame:
    """Per trading day and contract, the bars that found no dictionary entry."""
    return (with_bar_day(enriched.filter(~F.col("dict_ok")))
            .groupBy("contract_id", "day")
            .agg(F.count(F.lit(1)).alias("bars"), F.sum("tick_cnt").alias("ticks"),
                 F.sum("sum_lots").alias("lots")))


def commodity_day_tonnes(enriched: DataFrame) -> DataFrame:
    return (with_bar_day(enriched).groupBy("commodity", "currency", "day")
            .agg(F.sum(_tonnes()).alias("tonnes"),
                 F.count_distinct("contract_id").alias("contracts"),
                 F.count(F.lit(1)).alias("bars")))


def contract_day_summary(enriched: DataFrame) -> DataFrame:
    return (with_bar_day(enriched).groupBy("contract_id", "day")
            .agg(F.min("min_price").alias("low"), F.max("max_price").alias("high"),
                 F.sum("sum_lots").alias("lots"), F.sum(_tonnes()).alias("tonnes"),
                 F.count(F.lit(1)).alias("bars"), F.sum("tick_cnt").alias("ticks"),
                 F.count_if(F.col("flash_cnt") >= 1).alias("flash_bars"),
                 F.count_distinct("session").alias("sessions")))


def exchange_hourly_tonnes(enriched: DataFrame) -> DataFrame:
    hour = F.timestamp_millis(F.col("win_start") - F.pmod(F.col("win_start"), F.lit(HOUR_MS)))
    return (enriched.withColumn("hour", hour).groupBy("exchange", "hour")
            .agg(F.sum(_tonnes()).alias("tonnes"), F.sum("sum_lots").alias("lots"),
                 F.count(F.lit(1)).alias("bars")))


def top_contracts_by_tonnes(enriched: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` contracts with most tonnes per exchange and day.

    Ranking runs over the per-contract totals (one row per contract and day),
    never over bars.
    """
    per = (with_bar_day(enriched).groupBy("exchange", "day", "contract_id")
           .agg(F.sum(_tonnes()).alias("tonnes")))
    w = Window.partitionBy("exchange", "day").orderBy(F.col("tonnes").desc(), F.col("contract_id"))
    return (per.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("exchange", "day", "rank", "contract_id", "tonnes"))
