"""Enrichment of bars from the contract dictionary.

Bars are enriched, never ticks: the join runs on the aggregated side, which is
about a tick count per bar smaller.  The join is a left equi-join on
``contract_id``; Spark's adaptive execution measures the dictionary side at
run time and broadcasts it when it is under
``spark.sql.adaptive.autoBroadcastJoinThreshold``, else keeps a shuffle join
whose skewed partitions it splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.operators.bars import BAR_COLUMNS
from ticksmith.operators.contracts import UNKNOWN, in_force_intervals

ENRICHED_COLUMNS = BAR_COLUMNS + ["commodity", "exchange", "currency", "lot_size_t", "dict_ok"]

# Delay between a bar's window end and the moment it is enriched in the
# streaming job (the watermark delay).
ENRICH_DELAY_MS = 30_000


def _with_defaults(joined: DataFrame, matched, bar_columns: list[str]) -> DataFrame:
    return joined.select(
        *bar_columns,
        F.when(matched, F.col("d_commodity")).otherwise(F.lit(UNKNOWN)).alias("commodity"),
        F.when(matched, F.col("d_exchange")).otherwise(F.lit(UNKNOWN)).alias("exchange"),
        F.when(matched, F.col("d_currency")).otherwise(F.lit(UNKNOWN)).alias("currency"),
        F.when(matched, F.col("d_lot_size_t")).otherwise(F.lit(0.0)).alias("lot_size_t"),
        matched.alias("dict_ok"))


def enrich_bars(bars: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Left join of bars to a dictionary snapshot, one row out per bar.

    Bars without an entry get ``UNKNOWN`` texts, lot size 0.0 and
    ``dict_ok = false``.
    """
    d = dictionary.select(F.col("contract_id").alias("d_contract_id"),
                          *[F.col(c).alias("d_" + c) for c in ("commodity", "exchange", "currency", "lot_size_t")])
    joined = bars.join(d, bars["contract_id"] == d["d_contract_id"], "left")
    return _with_defaults(joined, F.col("d_contract_id").isNotNull(), bars.columns)


def enrich_bars_asof(bars: DataFrame, changes: DataFrame, delay_ms: int = ENRICH_DELAY_MS) -> DataFrame:
    """Enrich each bar with the dictionary as it stood, by broker time,
    ``delay_ms`` after the bar's window end.

    An interval join: each changelog record is in force over a broker-time
    interval; the bar takes the record whose interval holds its lookup time.
    If that record is a delete, the bar gets the defaults.
    """
    iv = in_force_intervals(changes).select(
        F.col("contract_id").alias("d_contract_id"), F.col("kind").alias("d_kind"),
        F.col("broker_time").alias("d_from"), F.col("valid_to").alias("d_to"),
        *[F.col(c).alias("d_" + c) for c in ("commodity", "exchange", "currency", "lot_size_t")])
    at = F.timestamp_millis(F.col("win_end") + F.lit(delay_ms))
    cond = ((bars["contract_id"] == iv["d_contract_id"]) & (iv["d_from"] <= at)
            & (iv["d_to"].isNull() | (at < iv["d_to"])))
    joined = bars.join(iv, cond, "left")
    matched = F.coalesce(F.col("d_kind") == "upsert", F.lit(False))
    return _with_defaults(joined, matched, bars.columns)
